"""Exact duplicates: one document stays of every group with the same text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import run_dir, table_path

#: A text that makes up more than 1/HOT_SHARE of all rows is combined in SALTS parts first.
HOT_SHARE, SALTS = 1_000, 64


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as a struct beside its text (null: empty) and the text's digest."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), text.alias("content")).select(
        "row", "content", F.unhex(F.sha2("content", 256)).alias("digest")
    )


def _hot_digests(digests: DataFrame) -> DataFrame:
    """Digests of more than 1/HOT_SHARE of the rows, so fewer than HOT_SHARE."""
    return digests.groupBy("digest").count().where(F.col("count") > max(1, digests.count() // HOT_SHARE)).select("digest")


def _combine(keyed: DataFrame, hot: DataFrame, first: dict[str, Column], again: dict[str, Column]) -> DataFrame:
    """One row per distinct text with the aggregates ``first`` of its rows.

    Every aggregation groups by the text itself, beside its digest. Each task
    combines its own copies before the shuffle. The few hot texts would still
    send one row per task to a single place, so these rows meet in SALTS parts,
    and the parts' winners are combined by ``again``. All other texts cross the
    network once.
    """
    hot = F.broadcast(hot)
    columns = lambda aggregates: [value.alias(name) for name, value in aggregates.items()]
    rest = keyed.join(hot, "digest", "left_anti").groupBy("digest", "content").agg(*columns(first))
    salted = keyed.join(hot, "digest", "left_semi").withColumn("salt", F.spark_partition_id() % SALTS)
    parts = salted.groupBy("digest", "salt", "content").agg(*columns(first))
    return rest.unionByName(parts.groupBy("digest", "content").agg(*columns(again)))


def list_copies(docs: DataFrame) -> DataFrame:
    """Group of equal texts of every document.

    ``keep_id`` is the largest ``doc_id`` of the group, ``group_size`` its rows.
    A null text equals an empty one. A null ``doc_id`` stays only if its group has
    no other. Repeated rows are listed each, with the same result. An empty table
    gives no rows; other columns are not read.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "exact-copies")
    keyed = _keyed(docs.select("doc_id", "text"))
    keyed.select(F.col("row.doc_id").alias("doc_id"), "digest").write.parquet(path)
    digests = spark.read.parquet(path)
    groups = _combine(
        keyed, _hot_digests(digests),
        {"keep_id": F.max("row.doc_id"), "group_size": F.count("*")},
        {"keep_id": F.max("keep_id"), "group_size": F.sum("group_size")},
    )
    return digests.join(groups.drop("content"), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the whole row with the
    largest ``doc_id`` stays, and one of rows that share that id too.

    Null texts, null ids and empty tables are treated as in ``list_copies``.
    """
    keyed = _keyed(docs)
    order = F.struct(F.col("row.doc_id").isNotNull(), F.col("row.doc_id"))
    # The text is the grouping key already; the row keeps only whether it was null.
    others = [F.col(f"row.`{name}`") for name in docs.columns if name != "text"]
    slim = F.struct(order.alias("order"), F.struct(F.col("row.text").isNull().alias("no_text"), *others).alias("rest"))
    slim_rows = keyed.select("digest", "content", slim.alias("best"))
    best = {"best": F.max_by("best", "best.order")}
    kept = _combine(slim_rows, _hot_digests(keyed.select("digest")), best, best)
    text = F.when(~F.col("best.rest.no_text"), F.col("content"))
    return kept.select(*[
        text.cast(docs.schema["text"].dataType).alias("text") if name == "text" else F.col(f"best.rest.`{name}`").alias(name)
        for name in docs.columns
    ])


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return list_copies(spark.read.parquet(table_path(tables_dir, "documents")))
