"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import run_dir, table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's documents fall into so many seeded bins; a fraction of a source
#: is its first bins and a share of each document in the next one.
BINS = 4_096


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float | None:
    """Words per unit of weight at which the sources together give ``total``.

    Sources whose share exceeds ``max_epochs`` times their size are clamped there
    and the rest is dealt out again by weight, until no more are clamped. None if
    every source is clamped. Each turn is one aggregate over ``sources``.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        clamped, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0))
        ).first()
        if not weight:
            return None
        if (raised := (total - clamped) / weight) <= level * (1 + 1e-12):
            return level
        level = raised


def plan_mix(docs: DataFrame, weights: DataFrame, total_share: float, max_epochs: float, seed: int) -> DataFrame:
    """How much of each source a mix takes: one row per source.

    ``weights`` has a row ``(source, weight)`` for every source, null included.
    The mix has ``total_share`` times the words of all documents. ``epochs`` whole
    repetitions of a source are followed by its bins before ``edge_bin`` and by
    ``edge_share`` of each document in that bin.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "mix")
    docs.select("source", word_count(F.col("text")).alias("size"), _bin(seed).alias("bin")).groupBy("source", "bin").agg(
        F.sum("size").alias("bin_size")
    ).write.parquet(path)
    bins = spark.read.parquet(path)
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")).alias("s")
    sources = sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "weight")
    total = (bins.agg(F.sum("bin_size")).first()[0] or 0) * total_share
    level = water_level(sources, total, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    target = cap if level is None else F.least(cap, F.lit(level) * F.col("weight"))
    size = F.greatest(F.col("source_size"), F.lit(1))
    targets = sources.withColumn("target", target).withColumn("epochs", F.floor(F.col("target") / size)).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    before = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")) - F.col("bin_size")
    spans = bins.withColumn("before", before).alias("b")
    joined = targets.alias("t").join(spans, F.col("t.source").eqNullSafe(F.col("b.source")))
    inside = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bin_size"))
    return joined.groupBy("t.source", "source_size", "target", "epochs").agg(
        F.max(F.when(inside, F.col("bin"))).alias("edge_bin"),
        F.max(F.when(inside, (F.col("rest") - F.col("before")) / F.col("bin_size"))).alias("edge_share"),
    )


def _bin(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(BINS))


def _placed(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Documents as ``d`` beside their source's row of the plan: whole copies the
    mix takes, and words of one more copy that it takes in part."""
    sized = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("d"), word_count(F.col("text")).alias("size"), _bin(seed).alias("bin"))
    both = sized.join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    copies = F.col("epochs") + F.when(F.col("bin") < F.col("edge_bin"), 1).otherwise(0)
    part = F.when(F.col("bin") == F.col("edge_bin"), F.round(F.col("size") * F.col("edge_share"))).otherwise(0)
    return both.withColumn("copies", copies.cast("int")).withColumn("part", part.cast("long"))


def mixed_sizes(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Words that the mix takes of every document, repetitions counted.

    A null text has no words. Rows that share a ``doc_id`` are taken alike, as are
    all rows without one. Null is a source like any other.
    """
    return _placed(docs, plan, seed).select(
        F.col("d.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept.

    Documents come whole. So where ``mixed_sizes`` takes a share of every document in
    a bin, that share of them is taken here, by a finer seeded hash, and a source comes
    near its target. Documents without words are not in the mix.
    """
    placed = _placed(docs, plan, seed)
    draw = F.pmod(F.xxhash64(F.col("d.doc_id"), F.lit(seed), F.lit("share")), F.lit(1 << 30)) / F.lit(1 << 30)
    once_more = ((F.col("bin") == F.col("edge_bin")) & (draw < F.col("edge_share"))).cast("int")
    copies = F.when(F.col("size") > 0, F.col("copies") + F.coalesce(once_more, F.lit(0))).otherwise(0)
    return placed.select("d", F.explode(F.array_repeat(F.lit(1), copies))).select("d.*")


def ranked_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights that repeat over the sources in code point order, null last."""
    sources = docs.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (rank - 1) % len(cycle) + 1).alias("weight"))


TOTAL_SHARE, MAX_EPOCHS, SEED = 1.5, 2.0, 20_260


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix half again as large as the corpus takes of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    plan = plan_mix(docs, ranked_weights(docs), TOTAL_SHARE, MAX_EPOCHS, SEED)
    return mixed_sizes(docs, plan, SEED)
