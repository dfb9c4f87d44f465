"""From a table of raw documents to packed training sequences, in five stages.

Each stage reads the table that the one before it wrote, so a stopped run can be
taken up at any stage. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import exact_copies, language, mixing, near_copies, packing
from barsmith.session import run_dir, table_path


#: A text is rejected if more than this share of it is strange to its language.
MOST_STRANGE = 0.6


def keep_recognised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a learned language; texts without a letter and junk go.

    Without labelled languages to learn from, every text with a letter stays. A low
    score alone rejects nothing, as clean texts in several languages have one."""
    network = language.train_network(docs.where(language.learn_from()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = language.predict_language(docs, network, docs.columns)
    return scored.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("strange") <= MOST_STRANGE)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group with the same text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every component of similar texts.

    Rows that share a ``doc_id`` stay or go together; rows without one stay."""
    placed = near_copies.near_copies(docs)
    return docs.join(placed.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    plan = mixing.plan_mix(docs, mixing.ranked_weights(docs), mixing.TOTAL_SHARE, mixing.MAX_EPOCHS, mixing.SEED)
    mixed = mixing.mixed_documents(docs, plan, mixing.SEED)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the mix, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_recognised),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    path = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
