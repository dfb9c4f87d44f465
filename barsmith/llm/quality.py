"""Quality rules on whole texts, applied so that most rejections come early.

Everything here is a column expression; texts never leave the JVM.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.mixing import WORD
from barsmith.session import run_dir, table_path

#: Rules are timed on about so many documents.
SAMPLE_DOCS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document, as a condition on its ``text``."""

    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal windows are neighbours now; each row looks at the one before and after.
        pairs = F.zip_with(placed, F.concat(F.slice(placed, F.lit(2), F.size(placed)), F.array(F.lit(None))), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        places = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"))
        return F.aggregate(places, start, step, lambda done: done["n"])

    one = F.transform(F.array(windows), lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))
    return F.get(one, 0).cast("long")


def word_characters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.transform(F.array(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))), lambda own: F.size(own) - F.size(F.array_distinct(own)))
    return F.get(lines, 0)


def document_rules() -> list[Rule]:
    """Rules against texts made of symbols, capitals, repeated lines or no real words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(word_characters(text), F.lit(1))
    return [
        Rule("symbols", symbols(text) > 0.1 * chars),
        Rule("capitals", F.length(F.regexp_replace(text, "[^A-Z]", "")) > 0.6 * chars),
        Rule("repeated_lines", repeated_lines(text) > 0.3 * F.size(F.split(text, "\n", -1))),
        Rule("long_words", chars > 25 * F.regexp_count(text, F.lit(WORD))),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by falling rejections per second, both measured on a sample.

    The order changes how much work a verdict takes, never the verdict."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "quality-sample")
    docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < sample_docs).select("text").write.parquet(path)
    sample = spark.read.parquet(path)
    sample.agg(*[F.count_if(rule.rejects) for rule in rules]).collect()  # compiled once before the clock runs
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        gains[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects; later rules are not evaluated once one does."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; a null text counts as empty.

    A text fails outright with fewer than 50 words or if over half of them repeat;
    the rest is judged by the cascade of ``document_rules``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = order_rules(docs, document_rules())
    counted = docs.withColumn("words", words_of(F.col("text"))).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), repeated_words(F.col("words")).alias("n_repeat_words")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", word_characters(F.col("text")).cast("long").alias("word_chars"), symbols(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"), "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(passes(rules)).alias("kept"),
    )
