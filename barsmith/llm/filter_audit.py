"""What each filter of a cascade removes, in every order that they could run in.

Every document becomes a 32-bit word: bit s is set if the document survives the
subset s of five filters. Adding up these bits over all documents gives the number
of survivors of all subsets, and from these 32 numbers follows what any filter
removes at any place of any order. No order is ever run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tokens import text_slices
from barsmith.session import run_dir, table_path

#: A: few words. B: repeated words. C: many capitals. D: symbols. E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = np.arange(1 << len(FILTERS))
#: Subsets without the filter for copies, as bits of a word.
WITHOUT_COPY = sum(1 << int(s) for s in SUBSETS if not s & COPY)
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Documents counted: all, those of good quality, toxic ones.
GROUPS = ("all", "good", "toxic")


def failed_filters(text: bytes, n_chars: int) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    distinct = len(set(words))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (len(words) < 100) | (100 * distinct < 80 * len(words)) << 1 | (100 * capitals > 10 * n_chars) << 2 | (symbols > 0) << 3


#: The word of a document that fails given filters: it survives the subsets without these.
SURVIVED = np.array([sum(1 << int(s) for s in SUBSETS if not s & failed) for failed in SUBSETS], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words at a time are added in all 32 places at once: their sum bits stay,
    their carries are worth twice as much and go to the next turn."""
    counts, worth = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += worth * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, worth = np.concatenate([np.zeros(0, np.uint32), *carries]), 2 * worth
    return counts


def check_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its language, '' if null), a digest of the text and its word.

    The word takes no notice of copies, which a text alone can't tell."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(2)):
                lengths = pc.utf8_length(texts).to_pylist()
                raw = texts.cast(pa.binary()).to_pylist()
                failed = np.fromiter(map(failed_filters, raw, lengths), np.int64, len(raw))
                columns = [column.slice(row, len(texts)) for column in batch.columns[:2]]
                digests = pa.array([sha256(text).digest() for text in raw], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, digests, pa.array(SURVIVED[failed].astype(np.int64))], names=["doc_id", "part", "digest", "word"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    chosen = docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string"))
    return chosen.mapInArrow(check, "doc_id long, part string, digest binary, word long")


def subset_survivors(words: DataFrame) -> DataFrame:
    """Per ``part``, the survivors of all 32 subsets for each of GROUPS, in one array.

    ``words`` has columns ``part``, ``word``, ``good`` and ``toxic``. Each task adds
    up its own rows, so only one row per task and part is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            order = np.argsort(parts.indices.to_numpy(), kind="stable")
            starts = np.searchsorted(parts.indices.to_numpy()[order], np.arange(len(parts.dictionary) + 1))
            word = batch.column(1).to_numpy().astype(np.uint32)[order]
            good, toxic = (batch.column(i).to_numpy(zero_copy_only=False)[order] for i in (2, 3))
            for part, first, last in zip(parts.dictionary.to_pylist(), starts, starts[1:]):
                own = word[first:last]
                found = np.concatenate([bit_counts(own), bit_counts(own[good[first:last]]), bit_counts(own[toxic[first:last]])])
                totals[part] = totals.get(part, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals.keys(), pa.string()), pa.array([list(n) for n in totals.values()], pa.list_(pa.int64()))], names=["part", "survivors"]
        )

    counted = words.select("part", "word", "good", "toxic").mapInArrow(count, "part string, survivors array<long>")
    sums = [F.sum(F.col("survivors")[i]) for i in range(len(GROUPS) * len(SUBSETS))]
    return counted.groupBy("part").agg(F.array(*sums).alias("survivors"))


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def every_order(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the output of ``subset_survivors``.

    ``shapley`` is what the step's filter removes, summed over all orders."""
    orders = list(permutations(range(len(FILTERS))))
    own = np.array(orders).reshape(-1)
    after = np.array([np.bitwise_or.accumulate(1 << np.array(order)) for order in orders]).reshape(-1)
    before = after - (1 << own)
    names = pa.array(np.repeat(["".join(FILTERS[i] for i in order) for order in orders], len(FILTERS)))
    steps = pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                left, good, toxic = np.array(numbers).reshape(len(GROUPS), -1)
                removed = left[before] - left[after]
                unique = left[SUBSETS[-1] - (1 << own)] - left[-1]
                shares = np.bincount(own, removed).astype(np.int64)
                counts = [left[after], removed, left[0] - left[1 << own] - removed, unique, good[before] - good[after], toxic[before] - toxic[after], shares[own]]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(own)), names, steps, *map(pa.array, counts)], names=["part", "filter_order", "step", *COUNTS])

    return survivors.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from every part of the documents, in all 120 orders.

    A null text is an empty one, a null ``lang`` the part ''. Of equal texts, wherever
    they are, the row with the smallest ``doc_id`` passes the filter for copies; a null
    id comes last, and of rows that share the smallest id one passes. A document has a
    label if any of its rows in ``labels`` says 1; null labels and documents without
    one say nothing. An empty table gives no rows. Other columns are not read.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "filter-audit")
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    check_documents(docs).join(flags, "doc_id", "left").select("doc_id", "part", "digest", "word", *known).write.parquet(path)
    checked = spark.read.parquet(path)
    # Copies die in every subset with that filter. So these subsets are counted over the
    # first row of each text, which a map-side minimum finds, and the others over all rows.
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    firsts = checked.groupBy("digest").agg(F.min(F.struct(place.alias("place"), "part", "word", "good", "toxic")).alias("first")).select("first.*")
    halves = [rows.select("part", F.col("word").bitwiseAND(bits).alias("word"), "good", "toxic") for rows, bits in ((checked, WITHOUT_COPY), (firsts, (1 << 32) - 1 - WITHOUT_COPY))]
    return every_order(subset_survivors(halves[0].union(halves[1])))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter audit of the documents table."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return audit_filters(docs, labels)
