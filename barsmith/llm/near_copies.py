"""Near-duplicate documents: an exact similarity join on word shingles.

Documents link when the sets of their five-word shingles have a Jaccard
similarity of at least 0.8. Two such sets, both in the same order, share one of
their first shingles (the prefix), so only documents that do are compared:

1. Shingles are ordered by a hash, but common ones come last. Any order gives all
   links; this one keeps passages that many documents share out of the prefixes.
2. Equal sets become one. Prefix shingles that no other set has are dropped.
3. Sets of the same size with the same remaining prefix form a group. Each group's
   members, and the groups that share a prefix shingle, are first compared with
   one member only. This joins large groups of copies without all their pairs.
4. Sets that still lie in different components and share a prefix shingle are
   compared if their sizes, places in the prefix and signatures allow a link. A
   signature has a bit for every 1024th of the shingles, set if their number is odd:
   two sets differ in at least as many shingles as their signatures in bits.

Every step shuffles in proportion to the documents. What is sent to all tasks has a
fixed limit: the common shingles, and the ids of candidates while they are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.shingles import hash_words, shingle_sets
from barsmith.llm.tokens import text_slices
from barsmith.session import run_dir, table_path

#: Text of one slice; hashing takes some fifty times as much memory.
HASHED_BYTES = 2 << 20
#: A shingle is common if so many prefixes by hash alone hold it.
COMMON = 4
#: The most common shingles that are ordered by frequency; more would only save time.
MOST_COMMON = 1 << 20
#: Up to so many candidates are sent to all tasks; the texts of more are found by a join.
MOST_SENT = 1 << 21
SIGNATURE_BITS = 1024


def least_overlap(n: Column, m: Column) -> Column:
    """Shingles that sets of n and m must share for a similarity of 0.8."""
    return F.ceil((n + m) * 4 / F.lit(9))


def _prefix_length(n: int) -> int:
    return n - (4 * n + 4) // 5 + 1 if n else 0


def _map_texts(docs: DataFrame, of_texts: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to slices of the rows and of their texts, the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(batch.num_columns - 1), HASHED_BYTES):
                yield of_texts(batch.slice(row, len(texts)), texts)

    return docs.mapInArrow(run, schema)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _signature(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount(shingles % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _common_shingles(docs: DataFrame, path: str) -> Broadcast:
    """Common shingles in ascending order, and the binary logarithm of each one's count."""

    def heads(_: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        parts = [one[: _prefix_length(len(one))] for one in shingle_sets(*hash_words(texts))]
        shingles, n = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(n)], names=["token", "n"])

    counts = _map_texts(docs, heads, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    counts.select("token", F.floor(F.log2("n")).cast("int").alias("level")).write.parquet(f"{path}/common")
    common = docs.sparkSession.read.parquet(f"{path}/common")
    least, total = 0, 0
    for level, n in sorted(common.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > MOST_COMMON:
            least = level + 1
            break
    rows = common.where(F.col("level") >= least).toArrow().sort_by("token")
    return docs.sparkSession.sparkContext.broadcast((rows["token"].to_numpy(), rows["level"].to_numpy()))


def _profiles(docs: DataFrame, common: Broadcast) -> DataFrame:
    """Digest of each document's set as its ``key``, the set's size, prefix and signature."""

    def prefix(shingles: np.ndarray) -> np.ndarray:
        known, levels = common.value
        at = np.minimum(np.searchsorted(known, shingles), max(len(known) - 1, 0))
        level = np.where(known[at] == shingles, levels[at], 0) if len(known) else np.zeros(len(shingles))
        return shingles[np.argsort(level, kind="stable")[: _prefix_length(len(shingles))]]

    def profile(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(*hash_words(texts))
        sizes, keys = pa.array([len(one) for one in sets], pa.int64()), pa.array(map(_key, sets), pa.binary())
        columns = [rows.column(0), keys, sizes, _lists(list(map(prefix, sets))), _lists(list(map(_signature, sets)))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "n", "prefix", "signature"])

    return _map_texts(docs, profile, "doc_id long, key binary, n long, prefix array<long>, signature array<long>")


def _whole_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Shingles of the sets in ``wanted``, each from the text of its document."""

    def whole(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(*hash_words(texts))
        own = np.array([_key(one) == key for one, key in zip(sets, rows.column(1).to_pylist())], bool)
        return pa.RecordBatch.from_arrays([rows.column(0).filter(pa.array(own)), _lists([sets[i] for i in np.flatnonzero(own)])], names=["set", "shingles"])

    few = wanted.count() <= MOST_SENT
    found = docs.alias("d").join(F.broadcast(wanted) if few else wanted, F.col("d.doc_id").eqNullSafe(F.col("of_doc")))
    # Rows can share an id, and so a text: one of them is enough.
    return _map_texts(found.select("set", "key", "text"), whole, "set long, shingles array<long>").dropDuplicates(["set"])


def _may_link(one: str, other: str) -> Column:
    """Whether two entries of a shingle can link: what follows it in either set is enough."""
    after = F.least(F.col(f"{one}.n") - F.col(f"{one}.place"), F.col(f"{other}.n") - F.col(f"{other}.place"))
    return after >= least_overlap(F.col(f"{one}.n"), F.col(f"{other}.n"))


def _signatures_allow(one: str, other: str) -> Column:
    """Whether the signatures of two sets differ in few enough bits for a link."""
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    differing = sum(F.bit_count(F.col(f"{one}.signature")[i].bitwiseXOR(F.col(f"{other}.signature")[i])) for i in range(SIGNATURE_BITS // 64))
    return differing <= n + m - 2 * least_overlap(n, m)


def _link_sets(sets: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Component label, the smallest ``set``, of every set that has a link."""
    spark = sets.sparkSession
    about = sets.select("set", "n", "signature")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = sets.join(ids, "set", "left_semi").select("set", "key", F.col("doc_id").alias("of_doc"))
        whole = stored(_whole_sets(wanted, docs), f"{name}-sets")
        left, right = (whole.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        links = pairs.join(left, "a").join(right, "b").where(shared >= least_overlap(F.size("of_a"), F.size("of_b")))
        return stored(links.select("a", "b"), f"{name}-links")

    alike = Window.partitionBy("token").orderBy("set")
    entries = sets.select("set", "n", F.posexplode("prefix").alias("place", "token"))
    shared = entries.select("*", F.coalesce(F.lag("set").over(alike), F.lead("set").over(alike)).alias("other")).where("other is not null")
    entries = stored(shared.drop("other"), "entries")

    prefixes = entries.groupBy("set", "n").agg(F.bit_xor(F.xxhash64("place", "token")).alias("prefix"))
    members = stored(prefixes.select("set", F.min("set").over(Window.partitionBy("n", "prefix")).alias("group")), "members")
    firsts = entries.join(members.where("set = group").select("set"), "set")
    # Who has most in common with the others stands first: few shingles of its own.
    center = firsts.groupBy("token").agg(F.min(F.struct("place", "n", "set")).alias("c")).select("token", "c.*")
    stars = firsts.alias("e").join(center.alias("c"), "token").where((F.col("e.set") != F.col("c.set")) & _may_link("e", "c"))
    pairs = stars.select(F.col("c.set").alias("a"), F.col("e.set").alias("b")).union(members.where("set != group").select("group", "set")).distinct()
    one, other = (about.select(F.col("set").alias(side), F.struct("n", "signature").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    links = verified(pairs.join(one, "a").join(other, "b").where(_signatures_allow("x", "y")).select("a", "b"), "first")
    labels = connected_components(links)

    placed = members.select("set").join(labels.withColumnRenamed("node", "set"), "set", "left").select("set", F.coalesce("label", "set").alias("label"))
    apart = stored(entries.join(placed, "set"), "apart")
    several = apart.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("token")
    apart = apart.join(several, "token").join(about.select("set", "signature"), "set")
    crossing = apart.alias("x").join(apart.alias("y"), "token").where((F.col("x.label") < F.col("y.label")) & _may_link("x", "y") & _signatures_allow("x", "y"))
    more = verified(crossing.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), "rest")
    return labels if more.isEmpty() else connected_components(links.union(more))


def near_copies(docs: DataFrame) -> DataFrame:
    """Component of similar texts for every document.

    ``n_shingles`` is the size of a document's set, ``component_id`` the smallest
    ``doc_id`` it reaches over links, itself included. A text of fewer than five
    words is one shingle. A null text, or one without words, has an empty set and
    stays alone. Repeated rows are listed each; a null ``doc_id`` can be in a
    component but not name it, so a component of such rows has a null name. An empty
    table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = _common_shingles(docs, path)
    _profiles(docs, common).write.parquet(f"{path}/profiles")
    common.destroy()
    profiles = spark.read.parquet(f"{path}/profiles")
    distinct = profiles.where("n > 0").dropDuplicates(["key"])
    distinct.withColumn("set", F.monotonically_increasing_id()).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    labels = _link_sets(sets, docs, path)

    named = sets.select("key", "set").join(labels.withColumnRenamed("node", "set"), "set", "left").select("key", F.coalesce("label", "set").alias("label"))
    filled = profiles.where("n > 0").select("doc_id", "n", "key").join(named, "key")
    names = filled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    empty = profiles.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(names, "label").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(empty)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near copies."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
