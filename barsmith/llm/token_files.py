"""Token files: the ids of all documents, compressed by a grammar per shard.

A token file is a Parquet table with one row per shard, a run of whole documents
in ascending ``doc_id`` order. A shard holds its distinct ids (``terminals``),
``rules`` that each stand for a pair of symbols, the number of ids each rule
expands to (``rule_lengths``), and the shortened symbol sequence (``body``).
Spark's writer commits the files, so a task that is run again leaves no halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tokens import default_tokenizer_file, text_slices, word_encoder
from barsmith.session import run_dir, table_path

#: Text of one shard, unless a single document is longer.
SHARD_BYTES = 4 << 20
#: A pair must occur so often in a shard to become a rule.
LEAST_COUNT = 8
#: Rules made in one pass over the shard, and the share of symbols a pass must save.
PASS_RULES, LEAST_GAIN = 2_000, 0.002

SHARDS = (
    "part int, start_in_part long, n_tokens long, first_doc long, last_doc long, doc_ids array<long>, "
    "doc_lengths array<long>, terminals binary, rules binary, rule_lengths binary, body binary"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _frequent_pairs(symbols: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The most frequent neighbour pairs that can all be replaced at once: no
    symbol stands left in one and right in another, so no two of them overlap.
    A pair of equal symbols can overlap itself and comes alone."""
    # Pairs of two-byte symbols sort several times as fast as four-byte numbers.
    bits, kind = (16, np.uint32) if symbols.max() < 1 << 16 else (32, np.int64)
    pairs, counts = np.unique((symbols[:-1] << bits | symbols[1:]).astype(kind), return_counts=True)
    often = np.flatnonzero(counts >= LEAST_COUNT)
    often = often[np.argsort(-counts[often], kind="stable")][: 2 * PASS_RULES]
    sides: dict[int, str] = {}
    chosen = []
    for pair in pairs[often].tolist():
        left, right = pair >> bits, pair & (1 << bits) - 1
        if left == right:
            if not chosen:
                return [(left, right)][:room]
        elif sides.get(left, "left") == "left" and sides.get(right, "right") == "right":
            sides[left], sides[right] = "left", "right"
            chosen.append((left, right))
            if len(chosen) >= min(room, PASS_RULES):
                break
    return chosen[:room]


def _replace(symbols: np.ndarray, pairs: list[tuple[int, int]], first_name: int) -> np.ndarray:
    """Put the names first_name, first_name + 1, ... in place of the pairs."""
    keys = np.array([left << 32 | right for left, right in pairs], np.int64)
    order = np.argsort(keys)
    is_left = np.zeros(int(symbols.max()) + 1, bool)
    is_left[[left for left, _ in pairs]] = True
    at = np.flatnonzero(is_left[symbols[:-1]])
    here = symbols[at] << 32 | symbols[at + 1]
    found = np.minimum(np.searchsorted(keys[order], here), len(keys) - 1)
    hit = keys[order][found] == here
    at, names = at[hit], order[found[hit]] + first_name
    if pairs[0][0] == pairs[0][1] and len(at):  # in a run of one symbol, every second place
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at, names = at[(at - run) % 2 == 0], names[(at - run) % 2 == 0]
    shorter = symbols.copy()
    shorter[at] = names
    return np.delete(shorter, at + 1)


def compress(ids: np.ndarray) -> dict[str, bytes]:
    """Grammar of a sequence of ids: pairs are replaced until none is frequent.

    Symbols take two bytes; only a shard of more than 65,536 distinct ids takes four."""
    numbers = np.bincount(ids) > 0  # as long as the vocabulary
    terminals, symbols = np.flatnonzero(numbers), (np.cumsum(numbers) - 1)[ids]
    limit = 1 << 16 if len(terminals) <= 1 << 16 else 1 << 32
    rules: list[tuple[int, int]] = []
    lengths = [1] * len(terminals)
    while len(symbols) > 1 and (pairs := _frequent_pairs(symbols, limit - len(lengths))):
        before = len(symbols)
        symbols = _replace(symbols, pairs, len(lengths))
        lengths += [lengths[left] + lengths[right] for left, right in pairs]
        rules += pairs
        if before - len(symbols) < LEAST_GAIN * before:
            break
    kind = "<u2" if limit == 1 << 16 else "<u4"
    return {
        "terminals": terminals.astype("<u4").tobytes(),
        "rules": np.array(rules, kind).tobytes(),
        "rule_lengths": np.array(lengths[len(terminals) :], "<u4").tobytes(),
        "body": symbols.astype(kind).tobytes(),
    }


def expand(shard: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids start to stop (all by default) of a shard; only the symbols that cover
    them are expanded, found by their expansion lengths."""
    terminals = np.frombuffer(shard["terminals"], "<u4")
    kind = "<u2" if len(terminals) <= 1 << 16 else "<u4"
    rules = np.frombuffer(shard["rules"], kind).reshape(-1, 2).astype(np.int64)
    symbols = np.frombuffer(shard["body"], kind).astype(np.int64)
    lengths = np.concatenate([np.ones(len(terminals), np.int64), np.frombuffer(shard["rule_lengths"], "<u4")])
    ends = np.cumsum(lengths[symbols])
    stop = int(ends[-1]) if stop is None else stop
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
    skipped = start - (int(ends[first - 1]) if first else 0)
    symbols = symbols[first : last + 1]
    while len(at := np.flatnonzero(symbols >= len(terminals))):
        made = rules[symbols[at] - len(terminals)]
        widths = np.ones(len(symbols), np.int64)
        widths[at] = 2
        symbols = np.repeat(symbols, widths)
        at = at + np.arange(len(at))
        symbols[at], symbols[at + 1] = made[:, 0], made[:, 1]
    return terminals[symbols[skipped : skipped + stop - start]]


def _shards(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_file)
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        for row, texts in text_slices(batch.column(1), SHARD_BYTES):
            ids, lengths = encoder.encode(texts)
            docs = batch.column(0).slice(row, len(texts)).to_pylist()
            known = [doc for doc in docs if doc is not None]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "start_in_part": start, "n_tokens": len(ids),
                "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                "doc_ids": docs, "doc_lengths": lengths.tolist(), **compress(ids),
            }], schema=SHARD_SCHEMA)
            start += len(ids)


SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("first_doc", pa.int64()),
    ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("terminals", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("body", pa.binary()),
])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Tokenize all documents and write them below the new folder ``path``.

    Documents are dealt out by ranges of ``doc_id``; rows that share an id are
    ordered by a hash of their text, null ids come first. A null text is written
    as an empty one, which is a single end token. ``path/parts`` holds the place
    of each range among all ids. Other columns are not read.
    """
    file = tokenizer_file or default_tokenizer_file()
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(lambda batches: _shards(batches, file), SHARDS).write.parquet(f"{path}/shards")
    sizes = docs.sparkSession.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written range
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def _documents(batches: Iterator[pa.RecordBatch], first: int | None, last: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            ends = np.cumsum(shard["doc_lengths"])
            wanted = [
                i for i, doc in enumerate(shard["doc_ids"])
                if (first is None or doc is not None and doc >= first) and (last is None or doc is not None and doc <= last)
            ]
            if not wanted:
                continue
            low, high = int(ends[wanted[0]]) - shard["doc_lengths"][wanted[0]], int(ends[wanted[-1]])
            data = expand(shard, low, high).tobytes()
            base = shard["part_start"] + shard["start_in_part"]
            rows = [(shard["doc_ids"][i], int(ends[i]) - shard["doc_lengths"][i], shard["doc_lengths"][i]) for i in wanted]
            yield pa.RecordBatch.from_arrays([
                pa.array([doc for doc, _, _ in rows], pa.int64()),
                pa.array([base + start for _, start, _ in rows], pa.int64()),
                pa.array([n for _, _, n in rows], pa.int64()),
                pa.array([data[4 * (start - low) : 4 * (start - low + n)] for _, start, n in rows], pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Documents of a token file: ``start`` counts the ids of all documents before,
    ``ids`` are little-endian unsigned 32-bit and end with the end token.

    With a range of ``doc_id`` only the shards that can hold it are read, and
    only its part of them is expanded.
    """
    shards = spark.read.parquet(f"{path}/shards")
    if first_doc is not None:
        shards = shards.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        shards = shards.where(F.col("first_doc") <= last_doc)
    # One small row per range of documents written, whatever their number.
    placed = shards.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return placed.mapInArrow(lambda batches: _documents(batches, first_doc, last_doc), DOCUMENTS)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a new token file and list them as read back from it."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
