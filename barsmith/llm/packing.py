"""Packing documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tokens import default_tokenizer_file, text_slices, word_encoder
from barsmith.session import table_path

CONTEXT_SIZES = (128, 256, 512, 1024, 2048)
#: Tokens of one training step: so many go into the sequences of a step group.
STEP_TOKENS = 32_768
#: Tokens packed together; bounds a task's memory.
BLOCK_TOKENS = 4_000_000
#: Bytes of text encoded at once: a token can take up to 50 times its bytes meanwhile.
ENCODED_BYTES = 2 << 20
#: Tokens of the pieces that are handed on at once.
BATCH_TOKENS = 500_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_id long"
)


def pack_block(lengths: list[int], sizes: tuple[int, ...] = CONTEXT_SIZES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Pack documents of the given token counts into windows.

    Returns ``(context size, [(document, start, length), ...])`` per window. A
    document goes to the smallest size that holds it. Beginning with the longest
    size, every window takes the longest waiting piece of its tier, then the
    longest piece of the same or a shorter tier that fits its gap, and last the
    head of a piece that is too long. So only the last window can have a gap;
    what it holds is dealt out over shorter windows that it fills.
    """
    longest = sizes[-1]
    windows: list[tuple[int, list[tuple[int, int, int]]]] = []
    tiers: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        if n > whole:
            tiers[bisect_left(sizes, n - whole)].append((n - whole, doc, whole))
    for tier in tiers:
        tier.sort()

    def fill(room: int, top: int) -> list[tuple[int, int, int]]:
        pieces = []
        while room:
            for tier in tiers[min(top, bisect_left(sizes, room)) :: -1]:
                if at := bisect_right(tier, (room, len(lengths), 0)):
                    n, doc, start = tier.pop(at - 1)
                    break
            else:
                tier = next((tier for tier in tiers[: top + 1] if tier), None)
                if tier is None:
                    break
                n, doc, start = tier.pop(0)
                rest = n - room
                insort(tiers[bisect_left(sizes, rest)], (rest, doc, start + room))
                n = room
            pieces.append((doc, start, n))
            room -= n
        return pieces

    for top in range(len(sizes) - 1, -1, -1):
        while tiers[top]:
            pieces = fill(sizes[top], top)
            if sum(n for *_, n in pieces) == sizes[top] or not top:
                windows.append((sizes[top], pieces))
                continue
            for doc, start, n in pieces:  # nothing else is left: go on with shorter windows
                while n:
                    part = min(n, sizes[top - 1])
                    insort(tiers[bisect_left(sizes, part)], (part, doc, start))
                    start, n = start + part, n - part
    return windows


def step_groups(windows: list[tuple[int, list[tuple[int, int, int]]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window: windows of one context size, ``step_tokens``
    in all, dealt out so that groups take about the same attention work."""
    groups, used = [0] * len(windows), 0
    for size in sorted({size for size, _ in windows}):
        own = [i for i, window in enumerate(windows) if window[0] == size]
        own.sort(key=lambda i: -sum(n * n for *_, n in windows[i][1]))
        count = -(-len(own) * size // step_tokens)
        for rank, i in enumerate(own):
            lap, seat = divmod(rank, count)
            groups[i] = used + (count - 1 - seat if lap % 2 else seat)
        used += count
    return groups


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, sizes: tuple[int, ...], step_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_file)
    base = TaskContext.get().partitionId() << 40
    sequences = steps = 0
    doc_ids: list[int | None] = []
    lengths: list[int] = []
    ids: list[np.ndarray] = []
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal sequences, steps
        data = np.concatenate(ids).astype("<u4", copy=False)
        ids.clear()
        first = np.cumsum([0, *lengths])
        windows = pack_block(lengths, sizes)
        groups = step_groups(windows, step_tokens)
        rows, tokens = [], 0
        for number, (size, pieces) in enumerate(windows):
            offset = 0
            for doc, start, n in pieces:
                at = int(first[doc] + start)
                rows.append((doc_ids[doc], start, n, data[at : at + n].tobytes(), lengths[doc], base + sequences + number, offset, size, base + steps + groups[number]))
                offset += n
            tokens += offset
            if tokens >= BATCH_TOKENS or number == len(windows) - 1:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows, tokens = [], 0
        sequences += len(windows)
        steps += max(groups) + 1
        doc_ids.clear()
        lengths.clear()

    for batch in batches:
        for row, texts in text_slices(batch.column(1), ENCODED_BYTES):
            flat, counts = encoder.encode(texts)
            doc_ids += batch.column(0).slice(row, len(texts)).to_pylist()
            lengths += counts.tolist()
            ids.append(flat)
            if sum(map(len, ids)) >= BLOCK_TOKENS:
                yield from packed()
        batch = texts = None  # or they stay in memory beside the next ones
    if lengths:
        yield from packed()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    context_sizes: tuple[int, ...] = CONTEXT_SIZES,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenize and pack whole documents into sequences of several lengths.

    One row per piece: ``ids`` are its token ids (little-endian unsigned 32-bit),
    ``start`` the ids of its document before it, ``offset`` its place in the
    sequence ``sequence_id`` of ``context_size`` tokens, ``step_id`` the training
    step the sequence belongs to. Every partition packs its own documents in
    blocks, so nothing is shuffled; each block leaves one sequence, of the
    smallest size, that may need padding.

    A null or empty text is one end token. Repeated rows are packed once each, a
    null ``doc_id`` stays null, an empty table gives no rows, and other columns
    are not read.
    """
    path = tokenizer_file or default_tokenizer_file()
    sizes = tuple(sorted(context_sizes))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _pack(batches, path, sizes, step_tokens), PIECES
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents with a checksum of their token ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context_size", "step_id",
    )
