"""Which tokens of two tokenizers stand for the same bytes.

Wherever tokens of both end at the same byte, a text can be cut; between two such
cuts lies a group of tokens that match as a whole. Cuts are found by divide and
conquer: the shared end nearest to the middle parts an interval in two, and an
interval without one is a group. Tokens link if their bytes overlap, and links are
counted over all documents, so that the usual partner of a token stands out.

Neither tokenizer joins a space to what stands before it, so texts are cut before
spaces first and every distinct piece is encoded and aligned once.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tokens import ragged_take, text_slices
from barsmith.session import run_dir, table_path

#: Pieces a process remembers; the older half makes room.
KNOWN_PIECES = 400_000
#: Python counts some controls as white space too, and a few signs once were: no cut after any.
ALSO_WHITE = "\u180e\u200b\ufeff"


def shared_cuts(ends_a: list[int], ends_b: list[int]) -> list[int]:
    """Ends that both ascending lists hold, their common last one included."""
    cuts, open_intervals = ends_a[-1:], [(0, len(ends_a) - 1, 0, ends_a[-1])] if len(ends_a) > 1 else []
    while open_intervals:
        first, last, start, stop = open_intervals.pop()
        # Candidates are ends_a[first:last], taken by their distance to the middle.
        middle = (start + stop) / 2
        right = bisect_left(ends_a, middle, first, last)
        left = right - 1
        while left >= first or right < last:
            if right == last or left >= first and middle - ends_a[left] <= ends_a[right] - middle:
                at, left = left, left - 1
            else:
                at, right = right, right + 1
            end = ends_a[at]
            place = bisect_left(ends_b, end)
            if ends_b[place] == end:
                cuts.append(end)
                if first < at:
                    open_intervals.append((first, at, start, end))
                if at + 1 < last:
                    open_intervals.append((at + 1, last, end, stop))
                break
    return sorted(cuts)


def overlaps(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of tokens whose byte ranges overlap."""
    a = b = 0
    while a < len(ends_a) and b < len(ends_b):
        yield a, b
        end_a, end_b = ends_a[a], ends_b[b]
        a += end_a <= end_b
        b += end_b <= end_a


class Piece:
    """Tokens of a piece of text in both tokenizers, its groups as text, and its links as 64-bit numbers."""

    __slots__ = ("n_a", "n_b", "n_groups", "groups", "links")

    def __init__(self, a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]):
        cuts = shared_cuts(ends_a, ends_b)
        groups, i, j = [], 0, 0
        for cut in cuts:
            to_i, to_j = bisect_left(ends_a, cut, i) + 1, bisect_left(ends_b, cut, j) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        self.n_a, self.n_b, self.n_groups, self.groups = len(a), len(b), len(cuts), ";".join(groups)
        self.links = array("q", [a[i] << 32 | b[j] for i, j in overlaps(ends_a, ends_b)]).tobytes()


class Aligner:
    """Aligns a byte-level tokenizer with one that marks spaces and falls back to bytes."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        # Byte-level entries show each byte as one sign: printable Latin-1 as itself, the rest from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = dict(zip(map(chr, shown), shown)) | {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*shown}))}
        self.bytes_a = {i: bytes(signs.get(sign, 0) for sign in entry) for entry, i in self.a.get_vocab().items()}
        entries = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = {i: bytes([int(entry[3:5], 16)]) if self.b.is_byte(i) else entry.replace("▁", " ").encode() for i, entry in entries}
        self.known: dict[str, Piece | None] = {}
        self.older: dict[str, Piece | None] = {}

    def _piece(self, text: bytes, a: list[int], b: list[int]) -> Piece | None:
        parts_a, parts_b = list(map(self.bytes_a.__getitem__, a)), list(map(self.bytes_b.__getitem__, b))
        if b"".join(parts_a) != text or b"".join(parts_b) != text:
            return None
        return Piece(a, b, list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))

    def pieces(self, texts: list[str]) -> list[Piece | None]:
        """Each text with a space before it; None where tokens don't give back its bytes."""
        if len(self.known) > KNOWN_PIECES // 2:
            self.known, self.older = {}, self.known
        self.known.update((text, self.older[text]) for text in texts if text in self.older and text not in self.known)
        new = [text for text in texts if text not in self.known]
        spaced = [" " + text for text in new]
        all_a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        all_b = self.b.encode(new, num_threads=1)
        self.known.update((text, self._piece(whole.encode(), a.ids, b)) for text, whole, a, b in zip(new, spaced, all_a, all_b))
        return [self.known[text] for text in texts]


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this process: tasks that follow each other share known pieces."""
    return Aligner(byte_file, piece_file)


class _Codes(dict):
    """Numbers for strings, in order of appearance."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


def _goes_on(piece: str) -> bool:
    """Whether a space after ``piece`` is no place to cut."""
    return not piece or piece[-1].isspace() or piece[-1] in ALSO_WHITE


def cut_text(text: str) -> list[str]:
    """Pieces between the spaces at which a text can be cut."""
    parts, pieces = text.split(" "), []
    for i, part in enumerate(parts):
        if i and (_goes_on(pieces[-1]) or (not part and i == len(parts) - 1)):
            pieces[-1] += " " + part
        else:
            pieces.append(part)
    return pieces


def _coded(texts: list[str]) -> tuple[list[np.ndarray], _Codes]:
    """Each text as codes of its pieces. Most texts have single spaces and need one split."""
    codes = _Codes()
    of_texts = [np.fromiter(map(codes.__getitem__, parts), np.int64, len(parts)) for parts in (text.split(" ") for text in texts)]
    uneven = np.fromiter(map(_goes_on, codes), bool, len(codes))
    for i in [i for i, own in enumerate(of_texts) if uneven[own].any()]:
        of_texts[i] = np.array([codes[piece] for piece in cut_text(texts[i])])
    return of_texts, codes


DOC_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: Rows of one table: documents with the places of their links among those of their
#: block and how often each occurs, and the links of blocks with their counts.
BLOCK_COLUMNS = f"block long, {DOC_COLUMNS}, places binary, times binary, link long, count long"


def _block_of_texts(block: int, doc_ids: pa.Array, texts: list[str], align: Aligner) -> Iterator[pa.RecordBatch]:
    of_texts, codes = _coded(texts)
    pieces = align.pieces(list(codes))
    usable = np.array([piece is not None for piece in pieces])
    sizes = np.array([(piece.n_a, piece.n_b, piece.n_groups, len(piece.links) // 8) if piece else (0, 0, 0, 0) for piece in pieces])
    groups = [piece.groups if piece else "" for piece in pieces]
    links, place = np.unique(np.frombuffer(b"".join([piece.links for piece in pieces if piece]), np.int64), return_inverse=True)
    starts, counts = np.cumsum(sizes[:, 3]) - sizes[:, 3], np.zeros(len(links), np.int64)
    rows = []
    for text, own in zip(texts, of_texts):
        own = own if text and usable[own].all() else own[:0]
        places, times = np.unique(place[ragged_take(starts[own], sizes[own, 3])], return_counts=True)
        counts[places] += times
        digest = sha256(";".join([groups[i] for i in own.tolist()]).encode()).hexdigest() if len(own) else ""
        rows.append((*sizes[own].sum(0).tolist(), digest, places.astype(np.int32).tobytes(), times.astype(np.int32).tobytes()))
    types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
    names = [column.split()[0] for column in BLOCK_COLUMNS.split(", ")]
    blank = lambda n, k, kind=pa.int64(): [pa.nulls(n, kind)] * k
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), block)), doc_ids, *columns, *blank(len(texts), 2)], names=names)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), block)), *blank(len(found), 5), *blank(len(found), 1, pa.string()), *blank(len(found), 2, pa.binary()), pa.array(links[found]), pa.array(counts[found])],
        names=names,
    )


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token groups and links of every document: counts, and a digest of its groups.

    The digest covers ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, group by group.
    ``count_sum`` adds up how often the document's links occur in all documents, and
    ``n_best`` counts those that no other link of their second id exceeds. Null and
    empty texts, and texts that either tokenizer doesn't give back exactly, have no
    tokens: zeros and an empty digest. Repeated rows are documents of their own, and
    an empty table gives no rows. Only ``doc_id`` and ``text`` are read.

    Documents go in blocks of some megabytes. What a block sends out and gets back is
    one row per distinct link in it, so a link that occurs everywhere is one row of
    each block and no text is encoded twice.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token-alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                yield from _block_of_texts(block, batch.column(0).slice(row, len(texts)), texts.to_pylist(), aligner(byte_file, piece_file))
                block += 1

    aligned = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, BLOCK_COLUMNS)
    aligned.write.option("compression", "zstd").parquet(f"{path}/blocks")
    documents, links = (spark.read.parquet(f"{path}/blocks").where(f"link is {kind}") for kind in ("null", "not null"))
    links = links.select("block", "link", "count")
    links.groupBy("link").agg(F.sum("count").alias("total")).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals").withColumn("of_b", F.expr("link & 4294967295"))
    # One row per id of the second vocabulary, whatever the number of documents.
    best = F.broadcast(totals.groupBy("of_b").agg(F.max("total").alias("most")))
    counted = links.join(totals.join(best, "of_b"), "link").select("block", "link", "total", (F.col("total") == F.col("most")).alias("best"))

    def add_up(documents: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("link")
        total, best = own["total"].to_numpy(), own["best"].to_numpy()
        sums = []
        for places, times in zip(documents["places"].to_pylist(), documents["times"].to_pylist()):
            at, n = np.frombuffer(places, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            sums.append((int(n[best[at]].sum()), int((n * total[at]).sum())))
        n_best, count_sum = (pa.array(column, pa.int64()) for column in zip(*sums))
        return documents.drop_columns(["block", "places", "times"]).append_column("n_best", n_best).append_column("count_sum", count_sum)

    both = documents.drop("link", "count").groupBy("block").cogroup(counted.groupBy("block"))
    return both.applyInArrow(add_up, f"{DOC_COLUMNS}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in a byte-level and a piece-wise vocabulary, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
