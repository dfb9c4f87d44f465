"""Token ids of whole texts, computed batch by batch inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
#: Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 8 << 20
#: Words a process remembers, at some 250 bytes each; the older half makes room.
KNOWN_WORDS = 800_000


def default_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column with their first row, each of one
    text or at most ``limit`` bytes. A null text comes out as an empty one."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield first, pc.fill_null(texts.slice(first, last - first), "")
        first, done = last, int(sizes[last - 1])


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@cache
def _cut_before_signs() -> str:
    """Pattern of a letter and the punctuation after it.

    Letters that normalisation turns into a letter and a mark are left out, as a
    tokenizer joins that mark to the punctuation."""
    letters = [sign for sign in map(chr, range(0x20000)) if category(sign)[0] == "L"]
    with_mark = [sign for sign in letters if category(normalize("NFC", sign).lower()[-1])[0] != "L"]
    return rf"([^\PL{''.join(with_mark)}])([,.;:!?%$&*#)])"


class WordEncoder:
    """Encodes texts with a tokenizer whose pieces never span white space.

    For such a tokenizer the ids of a text are the ids of its words in a row,
    so each distinct word is encoded once and then looked up. Punctuation after
    a letter starts a new piece and is cut off first, which leaves fewer words.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS // 2:
            self.known, self.older = {}, self.known
        self.known.update((word, self.older[word]) for word in words if word in self.older and word not in self.known)
        new = [word for word in words if word not in self.known]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((word, array("I", one.ids).tobytes()) for word, one in zip(new, encoded))
        return [self.known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the number of ids of each text, which ends in END_ID."""
        pieces = pc.replace_substring_regex(texts, _cut_before_signs(), r"\1 \2")
        split = pc.ascii_split_whitespace(pieces)
        words = split.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        codes = words.indices.to_numpy()
        in_text = np.concatenate([[0], np.cumsum(lengths[codes])])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        body = flat[ragged_take((np.cumsum(lengths) - lengths)[codes], lengths[codes])]
        ends = in_text[1:]
        return np.insert(body, ends, END_ID), np.diff(in_text) + 1


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process: tasks that follow each other share known words."""
    return WordEncoder(tokenizer_file)
