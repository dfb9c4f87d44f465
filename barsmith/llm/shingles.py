"""Sets of word shingles as sorted numbers, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count, base)]))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, A-Z lower-cased, and the number in each text.

    A word is a run without ASCII white space. Its hash is a polynomial in its
    bytes, the difference of two running sums over the whole slice."""
    parts = [text + b" " for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(part) for part in parts])
    letter = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * _powers(_STEP, len(data))[:-1])])
    words = (sums[stops] - sums[starts]) * _powers(_STEP_BACK, len(data))[starts]
    return _mixed(words + (stops - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, ends), prepend=0)


def shingle_sets(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 63-bit hashes.

    A text of fewer words than a shingle has is one shingle."""
    sizes = np.minimum(counts, SHINGLE_WORDS)
    firsts = np.cumsum(counts) - counts
    padded, hashes, widths = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64)), np.zeros(len(words), np.uint64), np.repeat(sizes, counts)
    for k in range(SHINGLE_WORDS):
        hashes = np.where(k < widths, _mixed(hashes * _STEP + padded[k : k + len(words)] + np.uint64(k + 1)), hashes)
    numbers = (hashes >> np.uint64(1)).astype(np.int64)
    return [np.unique(numbers[first : first + (n - size + 1 if n else 0)]) for first, n, size in zip(firsts, counts, sizes)]
