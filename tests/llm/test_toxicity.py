"""The class-conditional word models against a plain count over words and pairs."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import toxicity as tx


def plain_evidence(texts, toxic, new):
    """The same comparison from dictionaries, one word at a time."""
    pairs = [[], []]
    for text, label in zip(texts, toxic):
        words = text.split()
        pairs[label] += zip(["", *words], words)
    vocabulary = {""} | {word for both in pairs for _, word in both}
    follows = Counter(word for _, word in set(pairs[0] + pairs[1]))
    shared = {word: follows[word] + tx.LEAST_FOLLOWED for word in vocabulary}

    def chance(label, before, word):
        single, double = Counter(w for _, w in pairs[label]), Counter(pairs[label])
        freed = sum(min(n, tx.DISCOUNT) for n in single.values())
        alone = (max(single[word] - tx.DISCOUNT, 0) + freed * shared[word] / sum(shared.values())) / len(pairs[label])
        after = {pair: n for pair, n in double.items() if pair[0] == before}
        if not after:
            return alone
        left = sum(min(n, tx.PAIR_DISCOUNT) for n in after.values())
        return (max(double[before, word] - tx.PAIR_DISCOUNT, 0) + left * alone) / sum(after.values())

    odds, words = tx.TOXIC_SHARE / (1 - tx.TOXIC_SHARE), new.split()
    ratios = [chance(1, a, b) / chance(0, a, b) if b in vocabulary else 1 for a, b in zip(["", *words], words)]
    return math.log(sum(math.log1p(odds * ratio) for ratio in ratios) / len(ratios))


def test_evidence_equals_plain_counts():
    # Made up for the test.
    texts = ["you are a clown today", "you are a friend today", "clown shoes are fun", "get lost now", "now get lost"] * 40
    toxic = np.array([1, 0, 0, 1, 0] * 40)
    model = tx.ToxicityModel.learn(*tx.words_of(pa.array(texts)), toxic)
    new = ["you are a clown", "get lost now", "now lost get", "clown shoes", "a stranger said you are fun", "friend"]
    assert len(model.pairs) > 5
    assert model.evidence(*tx.words_of(pa.array(new))) == pytest.approx([plain_evidence(texts, toxic, text) for text in new], abs=1e-4)


def test_empty_texts_and_an_untrained_side():
    model = tx.ToxicityModel.learn(*tx.words_of(pa.array(["good day", "bad day"])), np.array([0, 1]))
    scores = model.scores(*tx.words_of(pa.array(["", "…", "unseen words"])))
    assert scores[0] == scores[1] == pytest.approx(scores[2]) and len(model.scores(*tx.words_of(pa.array([], pa.string())))) == 0
