"""Token alignment against encoding whole texts and comparing all pairs of tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from barsmith.llm.token_alignment import Aligner, align_tokenizers, cut_text, shared_cuts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    return Aligner(*FILES)


def whole_tokens(tokenizers, text):
    a = tokenizers.a.encode(" " + text, add_special_tokens=False).ids
    return a, tokenizers.b.encode(text)


def brute_force(tokenizers, texts):
    """Rows of all texts, from token ranges compared pair by pair."""
    rows, links = [], []
    for text in texts:
        a, b = whole_tokens(tokenizers, text or "")
        parts = [tokenizers.bytes_a[i] for i in a], [tokenizers.bytes_b[i] for i in b]
        if not text or any(b"".join(part) != (" " + text).encode() for part in parts):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ranges = []
        for ids, own in zip((a, b), parts):
            ends = [sum(map(len, own[: i + 1])) for i in range(len(own))]
            ranges.append([(end - len(part), end, i) for end, part, i in zip(ends, own, ids)])
        cuts = sorted({end for _, end, _ in ranges[0]} & {end for _, end, _ in ranges[1]})
        inside = lambda side, low, high: ",".join(str(i) for _, end, i in ranges[side] if low < end <= high)
        groups = ";".join(f"{inside(0, low, high)}|{inside(1, low, high)}" for low, high in zip([0, *cuts], cuts))
        rows.append((len(a), len(b), len(cuts), sha256(groups.encode()).hexdigest()))
        links.append([(i, j) for s, e, i in ranges[0] for t, f, j in ranges[1] if s < f and t < e])
    counts = Counter(link for own in links for link in own)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(*row, len(own), sum(counts[link] == best[link[1]] for link in own), sum(counts[link] for link in own)) for row, own in zip(rows, links)]


def test_equals_comparing_all_pairs(spark, make_docs, odd_texts, tokenizers):
    texts = [text if text is None or len(text) < 10_000 else text[:4000] for text in odd_texts]
    texts += ["a  b   c", " lead", "trail ", "  ", "tab \t x\n y  z", "low▁line", "<|endoftext|> <s> </s> <0x41>", "été 日本 語 😀😀 naïve İ", "x\x00 y", "it's we'll 12,345.67"]
    rows = align_tokenizers(make_docs(texts).repartition(3), *FILES).collect()
    found = {row.doc_id: (row.n_a, row.n_b, row.n_groups, row.groups_sha256, row.n_links, row.n_best, row.count_sum) for row in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == brute_force(tokenizers, texts)


def test_long_text_empty_table_and_repeated_rows(spark, make_docs, odd_texts):
    long = make_docs([max(filter(None, odd_texts), key=len)])
    one, *others = align_tokenizers(long.union(long), *FILES).drop("doc_id").collect()
    assert others == [one] and one.n_links > 100_000
    assert align_tokenizers(long.limit(0), *FILES).count() == 0


def test_pieces_give_the_ids_of_whole_texts(tokenizers):
    """After every code point, and in random strings of difficult signs."""
    signs = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    made = ["".join(f"x{sign} y" for sign in signs[i : i + 50]) for i in range(0, 0x30000, 50)]
    draw = random.Random(5)
    made += ["".join(draw.choices("ab'sé. \n\t 　\x1c12,日́", k=40)) for _ in range(3000)]
    for text in made:
        cut = cut_text(text)
        assert " ".join(cut) == text
        a = [i for piece in cut for i in tokenizers.a.encode(" " + piece, add_special_tokens=False).ids]
        b = [i for piece in cut for i in tokenizers.b.encode(piece)]
        assert (a, b) == whole_tokens(tokenizers, text)


def test_shared_cuts_equal_a_set_intersection():
    draw = random.Random(2)
    for _ in range(500):
        size = draw.randint(1, 60)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size}) for _ in range(2))
        assert shared_cuts(a, b) == sorted({*a} & {*b})
