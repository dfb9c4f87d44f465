"""The filter audit against running every order of the filters in plain Python."""

import re
from itertools import permutations

import numpy as np

from barsmith.llm.filter_audit import audit_filters, bit_counts

LABELS = "doc_id long, quality int, toxic int, part string"


def run_every_order(rows, labels):
    """Apply the filters one after the other, for each order and part."""
    good = {i for i, quality, _, _ in labels if quality == 1}
    bad = {i for i, _, toxic, _ in labels if toxic == 1}
    texts = [(i, text or "", lang or "") for i, text, lang, *_ in rows]
    fails = {}
    for i, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other == text and j < i for j, other, _ in texts),
        }
    found = {}
    for part in {lang for _, _, lang in texts}:
        ids = [i for i, _, lang in texts if lang == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                total[name] += len(gone)
                only = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in ids)
                redundant = sum(fails[i][name] for i in ids) - len(gone)
                found[part, "".join(order), step] = [len(left), len(gone), redundant, only, len(good & {*gone}), len(bad & {*gone})]
        for (at, order, step), numbers in found.items():
            if at == part:
                numbers.append(total[order[step - 1]])
    return found


def test_equals_running_every_order(spark, make_docs, odd_texts):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [*odd_texts, long, long, long + " #", long + " A" * 90, long.upper(), long + " w1" * 200, "A" * 9, "A" * 9]
    docs = make_docs(texts, lang="en").union(make_docs([long, None, "x | y"], first=100, lang=None)).union(make_docs([long], first=-5, lang="de"))
    labels = [(i, i % 2, i % 3 // 2, "clash") for i in range(0, 110)] + [(4, None, 1, None), (4, 1, None, None)]
    rows = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    found = {(row.part, row.filter_order, row.step): list(row[3:]) for row in rows}
    assert len(rows) == len(found) == 3 * 600
    assert found == run_every_order(docs.collect(), labels)


def test_empty_tables_and_repeated_rows(spark, make_docs):
    none = spark.createDataFrame([], LABELS)
    docs = make_docs(["same"])
    assert audit_filters(docs.limit(0), none).count() == 0
    rows = audit_filters(docs.union(docs), none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(row.kept, row.removed) for row in rows] == [(1, 1)]


def test_bit_counts_equal_plain_sums():
    random = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 1000):
        words = random.integers(0, 1 << 32, n, np.uint32)
        assert bit_counts(words).tolist() == [sum(int(word) >> i & 1 for word in words) for i in range(32)]
