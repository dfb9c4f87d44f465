"""Strings that the character models find random, and those they leave alone."""

import base64
import random
import string
import sys

from barsmith.llm import secrets

LETTERS = string.ascii_letters + string.digits


def found(docs, ratios):
    return [row.spans for row in secrets.find_secrets(docs, ratios).orderBy("doc_id").collect()]


def test_random_strings_are_found_and_names_are_not(make_docs):
    """Learns from the help texts of every other loaded module, judges names that only the rest have."""
    modules = [module for _, module in sorted(sys.modules.items()) if module is not None]
    members = lambda chosen: {name for module in chosen for name in dir(module)}
    texts = [str(vars(module)[name].__doc__) for module in modules[::2] for name in sorted(vars(module)) if callable(vars(module)[name])]
    ratios = secrets.character_ratios(secrets.labelled_strings(make_docs(sorted(set(texts))[::5]), 10_000))
    names = sorted(name for name in members(modules[1::2]) - members(modules[::2]) if len(name) >= 12 and name.isascii())
    names = random.Random(2).sample(names, min(2000, len(names)))
    flagged = [name for name, spans in zip(names, found(make_docs(names), ratios)) if spans]
    assert len(flagged) < 0.01 * len(names), flagged
    # Credentials made up for the test.
    made = random.Random(3)
    keys = ["".join(made.choices(LETTERS, k=length)) for length in (12, 15, 20, 40) for _ in range(100)]
    keys += [base64.b64encode(made.randbytes(24)).decode() for _ in range(100)]
    assert sum(bool(spans) for spans in found(make_docs(keys), ratios)) > 0.95 * len(keys)
    ordinary = [
        "getUserProfileImageFromDatabase", "MAX_CONNECTION_POOL_SIZE_PER_HOST", "/usr/local/lib/python3/site-packages/numpy",
        "https://example.org/2024/05/12/some-title-here", "-" * 40, "2024-05-12", "1234567890123", "=" * 12,
    ]
    assert not any(found(make_docs(ordinary), ratios))


def test_empty_and_repeated_rows(make_docs):
    ratios = secrets.character_ratios(secrets.labelled_strings(make_docs([])))
    key = "Zq8Kx2Lw9Vt4Rb7Ny3Pd"  # made up for the test
    learned = secrets.character_ratios(secrets.labelled_strings(make_docs(["an ordinary sentence"] * 9)))
    assert found(make_docs([]), ratios) == [] and set(ratios) == {0.0}
    rows = found(make_docs([key]).union(make_docs([key])), learned)
    assert len(rows) == 2 and rows[0] == rows[1] and len(rows[0]) == 1
