import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with a column whose name operators use themselves."""

    def make(texts, first=0, source="s", lang="en"):
        rows = [(first + i, text, lang, source, len(text or ""), "mine") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very long and unusual texts, made up for the tests."""
    long = " ".join(f"word{i % 977} of{i}" for i in range(30_000))
    return [None, "", " \n\t", "one", "same text here", "same text here", "Ünï çödé. it's 12,3\x0b日本語", long, "…", "### $$$"]
