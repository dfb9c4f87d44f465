"""Memory that a task takes for the texts it reads."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from barsmith.llm import language, packing
from barsmith.llm.tokens import default_tokenizer_file


def peak_mb(run, texts: list[str]) -> float:
    """Most memory that Python and numpy take at once while ``run`` goes through a batch."""
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_packing_takes_little_memory(monkeypatch):
    """Made-up texts of short words, which have the most tokens a byte."""
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    packing.word_encoder(default_tokenizer_file()).encode(pa.array(["ab cd."]))
    run = lambda batches: packing._pack(batches, default_tokenizer_file(), packing.CONTEXT_SIZES, packing.STEP_TOKENS)
    assert peak_mb(run, ["ab cd ef " * 40_000] * 24) < 80


def test_language_takes_little_memory():
    """Made-up texts, read by a network that has learned nothing."""
    network = language.ByteNetwork(["de", "en"])
    assert peak_mb(lambda batches: language._predict(batches, network), ["some words " * 30_000] * 24) < 120
