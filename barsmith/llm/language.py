"""Language of whole texts by a small convolutional network over their bytes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tokens import ragged_take, text_slices
from barsmith.session import table_path

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
#: At most about so many documents of each language, with so many windows each, are learned from.
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 1_500, 3
UNKNOWN = "und"
#: Deviations from what is usual in its language at which a window is strange.
STRANGE_FROM = 3.0
#: Windows of a language, kept apart, that are needed to tell what is usual in it.
LEAST_APART = 60
#: Windows filled at once: each byte in them takes up to 30 bytes of memory meanwhile.
FILLED = 4_096


def learn_from(column: str = "doc_id") -> Column:
    """True for the two thirds of the documents that models may learn from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 != 1


def windows_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, given by their places in ``data``, into windows of WINDOW bytes.

    Returns the windows, padded with zero bytes, their lengths and their texts."""
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    inside = ragged_take(np.zeros(len(sizes), np.int64), counts) * WINDOW
    lengths = np.minimum(WINDOW, sizes[text] - inside)
    windows = np.zeros((len(text), WINDOW), np.uint8)
    for i in range(0, len(text), FILLED):
        part = slice(i, i + FILLED)
        windows[part][np.arange(WINDOW) < lengths[part, None]] = data[ragged_take(starts[text[part]] + inside[part], lengths[part])]
    return windows, lengths, text


class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling and softmax."""

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes
        span = max(WIDTHS) * EMBEDDING
        scale = lambda *shape, fan: (rng.standard_normal(shape) / np.sqrt(fan)).astype(np.float32)
        self.embedding = scale(256, EMBEDDING, fan=1)
        self.filters = scale(span, FILTERS * len(WIDTHS), fan=span)
        # Filters share one matrix; the rows past a filter's width are held at zero.
        self.used = np.repeat([[row < width * EMBEDDING for width in WIDTHS] for row in range(span)], FILTERS, axis=1)
        self.filters *= self.used
        self.bias = np.zeros(self.filters.shape[1], np.float32)
        self.output = scale(self.filters.shape[1], len(classes), fan=self.filters.shape[1])
        self.offset = np.zeros(len(classes), np.float32)
        self.whiten = np.eye(self.filters.shape[1])
        self.centres = np.zeros((len(classes), self.filters.shape[1]))
        self.usual, self.varied = np.zeros(len(classes)), np.full(len(classes), np.inf)

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Embeddings of max(WIDTHS) neighbouring bytes in a row, for every place."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        places = WINDOW - max(WIDTHS) + 1
        row, item = embedded.strides
        return np.lib.stride_tricks.as_strided(embedded, (len(windows), places, self.filters.shape[0]), (row, item * EMBEDDING, item))

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = self._spans(windows)
        return spans, (spans.reshape(-1, spans.shape[2]) @ self.filters).reshape(*spans.shape[:2], -1)

    def _hidden(self, windows: np.ndarray, batch: int = 512) -> np.ndarray:
        parts = [np.maximum(self._pooled(windows[i : i + batch])[1].max(axis=1) + self.bias, 0) for i in range(0, len(windows), batch)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.bias)), np.float32)

    def _distances(self, hidden: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Mahalanobis distance of filter outputs from the centre of a language."""
        return np.linalg.norm(hidden @ self.whiten - self.centres[labels], axis=1)

    def learn_usual(self, windows: np.ndarray, labels: np.ndarray, apart: np.ndarray) -> None:
        """Learn where the filter outputs of each language lie and, from the windows
        kept ``apart``, how far from there they usually are."""
        hidden, seen = self._hidden(windows), np.unique(labels[~apart])
        means = np.zeros_like(self.centres)
        for k in seen:
            means[k] = hidden[~apart & (labels == k)].mean(axis=0)
        rest = (hidden - means[labels])[~apart]
        spread = rest.T @ rest / max(len(rest), 1) + 1e-2 * np.eye(len(self.bias))
        self.whiten = np.linalg.cholesky(np.linalg.inv(spread))
        self.centres = means @ self.whiten
        for k in seen:
            if (chosen := apart & (labels == k)).sum() >= LEAST_APART:
                distances = self._distances(hidden[chosen], labels[chosen])
                self.usual[k] = np.median(distances)
                self.varied[k] = 1.5 * np.median(np.abs(distances - self.usual[k])) + 1e-3 * self.usual[k]

    def outputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages, and how much farther from the likeliest
        one than usual each window lies, in deviations; 0 if what is usual is not known."""
        hidden = self._hidden(windows)
        scores = hidden @ self.output + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = scores.argmax(axis=1)
        return scores / scores.sum(axis=1, keepdims=True), (self._distances(hidden, best) - self.usual[best]) / self.varied[best]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.output + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.004, seed: int = 7) -> None:
        """Adam on the cross-entropy of single windows."""
        rng = np.random.default_rng(seed)
        names = ("embedding", "filters", "bias", "output", "offset")
        moments = {name: [np.zeros_like(getattr(self, name)) for _ in range(2)] for name in names}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                gradients = self._gradients(windows[chosen], labels[chosen])
                step += 1
                for name in names:
                    mean, square = moments[name]
                    mean += 0.1 * (gradients[name] - mean)
                    square += 0.001 * (gradients[name] ** 2 - square)
                    change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    getattr(self, name)[...] -= change.astype(np.float32)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        spans, maps = self._pooled(windows)
        best = maps.argmax(axis=1)
        pooled = np.take_along_axis(maps, best[:, None], axis=1)[:, 0]
        hidden = np.maximum(pooled + self.bias, 0)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (hidden > 0)
        # Only the place that won the pooling of a filter passes its error on.
        winners = spans[np.arange(len(windows))[:, None], best]
        embedding = np.zeros_like(self.embedding)
        to_bytes = (back[:, :, None] * self.filters.T).reshape(*back.shape, max(WIDTHS), EMBEDDING)
        seen = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(embedding, seen, to_bytes)
        return {
            "embedding": embedding, "filters": np.einsum("nf,nfs->sf", back, winners) * self.used,
            "bias": back.sum(axis=0), "output": hidden.T @ error, "offset": error.sum(axis=0),
        }


def sample_windows(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Labelled windows to learn from: ``lang`` and a short ``piece`` of text.

    About ``per_language`` documents of each language, chosen by a hash of their
    id, give WINDOWS_PER_DOC pieces each, from hashed places of the whole text."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = F.broadcast(known.groupBy("lang").count().withColumnRenamed("count", "of_language"))  # a row per language
    chosen = known.join(counts, "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("of_language")) < per_language)
    place = lambda i: F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    pieces = F.array(*[F.substring(F.col("text"), place(i).cast("int"), F.lit(WINDOW)) for i in range(WINDOWS_PER_DOC)])
    return chosen.select("doc_id", "lang", F.explode(pieces).alias("piece"))


def train_network(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn the languages named in ``lang`` from a bounded sample; None without any."""
    rows = sorted(sample_windows(docs.select("doc_id", "text", "lang"), per_language).collect(), key=lambda row: (row.doc_id is None, row))
    if not rows:
        return None
    network = ByteNetwork(sorted({row.lang for row in rows}))
    pieces = [row.piece.encode()[:WINDOW] for row in rows]
    windows = np.frombuffer(b"".join(piece.ljust(WINDOW, b"\0") for piece in pieces), np.uint8).reshape(-1, WINDOW)
    labels = np.array([network.classes.index(row.lang) for row in rows])
    network.train(windows, labels)
    whole = windows[:, -1] > 0
    apart = np.array([zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows])
    if (whole & ~apart).any():
        network.learn_usual(windows[whole], labels[whole], apart[whole])
    return network


def _predict(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column(1)):
            best, score, strange = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
            readable = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if network:
                ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
                data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
                sizes = np.diff(ends, prepend=0)
                windows, lengths, text = windows_of(data, ends - sizes, sizes)
                total = np.zeros((len(texts), len(network.classes)))
                chances, distances = network.outputs(windows)
                np.add.at(total, text, chances * lengths[:, None])
                whole = np.bincount(text, lengths == WINDOW, len(texts))
                strange = np.bincount(text, (lengths == WINDOW) & (distances >= STRANGE_FROM), len(texts)) / np.maximum(whole, 1)
                strange[whole < 2] = 0  # one link or number can fill a window
                mean = total / np.maximum(sizes, 1)[:, None]
                best, score = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
            named = [network.classes[k] if network and ok else UNKNOWN for k, ok in zip(best, readable)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), pa.array(named), pa.array(np.where(readable, score, 0.0)), pa.array(strange, pa.float64())],
                names=["row", "lang_pred", "score", "strange"],
            )


def predict_language(docs: DataFrame, network: ByteNetwork | None, keep: list[str]) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every text, beside ``row``, a struct
    of the columns ``keep``.

    The whole text is cut into windows of WINDOW bytes and their probabilities are
    averaged by length. A null text or one without a letter is ``und`` with score
    0, as is every text if there was nothing to learn from. ``strange`` is the share of
    its whole windows whose filter outputs lie far from all that is usual in the
    likeliest language, as in other languages and junk; 0 for texts of fewer than two.
    Repeated rows are predicted each.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in keep])
    rows = docs.select(row.alias("row"), F.col("text").cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _predict(batches, network), f"row {kind}, lang_pred string, score double, strange double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    network = train_network(docs.where(learn_from()))
    predicted = predict_language(docs, network, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return predicted.select("doc_id", (~learn_from()).alias("held_out"), "lang_pred", "score")
