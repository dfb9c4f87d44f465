"""Toxicity of whole texts by a model of words and word pairs for each class."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.language import learn_from
from barsmith.llm.shingles import hash_words
from barsmith.llm.tokens import text_slices
from barsmith.session import table_path

#: At most about so many labelled documents of each class are learned from.
DOCS_PER_CLASS = 3_000
#: Taken off the count of every word and every word pair of a class, and dealt out by the
#: backoff. A pair needs more than its discount to count, as copied passages repeat pairs.
DISCOUNT, PAIR_DISCOUNT = 0.75, 30
#: Words that every word is taken to follow, besides those it was seen to follow.
LEAST_FOLLOWED = 100
#: Expected share of toxic words in a toxic text; the others are as in ordinary texts.
TOXIC_SHARE = 0.01
TOXIC_FROM = 0.7


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole words, lower-cased and without punctuation, and their number in each text."""
    return hash_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[\pP\pS]+", " "))


def _pairs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, 0 at the start of a text, and a hash of both."""
    before = np.concatenate([[np.uint64(0)], words])[:-1] if len(words) else words
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return before, (before * np.uint64(0x9E3779B97F4A7C15)) ^ words


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


@dataclass
class ToxicityModel:
    """Kneser-Ney models of ordinary and toxic texts over words and word pairs.

    A word is as likely after another as their pair was seen in the class, less a
    discount. What the discounts free is dealt out by the word's likelihood in the
    class, which frees a share again: that goes by the number of different words it
    follows in all texts, a count that both classes share. So rare expressions are
    about as likely in both. The models are compared by log ratios, toxic over ordinary.
    """

    words: np.ndarray
    word_ratios: np.ndarray
    backoff_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    weights: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def learn(cls, words: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        label = np.repeat(toxic, counts)
        before, pairs = _pairs(words, counts)
        known = np.unique(np.append(words, np.uint64(0)))  # 0 comes before the first word
        found, first, place = np.unique(pairs, return_index=True, return_inverse=True)
        word, prior = np.searchsorted(known, words), np.searchsorted(known, before[first])
        ending = word[first]
        followed = np.bincount(ending, minlength=len(known)) + LEAST_FOLLOWED
        singles, backoffs, doubles, seen = [], [], [], np.zeros(len(found), bool)
        for kind in (0, 1):
            n = np.bincount(word[label == kind], minlength=len(known))
            freed = np.minimum(n, DISCOUNT).sum()
            single = (np.maximum(n - DISCOUNT, 0) + freed * followed / followed.sum()) / max(n.sum(), 1)
            n = np.bincount(place[label == kind], minlength=len(found))
            total = np.bincount(prior, n, minlength=len(known))
            freed = np.bincount(prior, np.minimum(n, PAIR_DISCOUNT), minlength=len(known))
            backoff = np.where(total > 0, freed / np.maximum(total, 1), 1)
            singles.append(single)
            backoffs.append(backoff)
            doubles.append(np.maximum(n - PAIR_DISCOUNT, 0) / np.maximum(total, 1)[prior] + backoff[prior] * single[ending])
            seen |= n > PAIR_DISCOUNT
        ratio = lambda both: np.log(both[1] / both[0]).astype(np.float32)
        return cls(known, ratio(singles), ratio(backoffs), found[seen], ratio(doubles)[seen])

    def evidence(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-likelihood of every text as toxic less that as ordinary, per word, on a
        logarithmic scale. In a toxic text each word is toxic with a small chance, so
        that the many ordinary words of a long text don't drown the few that matter."""
        before, pairs = _pairs(words, counts)
        place, known = _find(self.words, words)
        prior, follows = _find(self.words, before)
        ratios = np.where(known, self.word_ratios[place] + np.where(follows, self.backoff_ratios[prior], 0), 0)
        if len(self.pairs):
            place, known = _find(self.pairs, pairs)
            ratios = np.where(known, self.pair_ratios[place], ratios)
        odds = TOXIC_SHARE / (1 - TOXIC_SHARE)
        sums = np.concatenate([[0], np.cumsum(np.log1p(odds * np.exp(ratios.astype(float))))])
        ends = np.cumsum(counts)
        return np.log(np.where(counts > 0, (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1), np.log1p(odds)))

    def scores(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        slope, shift = self.weights
        return 1 / (1 + np.exp(-np.clip(slope * self.evidence(words, counts) + shift, -30, 30)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve from the evidence to a probability, by Newton steps."""
        middle = evidence.mean()
        inputs, weights = np.stack([evidence - middle, np.ones(len(evidence))], axis=1), np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
            weights += np.linalg.solve(curve, inputs.T @ (toxic - p) - 1e-2 * weights)
        self.weights = float(weights[0]), float(weights[1] - weights[0] * middle)


def train_model(docs: DataFrame, labels: DataFrame, per_class: int = DOCS_PER_CLASS) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled documents; None unless both classes occur.

    A fifth of the sample is kept apart to turn ratios into probabilities."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = F.broadcast(labels.groupBy("toxic").count())  # two rows
    chosen = labels.join(sizes, "toxic").where(F.pmod(F.xxhash64("doc_id"), F.col("count")) < per_class).select("doc_id", "toxic")
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    toxic = rows["toxic"].to_numpy().astype(int)
    if len(set(toxic)) < 2:
        return None
    parts = [words_of(texts) for chunk in rows["text"].chunks for _, texts in text_slices(chunk, 2 << 20)]
    words, counts = (np.concatenate(part) for part in zip(*parts))
    apart = np.arange(len(toxic)) % 5 == 0
    pick = lambda which: (words[np.repeat(which, counts)], counts[which])
    model = ToxicityModel.learn(*pick(~apart), toxic[~apart])
    model.calibrate(model.evidence(*pick(apart)), toxic[apart])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``score`` (0 to 1, higher: likelier toxic) of every whole text, by ``doc_id``.

    A null text scores like an empty one. Without a model every score is 0.
    Repeated rows are scored each; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), 2 << 20):
                scores = model.scores(*words_of(texts)) if model else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_model(docs, labels.where(learn_from()))
    return score_toxicity(docs, model).select(
        "doc_id", (~learn_from()).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
