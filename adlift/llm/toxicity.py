"""Grade the toxicity of texts by cumulative-link ordinal regression.

One weight per text feature is shared by all grades; ordered thresholds turn a
text's weighted sum into the probability of each grade, and the expected grade
is its severity. Features are the first letters of the text's words, so that
inflected and compounded words share them; a feature counts once per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import keep_rows, map_texts, normalise, read_table

# At most this many labelled texts, in the order of their keys' hashes, train the model.
TRAINING_TEXTS = 6_000
# A word's first bytes, the space before it included.
PREFIXES = (5, 7)
# Least chi-squared statistic, and least number of texts, for a feature to get a weight.
ASSOCIATION = 25.0
SUPPORT = 5


def word_features(text: str | None) -> np.ndarray:
    """Distinct word beginnings of a text as 64-bit integers."""
    data = b" " + normalise(text) + b"        "
    starts = np.flatnonzero(np.frombuffer(data, np.uint8)[:-8] == 32)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[starts]
    masked = [(eights & np.uint64((1 << 8 * n) - 1)) | np.uint64(n << 56) for n in PREFIXES]
    return np.unique(np.concatenate(masked))


class OrdinalModel:
    """Cumulative-link (proportional odds) regression over sparse binary features.

    ``P(grade > k) = sigmoid(w.x - threshold[k])`` with increasing thresholds.
    """

    def __init__(self, features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.features, self.weights, self.thresholds = features, weights, thresholds
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(features)] = True

    @staticmethod
    def _slot(features: np.ndarray) -> np.ndarray:
        return (features * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-5, steps: int = 800) -> OrdinalModel:
        """Learn from the texts' features and grades 0, 1, ...; only associated features get a weight."""
        grades = np.asarray(grades, np.int64)
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        values = np.concatenate([*texts, np.empty(0, np.uint64)])
        known, column, seen = np.unique(values, return_inverse=True, return_counts=True)
        positive = np.bincount(column, grades[rows] > 0, len(known))
        share = (grades > 0).mean() if len(grades) else 0.0
        expected = seen * share
        chi = (positive - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
        chosen = (chi >= ASSOCIATION) & (seen >= SUPPORT)
        place = np.cumsum(chosen) - 1
        used = chosen[column]
        rows, column = rows[used], place[column[used]]
        levels = int(grades.max(initial=0))
        above = (grades[:, None] > np.arange(levels)).astype(float)
        # Parameters: weights, first threshold, logarithms of the steps between thresholds.
        w, first, gaps = np.zeros(int(chosen.sum())), 0.0, np.zeros(max(0, levels - 1))
        point = np.concatenate([w, [first], gaps])
        mean, square = np.zeros_like(point), np.zeros_like(point)
        for step in range(1, steps + 1 if levels else 1):
            w, thresholds = point[: len(w)], cls._thresholds(point[len(w) :])
            score = np.bincount(rows, w[column], len(texts))
            error = _sigmoid(score[:, None] - thresholds) - above
            slope = np.bincount(column, error.sum(axis=1)[rows], len(w)) / len(texts) + penalty * w
            to_thresholds = -error.mean(axis=0)
            tail = np.cumsum(to_thresholds[::-1])[::-1]
            gradient = np.concatenate([slope, tail[:1], tail[1:] * np.exp(point[len(w) + 1 :])])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            point = point - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(known[chosen], point[: len(w)], cls._thresholds(point[len(w) :])[:levels])

    @staticmethod
    def _thresholds(tail: np.ndarray) -> np.ndarray:
        return tail[0] + np.concatenate([[0.0], np.cumsum(np.exp(tail[1:]))])

    def exceed(self, text: str | None) -> np.ndarray:
        """The probability that the text's grade exceeds 0, 1, ...; all 0 for a text without words."""
        found = word_features(text)
        if not len(self.thresholds) or not normalise(text):
            return np.zeros(max(1, len(self.thresholds)))
        found = found[self.maybe[self._slot(found)]]
        at = np.searchsorted(self.features, found)
        inside = at < len(self.features)
        at = at[inside][self.features[at[inside]] == found[inside]]
        return _sigmoid(self.weights[at].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean, 1 for toxic, 2 for toxic with more markers than most.

    Markers are features seen only in toxic texts.
    """
    toxic = np.asarray(toxic, bool)
    bad = [t for t, flag in zip(texts, toxic, strict=True) if flag]
    clean = np.unique(np.concatenate([*(t for t, flag in zip(texts, toxic, strict=True) if not flag), np.empty(0, np.uint64)]))
    seen, times = np.unique(np.concatenate([*bad, np.empty(0, np.uint64)]), return_counts=True)
    markers = np.setdiff1d(seen[times >= SUPPORT], clean)
    grades = toxic.astype(np.int64)
    counts = np.array([np.isin(t, markers).sum() for t in bad])
    grades[toxic] += counts > np.median(counts) if len(counts) else 0
    return grades


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> OrdinalModel:
    """A model from at most ``limit`` labelled documents (``labels``: doc_id, toxic 0 or 1).

    NULL labels and documents without a label teach nothing; a document with
    several labels counts as toxic if one says so. Without labels every text is clean.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def extract(batch: pa.RecordBatch) -> dict:
        return {"toxic": batch.column(0), "f": [word_features(t).tobytes() for t in batch.column(1).to_pylist()]}

    # The broadcast side has at most ``limit`` rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = map_texts(labelled, "toxic int, f binary", extract).collect()
    texts = [np.frombuffer(r["f"], np.uint64) for r in rows]
    return OrdinalModel.fit(texts, severity_grades(texts, np.array([r["toxic"] for r in rows])))


def score_toxicity(docs: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key with ``severity`` (expected grade), ``p_toxic`` and ``toxic`` (``p_toxic`` over a half).

    One row per input row. NULL, empty and wordless texts have severity 0.
    """

    def score(batch: pa.RecordBatch) -> dict:
        odds = [model.exceed(t) for t in batch.column(1).to_pylist()]
        p = [float(o[0]) for o in odds]
        return {"key": batch.column(0), "severity": [float(o.sum()) for o in odds], "p_toxic": p, "toxic": [x > 0.5 for x in p]}

    kind = docs.schema[key].dataType.simpleString()
    out = map_texts(docs.select(key, text), f"key {kind}, severity double, p_toxic double, toxic boolean", score)
    return out.withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """The rows whose text is more likely clean than toxic."""
    return keep_rows(docs, text, lambda texts: [model.exceed(t)[0] <= 0.5 for t in texts])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model learned from the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))
