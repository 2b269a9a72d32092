"""Identify a text's language by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams (one to three
letters, within words) in order of frequency over all training texts. A text
gets the language whose profile has the smallest out-of-place distance to the
text's own n-gram order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlift.llm.common import in_fold, keep_rows, map_texts, read_table

PROFILE_SIZE = 400
UNDETERMINED = "und"
# Distinct n-grams that a counting task holds per language before it emits them.
HELD_GRAMS = 500_000
# Letters of a text that are counted at once, so that a very long text needs little memory.
CHUNK = 1 << 20

_letters = None


def _letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of one to three letters as integers, and their counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.where(_letter_table()[points], points, 0)
    keys, counts = [], []
    for at in range(0, len(points), CHUNK):
        part = points[max(0, at - 2) : at + CHUNK]
        new = part[min(at, 2) :]
        pairs = (part[:-1] << 21 | part[1:])[(part[:-1] > 0) & (part[1:] > 0)] if at == 0 else None
        if pairs is None:
            first, second = part[1:-1], part[2:]
            pairs = (first << 21 | second)[(first > 0) & (second > 0)]
        a, b, c = part[:-2], part[1:-1], part[2:]
        triples = (a << 42 | b << 21 | c)[(a > 0) & (b > 0) & (c > 0)]
        k, n = np.unique(np.concatenate([new[new > 0], pairs, triples]), return_counts=True)
        keys.append(k)
        counts.append(n)
    if len(keys) == 1:
        return keys[0], counts[0]
    return _merge(keys, counts)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    merged, where = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(where, np.concatenate(counts), len(merged)).astype(np.int64)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Each language's ``size`` most frequent n-grams: ``lang``, ``gram``, ``rank`` (from 0).

    Rows with a NULL text or language teach nothing. Ties go to the smaller
    n-gram. Tasks sum their counts per language before the shuffle.
    """
    schema = "lang string, gram long, n long"
    arrow = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def emit(language: str, parts: list) -> pa.RecordBatch:
        keys, counts = _merge([k for k, _ in parts], [n for _, n in parts])
        return pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), keys, counts], schema=arrow)

    def count(batches):
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for language, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = count_grams(content)
                held.setdefault(language, []).append(grams)
                sizes[language] = sizes.get(language, 0) + len(grams[0])
                if sizes[language] > HELD_GRAMS:
                    merged = _merge([k for k, _ in held[language]], [n for _, n in held[language]])
                    held[language], sizes[language] = [merged], len(merged[0])
                    if sizes[language] > HELD_GRAMS // 2:
                        yield emit(language, held.pop(language))
                        sizes[language] = 0
        for language, parts in held.items():
            yield emit(language, parts)

    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(lang, text)
    total = known.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = total.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    return ranked.select("lang", "gram", "rank")


class Profiles:
    """Learned profiles as arrays: bounded by languages times profile size."""

    def __init__(self, rows: list, size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted({r["lang"] for r in rows})
        self.grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        at = {language: i for i, language in enumerate(self.languages)}
        for r in rows:
            self.ranks[at[r["lang"]], np.searchsorted(self.grams, r["gram"])] = r["rank"]

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance's share of the largest possible distance."""
        keys, counts = count_grams(text or "")
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        top = keys[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[at < len(self.grams)] = np.where(
            self.grams[at[at < len(self.grams)]] == top[at < len(self.grams)], at[at < len(self.grams)], len(self.grams)
        )
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))


def load_profiles(profiles: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    return Profiles(profiles.collect(), size)


def identify_language(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key with ``lang_pred`` and ``score`` (0 to 1) of each text, one row per input row.

    A NULL text or one without a letter gets ``und`` and 0. Only the text is
    looked at. Equal distances go to the alphabetically first language. Without
    any profile every text is ``und``.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        found = [profiles.classify(t) for t in batch.column(1).to_pylist()]
        return {"key": batch.column(0), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    kind = docs.schema[key].dataType.simpleString()
    out = map_texts(docs.select(key, text), f"key {kind}, lang_pred string, score double", predict)
    return out.withColumnRenamed("key", key)


def keep_known_languages(docs: DataFrame, profiles: Profiles, min_score: float, text: str = "text") -> DataFrame:
    """Rows whose text is in a learned language: it has letters and scores at least ``min_score``."""

    def known(texts: list) -> list:
        return [language != UNDETERMINED and score >= min_score for language, score in map(profiles.classify, texts)]

    return keep_rows(docs, text, known)


def _held_out(key: str | Column = "doc_id") -> Column:
    return in_fold(F.col(key) if isinstance(key, str) else key, 4, 2)


def corpus_profiles(docs: DataFrame) -> Profiles:
    """Profiles learned from three quarters of the labelled documents, chosen by their id's checksum."""
    return load_profiles(learn_profiles(docs.where(~_held_out())))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a mark on the quarter that taught nothing."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, corpus_profiles(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
