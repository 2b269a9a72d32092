"""Find benchmark passages in a corpus, also when a few characters were changed.

By the q-gram lemma, a passage of m characters that occurs with at most k edits
shares at least m - q + 1 - kq of its q-grams with the text, all near one
diagonal (text position minus passage position). Shared q-grams are counted in
overlapping diagonal bands; bands that reach the bound are verified by a banded
alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import keep_rows, map_texts, normalise, read_table

Q = 10
EDIT_SHARE = 0.08
# Longer benchmark items are looked up in passages of this many characters, each half over the last.
PASSAGE = 240
# Benchmark text sent to every executor at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 << 20
# Characters of a text that are searched at once, so that a very long text needs little memory.
CHUNK = 1 << 20
# Pairs of a text's q-grams with their places in passages that are held at once.
PAIRS = 1 << 21

def banded_edits(passage: bytes, region: bytes, budget: int, band: int) -> int | None:
    """Fewest edits that turn the passage into some stretch of the region, or None beyond the budget.

    Only cells whose offset from the diagonal lies in ``0..band`` are computed:
    the region starts where the lowest diagonal of the band does.
    """
    far = budget + 1
    row = [0] * (band + 1)
    for i, byte in enumerate(passage):
        new, left = [], far
        for d in range(band + 1):
            j = i + d
            best = row[d] + (j >= len(region) or region[j] != byte)
            if d < band:
                best = min(best, row[d + 1] + 1)
            left = min(best, left + 1)
            new.append(left)
        row = new
        if min(row) > budget:
            return None
    return min(row)


class PassageIndex:
    """The q-grams of benchmark passages; its size is bounded by ``BENCHMARK_BYTES``."""

    def __init__(self, items: list[tuple[int, str | None]], edit_share: float = EDIT_SHARE):
        self.items: list = []
        self.passages: list[bytes] = []
        for item, text in sorted({(i, normalise(t)) for i, t in items if i is not None}):
            for at in range(0, max(1, len(text) - PASSAGE // 2), PASSAGE // 2) if len(text) > PASSAGE else [0]:
                if len(text) >= Q:
                    self.items.append(item)
                    self.passages.append(text[at : at + PASSAGE])
        sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budgets = np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q).clip(0)
        self.bounds = (sizes - Q + 1 - self.budgets * Q).clip(1)
        self.longest = int(sizes.max(initial=0))
        grams = [self._grams(p) for p in self.passages]
        keys = np.concatenate([*grams, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        position = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.owner, self.position = owner[order], position[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.keys)] = True

    @staticmethod
    def _grams(text: bytes) -> np.ndarray:
        """A 64-bit hash of each q-gram: its first and its last eight bytes, multiplied and added."""
        n = max(0, len(text) - Q + 1)
        if not n:
            return np.empty(0, np.uint64)
        eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
        return eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(44)

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """For each benchmark item found: the item, its fewest edits, and where in the normalised text."""
        whole = normalise(text)
        best: dict = {}
        if self.passages:
            for at in range(0, max(1, len(whole)), CHUNK):
                for item, edits, start in self._search(whole[at : at + CHUNK + 2 * self.longest]):
                    best[item] = min(best.get(item, (edits, at + start)), (edits, at + start))
        return [(item, *found) for item, found in sorted(best.items())]

    def _search(self, text: bytes):
        grams = self._grams(text)
        hits = np.flatnonzero(self.maybe[self._slot(grams)])
        if len(hits) < self.bounds.min():
            return
        at = np.searchsorted(self.keys, grams[hits])
        at[at == len(self.keys)] = 0
        known = self.keys[at] == grams[hits]
        hits, at = hits[known], at[known]
        times = self.count[at]
        step = (len(text) - 2 * self.longest) // 2
        if times.sum() > PAIRS and step > self.longest:
            # A repetitive text matches repetitive passages everywhere; its halves are searched one by one.
            yield from self._search(text[: step + 2 * self.longest])
            yield from ((item, edits, step + start) for item, edits, start in self._search(text[step:]))
            return
        posting = np.repeat(self.first[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner = self.owner[posting]
        enough = np.bincount(owner, minlength=len(self.passages)) >= self.bounds
        wanted = enough[owner]
        owner, position = owner[wanted], self.position[posting[wanted]]
        diagonal = np.repeat(hits, times)[wanted] - position + self.longest
        if not len(owner):
            return
        half = self.budgets[owner] + 1
        bands = np.concatenate([diagonal // half, diagonal // half - 1])
        owners = np.concatenate([owner, owner])
        keys, band_of, shared = np.unique(owners << 40 | bands + 1, return_inverse=True, return_counts=True)
        full = shared >= self.bounds[keys >> 40]
        # A q-gram that the text repeats counts once for its place in the passage.
        places = np.unique((band_of * PASSAGE + np.concatenate([position, position]))[full[band_of]]) // PASSAGE
        shared = np.bincount(places, minlength=len(keys))
        for key in keys[shared >= self.bounds[keys >> 40]]:
            k = int(key >> 40)
            passage, budget = self.passages[k], int(self.budgets[k])
            start = (int(key & ((1 << 40) - 1)) - 1) * (budget + 1) - self.longest
            band = 2 * (budget + 1)
            region = text[max(0, start) : max(0, start + len(passage) + band)]
            exact = region.find(passage)
            edits = 0 if exact >= 0 else banded_edits(passage, b"\0" * max(0, -start) + region, budget, band)
            if edits is not None:
                yield self.items[k], edits, max(0, start) + max(0, exact)


def passage_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text", edit_share: float = EDIT_SHARE):
    """Indexes over the whole benchmark, each within ``BENCHMARK_BYTES`` of text."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = 1 + size // BENCHMARK_BYTES
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64(item), F.lit(parts)) == part).select(item, text).collect()
        yield PassageIndex([tuple(r) for r in rows], edit_share)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", edit_share: float = EDIT_SHARE
) -> DataFrame:
    """Benchmark items that occur in the texts: key, ``item_id``, ``edits`` and ``start``.

    One row per input row and item found; ``edits`` is the fewest of any
    occurrence and ``start`` about where it begins in the normalised text
    (bytes). Case, punctuation and white space do not count. Texts that are
    NULL or empty hold nothing; items that are NULL or shorter than a q-gram
    are not evidence and are left out; an empty benchmark finds nothing.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = None
    for index in passage_indexes(benchmark, edit_share=edit_share):

        def run(batch: pa.RecordBatch, index: PassageIndex = index) -> dict:
            keys = batch.column(0).to_pylist()
            rows = [(k, *hit) for k, t in zip(keys, batch.column(1).to_pylist(), strict=True) for hit in index.search(t)]
            return dict(zip(("key", "item_id", "edits", "start"), zip(*rows) if rows else [[]] * 4, strict=True))

        part = map_texts(docs.select(key, text), f"key {kind}, item_id long, edits int, start long", run)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows in whose text no benchmark item occurs."""
    for index in passage_indexes(benchmark):
        docs = keep_rows(docs, text, lambda texts, index=index: [not index.search(t) for t in texts])
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, so that they can be kept out of training."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
