"""Near duplicates by SimHash fingerprints, found with BK-trees.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it. Fingerprints within a few differing bits are linked.

Equal fingerprints are one node from the start. The 64 bits are cut into more
blocks than a link may differ in, so linked fingerprints agree in at least two
whole blocks: fingerprints are dealt to shards by each pair of blocks, and a
BK-tree per shard finds the neighbours. A tree is built where the shuffle put
its shard; it is not broadcast, since all trees together grow with the corpus.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import map_texts, read_table
from adlift.llm.components import connected_components
from adlift.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Hashes whose bits are counted at once, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles (XXH64, seed 42); 0 without words.

    A to Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = tokens[at : min(n, at + CHUNK) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The key and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
        return {"key": batch.column(0), "bits": found.view(np.int64)}

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, text), f"key {kind}, bits long", run).withColumnRenamed("key", key)


class BKTree:
    """Integers in a tree whose edges are labelled with the Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Stored values at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                found.append(stored)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs that connect all values of a shard that links within ``radius`` connect: fewer pairs than values."""
    tree, group, links = BKTree(values[0]), {v: v for v in values}, []

    def root(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for value in values[1:]:
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                group[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def _keys(radius: int) -> list[int]:
    """Masks of two of ``radius + 2`` blocks of bits; values within the radius agree under at least one."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``bits`` lying within ``radius`` of one another.

    They span the same groups as all such pairs, without listing every pair.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _keys(radius)]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("k"), F.col("bits").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks))))
    dealt = distinct.select("bits", shards.alias("s")).select(F.xxhash64("s.k", "s.v").alias("shard"), "bits")
    ordered = dealt.repartition("shard").sortWithinPartitions("shard")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(shard: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        pairs = []
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
        for i in np.flatnonzero(np.diff(starts) > 1):
            pairs += shard_links(bits[starts[i] : starts[i + 1]].view(np.uint64).tolist(), radius)
        both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], schema=schema)

    def run(batches):
        held_shard, held_bits = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            shard = np.concatenate([held_shard, batch.column(0).to_numpy()])
            bits = np.concatenate([held_bits, batch.column(1).to_numpy()])
            last = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if last:
                yield links(shard[:last], bits[:last])
            held_shard, held_bits = shard[last:], bits[last:]
        if len(held_bits):
            yield links(held_shard, held_bits)

    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Groups of near-duplicate texts: the key, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that a row reaches over links of at
    most ``radius`` differing bits, its own included. One row per input row,
    repeated rows too. NULL, empty and blank texts have fingerprint 0 and link
    like any other; NULL keys never name a group unless all keys of it are NULL.
    """
    marked = materialize(fingerprints(docs, key, text, words), "fingerprints")
    nodes = marked.groupBy("bits").agg(F.min(key).alias("first"))
    groups = connected_components(near_links(nodes.select("bits"), radius))
    named = nodes.join(groups, nodes["bits"] == groups["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = named.join(lowest, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the first as stored, all columns as they are.

    Rows are told apart by their place, not by a key: two different texts under one
    key, or without any, both stay.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows, "_row", text)
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)
