"""Nearest neighbours by inner product, from a neighbour graph built by NN-descent.

The vectors are dealt to shards of bounded size. Each round joins the graph with
itself, so that every node meets its neighbours' neighbours, and keeps the
nearest of them. A query walks every shard's graph greedily, always on from the
nearest nodes seen, until none of its best is left to expand; its nearest over
all shards are the answer, in exact double precision.

Within a shard an extra component makes all vectors equally long, which turns
the largest inner product into the smallest angle and keeps long vectors from
drawing all edges to themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlift.llm.common import read_table
from adlift.session import materialize

SHARD = 8192
# Doublings of the largest component over which vectors share a shard.
MAGNITUDE = 16
DEGREE = 24
ROUNDS = 3
# Vectors compared with one another to begin the graph.
LEAF = 512
# Nodes that a query must have expanded, all its nearest, before its walk ends; and expanded at a time.
BEAM = 128
STEP = 16
# Queries that walk a shard together, and those in one task.
TOGETHER = 512
QUERIES = 4096


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a component that makes them all as long as the longest, scaled to length 1."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    extra = np.sqrt(np.maximum(longest - squares, 0))
    return (np.column_stack([vectors, extra]) / np.sqrt(longest)).astype(np.float32)


def first_graph(points: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Each point's nearest within two random splits into leaves; -1 where a leaf is too small."""
    chance, n = np.random.default_rng(len(points)), len(points)
    found = []
    for _ in range(2):
        parts, near = [np.arange(n)], np.full((n, degree), -1, np.int64)
        while parts:
            part = parts.pop()
            if len(part) > LEAF:
                order = np.argsort(points[part] @ chance.normal(size=points.shape[1]), kind="stable")
                parts += np.array_split(part[order], 2)
                continue
            likeness = points[part] @ points[part].T
            np.fill_diagonal(likeness, -np.inf)
            best = np.argsort(-likeness, axis=1, kind="stable")[:, : min(degree, len(part) - 1)]
            near[part, : best.shape[1]] = part[best]
        found.append(near)
    return np.array([nearest(points, i, np.concatenate([a, b]), degree) for i, (a, b) in enumerate(zip(*found, strict=True))])


def nearest(points: np.ndarray, i: int, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """The candidates nearest to point ``i``, filled up with -1."""
    candidates = np.unique(candidates)
    candidates = candidates[(candidates >= 0) & (candidates != i)]
    likeness = points[candidates] @ points[i]
    if len(candidates) > degree:
        candidates = candidates[np.argpartition(-likeness, degree)[:degree]]
    return np.pad(candidates, (0, degree - len(candidates)), constant_values=-1)


def walk(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Each query's ``beam`` nearest points that a greedy walk over the graph meets; -1 where it met fewer."""
    n, m = len(points), len(queries)
    score = np.full((m, n), -np.inf, np.float32)
    expanded = np.zeros((m, n), bool)
    entries = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(np.int64))
    score[:, entries] = queries @ points[entries].T
    width, active = min(beam, n), np.arange(m)
    while len(active):
        top = np.argpartition(-score[active], width - 1, axis=1)[:, :width] if width < n else np.tile(np.arange(n), (len(active), 1))
        rows = active[:, None]
        open_score = np.where(expanded[rows, top], -np.inf, score[rows, top])
        some = np.argsort(-open_score, axis=1)[:, :STEP]
        chosen = np.take_along_axis(top, some, axis=1)
        live = np.take_along_axis(open_score, some, axis=1) > -np.inf
        going = live.any(axis=1)
        active, chosen, live = active[going], chosen[going], live[going]
        if not len(active):
            break
        q, k = np.nonzero(live)
        expanded[active[q], chosen[q, k]] = True
        near = graph[chosen[q, k]]
        pair = np.unique((active[q][:, None] * n + near)[near >= 0])
        a, b = pair // n, pair % n
        new = score[a, b] == -np.inf
        a, b = a[new], b[new]
        for at in range(0, len(a), 1 << 17):
            s = slice(at, at + (1 << 17))
            score[a[s], b[s]] = np.einsum("ij,ij->i", queries[a[s]], points[b[s]])
    best = np.argsort(-score, axis=1)[:, :width]
    return np.where(np.take_along_axis(score, best, axis=1) > -np.inf, best, -1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or empty, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graph(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Points (``shard``, ``at``, ``key``, ``vector``) and their graph (``shard``, ``at``, ``near``).

    Rows without a usable vector are left out, and so are further rows of a key.
    Vectors of different lengths go to different shards, and so do vectors of very
    different size, beside which others would look alike.
    """
    good = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    good = good.where(F.col("key").isNotNull() & usable(F.col("vector")))
    shards = 1 + good.count() // SHARD
    size = F.log2(F.array_max(F.transform("vector", F.abs)))
    magnitude = F.floor((size + 1100) / MAGNITUDE)
    place = F.size("vector").cast("long") * (1 << 40) + magnitude * (1 << 32) + F.pmod(F.xxhash64("key"), F.lit(shards))

    def begin(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys = table["key"].to_numpy()
        table = table.filter(pa.array(np.concatenate([[True], keys[1:] != keys[:-1]])))
        near = first_graph(level(_matrix(table["vector"])))
        return table.append_column("at", pa.array(np.arange(len(near), dtype=np.int32))).append_column(
            "near", pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))
        )

    schema = "shard long, key long, vector array<double>, at int, near array<int>"
    started = good.select(place.alias("shard"), "key", "vector").groupBy("shard").applyInArrow(begin, schema)
    started = materialize(started, "graph-points")
    points, graph = started.drop("near"), _apart(started.select("shard", "at", "near"))
    for _ in range(ROUNDS):
        graph = materialize(_improve(points, graph), "graph")
    return points, graph


def _apart(df: DataFrame) -> DataFrame:
    """The same rows with columns of their own, for use beside the table they come from."""
    return df.select(*(F.col(c).alias(c) for c in df.columns))


def _both_ways(graph: DataFrame) -> DataFrame:
    """Every node's neighbours and the nodes that have it as a neighbour."""
    edges = graph.select("shard", "at", F.explode("near").alias("to")).where("to >= 0")
    both = edges.union(edges.select("shard", "to", "at"))
    return both.groupBy("shard", "at").agg(F.collect_set("to").alias("near"))


def _improve(points: DataFrame, graph: DataFrame) -> DataFrame:
    """One round: join the graph with itself and keep each node's nearest among its neighbours' neighbours."""
    both = _both_ways(graph)
    steps = both.select("shard", "at", F.explode("near").alias("via"))
    theirs = both.select("shard", F.col("at").alias("via"), F.array_append("near", F.col("at")).alias("met"))
    met = steps.join(theirs, ["shard", "via"]).groupBy("shard", "at").agg(F.flatten(F.collect_list("met")).alias("met"))

    def choose(group: pa.Table, candidates: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        place = level(_matrix(group["vector"]))
        near = np.full((len(place), DEGREE), -1, np.int32)
        lists = candidates["met"].combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        for i, a, b in zip(candidates["at"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            near[i] = nearest(place, i, values[a:b])
        shard = pa.array(np.full(len(near), group["shard"][0].as_py()))
        return pa.table({"shard": shard, "at": pa.array(np.arange(len(near), dtype=np.int32)), "near": pa.array(near.tolist(), pa.list_(pa.int32()))})

    return points.groupBy("shard").cogroup(met.groupBy("shard")).applyInArrow(choose, "shard long, at int, near array<int>")


def search_graph(points: DataFrame, graph: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` points with the largest inner product with each query, as far as greedy walks find them.

    ``queries`` are rows of ``points``; a query does not find itself. Columns:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller key; fewer than ``k`` points are returned if there are no more.
    """
    blocks = 1 + queries.count() // QUERIES
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    size = F.shiftright("shard", 40)
    queries = _apart(queries)
    shards = _apart(points.select("shard").distinct()).withColumn("size", size)
    asked = queries.select(size.alias("size"), block.alias("block"), "key", "vector").join(shards, "size").drop("size")
    both = points.join(_both_ways(graph), ["shard", "at"], "left")
    places = both.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(group: pa.Table, wanted: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if group.num_rows and wanted.num_rows:
            group = group.sort_by("at")
            keys, vectors = group["key"].to_numpy(), _matrix(group["vector"])
            place, links = level(vectors), np.full((len(keys), 2 * DEGREE), -1, np.int64)
            for i, near in enumerate(group["near"].to_pylist()):
                some = np.array(near or [], np.int64)
                links[i] = nearest(place, i, some, 2 * DEGREE)
            names, asks = wanted["key"].to_numpy(), _matrix(wanted["vector"])
            for at in range(0, len(names), TOGETHER):
                some = asks[at : at + TOGETHER]
                ways = some / np.abs(some).max(axis=1, keepdims=True)
                ways /= np.linalg.norm(ways, axis=1, keepdims=True)
                met = walk(place, links, np.column_stack([ways, np.zeros(len(some))]).astype(np.float32))
                for name, ask, found in zip(names[at : at + TOGETHER].tolist(), some, met, strict=True):
                    found = found[(found >= 0)]
                    found = found[keys[found] != name]
                    score = vectors[found] @ ask
                    best = np.lexsort((keys[found], -score))[:k]
                    out["query_id"] += [name] * len(best)
                    out["vec_id"] += keys[found[best]].tolist()
                    out["score"] += score[best].tolist()
        return pa.table({c: pa.array(v, pa.float64() if c == "score" else pa.int64()) for c, v in out.items()})

    by = ["shard", "block"]
    found = places.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    points, graph = build_graph(read_table(spark, data_dir, "embeddings"))
    return search_graph(points, graph, points.where("key % 20 = 0"))
