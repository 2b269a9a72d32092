"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``root``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Each round
    points a node's larger neighbours, then its smaller ones, at the smallest
    node next to it (the alternating star method), so the number of rounds
    grows with the logarithm of the longest chain. Only minima are gathered per
    node, never its neighbour list; every round is written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        before = edges
        both = before.union(before.select(F.col("b"), F.col("a")).toDF("a", "b"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(least, "a")
        small = near.select("a", F.col("low").alias("b")).union(near.select("b", "low"))
        edges = materialize(small.where("a <> b").distinct(), "edges")
        if not edges.exceptAll(before).take(1) and not before.exceptAll(edges).take(1):
            break
    roots = edges.select("b").distinct()
    return edges.toDF("node", "root").union(roots.select("b", "b")).distinct()
