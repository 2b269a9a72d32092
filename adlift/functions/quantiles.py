"""Exact order statistics without sending a whole column to one task.

``F.percentile`` is exact but merges every distinct value in a single task.
Here equal values are counted first, so a value shared by half of all rows is
one row from then on. The distinct values are dealt to tasks by range, the
tasks' totals tell which range holds the wanted rank, and running counts within
that range alone give the value. The way is the same at every size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.session import materialize

ACCURACY = 10_000


def kth_smallest(values: DataFrame, n: int, k: int) -> list:
    """Values of 0-based ranks k and k + 1 (when it exists) among ``n`` non-null ``v``."""
    counts = values.groupBy("v").agg(F.count("*").alias("times"))
    ranges = materialize(counts.repartitionByRange("v").withColumn("range", F.spark_partition_id()), "value-counts")
    totals = ranges.groupBy("range").agg(F.min("v").alias("first"), F.sum("times").alias("rows")).orderBy("first").collect()
    found = []
    for rank in (r for r in (k, k + 1) if r < n):
        before = 0
        for part in totals:
            if rank < before + part["rows"]:
                break
            before += part["rows"]
        running = F.sum("times").over(Window.orderBy("v"))
        inside = ranges.where(F.col("range") == part["range"]).select("v", running.alias("upto"))
        found.append(inside.where(F.col("upto") > rank - before).agg(F.min("v")).first()[0])
    return found


def exact_quantiles(df: DataFrame, columns, q: float = 0.5, mode: str = "continuous") -> dict:
    """Exact quantile of each column, NULLs ignored; None for a column without values.

    ``continuous`` interpolates between the two nearest ranks, as
    PERCENTILE_CONT does (an even count gives the mean of the middle pair).
    ``upper`` returns the value at rank floor(q * n) (0-based), so the upper
    median of an even count is the larger middle value. The non-null counts
    of all columns come from one aggregate.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    out = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            out[c] = None
            continue
        values = df.select(F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull())
        if mode == "upper":
            out[c] = kth_smallest(values, n, min(n - 1, int(math.floor(q * n))))[0]
            continue
        position = q * (n - 1)
        k = int(math.floor(position))
        pair = kth_smallest(values, n, k)
        lo = pair[0]
        hi = pair[1] if len(pair) > 1 and position > k else lo
        out[c] = lo + (hi - lo) * (position - k)
    return out


def exact_quantile(df: DataFrame, column: str, q: float = 0.5, mode: str = "continuous"):
    """Exact quantile of one column (see ``exact_quantiles``)."""
    return exact_quantiles(df, [column], q, mode)[column]


def approx_quantile(column: str, q: float = 0.5, accuracy: int = ACCURACY):
    """Approximate quantile as an aggregate column: a value of the column whose
    rank is within about n / accuracy of the wanted one."""
    return F.percentile_approx(F.col(column).cast("double"), q, accuracy)
