"""Global row numbers and running totals without a single-partition window.

A window with ORDER BY and no PARTITION BY moves every row to one task. Here
the rows are range-partitioned and sorted by Spark's distributed sort, each
row takes its position inside its partition, and per-partition counts (one
row per partition, so their size is bounded by the partition count) give the
offset of every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole DataFrame.

    ``order`` must be a total order (ties broken by a unique key) for the
    numbering to be deterministic.
    """
    sorted_rows = materialize(
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranked"
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    offsets = (
        sorted_rows.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )


def running_total(df: DataFrame, order: list, value: str, name: str = "before") -> DataFrame:
    """Add ``name`` = the sum of ``value`` over all rows that come earlier in ``order``.

    ``order`` must be a total order. Rows are dealt out by range and summed inside
    each range; one total per range gives what the ranges before it add.
    """
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    dealt = materialize(dealt, "running-total")
    earlier = Window.unboundedPreceding, -1
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*earlier))
    # One row per partition.
    totals = dealt.groupBy("_part").agg(F.sum(value).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_part").rowsBetween(*earlier))
    totals = totals.select("_part", offset.alias("_offset"))
    summed = dealt.withColumn(name, inside).join(F.broadcast(totals), "_part")
    zero = F.lit(0).cast("decimal(1,0)")
    return summed.withColumn(name, F.coalesce(name, zero) + F.coalesce("_offset", zero)).drop("_part", "_offset")


def running_least(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add ``name`` = the least ``value`` of the row and all rows that come earlier in ``order``.

    ``order`` must be a total order. As with running totals, ranges are reduced on their own first.
    """
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    dealt = materialize(dealt, "running-least")
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition.
    least = dealt.groupBy("_part").agg(F.min(value).alias("_least"))
    earlier = F.min("_least").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    least = least.select("_part", earlier.alias("_earlier"))
    inside = dealt.withColumn(name, F.min(value).over(upto)).join(F.broadcast(least), "_part")
    return inside.withColumn(name, F.least(name, "_earlier")).drop("_part", "_earlier")
