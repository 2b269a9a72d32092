"""Statistical models over daily sums: cross-platform effects of spend, and unusual campaign days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.metrics import as_double, money_sum
from adlift.session import materialize
from adlift.sources.schemas import PLATFORMS

HALO_SCHEMA = (
    "response_platform string, driver_platform string, coefficient double, std_error double, r_squared double, days long"
)
# Parameters besides the drivers': intercept, trend and six weekdays.
CONTROLS = 8
# Least ratio of the smallest to the largest eigenvalue at which parameters count as determined.
DETERMINED = 1e-10


def daily_platform_sums(u: DataFrame) -> DataFrame:
    """One row per calendar date from the mart's first to its last, with ``spend_p`` and ``conversions_p`` of every platform p."""
    sums = []
    for p in PLATFORMS:
        mine = F.col("platform") == p
        sums.append(F.coalesce(as_double(money_sum(F.when(mine, F.col("spend")))), F.lit(0.0)).alias(f"spend_{p}"))
        sums.append(F.coalesce(F.sum(F.when(mine, F.col("conversions"))), F.lit(0)).cast("double").alias(f"conversions_{p}"))
    days = u.groupBy("date").agg(*sums)
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
    calendar = span.select("first", F.explode(F.sequence("first", "last")).alias("date"))
    return calendar.join(days, "date", "left").fillna(0.0).withColumn("day", F.datediff("date", "first")).drop("first")


def channel_halo_model(u: DataFrame) -> DataFrame:
    """How many further conversions each platform gets per unit of each platform's spend.

    Ordinary least squares on an intercept, a trend, weekdays and the same day's
    spend of all platforms. Spark sums the products of all pairs of variables in one
    aggregate; the equations left to solve have eleven unknowns whatever the data's
    size. Variables are centred and scaled first, which keeps the sums exact enough to
    tell collinear spend, where the parameters are NULL, from merely similar spend.
    """
    spark = u.sparkSession
    daily = materialize(daily_platform_sums(u), "daily-sums")
    names = ["day", *[f"spend_{p}" for p in PLATFORMS], *[f"conversions_{p}" for p in PLATFORMS]]
    stats = daily.agg(F.count("*").alias("days"), *[f(c).alias(f"{k}_{c}") for c in names for k, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    days = stats["days"]
    scale = {c: stats[f"dev_{c}"] or 0.0 for c in names}
    scaled = {c: (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(scale[c] or 1.0) for c in names}
    weekdays = [F.when(F.weekday("date") == d, 1.0).otherwise(0.0) for d in range(6)]
    columns = [F.lit(1.0), scaled["day"], *weekdays, *[scaled[f"spend_{p}"] for p in PLATFORMS], *[scaled[f"conversions_{p}"] for p in PLATFORMS]]
    vector = daily.select(F.array(*columns).alias("v"))
    n = len(columns)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = vector.agg(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in pairs]).first()
    products = np.zeros((n, n))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value or 0.0
    unknowns = CONTROLS + len(PLATFORMS)
    normal = products[:unknowns, :unknowns]
    values = np.linalg.eigvalsh(normal)
    solvable = days > unknowns and values[0] > DETERMINED * values[-1]
    inverse = np.linalg.inv(normal) if solvable else None
    rows = []
    for k, response in enumerate(PLATFORMS):
        y, total = products[:unknowns, unknowns + k], products[unknowns + k, unknowns + k]
        unit = scale[f"conversions_{response}"]
        if solvable:
            beta = inverse @ y
            rest = max(0.0, float(total - 2 * beta @ y + beta @ normal @ beta))
        for i, driver in enumerate(PLATFORMS):
            found = (None, None, None)
            if solvable:
                to_units, at = unit / scale[f"spend_{driver}"], CONTROLS + i
                error = float(np.sqrt(rest / (days - unknowns) * inverse[at, at]))
                found = (float(beta[at]) * to_units, error * to_units, 1 - rest / float(total) if unit else None)
            rows.append((response, driver, *found, days))
    return spark.createDataFrame(rows, HALO_SCHEMA)


# Calendar days before a day that it is compared with, how many of them must have rows, and how far off is unusual.
BASELINE_DAYS, LEAST_DAYS, UNUSUAL = 28, 14, 3.0


def campaign_anomalies(u: DataFrame) -> DataFrame:
    """Campaign days whose spend or conversions lie over three standard deviations off the four weeks before.

    The baseline spans calendar days, not rows: days without rows are skipped. A
    window holds one campaign's days, one row each.
    """
    days = u.groupBy("platform", "campaign_id", "date").agg(as_double(money_sum("spend")).alias("spend"), F.sum("conversions").cast("double").alias("conversions"))
    long = days.unpivot(["platform", "campaign_id", "date"], ["spend", "conversions"], "metric", "value")
    before = Window.partitionBy("platform", "campaign_id", "metric").orderBy(F.unix_date("date")).rangeBetween(-BASELINE_DAYS, -1)
    compared = long.select(
        "*",
        F.avg("value").over(before).alias("mean"),
        F.stddev_samp("value").over(before).alias("deviation"),
        F.count("value").over(before).alias("n"),
        (F.max("value").over(before) > F.min("value").over(before)).alias("varies"),
    ).where((F.col("n") >= LEAST_DAYS) & F.col("varies"))
    score = F.round((F.col("value") - F.col("mean")) / F.col("deviation"), 6)
    scored = compared.select("platform", "campaign_id", "date", "metric", "value", "mean", "deviation", score.alias("score"))
    return scored.where(F.abs("score") > UNUSUAL)
