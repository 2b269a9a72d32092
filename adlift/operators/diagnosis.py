"""Why figures moved, which ad groups earn their money, and which days the exports leave out."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.functions.dates import week_start
from adlift.functions.metrics import as_double, money, money_sum, ratio
from adlift.functions.ranking import running_least, running_total
from adlift.operators.mart import has_required
from adlift.operators.planning import CAMPAIGN
from adlift.session import materialize
from adlift.sources.schemas import LAYOUTS

AD_GROUP = (*CAMPAIGN, "ad_group_id")


def cpa_change_drivers(u: DataFrame) -> DataFrame:
    """How much every campaign raised or lowered the overall CPA from one week to the next.

    A campaign raises the CPA by what it spent beyond the earlier week's CPA for
    its conversions, less the same excess of the earlier week. The contributions of
    a week add up to its change. Weeks without rows in the week before are left out.
    """
    weekly = u.groupBy(week_start("date").alias("week_start"), *CAMPAIGN).agg(
        money_sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    # Each week's sums also stand beside those of the week after, so no campaign is joined with itself.
    turns = F.explode(F.array(F.lit(0), F.lit(7))).alias("later")
    moved = weekly.select("*", turns).withColumn("week_start", F.date_add("week_start", F.col("later")))

    def side(column: str, later: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(column))), F.lit(0))

    sums = [
        side(column, later).alias(f"{column}{suffix}")
        for column in ("spend", "conversions")
        for suffix, later in (("_before", 7), ("", 0))
    ]
    campaigns = moved.groupBy("week_start", *CAMPAIGN).agg(*sums)
    # One row per week.
    seen = [F.count_if(F.col("later") == later).alias(f"rows_{later}") for later in (0, 7)]
    totals = moved.groupBy("week_start").agg(*[s.alias(f"all_{i}") for i, s in enumerate(sums)], *seen)
    totals = totals.where("rows_0 > 0 AND rows_7 > 0").drop("rows_0", "rows_7")
    spend_before, spend, conversions_before, conversions = (as_double(f"all_{i}") for i in range(4))
    cpa_before = ratio(spend_before, conversions_before)

    def excess(suffix: str, everyone: Column) -> Column:
        return ratio(as_double(f"spend{suffix}") - F.col(f"conversions{suffix}") * cpa_before, everyone)

    return campaigns.join(F.broadcast(totals), "week_start").select(
        "week_start",
        *CAMPAIGN,
        as_double("spend_before").alias("spend_before"),
        as_double("spend").alias("spend"),
        "conversions_before",
        "conversions",
        (excess("", conversions) - excess("_before", conversions_before)).alias("contribution"),
        (ratio(spend, conversions) - cpa_before).alias("cpa_change"),
    )


# First day of the budget test, and the days compared before and from it on.
TEST_START, TEST_DAYS = date(2026, 3, 2), 14


def budget_test_readout(u: DataFrame, start: date = TEST_START, days: int = TEST_DAYS) -> DataFrame:
    """Each campaign's change in CPA during a test, against all other campaigns of its platform.

    ``placebo_share`` tells how many of the platform's other campaigns moved at least
    as far from their own control: a small share marks an unusual change.
    """
    day = F.datediff("date", F.lit(start))
    periods = (("before", day < 0), ("during", day >= 0))
    sums = [F.count_if(inside).alias(f"rows_{name}") for name, inside in periods]
    for name, inside in periods:
        sums.append(F.coalesce(money_sum(F.when(inside, F.col("spend"))), F.lit(0)).cast("decimal(28,6)").alias(f"spend_{name}"))
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("conversions"))), F.lit(0)).alias(f"conversions_{name}"))
    figures = [f"{c}_{name}" for c in ("spend", "conversions") for name, _ in periods]
    campaigns = u.where((day >= -days) & (day < days)).groupBy(*CAMPAIGN).agg(*sums)
    # One row per platform.
    platforms = campaigns.groupBy("platform").agg(*[F.sum(c).alias(f"all_{c}") for c in figures])

    def change(of) -> Column:
        during, before = (ratio(of(f"spend_{name}"), of(f"conversions_{name}")) for name in ("during", "before"))
        return ratio(during, before) - 1

    compared = (
        campaigns.where("rows_before > 0 AND rows_during > 0")
        .join(F.broadcast(platforms), "platform")
        .withColumn("cpa_change", change(F.col))
        .withColumn("control_change", change(lambda c: F.col(f"all_{c}") - F.col(c)))
        .withColumn("effect", F.round(F.col("cpa_change") - F.col("control_change"), 6))
        .withColumn("size", F.abs("effect"))
    )
    compared = materialize(compared, "test-effects")
    sizes = compared.where("size IS NOT NULL").groupBy("platform", "size").agg(F.count("*").alias("n"))
    counted = running_total(sizes, [F.col("platform"), F.col("size").desc()], "n")
    # What comes before a platform's greatest effect belongs to other platforms.
    starts = counted.groupBy("platform").agg(F.min("before").alias("first"), F.sum("n").alias("effects"))
    as_far = counted.join(F.broadcast(starts), "platform").select(
        "platform", "size", ratio(F.col("before") + F.col("n") - F.col("first") - 1, F.col("effects") - 1).alias("placebo_share")
    )
    return compared.join(as_far, ["platform", "size"], "left").select(
        *CAMPAIGN,
        *[as_double(c).alias(c) if c.startswith("spend") else F.col(c) for c in figures],
        "cpa_change",
        "control_change",
        "effect",
        "placebo_share",
    )


# The share of ad groups called better or worse that may be so by chance.
FALSE_DISCOVERIES = 0.05


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is at least as far from 0 as ``z``, exact far out too."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def adjusted_p(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add Benjamini and Hochberg's adjusted p-values over all rows; NULL where ``p`` is.

    Equal values are counted first, so ranks and running minima go over distinct ones,
    dealt out by range.
    """
    values = tests.where(F.col(p).isNotNull()).groupBy(p).agg(F.count("*").alias("_n"))
    ranked = running_total(values, [F.col(p)], "_n", "_before")
    count = tests.agg(F.count(p)).first()[0]
    scaled = ranked.withColumn("_scaled", F.col(p) * float(count) / as_double(F.col("_before") + F.col("_n")))
    least = running_least(scaled, [F.col(p).desc()], "_scaled", name)
    return tests.join(least.select(p, name), p, "left")


def ad_group_winners(u: DataFrame, level: float = FALSE_DISCOVERIES) -> DataFrame:
    """Ad groups that get more or fewer conversions for their money than their campaign does, beyond chance.

    ``surplus`` is what an ad group converted beyond its share of the campaign's spend,
    day by day. Its days' spread tells how far chance may carry it, and the adjusted
    p-values keep the share of false verdicts among all verdicts low.
    """
    rows = materialize(u.select(*AD_GROUP, "date", money("spend").alias("spend"), "conversions"), "ad-group-days")
    campaign = rows.groupBy(*CAMPAIGN, "date").agg(as_double(F.sum("spend")).alias("all_spend"), F.sum("conversions").alias("all_conversions"))
    expected = ratio(as_double("spend") * F.col("all_conversions"), "all_spend")
    surplus = F.round(F.coalesce(F.col("conversions") - expected, F.lit(0.0)), 6)
    days = rows.join(campaign, [*CAMPAIGN, "date"]).withColumn("surplus", surplus)
    groups = days.groupBy(*AD_GROUP).agg(
        as_double(F.sum("spend")).alias("spend"),
        F.sum("conversions").alias("conversions"),
        as_double(money_sum("surplus")).alias("surplus"),
        F.sqrt(F.sum(F.col("surplus") * F.col("surplus"))).alias("spread"),
    )
    tested = materialize(groups.withColumn("p_value", two_sided_p(ratio("surplus", "spread"))), "ad-group-tests")
    verdict = F.when(F.col("q_value") <= level, F.when(F.col("surplus") > 0, "better").otherwise("worse")).otherwise("unclear")
    return adjusted_p(tested).select(
        *AD_GROUP,
        "spend",
        "conversions",
        "surplus",
        F.round("p_value", 6).alias("p_value"),
        F.round("q_value", 6).alias("q_value"),
        verdict.alias("verdict"),
    )


def reported_days(exports: dict) -> DataFrame:
    """Per ad group and date of the exports, how many rows are ``valid`` and how many ``invalid``."""
    parts = []
    for platform, df in exports.items():
        source = LAYOUTS[platform].export_name("ad_group_id")
        kept = df.select(
            F.lit(platform).alias("platform"), "campaign_id", F.col(source).alias("ad_group_id"), "date", has_required(platform).alias("ok")
        )
        parts.append(kept)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*AD_GROUP, "date").agg(F.count_if("ok").alias("valid"), F.count_if(~F.col("ok")).alias("invalid"))


def missing_export_days(exports: dict) -> DataFrame:
    """Ranges of dates that an ad group's exports leave out between its first and its last date.

    ``invalid_rows`` counts rows that came but could not be loaded. On ``campaign_days``
    and ``platform_days`` the whole campaign or platform has no rows either, which points to a
    pause or a lost delivery. Dates are numbered per campaign and per platform: the numbers at
    both ends of a gap say how many dates inside it have rows.
    """
    days = materialize(reported_days(exports), "reported-days")
    # A window holds one ad group's dates, one row each.
    by_date = Window.partitionBy(*AD_GROUP).orderBy("date")
    unloaded = F.sum(F.when(F.col("valid") == 0, F.col("invalid")).otherwise(0)).over(by_date)
    valid = days.withColumn("unloaded", unloaded).where("valid > 0")
    gaps = valid.select(
        *AD_GROUP,
        F.lag("date").over(by_date).alias("last_seen"),
        F.col("date").alias("next_seen"),
        (F.col("unloaded") - F.lag("unloaded").over(by_date)).alias("invalid_rows"),
    ).where(F.datediff("next_seen", "last_seen") > 1)
    gaps = gaps.withColumn("days", F.datediff("next_seen", "last_seen").cast("long") - 1)
    for level, keys in (("campaign", CAMPAIGN), ("platform", ("platform",))):
        dates = days.where("valid > 0").select(*keys, "date").distinct()
        numbered = dates.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy("date")))
        for end in ("last_seen", "next_seen"):
            gaps = gaps.join(numbered.select(*keys, F.col("date").alias(end), F.col("number").alias(f"{level}_{end}")), [*keys, end])
        inside = F.col(f"{level}_next_seen") - F.col(f"{level}_last_seen") - 1
        gaps = gaps.withColumn(f"{level}_days", F.col("days") - inside)
    return gaps.select(
        *AD_GROUP,
        F.date_add("last_seen", 1).alias("gap_start"),
        F.date_sub("next_seen", 1).alias("gap_end"),
        "days",
        "invalid_rows",
        "campaign_days",
        "platform_days",
    )
