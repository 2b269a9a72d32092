"""Data sets behind the dashboard: feeds, daily matrices, KPI cards, allocation
bars, the campaign table and the bubble chart.

The daily matrices pivot on the fixed platform list, so the pivot needs no
extra job to find its values; campaign-level ranks use a distributed global
row number instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.functions.dates import month_day_label
from adlift.functions.metrics import as_double, money_sum, ratio
from adlift.functions.ranking import global_row_number
from adlift.operators.views import campaign_performance
from adlift.sources.schemas import DISPLAY_NAMES, PLATFORMS


def display_platform(c="platform"):
    """'Facebook', 'Google' or 'TikTok' for a platform key (NULL for any other)."""
    names = F.create_map(*[F.lit(x) for pair in DISPLAY_NAMES.items() for x in pair])
    return names[F.col(c)]


def filter_segment(u: DataFrame, platform: str | None = "all", campaign_name: str | None = "all") -> DataFrame:
    """Rows of one platform and/or one exact campaign name; None or 'all' keeps everything."""
    out = u
    if platform is not None and platform != "all":
        out = out.where(F.col("platform") == platform)
    if campaign_name is not None and campaign_name != "all":
        out = out.where(F.col("campaign_name") == campaign_name)
    return out


def daily_extract(u: DataFrame) -> DataFrame:
    """Per date and platform: base sums, spend rounded to cents (half away from zero)."""
    g = u.groupBy("date", "platform").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    return g.select(
        "date",
        display_platform().alias("platform"),
        "impressions",
        "clicks",
        as_double(F.round("spend", 2)).alias("spend"),
        "conversions",
    )


def campaign_extract(u: DataFrame) -> DataFrame:
    """Per campaign id and exact name: spend in whole units and the other base sums."""
    g = u.groupBy("platform", "campaign_id", "campaign_name").agg(
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conv"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impr"),
    )
    return g.select(
        display_platform().alias("platform"),
        "campaign_id",
        F.col("campaign_name").alias("name"),
        F.round("spend", 0).cast("long").alias("spend"),
        "conv",
        "clicks",
        "impr",
    )


def _daily_pivot(u: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One row per date with exact spend and conversions per platform (NULL where absent)."""
    return (
        u.groupBy("date")
        .pivot("platform", list(platforms))
        .agg(money_sum("spend").alias("spend"), F.sum("conversions").alias("conv"))
    )


def daily_spend_matrix(u: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One row per date, one spend column per platform; 0 where the platform has no row."""
    p = _daily_pivot(u, platforms)
    return p.select(
        "date",
        month_day_label("date").alias("label"),
        *[as_double(F.coalesce(F.col(f"{x}_spend"), F.lit(0))).alias(x) for x in platforms],
    )


def daily_cpa_matrix(u: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One row per date, one cpa column per platform to cents; NULL where absent or conversions <= 0."""
    p = _daily_pivot(u, platforms)
    return p.select(
        "date",
        month_day_label("date").alias("label"),
        *[
            F.when(F.col(f"{x}_conv") > 0, F.round(ratio(f"{x}_spend", f"{x}_conv"), 2)).alias(x)
            for x in platforms
        ],
    )


def daily_spend_stack(u: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Per date, each platform's spend and the running total in stacking order.

    The running total is plain arithmetic on the pivoted row, so no window
    is needed.
    """
    p = _daily_pivot(u, platforms)
    spends = [F.coalesce(F.col(f"{x}_spend"), F.lit(0)) for x in platforms]
    rows = []
    running = None
    for i, (name, spend) in enumerate(zip(platforms, spends), start=1):
        running = spend if running is None else running + spend
        rows.append(
            F.struct(
                F.lit(name).alias("platform"),
                F.lit(i).cast("long").alias("position"),
                as_double(spend).alias("spend"),
                as_double(running).alias("stacked"),
            )
        )
    return p.select("date", F.explode(F.array(*rows)).alias("s")).select("date", "s.*")


def campaign_day_summary(u: DataFrame) -> DataFrame:
    """Per campaign id and day: ad groups, rows, base sums, cpa and ctr."""
    g = u.groupBy("platform", "campaign_id", "date").agg(
        F.count_distinct("ad_group_id").alias("ad_groups"),
        F.count("*").alias("rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    return g.select(
        "platform",
        "campaign_id",
        "date",
        "ad_groups",
        "rows",
        "impressions",
        "clicks",
        as_double("spend").alias("spend"),
        "conversions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("clicks", "impressions").alias("ctr"),
    )


def kpi_totals(u: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Headline KPIs for 'all' and for each platform; always one row per selection.

    Each fact row is counted under its platform and under 'all' in one
    partial aggregate, then the fixed selection list is joined to the sums so
    that a platform without rows still gets its row.
    """
    spark = u.sparkSession
    selection = F.explode(F.array(F.lit("all"), F.col("platform"))).alias("selection")
    sums = u.select(selection, "spend", "impressions", "clicks", "conversions").groupBy("selection").agg(
        money_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )
    selections = spark.createDataFrame(
        [(s,) for s in ("all", *platforms)], T.StructType([T.StructField("selection", T.StringType())])
    )
    g = selections.join(F.broadcast(sums), "selection", "left")
    return g.select(
        "selection",
        as_double("spend").alias("spend"),
        "impressions",
        "clicks",
        "conversions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("clicks", "impressions").alias("ctr"),
        ratio("conversions", "clicks").alias("cvr"),
        (ratio("spend", "impressions") * 1000).alias("cpm"),
    )


def _money_label(c, decimals: int):
    return F.concat(F.lit("$"), F.format_number(F.round(c, decimals), decimals))


def _pct_label(numerator, denominator):
    # One division of exact integers: the nearest double of an exact half
    # prints as that half, so rounding it half-up is exact.
    return F.concat(F.format_number(F.round(ratio(F.col(numerator) * 100, denominator), 2), 2), F.lit("%"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display strings for the KPI cards: currency, percentages, millions and thousands.

    Rounding is half away from zero on the exact value; ',' separates thousands.
    """
    exact_spend = F.col("spend").cast("decimal(38,6)")
    return kpis.select(
        "selection",
        _money_label(exact_spend, 0).alias("spend_label"),
        F.concat(
            F.format_number(F.round(F.col("impressions").cast("decimal(38,0)") / 1_000_000, 1), 1), F.lit("M")
        ).alias("impressions_label"),
        F.format_number(F.col("conversions"), 0).alias("conversions_label"),
        _money_label(ratio(exact_spend, "conversions"), 2).alias("cpa_label"),
        _pct_label("clicks", "impressions").alias("ctr_label"),
        _pct_label("conversions", "clicks").alias("cvr_label"),
        F.concat(
            F.format_number(F.round(F.col("clicks").cast("decimal(38,0)") / 1000, 0), 0), F.lit("K")
        ).alias("clicks_label"),
        _money_label(ratio(exact_spend * 1000, "impressions"), 2).alias("cpm_label"),
    )


ALLOCATION_METRICS = ("spend", "conversions", "clicks", "impressions")


def allocation_shares(u: DataFrame, metrics=ALLOCATION_METRICS) -> DataFrame:
    """Long form: each platform's value and percentage of every metric's total."""
    sums = {
        "spend": money_sum("spend"),
        "conversions": F.sum("conversions"),
        "clicks": F.sum("clicks"),
        "impressions": F.sum("impressions"),
    }
    g = u.groupBy("platform").agg(*[sums[m].cast("double").alias(m) for m in metrics])
    long = g.select(
        "platform",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
        ).alias("m"),
    ).select("m.metric", "platform", "m.value")
    per_metric = Window.partitionBy("metric")
    pct = ratio(F.col("value") * 100, F.sum("value").over(per_metric))
    return long.withColumn("pct", pct).withColumn("pct_rounded", F.round("pct", 0).cast("long"))


def campaign_leaderboard(u: DataFrame, cuts=(0.33, 0.66)) -> DataFrame:
    """Campaigns ranked by cpa with a 0-100 efficiency score and a high/mid/low tier.

    A NULL cpa ranks last and is 'low'; when every cpa is equal the score is
    NULL and every tier 'high'.
    """
    perf = campaign_performance(u).select(
        "platform", "campaign_id", "campaign_name", "spend", "conversions", "cpa", "ctr", "cvr"
    )
    ranked = global_row_number(
        perf,
        [F.col("cpa").asc_nulls_last(), "platform", "campaign_id", "campaign_name"],
        "rank",
    )
    bounds = ranked.agg(
        F.struct(F.min("cpa").alias("lo"), (F.max("cpa") - F.min("cpa")).alias("span")).alias("b")
    ).scalar()
    lo, span = bounds.getField("lo"), bounds.getField("span")
    cpa = F.col("cpa")
    score = F.when(span != 0, (1 - (cpa - lo) / span) * 100)
    tier = (
        F.when(cpa.isNull(), "low")
        .when(cpa <= lo + cuts[0] * span, "high")
        .when(cpa <= lo + cuts[1] * span, "mid")
        .otherwise("low")
    )
    return ranked.select(
        "rank",
        "platform",
        "campaign_id",
        "campaign_name",
        F.translate("campaign_name", "_", " ").alias("display_name"),
        "spend",
        "conversions",
        "cpa",
        "ctr",
        "cvr",
        score.alias("score"),
        tier.alias("tier"),
    )


def best_worst_campaigns(u: DataFrame, k: int = 1) -> DataFrame:
    """The k campaigns with the lowest cpa ('best') and the k with the highest ('worst').

    Each side is a distributed top-k (partial top-k per task, then a merge of
    at most k rows per task).
    """
    cands = campaign_performance(u).where(F.col("cpa").isNotNull()).select(
        "platform", "campaign_id", "campaign_name", "spend", "conversions", "cpa"
    )
    ties = [F.col("platform"), F.col("campaign_id"), F.col("campaign_name")]
    sides = []
    for side, first in (("best", F.col("cpa").asc()), ("worst", F.col("cpa").desc())):
        order = [first, *ties]
        top = cands.orderBy(*order).limit(k)
        sides.append(
            top.select(
                F.lit(side).alias("side"),
                F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                *cands.columns,
            )
        )
    return sides[0].unionByName(sides[1])


def efficiency_matrix(u: DataFrame) -> DataFrame:
    """Bubble chart per campaign: x = cost per conversion (zero conversions count as one),
    y = conversions, r = sqrt(spend) / 5."""
    perf = campaign_performance(u)
    return perf.select(
        "platform",
        "campaign_id",
        "campaign_name",
        "spend",
        F.when(F.col("conversions") == 0, F.col("spend"))
        .otherwise(ratio("spend", "conversions"))
        .alias("x"),
        F.col("conversions").alias("y"),
        F.when(F.col("spend") >= 0, F.sqrt("spend") / 5).alias("r"),
    )


def campaign_days(u: DataFrame) -> DataFrame:
    """Exact base sums per campaign id, exact name and day.

    Every data set below is a sum over days or campaigns, so it comes out the
    same from these rows as from the mart itself.
    """
    return u.groupBy("date", "platform", "campaign_id", "campaign_name").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )


# Every data set the dashboard page reads: name -> function of the mart or its campaign days.
DASHBOARD_DATASETS = {
    "kpi_totals": kpi_totals,
    "kpi_labels": lambda u: kpi_labels(kpi_totals(u)),
    "allocation_shares": allocation_shares,
    "daily_extract": daily_extract,
    "daily_spend_matrix": daily_spend_matrix,
    "daily_cpa_matrix": daily_cpa_matrix,
    "daily_spend_stack": daily_spend_stack,
    "campaign_extract": campaign_extract,
    "campaign_leaderboard": campaign_leaderboard,
    "efficiency_matrix": efficiency_matrix,
}


def dashboard_datasets(u: DataFrame) -> dict:
    """Every data set the dashboard page reads, keyed by name."""
    return {name: build(u) for name, build in DASHBOARD_DATASETS.items()}
