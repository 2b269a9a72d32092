"""The analysis views over the mart, also published as SQL views.

Each function takes the mart ``u`` and returns the view's rows. Ratios are
ratios of group sums (NULL on a zero denominator) and money is summed exactly.
Everything is a partial-then-final hash aggregate, so a hot campaign or
platform is combined map-side before the shuffle; the few windows run over
aggregated rows whose count is bounded by the calendar or by the platform
list, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.dates import iso_week, week_start, weekday_name, weekday_number
from adlift.functions.metrics import as_double, money_sum, ratio
from adlift.functions.quantiles import approx_quantile, exact_quantiles
from adlift.session import materialize


def _all_rows() -> Window:
    """Window over the whole (already aggregated and small) result."""
    return Window.partitionBy()


def daily_channel_summary(u: DataFrame) -> DataFrame:
    """Per date and platform: base sums, ratios of sums, platform-only sums."""
    g = u.groupBy("date", "platform").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("video_views").alias("video_views"),
        money_sum("conversion_value").alias("conversion_value"),
        F.sum("likes").alias("likes"),
        F.sum("shares").alias("shares"),
        F.sum("comments").alias("comments"),
    )
    return g.select(
        "date",
        "platform",
        "impressions",
        "clicks",
        as_double("spend").alias("spend"),
        "conversions",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("conversions", "clicks").alias("cvr"),
        "video_views",
        as_double("conversion_value").alias("conversion_value"),
        "likes",
        "shares",
        "comments",
    )


def campaign_stats(u: DataFrame) -> DataFrame:
    """Per (platform, campaign_id, campaign_name): active days and base sums (spend exact)."""
    return u.groupBy("platform", "campaign_id", "campaign_name").agg(
        F.count_distinct("date").alias("active_days"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )


def campaign_performance(u: DataFrame) -> DataFrame:
    """Per campaign id and exact name: active days, base sums, ctr, cpc, cpa, cvr, cpm.

    A renamed campaign gives one row per name.
    """
    g = campaign_stats(u)
    return g.select(
        "platform",
        "campaign_id",
        "campaign_name",
        "active_days",
        "impressions",
        "clicks",
        as_double("spend").alias("spend"),
        "conversions",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("conversions", "clicks").alias("cvr"),
        (ratio("spend", "impressions") * 1000).alias("cpm"),
    )


def platform_summary(u: DataFrame) -> DataFrame:
    """Per platform: totals, ratios of sums and shares of all spend and conversions."""
    g = u.groupBy("platform").agg(
        money_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )
    everything = _all_rows()
    return g.select(
        "platform",
        as_double("spend").alias("total_spend"),
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        F.col("conversions").alias("total_conversions"),
        ratio("clicks", "impressions").alias("avg_ctr"),
        ratio("spend", "clicks").alias("avg_cpc"),
        ratio("spend", "conversions").alias("avg_cpa"),
        ratio("conversions", "clicks").alias("avg_cvr"),
        (ratio("spend", "impressions") * 1000).alias("avg_cpm"),
        ratio("spend", F.sum("spend").over(everything)).alias("spend_share"),
        ratio("conversions", F.sum("conversions").over(everything)).alias("conversion_share"),
    )


def weekly_trend(u: DataFrame) -> DataFrame:
    """Per Monday-start week and platform: base sums with cpa, ctr and cpc."""
    g = u.groupBy(week_start("date").alias("week_start"), "platform").agg(
        money_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )
    return g.select(
        "week_start",
        "platform",
        as_double("spend").alias("spend"),
        "impressions",
        "clicks",
        "conversions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
    )


def _funnel_sums(u: DataFrame) -> DataFrame:
    return (
        u.where(F.col("platform") == "tiktok")
        .groupBy("campaign_name")
        .agg(
            F.sum("video_views").alias("total_views"),
            F.sum("video_watch_25").alias("w25"),
            F.sum("video_watch_50").alias("w50"),
            F.sum("video_watch_75").alias("w75"),
            F.sum("video_watch_100").alias("w100"),
            F.sum("conversions").alias("conversions"),
            money_sum("spend").alias("spend"),
        )
    )


def video_funnel_basic(u: DataFrame) -> DataFrame:
    """TikTok funnel per campaign name, first definition (raw counts named ``*_pct``)."""
    g = _funnel_sums(u)
    return g.select(
        "campaign_name",
        "total_views",
        F.col("w25").alias("watch_25_pct"),
        F.col("w50").alias("watch_50_pct"),
        F.col("w75").alias("watch_75_pct"),
        F.col("w100").alias("watch_100_pct"),
        *[ratio(f"w{p}", "total_views").alias(f"rate_{p}") for p in (25, 50, 75, 100)],
    )


def video_funnel(u: DataFrame) -> DataFrame:
    """TikTok funnel per campaign name with conversions, conversions per view and cpa."""
    g = _funnel_sums(u)
    return g.select(
        "campaign_name",
        "total_views",
        *[F.col(f"w{p}").alias(f"watch_{p}") for p in (25, 50, 75, 100)],
        *[ratio(f"w{p}", "total_views").alias(f"rate_{p}") for p in (25, 50, 75, 100)],
        "conversions",
        ratio("conversions", "total_views").alias("conv_per_view"),
        ratio("spend", "conversions").alias("cpa"),
    )


def day_of_week(u: DataFrame) -> DataFrame:
    """Per weekday: base sums, cpa, cvr, ctr and the number of distinct dates."""
    g = u.groupBy(weekday_name("date").alias("day_name"), weekday_number("date").alias("day_num")).agg(
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.count_distinct("date").alias("num_days"),
    )
    return g.select(
        "day_name",
        "day_num",
        as_double("spend").alias("total_spend"),
        F.col("conversions").alias("total_conversions"),
        F.col("clicks").alias("total_clicks"),
        F.col("impressions").alias("total_impressions"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("conversions", "clicks").alias("cvr"),
        ratio("clicks", "impressions").alias("ctr"),
        "num_days",
    )


def quality_score_impact(u: DataFrame) -> DataFrame:
    """Google rows per quality score (NULL is its own group): rows, sums, cpa, cpc, ctr."""
    g = (
        u.where(F.col("platform") == "google")
        .groupBy("quality_score")
        .agg(
            F.count("*").alias("observations"),
            money_sum("spend").alias("spend"),
            F.sum("conversions").alias("conversions"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        )
    )
    return g.select(
        "quality_score",
        "observations",
        as_double("spend").alias("total_spend"),
        F.col("conversions").alias("total_conversions"),
        F.col("clicks").alias("total_clicks"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("spend", "clicks").alias("avg_cpc"),
        ratio("clicks", "impressions").alias("ctr"),
    )


def segment(u: DataFrame, platform: str | None = None, campaign_name: str | None = None) -> DataFrame:
    """Rows of one platform and/or one exact campaign name."""
    out = u
    if platform is not None:
        out = out.where(F.col("platform") == platform)
    if campaign_name is not None:
        out = out.where(F.col("campaign_name") == campaign_name)
    return out


def halo_series(
    u: DataFrame,
    driver_platform: str = "tiktok",
    driver_campaign: str | None = None,
    response_platform: str = "google",
    response_campaign: str | None = "Brand_Core_Exact",
) -> tuple:
    """Daily driver spend (exact) and daily response conversions, over dates with rows."""
    driver = (
        segment(u, driver_platform, driver_campaign)
        .groupBy("date")
        .agg(money_sum("spend").alias("driver_spend"))
    )
    response = (
        segment(u, response_platform, response_campaign)
        .groupBy("date")
        .agg(F.sum("conversions").alias("response_conversions"))
    )
    return driver, response


def halo_daily(u: DataFrame, **segments) -> DataFrame:
    """One segment's daily spend beside another's daily conversions; dates on both sides only.

    Defaults: all tiktok spend against conversions of the google campaign
    'Brand_Core_Exact'. Both sides are aggregated to one row per date before
    the join, so the join is small whatever the data volume.
    """
    driver, response = halo_series(u, **segments)
    return driver.join(response, "date", "inner").select(
        "date",
        as_double("driver_spend").alias("tt_spend"),
        F.col("response_conversions").alias("g_brand_conv"),
    )


def allocation_gap(u: DataFrame) -> DataFrame:
    """Per platform: shares of spend, conversions and clicks, and conversion minus spend share."""
    g = u.groupBy("platform").agg(
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("clicks").alias("clicks"),
    )
    everything = _all_rows()
    shares = g.select(
        "platform",
        as_double("spend").alias("spend"),
        "conversions",
        "clicks",
        ratio("spend", F.sum("spend").over(everything)).alias("spend_share"),
        ratio("conversions", F.sum("conversions").over(everything)).alias("conv_share"),
        ratio("clicks", F.sum("clicks").over(everything)).alias("click_share"),
    )
    return shares.withColumn("conv_spend_gap_pp", F.col("conv_share") - F.col("spend_share"))


def weekly_momentum(u: DataFrame) -> DataFrame:
    """Per ISO week over all platforms: sums, cpa, ctr and change from the previous week row.

    The lag runs over one row per week (bounded by the calendar, not by the
    data), and steps over a missing week to the previous row.
    """
    g = u.groupBy(week_start("date").alias("week_start"), iso_week("date").alias("week_num")).agg(
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    order = Window.orderBy("week_start")
    prev_conv = F.lag("conversions").over(order)
    prev_spend = F.lag("spend").over(order)
    return g.select(
        "week_start",
        "week_num",
        as_double("spend").alias("spend"),
        "conversions",
        "clicks",
        "impressions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("clicks", "impressions").alias("ctr"),
        prev_conv.alias("prev_week_conv"),
        ratio(F.col("conversions") - prev_conv, prev_conv).alias("wow_conv_change"),
        ratio(F.col("spend") - prev_spend, prev_spend).alias("wow_spend_change"),
    )


QUADRANT_COLUMNS = (
    "platform",
    "campaign_id",
    "campaign_name",
    "spend",
    "conversions",
    "clicks",
    "impressions",
    "cpa",
    "cvr",
    "ctr",
    "active_days",
    "quadrant",
    "median_cpa",
    "median_cvr",
)


def quadrant_label(cpa, cvr, median_cpa, median_cvr):
    """Scale, Optimize Funnel, Reduce Cost, or Fix or Kill; a value on a median goes to the better side."""
    cheap = cpa <= median_cpa
    converts = cvr >= median_cvr
    return (
        F.when(cheap & converts, "Scale")
        .when(cheap & (cvr < median_cvr), "Optimize Funnel")
        .when((cpa > median_cpa) & converts, "Reduce Cost")
        .otherwise("Fix or Kill")
    )


def campaign_quadrant(u: DataFrame, median: str = "continuous") -> DataFrame:
    """Label each campaign against the medians of campaign cpa and cvr.

    ``median`` is ``continuous`` (interpolated, as PERCENTILE_CONT), ``upper``
    (the larger middle value of an even count) or ``approx`` (a value within
    0.0001 * n ranks of the middle, in one pass, for very many campaigns).
    The exact medians are found by a distributed selection over the
    campaign table, which is written once and then read by each pass.
    """
    stats = campaign_stats(u).select(
        "platform",
        "campaign_id",
        "campaign_name",
        as_double("spend").alias("spend"),
        "conversions",
        "clicks",
        "impressions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("conversions", "clicks").alias("cvr"),
        ratio("clicks", "impressions").alias("ctr"),
        "active_days",
    )
    if median == "approx":
        medians = stats.agg(
            approx_quantile("cpa").alias("median_cpa"), approx_quantile("cvr").alias("median_cvr")
        )
        m_cpa = medians.select("median_cpa").scalar()
        m_cvr = medians.select("median_cvr").scalar()
    else:
        stats = materialize(stats, "campaign-stats")
        medians = exact_quantiles(stats, ["cpa", "cvr"], 0.5, median)
        m_cpa = F.lit(medians["cpa"]).cast("double")
        m_cvr = F.lit(medians["cvr"]).cast("double")
    labelled = stats.withColumns({"median_cpa": m_cpa, "median_cvr": m_cvr})
    return labelled.withColumn(
        "quadrant", quadrant_label(F.col("cpa"), F.col("cvr"), F.col("median_cpa"), F.col("median_cvr"))
    ).select(*QUADRANT_COLUMNS)


def weekly_platform_momentum(u: DataFrame) -> DataFrame:
    """Per platform and ISO week: sums, cpa, ctr and change from the platform's previous week row.

    The lag is partitioned by platform and runs over one row per week.
    """
    g = u.groupBy("platform", week_start("date").alias("week_start"), iso_week("date").alias("week_num")).agg(
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    order = Window.partitionBy("platform").orderBy("week_start")
    prev_conv = F.lag("conversions").over(order)
    prev_spend = F.lag("spend").over(order)
    return g.select(
        "platform",
        "week_start",
        "week_num",
        as_double("spend").alias("spend"),
        "conversions",
        "clicks",
        "impressions",
        ratio("spend", "conversions").alias("cpa"),
        ratio("clicks", "impressions").alias("ctr"),
        prev_conv.alias("prev_week_conv"),
        ratio(F.col("conversions") - prev_conv, prev_conv).alias("wow_conv_change"),
        ratio(F.col("spend") - prev_spend, prev_spend).alias("wow_spend_change"),
    )


def ad_group_performance(u: DataFrame) -> DataFrame:
    """Per ad group (platform, campaign_id, ad_group_id): its latest name, active days,
    base sums and ratios of sums. The latest name is the one on the latest date
    (the greatest name on that date if several)."""
    g = u.groupBy("platform", "campaign_id", "ad_group_id").agg(
        F.max_by("ad_group_name", F.struct("date", "ad_group_name")).alias("ad_group_name"),
        F.count_distinct("date").alias("active_days"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    return g.select(
        "platform",
        "campaign_id",
        "ad_group_id",
        "ad_group_name",
        "active_days",
        "impressions",
        "clicks",
        as_double("spend").alias("spend"),
        "conversions",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("conversions", "clicks").alias("cvr"),
    )
