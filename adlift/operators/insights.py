"""The findings of the insight report, each a table-to-table Spark job.

Where a finding compares groups (weekdays, quality scores, frequency bands,
campaigns) the fact rows are first aggregated with partial aggregation, so a
hot campaign never lands whole in one task; windows then run only over the
aggregated rows, partitioned by campaign or bounded by a calendar or score
domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.functions.dates import week_start
from adlift.functions.metrics import as_double, money, money_sum, pearson, ratio
from adlift.operators.dashboard import campaign_day_summary
from adlift.operators.views import allocation_gap, day_of_week, halo_series, video_funnel


def halo_correlation(u: DataFrame, lags=(0, 1), **segments) -> DataFrame:
    """Pearson r of driver spend on day d with response conversions on day d + lag.

    Both series are one row per date; missing dates are not filled with 0.
    """
    spark = u.sparkSession
    driver, response = halo_series(u, **segments)
    shifted = driver.select(
        F.explode(F.array(*[F.lit(int(x)).cast("long") for x in lags])).alias("lag"),
        "date",
        "driver_spend",
    ).withColumn("response_date", F.date_add("date", F.col("lag").cast("int")))
    pairs = shifted.join(
        response.withColumnRenamed("date", "response_date"), "response_date", "inner"
    )
    stats = pairs.groupBy("lag").agg(
        F.count("*").alias("pairs"),
        pearson("response_conversions", "driver_spend").alias("r"),
    )
    wanted = spark.createDataFrame([(int(x),) for x in lags], T.StructType([T.StructField("lag", T.LongType())]))
    return wanted.join(F.broadcast(stats), "lag", "left").select(
        "lag", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "r"
    )


def quality_score_leverage(u: DataFrame) -> DataFrame:
    """Per google quality score: cpa, its relative change from the next lower score,
    the mean of those changes, and the sorted campaign names seen at the score.

    The score domain is small (1 to 10), so the lag runs over a handful of rows.
    """
    google = u.where((F.col("platform") == "google") & F.col("quality_score").isNotNull())
    sums = google.groupBy("quality_score").agg(
        money_sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    names = (
        google.select("quality_score", "campaign_name")
        .distinct()
        .groupBy("quality_score")
        .agg(F.array_join(F.array_sort(F.collect_list("campaign_name")), ",").alias("campaigns"))
    )
    by_score = sums.join(names, "quality_score").withColumn("cpa", ratio("spend", "conversions"))
    lower = F.lag("cpa").over(Window.orderBy("quality_score"))
    with_change = by_score.withColumn("cpa_change", ratio(F.col("cpa") - lower, lower))
    return with_change.select(
        "quality_score",
        "cpa",
        "cpa_change",
        F.avg("cpa_change").over(Window.partitionBy()).alias("mean_change"),
        "campaigns",
    )


def spend_elasticity(u: DataFrame, floor: float = 0.95) -> DataFrame:
    """Per campaign: cpa of its low-spend and high-spend days and the elasticity of
    conversions to spend.

    Days are ordered by (spend, date); the low half is the first floor(n / 2).
    The window is partitioned by campaign over campaign-day rows, at most one
    row per calendar day, so even the largest campaign is a small group.
    """
    days = campaign_day_summary(u).select(
        "platform", "campaign_id", "date", money("spend").alias("spend"), "conversions"
    )
    per_campaign = Window.partitionBy("platform", "campaign_id")
    ordered = per_campaign.orderBy("spend", "date")
    halves = days.withColumn("_pos", F.row_number().over(ordered)).withColumn(
        "_n", F.count("*").over(per_campaign)
    )
    low = F.col("_pos") <= F.floor(F.col("_n") / 2)
    g = halves.groupBy("platform", "campaign_id").agg(
        F.first("_n").cast("long").alias("days"),
        F.sum(F.when(low, F.col("spend"))).alias("low_spend"),
        F.sum(F.when(low, F.col("conversions"))).alias("low_conv"),
        F.sum(F.when(~low, F.col("spend"))).alias("high_spend"),
        F.sum(F.when(~low, F.col("conversions"))).alias("high_conv"),
        F.count_if(low).alias("low_days"),
        F.count_if(~low).alias("high_days"),
    )
    low_conv, high_conv = ratio("low_conv", "low_days"), ratio("high_conv", "high_days")
    low_spend, high_spend = ratio("low_spend", "low_days"), ratio("high_spend", "high_days")
    elasticity = ratio(ratio(high_conv - low_conv, low_conv), ratio(high_spend - low_spend, low_spend))
    low_cpa, high_cpa = ratio("low_spend", "low_conv"), ratio("high_spend", "high_conv")
    return g.select(
        "platform",
        "campaign_id",
        "days",
        low_cpa.alias("low_cpa"),
        high_cpa.alias("high_cpa"),
        ratio(high_cpa - low_cpa, low_cpa).alias("cpa_change"),
        elasticity.alias("elasticity"),
        (elasticity < floor).alias("diminishing"),
    )


def impression_share_headroom(u: DataFrame, capture: float = 1.0) -> DataFrame:
    """Per google campaign: mean impression share, lost share, and the conversions
    that the lost share would have brought at the same rate; plus their total."""
    g = (
        u.where(F.col("platform") == "google")
        .groupBy("campaign_id", "campaign_name")
        .agg(
            F.avg("search_impression_share").alias("avg_share"),
            F.sum("conversions").alias("conversions"),
        )
    )
    extra = F.when(
        F.col("avg_share") != 0,
        F.lit(float(capture)) * F.col("conversions") * (1 - F.col("avg_share")) / F.col("avg_share"),
    )
    rows = g.select(
        "campaign_id",
        "campaign_name",
        "avg_share",
        (1 - F.col("avg_share")).alias("lost_share"),
        "conversions",
        extra.alias("extra_conversions"),
    )
    total = rows.select(F.sum("extra_conversions")).scalar()
    return rows.withColumn("total_extra", total)


def video_funnel_lift(u: DataFrame) -> DataFrame:
    """TikTok campaign names' completion rate and conversions per view relative to the
    campaign with the lowest completion rate, with 50%-to-100% retention.

    The baseline and the overall completion come from one aggregate over the
    funnel rows (a struct-valued min_by and two sums), attached as a scalar.
    """
    funnel = video_funnel(u)
    rate = F.col("rate_100")
    whole = funnel.agg(
        F.min_by(
            F.when(rate.isNotNull(), F.struct("campaign_name", "rate_100", "conv_per_view")),
            F.when(rate.isNotNull(), F.struct("rate_100", "campaign_name")),
        ).alias("base"),
        ratio(F.sum("watch_100"), F.sum("total_views")).alias("overall"),
    )
    stats = whole.select(F.struct("base", "overall").alias("s")).scalar()
    base = stats.getField("base")
    return funnel.select(
        "campaign_name",
        rate.alias("completion_rate"),
        "conv_per_view",
        base.getField("campaign_name").alias("baseline_name"),
        ratio(rate, base.getField("rate_100")).alias("completion_lift"),
        ratio("conv_per_view", base.getField("conv_per_view")).alias("cpv_lift"),
        ratio("watch_100", "watch_50").alias("retention_50_100"),
        stats.getField("overall").alias("overall_completion"),
    )


SIGNALS = ("completion_rate", "shares", "comments", "likes")


def signal_correlation(u: DataFrame) -> DataFrame:
    """Pearson r of tiktok row conversions with each engagement signal, ranked."""
    rows = u.where(F.col("platform") == "tiktok").select(
        "conversions",
        ratio("video_watch_100", "video_views").alias("completion_rate"),
        "shares",
        "comments",
        "likes",
    )
    conv = F.col("conversions")
    stats = rows.agg(
        *[
            F.struct(
                F.lit(s).alias("signal"),
                F.count_if(conv.isNotNull() & F.col(s).isNotNull()).alias("pairs"),
                pearson(conv, s).alias("r"),
            ).alias(s)
            for s in SIGNALS
        ]
    )
    long = stats.select(F.explode(F.array(*[F.col(s) for s in SIGNALS])).alias("x")).select("x.*")
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("signal"))
    return long.withColumn("rank", F.row_number().over(order).cast("long"))


def frequency_fatigue(u: DataFrame, width: float = 0.05, threshold: float = 3.0) -> DataFrame:
    """Facebook rows in frequency bands [start, start + width): rows and the means of
    row cpa and row ctr. Bands are computed on exact decimal values."""
    step = F.lit(str(width)).cast(T.DecimalType(12, 6))
    freq = F.col("frequency").cast(T.DecimalType(20, 6))
    start = (F.floor(freq / step) * step).cast(T.DecimalType(20, 6))
    g = (
        u.where((F.col("platform") == "facebook") & F.col("frequency").isNotNull())
        .groupBy(start.alias("start"))
        .agg(F.count("*").alias("rows"), F.avg("cpa").alias("mean_cpa"), F.avg("ctr").alias("mean_ctr"))
    )
    return g.select(
        as_double("start").alias("bin_start"),
        as_double(F.col("start") + step).alias("bin_end"),
        "rows",
        "mean_cpa",
        "mean_ctr",
        (F.col("start") >= F.lit(str(threshold)).cast(T.DecimalType(20, 6))).alias("reached_threshold"),
    )


def period_growth(u: DataFrame) -> DataFrame:
    """Change in spend, conversions and cpa from the first complete week to the last."""
    weeks = (
        u.groupBy(week_start("date").alias("week_start"))
        .agg(
            money_sum("spend").alias("spend"),
            F.sum("conversions").alias("conversions"),
            F.count_distinct("date").alias("dates"),
        )
        .where(F.col("dates") == 7)
    )
    ends = weeks.agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.min_by("spend", "week_start").alias("spend_first"),
        F.max_by("spend", "week_start").alias("spend_last"),
        F.min_by("conversions", "week_start").alias("conversions_first"),
        F.max_by("conversions", "week_start").alias("conversions_last"),
    )
    cpa_first = ratio("spend_first", "conversions_first")
    cpa_last = ratio("spend_last", "conversions_last")
    return ends.select(
        "first_week",
        "last_week",
        as_double("spend_first").alias("spend_first"),
        as_double("spend_last").alias("spend_last"),
        "conversions_first",
        "conversions_last",
        ratio(F.col("spend_last") - F.col("spend_first"), "spend_first").alias("spend_change"),
        ratio(F.col("conversions_last") - F.col("conversions_first"), "conversions_first").alias(
            "conversions_change"
        ),
        cpa_first.alias("cpa_first"),
        cpa_last.alias("cpa_last"),
        ratio(cpa_last - cpa_first, cpa_first).alias("cpa_change"),
    )


def weekday_efficiency(u: DataFrame) -> DataFrame:
    """Per weekday: average daily spend and conversions, cpa, cvr, cpa rank and the
    best-to-worst spread. Works on the seven weekday rows."""
    d = day_of_week(u)
    everything = Window.partitionBy()
    rank = F.when(
        F.col("cpa").isNotNull(), F.rank().over(Window.orderBy(F.col("cpa").asc_nulls_last()))
    ).cast("long")
    spread = ratio(F.max("cpa").over(everything), F.min("cpa").over(everything)) - 1
    return d.select(
        "day_name",
        "day_num",
        "num_days",
        ratio("total_spend", "num_days").alias("avg_daily_spend"),
        ratio("total_conversions", "num_days").alias("avg_daily_conversions"),
        "cpa",
        "cvr",
        rank.alias("cpa_rank"),
        spread.alias("spread"),
    )


def allocation_gap_report(u: DataFrame) -> DataFrame:
    """The allocation gap in percentages and percentage points, with each platform's cpa."""
    g = allocation_gap(u)
    return g.select(
        "platform",
        (F.col("spend_share") * 100).alias("spend_share_pct"),
        (F.col("conv_share") * 100).alias("conv_share_pct"),
        (F.col("click_share") * 100).alias("click_share_pct"),
        (F.col("conv_spend_gap_pp") * 100).alias("gap_pp"),
        ratio("spend", "conversions").alias("cpa"),
    )


def quadrant_summary(quadrants: DataFrame) -> DataFrame:
    """Per quadrant: campaigns, spend, conversions and their shares of all campaigns."""
    g = quadrants.groupBy("quadrant").agg(
        F.count("*").alias("campaigns"),
        money_sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    everything = Window.partitionBy()
    return g.select(
        "quadrant",
        "campaigns",
        as_double("spend").alias("spend"),
        "conversions",
        ratio("spend", F.sum("spend").over(everything)).alias("spend_share"),
        ratio("conversions", F.sum("conversions").over(everything)).alias("conv_share"),
    )


