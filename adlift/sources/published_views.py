"""The analysis views as SQL text over a stored mart.

Spark reads a temporary view's text anew at each use, so the views always show the
mart as it is stored then, also after it was rebuilt in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.sources.schemas import MART_COLUMNS

MART_VIEW = "unified_ad_performance"


def _ratio(name: str, over: str, below: str, times: str = "") -> str:
    return f"try_divide(CAST({over} AS DOUBLE), CAST({below} AS DOUBLE)){times} AS {name}"


_COUNTS = "sum(impressions) AS impressions, sum(clicks) AS clicks, sum(conversions) AS conversions"
_SPEND = "sum(CAST(spend AS DECIMAL(24,6))) AS spend"
_SUMS = f"{_COUNTS}, {_SPEND}"
CTR, CPC = _ratio("ctr", "clicks", "impressions"), _ratio("cpc", "spend", "clicks")
CPA, CVR = _ratio("cpa", "spend", "conversions"), _ratio("cvr", "conversions", "clicks")
MONEY = "CAST(spend AS DOUBLE)"

_CAMPAIGNS = f"""campaigns AS (
  SELECT platform, campaign_id, campaign_name, active_days, impressions, clicks, {MONEY} AS spend, conversions, {CTR}, {CPC}, {CPA}, {CVR},
         {_ratio("cpm", "spend", "impressions", " * 1000")}
  FROM (SELECT platform, campaign_id, campaign_name, count(DISTINCT date) AS active_days, {_SUMS}
        FROM {MART_VIEW} GROUP BY platform, campaign_id, campaign_name))"""


def _median(column: str) -> str:
    """Common table expressions ending in ``median_<column>``, its exact interpolated median over the campaigns.

    Approximate quantiles on either side bound the middle; only the few distinct
    values between them are ranked.
    """
    return f"""
edges_{column} AS (
  SELECT e[0] AS low, e[1] AS high, (n - 1) / 2.0D AS place
  FROM (SELECT percentile_approx({column}, array(0.499D, 0.501D), 10000) AS e, count({column}) AS n FROM campaigns)),
near_{column} AS (
  SELECT v, sum(times) OVER (ORDER BY v) + (SELECT count(*) FROM campaigns WHERE {column} < (SELECT low FROM edges_{column})) AS upto
  FROM (SELECT {column} AS v, count(*) AS times FROM campaigns
        WHERE {column} BETWEEN (SELECT low FROM edges_{column}) AND (SELECT high FROM edges_{column}) GROUP BY {column})),
median_{column} AS (
  SELECT low + (high - low) * (place - floor(place)) AS median
  FROM (SELECT min(v) FILTER (WHERE upto > floor(place)) AS low, min(v) FILTER (WHERE upto > ceil(place)) AS high, any_value(place) AS place
        FROM near_{column} CROSS JOIN edges_{column}))"""


# View name, the job that returns the same rows, and the view's text.
VIEWS = (
    ("v_daily_channel_summary", "daily_channel_summary", f"""
SELECT date, platform, impressions, clicks, {MONEY} AS spend, conversions, {CTR}, {CPC}, {CPA}, {CVR},
       video_views, CAST(conversion_value AS DOUBLE) AS conversion_value, likes, shares, comments
FROM (SELECT date, platform, {_SUMS}, sum(video_views) AS video_views, sum(likes) AS likes, sum(shares) AS shares,
             sum(comments) AS comments, sum(CAST(conversion_value AS DECIMAL(24,6))) AS conversion_value
      FROM {MART_VIEW} GROUP BY date, platform)"""),
    ("v_campaign_performance", "campaign_performance", f"""
WITH {_CAMPAIGNS}
SELECT platform, campaign_id, campaign_name, active_days, impressions, clicks, spend, conversions, ctr, cpc, cpa, cvr, cpm FROM campaigns"""),
    ("v_platform_summary", "platform_summary", f"""
SELECT platform, {MONEY} AS total_spend, impressions AS total_impressions, clicks AS total_clicks, conversions AS total_conversions,
       {_ratio("avg_ctr", "clicks", "impressions")}, {_ratio("avg_cpc", "spend", "clicks")}, {_ratio("avg_cpa", "spend", "conversions")},
       {_ratio("avg_cvr", "conversions", "clicks")}, {_ratio("avg_cpm", "spend", "impressions", " * 1000")},
       {_ratio("spend_share", "spend", "sum(spend) OVER ()")}, {_ratio("conversion_share", "conversions", "sum(conversions) OVER ()")}
FROM (SELECT platform, {_SUMS} FROM {MART_VIEW} GROUP BY platform)"""),
    ("v_weekly_trend", "weekly_trend", f"""
SELECT week_start, platform, {MONEY} AS spend, impressions, clicks, conversions, {CPA}, {CTR}, {CPC}
FROM (SELECT trunc(date, 'week') AS week_start, platform, {_SUMS} FROM {MART_VIEW} GROUP BY 1, 2)"""),
    ("v_tiktok_video_funnel", "video_funnel", f"""
SELECT campaign_name, total_views, watch_25, watch_50, watch_75, watch_100,
       {", ".join(_ratio(f"rate_{p}", f"watch_{p}", "total_views") for p in (25, 50, 75, 100))},
       conversions, {_ratio("conv_per_view", "conversions", "total_views")}, {CPA}
FROM (SELECT campaign_name, {_SUMS}, sum(video_views) AS total_views,
             {", ".join(f"sum(video_watch_{p}) AS watch_{p}" for p in (25, 50, 75, 100))}
      FROM {MART_VIEW} WHERE platform = 'tiktok' GROUP BY campaign_name)"""),
    ("v_campaign_quadrant", "campaign_quadrant", f"""
WITH {_CAMPAIGNS}, {_median("cpa")}, {_median("cvr")},
placed AS (SELECT *, (SELECT median FROM median_cpa) AS median_cpa, (SELECT median FROM median_cvr) AS median_cvr FROM campaigns)
SELECT platform, campaign_id, campaign_name, spend, conversions, clicks, impressions, cpa, cvr, ctr, active_days,
       CASE WHEN cpa <= median_cpa AND cvr >= median_cvr THEN 'Scale'
            WHEN cpa <= median_cpa AND cvr < median_cvr THEN 'Optimize Funnel'
            WHEN cpa > median_cpa AND cvr >= median_cvr THEN 'Reduce Cost' ELSE 'Fix or Kill' END AS quadrant, median_cpa, median_cvr
FROM placed"""),
    ("v_weekly_momentum", "weekly_momentum", f"""
SELECT week_start, week_num, {MONEY} AS spend, conversions, clicks, impressions, {CPA}, {CTR}, before AS prev_week_conv,
       {_ratio("wow_conv_change", "conversions - before", "before")}, {_ratio("wow_spend_change", "spend - spend_before", "spend_before")}
FROM (SELECT *, lag(conversions) OVER (ORDER BY week_start) AS before, lag(spend) OVER (ORDER BY week_start) AS spend_before
      FROM (SELECT trunc(date, 'week') AS week_start, CAST(weekofyear(date) AS BIGINT) AS week_num, {_SUMS} FROM {MART_VIEW} GROUP BY 1, 2))"""),
    ("v_day_of_week", "day_of_week", f"""
SELECT day_name, day_num, {MONEY} AS total_spend, conversions AS total_conversions, clicks AS total_clicks,
       impressions AS total_impressions, {CPA}, {CVR}, {CTR}, num_days
FROM (SELECT date_format(date, 'EEEE') AS day_name, CAST(dayofweek(date) AS BIGINT) AS day_num, count(DISTINCT date) AS num_days, {_SUMS}
      FROM {MART_VIEW} GROUP BY 1, 2)"""),
    ("v_google_quality_score", "quality_score_impact", f"""
SELECT quality_score, observations, {MONEY} AS total_spend, conversions AS total_conversions, clicks AS total_clicks,
       {CPA}, {_ratio("avg_cpc", "spend", "clicks")}, {CTR}
FROM (SELECT quality_score, count(*) AS observations, {_SUMS} FROM {MART_VIEW} WHERE platform = 'google' GROUP BY quality_score)"""),
    ("v_allocation_gap", "allocation_gap", f"""
SELECT *, conv_share - spend_share AS conv_spend_gap_pp
FROM (SELECT platform, {MONEY} AS spend, conversions, clicks, {_ratio("spend_share", "spend", "sum(spend) OVER ()")},
             {_ratio("conv_share", "conversions", "sum(conversions) OVER ()")}, {_ratio("click_share", "clicks", "sum(clicks) OVER ()")}
      FROM (SELECT platform, {_SUMS} FROM {MART_VIEW} GROUP BY platform))"""),
    ("v_halo_daily", "halo_daily", f"""
SELECT date, {MONEY} AS tt_spend, g_brand_conv
FROM (SELECT date, {_SPEND} FROM {MART_VIEW} WHERE platform = 'tiktok' GROUP BY date)
JOIN (SELECT date, sum(conversions) AS g_brand_conv FROM {MART_VIEW}
      WHERE platform = 'google' AND campaign_name = 'Brand_Core_Exact' GROUP BY date) USING (date)"""),
)


def register_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the mart stored at ``location`` and the analysis views over it for SQL users of this session.

    Registering again replaces earlier definitions. Returns one row per view: its
    name and the job whose rows it returns.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {MART_VIEW} AS SELECT {', '.join(MART_COLUMNS)} FROM parquet.`{location}`")
    for name, _, text in VIEWS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return spark.createDataFrame([(name, query) for name, query, _ in VIEWS], "view_name string, query string")
