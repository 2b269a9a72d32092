"""Jobs for the analysis views, with their SQL cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import views
from adlift.plans.common import load_mart, with_mart


def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_channel_summary(load_mart(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.campaign_performance(load_mart(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.platform_summary(load_mart(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.weekly_trend(load_mart(spark, data_dir))


def video_funnel_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.video_funnel_basic(load_mart(spark, data_dir, ["tiktok"]))


def video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.video_funnel(load_mart(spark, data_dir, ["tiktok"]))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.day_of_week(load_mart(spark, data_dir))


def quality_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.quality_score_impact(load_mart(spark, data_dir, ["google"]))


def halo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.halo_daily(load_mart(spark, data_dir, ["tiktok", "google"]))


def allocation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.allocation_gap(load_mart(spark, data_dir))


def weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.weekly_momentum(load_mart(spark, data_dir))


def campaign_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.campaign_quadrant(load_mart(spark, data_dir), median="continuous")


def campaign_quadrant_upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.campaign_quadrant(load_mart(spark, data_dir), median="upper")


def campaign_quadrant_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.campaign_quadrant(load_mart(spark, data_dir), median="approx")


# SQL statements of the same results for DuckDB over the raw export tables.
# Money is summed as DECIMAL so that totals are exact in both engines.

DAILY_CHANNEL_SUMMARY_SQL = with_mart("""
, g AS (
  SELECT date, platform, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(video_views)::BIGINT AS video_views,
         sum(conversion_value::DECIMAL(24,6))::DOUBLE AS conversion_value,
         sum(likes)::BIGINT AS likes, sum(shares)::BIGINT AS shares, sum(comments)::BIGINT AS comments
  FROM mart GROUP BY date, platform)
SELECT date, platform, impressions, clicks, spend, conversions,
       clicks / nullif(impressions, 0)::DOUBLE AS ctr, spend / nullif(clicks, 0)::DOUBLE AS cpc,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
       video_views, conversion_value, likes, shares, comments
FROM g
""")

CAMPAIGN_PERFORMANCE_SQL = with_mart("""
, g AS (
  SELECT platform, campaign_id, campaign_name, count(DISTINCT date)::BIGINT AS active_days,
         sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions
  FROM mart GROUP BY platform, campaign_id, campaign_name)
SELECT platform, campaign_id, campaign_name, active_days, impressions, clicks, spend, conversions,
       clicks / nullif(impressions, 0)::DOUBLE AS ctr, spend / nullif(clicks, 0)::DOUBLE AS cpc,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
       1000 * (spend / nullif(impressions, 0)::DOUBLE) AS cpm
FROM g
""")

PLATFORM_SUMMARY_SQL = with_mart("""
, g AS (
  SELECT platform, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
  FROM mart GROUP BY platform)
SELECT platform, spend AS total_spend, impressions AS total_impressions, clicks AS total_clicks,
       conversions AS total_conversions,
       clicks / nullif(impressions, 0)::DOUBLE AS avg_ctr, spend / nullif(clicks, 0)::DOUBLE AS avg_cpc,
       spend / nullif(conversions, 0)::DOUBLE AS avg_cpa, conversions / nullif(clicks, 0)::DOUBLE AS avg_cvr,
       1000 * (spend / nullif(impressions, 0)::DOUBLE) AS avg_cpm,
       spend / nullif((SELECT sum(spend::DECIMAL(24,6))::DOUBLE FROM mart), 0) AS spend_share,
       conversions / nullif((SELECT sum(conversions) FROM mart), 0)::DOUBLE AS conversion_share
FROM g
""")

WEEKLY_TREND_SQL = with_mart("""
, g AS (
  SELECT date_trunc('week', date)::DATE AS week_start, platform,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions
  FROM mart GROUP BY 1, 2)
SELECT week_start, platform, spend, impressions, clicks, conversions,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, clicks / nullif(impressions, 0)::DOUBLE AS ctr,
       spend / nullif(clicks, 0)::DOUBLE AS cpc
FROM g
""")

_FUNNEL_SUMS_SQL = """
, g AS (
  SELECT campaign_name, sum(video_views)::BIGINT AS total_views,
         sum(video_watch_25)::BIGINT AS w25, sum(video_watch_50)::BIGINT AS w50,
         sum(video_watch_75)::BIGINT AS w75, sum(video_watch_100)::BIGINT AS w100,
         sum(conversions)::BIGINT AS conversions, sum(spend::DECIMAL(24,6))::DOUBLE AS spend
  FROM mart WHERE platform = 'tiktok' GROUP BY campaign_name)
"""

VIDEO_FUNNEL_BASIC_SQL = with_mart(_FUNNEL_SUMS_SQL + """
SELECT campaign_name, total_views, w25 AS watch_25_pct, w50 AS watch_50_pct, w75 AS watch_75_pct,
       w100 AS watch_100_pct,
       w25 / nullif(total_views, 0)::DOUBLE AS rate_25, w50 / nullif(total_views, 0)::DOUBLE AS rate_50,
       w75 / nullif(total_views, 0)::DOUBLE AS rate_75, w100 / nullif(total_views, 0)::DOUBLE AS rate_100
FROM g
""")

VIDEO_FUNNEL_SQL = with_mart(_FUNNEL_SUMS_SQL + """
SELECT campaign_name, total_views, w25 AS watch_25, w50 AS watch_50, w75 AS watch_75, w100 AS watch_100,
       w25 / nullif(total_views, 0)::DOUBLE AS rate_25, w50 / nullif(total_views, 0)::DOUBLE AS rate_50,
       w75 / nullif(total_views, 0)::DOUBLE AS rate_75, w100 / nullif(total_views, 0)::DOUBLE AS rate_100,
       conversions, conversions / nullif(total_views, 0)::DOUBLE AS conv_per_view,
       spend / nullif(conversions, 0)::DOUBLE AS cpa
FROM g
""")

DAY_OF_WEEK_SQL = with_mart("""
, g AS (
  SELECT dayname(date) AS day_name, (dayofweek(date) + 1)::BIGINT AS day_num,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
         count(DISTINCT date)::BIGINT AS num_days
  FROM mart GROUP BY 1, 2)
SELECT day_name, day_num, spend AS total_spend, conversions AS total_conversions,
       clicks AS total_clicks, impressions AS total_impressions,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
       clicks / nullif(impressions, 0)::DOUBLE AS ctr, num_days
FROM g
""")

QUALITY_SCORE_IMPACT_SQL = with_mart("""
, g AS (
  SELECT quality_score, count(*)::BIGINT AS observations, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
         sum(conversions)::BIGINT AS conversions, sum(clicks)::BIGINT AS clicks,
         sum(impressions)::BIGINT AS impressions
  FROM mart WHERE platform = 'google' GROUP BY quality_score)
SELECT quality_score, observations, spend AS total_spend, conversions AS total_conversions,
       clicks AS total_clicks, spend / nullif(conversions, 0)::DOUBLE AS cpa,
       spend / nullif(clicks, 0)::DOUBLE AS avg_cpc, clicks / nullif(impressions, 0)::DOUBLE AS ctr
FROM g
""")

HALO_DAILY_SQL = with_mart("""
, d AS (SELECT date, sum(spend::DECIMAL(24,6))::DOUBLE AS tt_spend FROM mart
        WHERE platform = 'tiktok' GROUP BY date),
  r AS (SELECT date, sum(conversions)::BIGINT AS g_brand_conv FROM mart
        WHERE platform = 'google' AND campaign_name = 'Brand_Core_Exact' GROUP BY date)
SELECT d.date, tt_spend, g_brand_conv FROM d JOIN r ON d.date = r.date
""")

ALLOCATION_GAP_SQL = with_mart("""
, g AS (
  SELECT platform, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(clicks)::BIGINT AS clicks
  FROM mart GROUP BY platform),
  s AS (
  SELECT platform, spend, conversions, clicks,
         spend / nullif(sum(spend) OVER (), 0) AS spend_share,
         conversions / nullif(sum(conversions) OVER (), 0)::DOUBLE AS conv_share,
         clicks / nullif(sum(clicks) OVER (), 0)::DOUBLE AS click_share
  FROM g)
SELECT *, conv_share - spend_share AS conv_spend_gap_pp FROM s
""")

WEEKLY_MOMENTUM_SQL = with_mart("""
, g AS (
  SELECT date_trunc('week', date)::DATE AS week_start, weekofyear(date)::BIGINT AS week_num,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
  FROM mart GROUP BY 1, 2)
SELECT week_start, week_num, spend, conversions, clicks, impressions,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, clicks / nullif(impressions, 0)::DOUBLE AS ctr,
       lag(conversions) OVER w AS prev_week_conv,
       (conversions - lag(conversions) OVER w) / nullif(lag(conversions) OVER w, 0)::DOUBLE AS wow_conv_change,
       (spend - lag(spend) OVER w) / nullif(lag(spend) OVER w, 0) AS wow_spend_change
FROM g WINDOW w AS (ORDER BY week_start)
""")

_CAMPAIGN_STATS_SQL = """
, c AS (
  SELECT platform, campaign_id, campaign_name, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
         sum(conversions)::BIGINT AS conversions, sum(clicks)::BIGINT AS clicks,
         sum(impressions)::BIGINT AS impressions, count(DISTINCT date)::BIGINT AS active_days
  FROM mart GROUP BY 1, 2, 3),
  s AS (
  SELECT platform, campaign_id, campaign_name, spend, conversions, clicks, impressions,
         spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
         clicks / nullif(impressions, 0)::DOUBLE AS ctr, active_days
  FROM c)
"""

_QUADRANT_SELECT_SQL = """
SELECT s.*,
       CASE WHEN cpa <= median_cpa AND cvr >= median_cvr THEN 'Scale'
            WHEN cpa <= median_cpa AND cvr < median_cvr THEN 'Optimize Funnel'
            WHEN cpa > median_cpa AND cvr >= median_cvr THEN 'Reduce Cost'
            ELSE 'Fix or Kill' END AS quadrant,
       median_cpa, median_cvr
FROM s, m
"""

CAMPAIGN_QUADRANT_SQL = with_mart(_CAMPAIGN_STATS_SQL + """
, m AS (SELECT quantile_cont(cpa, 0.5) AS median_cpa, quantile_cont(cvr, 0.5) AS median_cvr FROM s)
""" + _QUADRANT_SELECT_SQL)

# Upper median: the value at 0-based rank floor(n / 2) of the sorted non-null values.
CAMPAIGN_QUADRANT_UPPER_MEDIAN_SQL = with_mart(_CAMPAIGN_STATS_SQL + """
, rc AS (SELECT cpa AS v, row_number() OVER (ORDER BY cpa) - 1 AS k, count(*) OVER () AS n
         FROM s WHERE cpa IS NOT NULL),
  rv AS (SELECT cvr AS v, row_number() OVER (ORDER BY cvr) - 1 AS k, count(*) OVER () AS n
         FROM s WHERE cvr IS NOT NULL),
  m AS (SELECT (SELECT v FROM rc WHERE k = n // 2) AS median_cpa,
               (SELECT v FROM rv WHERE k = n // 2) AS median_cvr)
""" + _QUADRANT_SELECT_SQL)


def weekly_platform_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.weekly_platform_momentum(load_mart(spark, data_dir))


def ad_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.ad_group_performance(load_mart(spark, data_dir))


WEEKLY_PLATFORM_MOMENTUM_SQL = with_mart("""
, g AS (
  SELECT platform, date_trunc('week', date)::DATE AS week_start, weekofyear(date)::BIGINT AS week_num,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
  FROM mart GROUP BY 1, 2, 3)
SELECT platform, week_start, week_num, spend, conversions, clicks, impressions,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, clicks / nullif(impressions, 0)::DOUBLE AS ctr,
       lag(conversions) OVER w AS prev_week_conv,
       (conversions - lag(conversions) OVER w) / nullif(lag(conversions) OVER w, 0)::DOUBLE AS wow_conv_change,
       (spend - lag(spend) OVER w) / nullif(lag(spend) OVER w, 0) AS wow_spend_change
FROM g WINDOW w AS (PARTITION BY platform ORDER BY week_start)
""")

AD_GROUP_PERFORMANCE_SQL = with_mart("""
, g AS (
  SELECT platform, campaign_id, ad_group_id, max({'d': date, 'n': ad_group_name}).n AS ad_group_name,
         count(DISTINCT date)::BIGINT AS active_days, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
         sum(conversions)::BIGINT AS conversions
  FROM mart GROUP BY 1, 2, 3)
SELECT *, clicks / nullif(impressions, 0)::DOUBLE AS ctr, spend / nullif(clicks, 0)::DOUBLE AS cpc,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr
FROM g
""")
