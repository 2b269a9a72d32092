"""Jobs for the dashboard data sets, with their SQL cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import dashboard
from adlift.plans.common import load_mart, with_mart
from adlift.plans.refresh import refresh_dashboard
from adlift.session import run_folder
from adlift.sources.sinks import read_json_feed, write_json_feed


def daily_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily feed as JSON records and return the records read back."""
    feed = dashboard.daily_extract(load_mart(spark, data_dir))
    out = out or run_folder(spark, "daily-extract")
    write_json_feed(feed, out)
    return read_json_feed(spark, out, feed)


def campaign_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the campaign feed as JSON records and return the records read back."""
    feed = dashboard.campaign_extract(load_mart(spark, data_dir))
    out = out or run_folder(spark, "campaign-extract")
    write_json_feed(feed, out)
    return read_json_feed(spark, out, feed)


def daily_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_spend_matrix(load_mart(spark, data_dir))


def daily_cpa_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_cpa_matrix(load_mart(spark, data_dir))


def daily_spend_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_spend_stack(load_mart(spark, data_dir))


def campaign_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.campaign_day_summary(load_mart(spark, data_dir))


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_segment(
        load_mart(spark, data_dir), platform="tiktok", campaign_name="Creator_Collab_Always_On"
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_totals(load_mart(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_labels(dashboard.kpi_totals(load_mart(spark, data_dir)))


def allocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.allocation_shares(load_mart(spark, data_dir))


def campaign_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.campaign_leaderboard(load_mart(spark, data_dir))


def best_worst_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.best_worst_campaigns(load_mart(spark, data_dir), k=1)


def efficiency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.efficiency_matrix(load_mart(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rebuild every dashboard data set as JSON under ``out``.

    The mart is written once, so the ten data sets read one stored table
    instead of re-scanning the exports. Returns one row per data set: its
    name, folder and number of records written.
    """
    return refresh_dashboard(spark, load_mart(spark, data_dir), out or run_folder(spark, "dashboard"))


DAILY_EXTRACT_SQL = with_mart("""
SELECT date, CASE platform WHEN 'facebook' THEN 'Facebook' WHEN 'google' THEN 'Google' ELSE 'TikTok' END AS platform,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       round(sum(spend::DECIMAL(24,6)), 2)::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions
FROM mart GROUP BY date, mart.platform
""")

CAMPAIGN_EXTRACT_SQL = with_mart("""
SELECT CASE platform WHEN 'facebook' THEN 'Facebook' WHEN 'google' THEN 'Google' ELSE 'TikTok' END AS platform,
       campaign_id, campaign_name AS name, round(sum(spend::DECIMAL(24,6)), 0)::BIGINT AS spend,
       sum(conversions)::BIGINT AS conv, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impr
FROM mart GROUP BY mart.platform, campaign_id, campaign_name
""")

_DAILY_PLATFORM_SQL = """
, dp AS (SELECT date, platform, sum(spend::DECIMAL(24,6)) AS spend, sum(conversions) AS conv
         FROM mart GROUP BY 1, 2),
  dates AS (SELECT DISTINCT date FROM mart)
"""

DAILY_SPEND_MATRIX_SQL = with_mart(_DAILY_PLATFORM_SQL + """
SELECT d.date, strftime(d.date, '%m-%d') AS label,
       coalesce((SELECT spend FROM dp WHERE dp.date = d.date AND platform = 'facebook'), 0)::DOUBLE AS facebook,
       coalesce((SELECT spend FROM dp WHERE dp.date = d.date AND platform = 'google'), 0)::DOUBLE AS google,
       coalesce((SELECT spend FROM dp WHERE dp.date = d.date AND platform = 'tiktok'), 0)::DOUBLE AS tiktok
FROM dates d
""")

# Rounded half away from zero on the exact quotient, in integer arithmetic.
_CPA_CELL = """(SELECT CASE WHEN conv > 0 THEN
        sign(spend) * ((abs(spend * 1000000)::HUGEINT * 200 + conv * 1000000) // (2 * conv * 1000000)) / 100.0
      END FROM dp WHERE dp.date = d.date AND platform = '{p}')::DOUBLE AS {p}"""

DAILY_CPA_MATRIX_SQL = with_mart(_DAILY_PLATFORM_SQL + """
SELECT d.date, strftime(d.date, '%m-%d') AS label, """ + ", ".join(
    _CPA_CELL.format(p=p) for p in ("facebook", "google", "tiktok")
) + """
FROM dates d
""")

DAILY_SPEND_STACK_SQL = with_mart(_DAILY_PLATFORM_SQL + """
, pos AS (SELECT * FROM (VALUES ('facebook', 1), ('google', 2), ('tiktok', 3)) t(platform, position)),
  grid AS (SELECT d.date, p.platform, p.position, coalesce(dp.spend, 0) AS spend
           FROM dates d CROSS JOIN pos p LEFT JOIN dp ON dp.date = d.date AND dp.platform = p.platform)
SELECT date, platform, position::BIGINT AS position, spend::DOUBLE AS spend,
       (sum(spend) OVER (PARTITION BY date ORDER BY position))::DOUBLE AS stacked
FROM grid
""")

CAMPAIGN_DAY_SUMMARY_SQL = with_mart("""
, g AS (SELECT platform, campaign_id, date, count(DISTINCT ad_group_id)::BIGINT AS ad_groups,
               count(*)::BIGINT AS rows, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
               sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions
        FROM mart GROUP BY 1, 2, 3)
SELECT *, spend / nullif(conversions, 0)::DOUBLE AS cpa, clicks / nullif(impressions, 0)::DOUBLE AS ctr FROM g
""")

FILTER_SEGMENT_SQL = with_mart("""
SELECT * EXCLUDE (exported_at) FROM mart
WHERE platform = 'tiktok' AND campaign_name = 'Creator_Collab_Always_On'
""")

KPI_TOTALS_SQL = with_mart("""
, sel AS (SELECT * FROM (VALUES ('all'), ('facebook'), ('google'), ('tiktok')) t(selection)),
  g AS (SELECT s.selection, sum(m.spend::DECIMAL(24,6))::DOUBLE AS spend, sum(m.impressions)::BIGINT AS impressions,
               sum(m.clicks)::BIGINT AS clicks, sum(m.conversions)::BIGINT AS conversions
        FROM sel s LEFT JOIN mart m ON s.selection = 'all' OR s.selection = m.platform GROUP BY s.selection)
SELECT selection, spend, impressions, clicks, conversions, spend / nullif(conversions, 0)::DOUBLE AS cpa,
       clicks / nullif(impressions, 0)::DOUBLE AS ctr, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
       1000 * (spend / nullif(impressions, 0)::DOUBLE) AS cpm
FROM g
""")

ALLOCATION_SHARES_SQL = with_mart("""
, g AS (SELECT platform, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::DOUBLE AS conversions,
               sum(clicks)::DOUBLE AS clicks, sum(impressions)::DOUBLE AS impressions FROM mart GROUP BY 1),
  l AS (UNPIVOT g ON spend, conversions, clicks, impressions INTO NAME metric VALUE value)
SELECT metric, platform, value, 100 * value / nullif(sum(value) OVER (PARTITION BY metric), 0) AS pct,
       round(100 * value / nullif(sum(value) OVER (PARTITION BY metric), 0))::BIGINT AS pct_rounded
FROM l
""")

_CAMPAIGN_PERF_SQL = """
, c AS (SELECT platform, campaign_id, campaign_name, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
               sum(conversions)::BIGINT AS conversions, sum(clicks)::BIGINT AS clicks,
               sum(impressions)::BIGINT AS impressions FROM mart GROUP BY 1, 2, 3),
  p AS (SELECT *, spend / nullif(conversions, 0)::DOUBLE AS cpa, clicks / nullif(impressions, 0)::DOUBLE AS ctr,
               conversions / nullif(clicks, 0)::DOUBLE AS cvr FROM c)
"""

CAMPAIGN_LEADERBOARD_SQL = with_mart(_CAMPAIGN_PERF_SQL + """
, b AS (SELECT min(cpa) AS lo, max(cpa) - min(cpa) AS span FROM p)
SELECT row_number() OVER (ORDER BY cpa ASC NULLS LAST, platform, campaign_id, campaign_name)::BIGINT AS rank,
       platform, campaign_id, campaign_name, replace(campaign_name, '_', ' ') AS display_name,
       spend, conversions, cpa, ctr, cvr,
       CASE WHEN span <> 0 THEN (1 - (cpa - lo) / span) * 100 END AS score,
       CASE WHEN cpa IS NULL THEN 'low' WHEN cpa <= lo + 0.33 * span THEN 'high'
            WHEN cpa <= lo + 0.66 * span THEN 'mid' ELSE 'low' END AS tier
FROM p, b
""")

BEST_WORST_CAMPAIGNS_SQL = with_mart(_CAMPAIGN_PERF_SQL + """
, r AS (SELECT *, row_number() OVER (ORDER BY cpa ASC, platform, campaign_id, campaign_name) AS b,
               row_number() OVER (ORDER BY cpa DESC, platform, campaign_id, campaign_name) AS w
        FROM p WHERE cpa IS NOT NULL)
SELECT 'best' AS side, b::BIGINT AS position, platform, campaign_id, campaign_name, spend, conversions, cpa
FROM r WHERE b <= 1
UNION ALL
SELECT 'worst', w::BIGINT, platform, campaign_id, campaign_name, spend, conversions, cpa FROM r WHERE w <= 1
""")

EFFICIENCY_MATRIX_SQL = with_mart(_CAMPAIGN_PERF_SQL + """
SELECT platform, campaign_id, campaign_name, spend,
       CASE WHEN conversions = 0 THEN spend ELSE spend / conversions END AS x, conversions AS y,
       CASE WHEN spend >= 0 THEN sqrt(spend) / 5 END AS r
FROM p
""")

# Half away from zero of a / b at two decimals, in integer arithmetic
# (a holds at most six decimals, b is a positive integer count).
_ROUND2 = (
    "(sign({a}) * ((abs(({a})::DECIMAL(38,6) * 1000000)::HUGEINT * 200 + ({b})::HUGEINT * 1000000)"
    " // (2 * ({b})::HUGEINT * 1000000)) / 100.0)"
)


def _label2(a, b, prefix="", suffix=""):
    value = _ROUND2.format(a=a, b=b)
    return f"CASE WHEN ({b}) <> 0 THEN '{prefix}' || format('{{:,.2f}}', {value}::DOUBLE) || '{suffix}' END"


KPI_LABELS_SQL = (
    "WITH k AS (" + KPI_TOTALS_SQL + ")\n"
    "SELECT selection,\n"
    "  '$' || format('{:,.0f}', round(spend::DECIMAL(38,6), 0)::DOUBLE) AS spend_label,\n"
    "  format('{:,.1f}', round(impressions::DECIMAL(38,0) / 1000000, 1)::DOUBLE) || 'M' AS impressions_label,\n"
    "  format('{:,}', conversions) AS conversions_label,\n"
    f"  {_label2('spend', 'conversions', prefix='$')} AS cpa_label,\n"
    f"  {_label2('clicks * 100', 'impressions', suffix='%')} AS ctr_label,\n"
    f"  {_label2('conversions * 100', 'clicks', suffix='%')} AS cvr_label,\n"
    "  format('{:,.0f}', round(clicks::DECIMAL(38,0) / 1000, 0)::DOUBLE) || 'K' AS clicks_label,\n"
    f"  {_label2('spend * 1000', 'impressions', prefix='$')} AS cpm_label\n"
    "FROM k"
)
