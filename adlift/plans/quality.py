"""Jobs for the data-quality checks, with their SQL cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import quality
from adlift.operators.mart import build_mart
from adlift.plans.common import load_current_mart, load_exports, load_mart, with_mart
from adlift.sources.sinks import read_mart


def checked_mart(spark: SparkSession, exports: dict, location: str | None) -> DataFrame:
    """The mart stored at ``location``, or the one that the exports give when no location is named."""
    return read_mart(spark, location) if location else build_mart(exports)


def check_row_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Row counts of the exports and of the mart (stored at ``location``, if given)."""
    exports = load_exports(spark, data_dir)
    return quality.check_row_counts(checked_mart(spark, exports, location), exports)


def check_reconciliation(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Whether the totals of the mart (stored at ``location``, if given) equal those of the exports."""
    exports = load_exports(spark, data_dir)
    return quality.check_reconciliation(checked_mart(spark, exports, location), exports)


def check_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required_nulls(load_exports(spark, data_dir))


def check_ctr_consistency(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Rows of the mart (stored at ``location``, if given) whose ctr is not clicks / impressions."""
    return quality.check_ctr_consistency(checked_mart(spark, load_exports(spark, data_dir), location))


def audit_stored_mart(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Compare the mart stored at ``location`` row by row with the one that the exports give."""
    return quality.audit_mart(load_mart(spark, data_dir), read_mart(spark, location))


def check_source_ctr_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_source_ctr_drift(load_exports(spark, data_dir, ["google"])["google"])


def check_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicate_grain(load_exports(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(load_exports(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_profile(load_mart(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_impact(load_mart(spark, data_dir), load_current_mart(spark, data_dir))


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.campaign_name_history(load_mart(spark, data_dir))


_EXPORT_FACTS_SQL = """
facts AS (
  SELECT 'facebook' AS platform, date, campaign_id, ad_set_id AS ad_group_id, impressions, clicks,
         spend, conversions, exported_at FROM facebook_ads
  UNION ALL
  SELECT 'google', date, campaign_id, ad_group_id, impressions, clicks, cost, conversions, exported_at
  FROM google_ads
  UNION ALL
  SELECT 'tiktok', date, campaign_id, adgroup_id, impressions, clicks, cost, conversions, exported_at
  FROM tiktok_ads
)"""

CHECK_ROW_COUNTS_SQL = with_mart("""
SELECT 'unified_total' AS check_name, count(*)::BIGINT AS row_count FROM mart
UNION ALL SELECT 'facebook_source', count(*)::BIGINT FROM facebook_ads
UNION ALL SELECT 'google_source', count(*)::BIGINT FROM google_ads
UNION ALL SELECT 'tiktok_source', count(*)::BIGINT FROM tiktok_ads
""")

CHECK_RECONCILIATION_SQL = with_mart(", " + _EXPORT_FACTS_SQL + """
, m AS (SELECT platform, sum(spend::DECIMAL(24,6)) AS total_spend, sum(impressions)::BIGINT AS total_impressions,
               sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions
        FROM mart GROUP BY platform),
  s AS (SELECT platform, sum(spend::DECIMAL(24,6)) AS source_spend, sum(impressions)::BIGINT AS source_impressions,
               sum(clicks)::BIGINT AS source_clicks, sum(conversions)::BIGINT AS source_conversions
        FROM facts GROUP BY platform)
SELECT s.platform, total_spend::DOUBLE AS total_spend, total_impressions, total_clicks, total_conversions,
       source_spend::DOUBLE AS source_spend, source_impressions, source_clicks, source_conversions,
       coalesce(round(total_spend, 2) = round(source_spend, 2) AND total_impressions = source_impressions
                AND total_clicks = source_clicks AND total_conversions = source_conversions, false) AS matches
FROM s LEFT JOIN m ON s.platform = m.platform
""")

CHECK_REQUIRED_NULLS_SQL = "WITH " + _EXPORT_FACTS_SQL + """
SELECT count_if(date IS NULL)::BIGINT AS null_dates, count_if(platform IS NULL)::BIGINT AS null_platforms,
       count_if(campaign_id IS NULL)::BIGINT AS null_campaign_ids,
       count_if(impressions IS NULL)::BIGINT AS null_impressions, count_if(clicks IS NULL)::BIGINT AS null_clicks,
       count_if(spend IS NULL)::BIGINT AS null_spend, count_if(conversions IS NULL)::BIGINT AS null_conversions
FROM facts
"""

CHECK_CTR_CONSISTENCY_SQL = with_mart("""
SELECT platform, date, campaign_id, ctr AS computed_ctr, clicks / nullif(impressions, 0)::DOUBLE AS verified_ctr,
       abs(ctr - clicks / nullif(impressions, 0)::DOUBLE) AS diff
FROM mart WHERE abs(ctr - clicks / nullif(impressions, 0)::DOUBLE) > 0.0001
""")

CHECK_SOURCE_CTR_DRIFT_SQL = """
SELECT date, campaign_id, ad_group_id, exported_at, ctr AS reported_ctr,
       clicks / impressions::DOUBLE AS verified_ctr, abs(ctr - clicks / impressions::DOUBLE) AS diff
FROM google_ads
WHERE ctr IS NOT NULL AND clicks IS NOT NULL AND impressions IS NOT NULL AND impressions > 0
  AND abs(ctr - clicks / impressions::DOUBLE) > 0.0001
"""

CHECK_DUPLICATE_GRAIN_SQL = "WITH " + _EXPORT_FACTS_SQL + """
SELECT platform, date, campaign_id, ad_group_id, count(*)::BIGINT AS row_count,
       count(DISTINCT exported_at)::BIGINT AS export_count, min(exported_at) AS first_export,
       max(exported_at) AS last_export
FROM facts GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _EXPORT_FACTS_SQL + """
, g AS (SELECT platform, (CAST(timezone('UTC', exported_at) AS DATE) - date)::BIGINT AS lag_days,
               count(*)::BIGINT AS row_count
        FROM facts GROUP BY 1, 2)
SELECT platform, lag_days, row_count, row_count / sum(row_count) OVER (PARTITION BY platform)::DOUBLE AS share
FROM g
"""

DATASET_PROFILE_SQL = with_mart("""
SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT platform)::BIGINT AS platforms,
       count(DISTINCT (platform, campaign_id))::BIGINT AS campaigns,
       count(DISTINCT (platform, ad_group_id))::BIGINT AS ad_groups, count(*)::BIGINT AS rows
FROM mart
""")

_CURRENT_MART_SQL = """
, cur AS (
  SELECT * FROM mart
  QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1)
"""

RESTATEMENT_IMPACT_SQL = with_mart(_CURRENT_MART_SQL + """
, a AS (SELECT platform, date, count(*)::BIGINT AS rows_all, sum(spend::DECIMAL(24,6)) AS spend_all,
               sum(conversions)::BIGINT AS conversions_all FROM mart GROUP BY 1, 2),
  c AS (SELECT platform, date, count(*)::BIGINT AS rows_current, sum(spend::DECIMAL(24,6)) AS spend_current,
               sum(conversions)::BIGINT AS conversions_current FROM cur GROUP BY 1, 2)
SELECT a.platform, a.date, rows_all, coalesce(rows_current, 0)::BIGINT AS rows_current,
       spend_all::DOUBLE AS spend_all, spend_current::DOUBLE AS spend_current, conversions_all,
       conversions_current, (spend_all - spend_current)::DOUBLE AS spend_excess,
       (conversions_all - conversions_current)::BIGINT AS conversions_excess
FROM a LEFT JOIN c ON a.platform = c.platform AND a.date = c.date
""")

CAMPAIGN_NAME_HISTORY_SQL = with_mart("""
, g AS (SELECT platform, campaign_id, campaign_name, min(date) AS first_date, max(date) AS last_date,
               count(*)::BIGINT AS rows FROM mart GROUP BY 1, 2, 3),
  n AS (SELECT *, count(*) OVER (PARTITION BY platform, campaign_id)::BIGINT AS names FROM g)
SELECT * FROM n WHERE names >= 2
""")
