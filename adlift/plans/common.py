"""Loading the exports of a data folder, and the mart in SQL for cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators.mart import build_mart, current_mart
from adlift.sources.exports import (
    read_budgets,
    read_cpa_targets,
    read_export,
    read_reallocation_scenarios,
    read_scale_scenarios,
)
from adlift.sources.schemas import PLATFORMS

EXPORT_TABLES = {p: f"{p}_ads" for p in PLATFORMS}


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


# Session settings that tell every job how the exports in its data folder are stored.
EXPORT_FORMAT = "spark.adlift.exports.format"
EXPORT_HAS_EXPORTED_AT = "spark.adlift.exports.hasExportedAt"
EXPORT_LINE_BREAKS = "spark.adlift.exports.lineBreaks"


def load_exports(spark: SparkSession, data_dir: str, platforms=PLATFORMS, fmt: str | None = None) -> dict:
    """Typed scans of the platform exports in ``data_dir``, keyed by platform.

    ``fmt`` is ``parquet`` (``<platform>_ads.parquet``) or ``csv``
    (``<platform>_ads.csv``, a file or a folder of files with a header). When
    omitted, the session setting ``spark.adlift.exports.format`` decides, else
    it is ``parquet``. ``spark.adlift.exports.hasExportedAt=false`` reads exports
    without their last column, ``spark.adlift.exports.lineBreaks=true`` CSV whose
    fields hold line breaks.
    """
    fmt = fmt or spark.conf.get(EXPORT_FORMAT, "parquet")
    has_exported_at = spark.conf.get(EXPORT_HAS_EXPORTED_AT, "true") == "true"
    line_breaks = spark.conf.get(EXPORT_LINE_BREAKS, "false") == "true"
    return {
        p: read_export(spark, table_path(data_dir, EXPORT_TABLES[p], fmt), p, fmt, has_exported_at, line_breaks)
        for p in platforms
    }


def load_mart(spark: SparkSession, data_dir: str, platforms=PLATFORMS) -> DataFrame:
    """The mart over the exports in ``data_dir``, built lazily (projections and a union)."""
    return build_mart(load_exports(spark, data_dir, platforms))


def load_current_mart(spark: SparkSession, data_dir: str, platforms=PLATFORMS) -> DataFrame:
    """The merged mart (latest export per ad group and day) over ``data_dir``."""
    return current_mart(load_exports(spark, data_dir, platforms))


def load_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_budgets(spark, table_path(data_dir, "budgets"))


def load_cpa_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cpa_targets(spark, table_path(data_dir, "cpa_targets"))


def load_reallocation_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reallocation_scenarios(spark, table_path(data_dir, "reallocation_scenarios"))


def load_scale_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scale_scenarios(spark, table_path(data_dir, "scale_scenarios"))


# DuckDB statement of the mart over views named facebook_ads, google_ads and
# tiktok_ads; the SQL cross-checks of the jobs start from it.
UNIFIED_MART_SQL = """
mart AS (
  SELECT date, 'facebook' AS platform, campaign_id, campaign_name,
         ad_set_id AS ad_group_id, ad_set_name AS ad_group_name,
         impressions, clicks, spend, conversions,
         clicks / nullif(impressions, 0)::DOUBLE AS ctr,
         spend / nullif(clicks, 0)::DOUBLE AS cpc,
         spend / nullif(conversions, 0)::DOUBLE AS cpa,
         conversions / nullif(clicks, 0)::DOUBLE AS cvr,
         video_views, engagement_rate, reach, frequency,
         NULL::DOUBLE AS conversion_value, NULL::BIGINT AS quality_score,
         NULL::DOUBLE AS search_impression_share,
         NULL::BIGINT AS video_watch_25, NULL::BIGINT AS video_watch_50,
         NULL::BIGINT AS video_watch_75, NULL::BIGINT AS video_watch_100,
         NULL::BIGINT AS likes, NULL::BIGINT AS shares, NULL::BIGINT AS comments,
         exported_at
  FROM facebook_ads
  WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
    AND ad_set_id IS NOT NULL AND ad_set_name IS NOT NULL AND impressions IS NOT NULL
    AND clicks IS NOT NULL AND spend IS NOT NULL AND conversions IS NOT NULL
  UNION ALL
  SELECT date, 'google', campaign_id, campaign_name, ad_group_id, ad_group_name,
         impressions, clicks, cost, conversions,
         clicks / nullif(impressions, 0)::DOUBLE, cost / nullif(clicks, 0)::DOUBLE,
         cost / nullif(conversions, 0)::DOUBLE, conversions / nullif(clicks, 0)::DOUBLE,
         NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE,
         conversion_value, quality_score, search_impression_share,
         NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT,
         NULL::BIGINT, NULL::BIGINT, NULL::BIGINT,
         exported_at
  FROM google_ads
  WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
    AND ad_group_id IS NOT NULL AND ad_group_name IS NOT NULL AND impressions IS NOT NULL
    AND clicks IS NOT NULL AND cost IS NOT NULL AND conversions IS NOT NULL
  UNION ALL
  SELECT date, 'tiktok', campaign_id, campaign_name, adgroup_id, adgroup_name,
         impressions, clicks, cost, conversions,
         clicks / nullif(impressions, 0)::DOUBLE, cost / nullif(clicks, 0)::DOUBLE,
         cost / nullif(conversions, 0)::DOUBLE, conversions / nullif(clicks, 0)::DOUBLE,
         video_views, NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE,
         NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE,
         video_watch_25, video_watch_50, video_watch_75, video_watch_100,
         likes, shares, comments,
         exported_at
  FROM tiktok_ads
  WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
    AND adgroup_id IS NOT NULL AND adgroup_name IS NOT NULL AND impressions IS NOT NULL
    AND clicks IS NOT NULL AND cost IS NOT NULL AND conversions IS NOT NULL
)"""


def with_mart(select_sql: str) -> str:
    """Prefix a statement with the mart (and optional further CTEs written as ', name AS (...)')."""
    return "WITH " + UNIFIED_MART_SQL + select_sql
