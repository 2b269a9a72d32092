"""Streaming jobs run over the export files of a data folder until every
delivered row has been processed, then read back from their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.plans.common import EXPORT_TABLES, with_mart
from adlift.session import run_folder
from adlift.sources.schemas import PLATFORMS
from adlift.streaming import ingest


def export_streams(spark: SparkSession, data_dir: str, max_files_per_trigger: int = ingest.FILES_PER_BATCH) -> dict:
    """One file stream per export; the glob also matches a folder of part files."""
    base = data_dir.rstrip("/")
    return {
        p: ingest.export_stream(spark, f"{base}/{EXPORT_TABLES[p]}.parquet*", p, max_files_per_trigger)
        for p in PLATFORMS
    }


def stream_ingest_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add newly delivered rows to the mart under ``root`` and quarantine invalid ones."""
    root = root or run_folder(spark, "stream-ingest")
    query = ingest.start_ingest(
        export_streams(spark, data_dir), f"{root}/mart", f"{root}/quarantine", f"{root}/_checkpoints"
    )
    ingest.run_to_end(query)
    return ingest.read_stream_mart(spark, f"{root}/mart")


def stream_upsert_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream-upsert")
    query = ingest.start_upsert(
        export_streams(spark, data_dir), f"{root}/current_mart", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    ingest.run_to_end(query)
    return ingest.read_stream_current(spark, f"{root}/current_mart")


def stream_daily_channel_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream-summary")
    query = ingest.start_daily_summary(
        export_streams(spark, data_dir),
        f"{root}/current_mart",
        f"{root}/daily_channel_summary",
        f"{root}/quarantine",
        f"{root}/_checkpoint",
    )
    ingest.run_to_end(query)
    return ingest.read_summary(spark, f"{root}/daily_channel_summary")


def stream_arrival_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream-arrivals")
    query = ingest.start_arrival_monitor(export_streams(spark, data_dir), f"{root}/hourly", f"{root}/_checkpoint")
    ingest.run_to_end(query)
    return spark.read.parquet(f"{root}/hourly")



_CURRENT_SQL = """
, cur AS (
  SELECT * FROM mart
  QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1)
"""

STREAM_DAILY_CHANNEL_SUMMARY_SQL = with_mart(_CURRENT_SQL + """
, g AS (
  SELECT date, platform, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
         sum(video_views)::BIGINT AS video_views,
         sum(conversion_value::DECIMAL(24,6))::DOUBLE AS conversion_value,
         sum(likes)::BIGINT AS likes, sum(shares)::BIGINT AS shares, sum(comments)::BIGINT AS comments
  FROM cur GROUP BY date, platform)
SELECT date, platform, impressions, clicks, spend, conversions,
       clicks / nullif(impressions, 0)::DOUBLE AS ctr, spend / nullif(clicks, 0)::DOUBLE AS cpc,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, conversions / nullif(clicks, 0)::DOUBLE AS cvr,
       video_views, conversion_value, likes, shares, comments
FROM g
""")

STREAM_ARRIVAL_MONITOR_SQL = """
WITH a AS (
  SELECT 'facebook' AS platform, date, exported_at, spend FROM facebook_ads
  UNION ALL SELECT 'google', date, exported_at, cost FROM google_ads
  UNION ALL SELECT 'tiktok', date, exported_at, cost FROM tiktok_ads)
SELECT platform, date_trunc('hour', timezone('UTC', exported_at)) AS window_start, count(*)::BIGINT AS row_count,
       count_if(CAST(timezone('UTC', exported_at) AS DATE) - date >= 2)::BIGINT AS late_rows,
       sum(spend::DECIMAL(24,6))::DOUBLE AS spend
FROM a GROUP BY 1, 2
"""
