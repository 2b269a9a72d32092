"""Jobs that read, load, build, merge and publish the mart."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.functions.metrics import as_double, money_sum
from adlift.operators.mart import build_mart, has_required
from adlift.plans.common import EXPORT_TABLES, load_exports, table_path, with_mart
from adlift.plans.refresh import run_nightly_refresh
from adlift.session import run_folder
from adlift.sources import exports as export_readers
from adlift.sources import published_views, sinks, staging


def read_facebook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_readers.read_facebook_export(spark, table_path(data_dir, EXPORT_TABLES["facebook"]))


def read_google_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_readers.read_google_export(spark, table_path(data_dir, EXPORT_TABLES["google"]))


def read_tiktok_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_readers.read_tiktok_export(spark, table_path(data_dir, EXPORT_TABLES["tiktok"]))


def load_staging_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every export into its staging table under ``root``, refusing an export with a NULL required value."""
    return staging.load_staging_tables(spark, load_exports(spark, data_dir), root or run_folder(spark, "staging"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each export's invalid rows (all export columns and the reason) to its
    quarantine table under ``root``, its other rows to a loadable table beside it,
    and return the quarantined rows' platform, keys, export time and reason."""
    exports = load_exports(spark, data_dir)
    paths = staging.write_quarantine(exports, root or run_folder(spark, "quarantine"))
    stored = {p: spark.read.parquet(path) for p, path in paths.items()}
    return staging.quarantined_rows_from_stored(stored)


def build_unified_mart(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the mart from the exports, store it at ``location`` (replacing it) and return the stored table."""
    location = location or run_folder(spark, "mart")
    sinks.write_mart(build_mart(load_exports(spark, data_dir)), location)
    return sinks.read_mart(spark, location)


def upsert_unified_mart(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge every valid export row into the current mart at ``location`` and return it."""
    incoming = build_mart(load_exports(spark, data_dir), keep_exported_at=True)
    return sinks.merge_into_mart(incoming, location or run_folder(spark, "current-mart"))


DELIVERY_LOG = (
    "run long, delivered_rows long, invalid_rows long, inserted_keys long, updated_keys long,"
    " mart_rows long, mart_spend double, mart_conversions long"
)


def merge_deliveries(spark: SparkSession, deliveries: Iterable[dict], location: str) -> DataFrame:
    """Merge deliveries one after the other into the current mart at ``location``.

    Each delivery maps platforms to export rows. Returns one row per run: what was
    delivered, what it changed, and the mart's totals after it.
    """
    log = []
    for run, exports in enumerate(deliveries, 1):
        counts = [df.agg(F.count("*").alias("n"), F.count_if(~has_required(p)).alias("invalid")) for p, df in exports.items()]
        delivered = reduce(DataFrame.unionByName, counts).agg(F.sum("n"), F.sum("invalid")).first()
        changes = sinks.merge_delivery(build_mart(exports, keep_exported_at=True), location)
        totals = sinks.read_current_mart(spark, location).agg(
            F.count("*"), F.coalesce(as_double(money_sum("spend")), F.lit(0.0)), F.coalesce(F.sum("conversions"), F.lit(0))
        )
        log.append((run, *delivered, changes["inserted_keys"], changes["updated_keys"], *totals.first()))
    return spark.createDataFrame(log, DELIVERY_LOG)


def load_csv_exports(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the mart from the CSV exports in ``data_dir``, which lack ``exported_at``, and store it at ``location``.

    Quoted fields may hold line breaks. A header that differs from the declared
    columns, or a value that cannot be read as its type, stops the load.
    """
    location = location or run_folder(spark, "mart-from-csv")
    exports = {
        p: export_readers.read_export(spark, table_path(data_dir, table, "csv"), p, "csv", has_exported_at=False, line_breaks=True)
        for p, table in EXPORT_TABLES.items()
    }
    sinks.write_mart(build_mart(exports), location)
    return sinks.read_mart(spark, location)


def export_unified_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the mart as CSV under ``path`` and return the files read back with the mart's schema."""
    path = path or run_folder(spark, "mart-csv")
    sinks.export_csv(build_mart(load_exports(spark, data_dir)), path)
    return sinks.read_csv_mart(spark, path)


def register_views(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the analysis views for SQL users over the mart stored at ``location``, or else one built for them."""
    if not location:
        location = run_folder(spark, "mart")
        sinks.write_mart(build_mart(load_exports(spark, data_dir)), location)
    return published_views.register_views(spark, location)


def nightly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load, quarantine, build and merge the mart, run the checks, publish views and feeds."""
    return run_nightly_refresh(spark, data_dir, root or run_folder(spark, "nightly"))


_MART_COLUMNS_SQL = (
    "date, platform, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions, clicks, spend,"
    " conversions, ctr, cpc, cpa, cvr, video_views, engagement_rate, reach, frequency, conversion_value,"
    " quality_score, search_impression_share, video_watch_25, video_watch_50, video_watch_75, video_watch_100,"
    " likes, shares, comments"
)

READ_FACEBOOK_EXPORT_SQL = "SELECT * FROM facebook_ads"
READ_GOOGLE_EXPORT_SQL = "SELECT * FROM google_ads"
READ_TIKTOK_EXPORT_SQL = "SELECT * FROM tiktok_ads"

BUILD_UNIFIED_MART_SQL = with_mart(f"\nSELECT {_MART_COLUMNS_SQL} FROM mart\n")
EXPORT_UNIFIED_CSV_SQL = BUILD_UNIFIED_MART_SQL

UPSERT_UNIFIED_MART_SQL = with_mart(f"""
SELECT {_MART_COLUMNS_SQL}, exported_at FROM mart
QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1
""")

QUARANTINE_INVALID_ROWS_SQL = """
SELECT 'facebook' AS platform, date, campaign_id, ad_set_id AS ad_group_id, exported_at,
       concat_ws(',', CASE WHEN date IS NULL THEN 'date' END, CASE WHEN campaign_id IS NULL THEN 'campaign_id' END,
                 CASE WHEN campaign_name IS NULL THEN 'campaign_name' END, CASE WHEN ad_set_id IS NULL THEN 'ad_group_id' END,
                 CASE WHEN ad_set_name IS NULL THEN 'ad_group_name' END, CASE WHEN impressions IS NULL THEN 'impressions' END,
                 CASE WHEN clicks IS NULL THEN 'clicks' END, CASE WHEN spend IS NULL THEN 'spend' END,
                 CASE WHEN conversions IS NULL THEN 'conversions' END) AS reason
FROM facebook_ads
WHERE date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR ad_set_id IS NULL OR ad_set_name IS NULL
   OR impressions IS NULL OR clicks IS NULL OR spend IS NULL OR conversions IS NULL
UNION ALL
SELECT 'google', date, campaign_id, ad_group_id, exported_at,
       concat_ws(',', CASE WHEN date IS NULL THEN 'date' END, CASE WHEN campaign_id IS NULL THEN 'campaign_id' END,
                 CASE WHEN campaign_name IS NULL THEN 'campaign_name' END, CASE WHEN ad_group_id IS NULL THEN 'ad_group_id' END,
                 CASE WHEN ad_group_name IS NULL THEN 'ad_group_name' END, CASE WHEN impressions IS NULL THEN 'impressions' END,
                 CASE WHEN clicks IS NULL THEN 'clicks' END, CASE WHEN cost IS NULL THEN 'spend' END,
                 CASE WHEN conversions IS NULL THEN 'conversions' END)
FROM google_ads
WHERE date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR ad_group_id IS NULL OR ad_group_name IS NULL
   OR impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL
UNION ALL
SELECT 'tiktok', date, campaign_id, adgroup_id, exported_at,
       concat_ws(',', CASE WHEN date IS NULL THEN 'date' END, CASE WHEN campaign_id IS NULL THEN 'campaign_id' END,
                 CASE WHEN campaign_name IS NULL THEN 'campaign_name' END, CASE WHEN adgroup_id IS NULL THEN 'ad_group_id' END,
                 CASE WHEN adgroup_name IS NULL THEN 'ad_group_name' END, CASE WHEN impressions IS NULL THEN 'impressions' END,
                 CASE WHEN clicks IS NULL THEN 'clicks' END, CASE WHEN cost IS NULL THEN 'spend' END,
                 CASE WHEN conversions IS NULL THEN 'conversions' END)
FROM tiktok_ads
WHERE date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR adgroup_id IS NULL OR adgroup_name IS NULL
   OR impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL
"""


_REQUIRED_NULL_SQL = {
    "facebook": "date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR ad_set_id IS NULL"
    " OR ad_set_name IS NULL OR impressions IS NULL OR clicks IS NULL OR spend IS NULL OR conversions IS NULL",
    "google": "date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR ad_group_id IS NULL"
    " OR ad_group_name IS NULL OR impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL",
    "tiktok": "date IS NULL OR campaign_id IS NULL OR campaign_name IS NULL OR adgroup_id IS NULL"
    " OR adgroup_name IS NULL OR impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL",
}

LOAD_STAGING_TABLES_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS platform, count(*)::BIGINT AS source_rows, count_if({cond})::BIGINT AS null_rows "
    f"FROM {p}_ads"
    for p, cond in _REQUIRED_NULL_SQL.items()
) + """)
SELECT platform, source_rows, null_rows, CASE WHEN null_rows > 0 THEN 0 ELSE source_rows END::BIGINT AS loaded_rows,
       null_rows > 0 AS refused
FROM c
"""

REGISTER_VIEWS_SQL = """
SELECT * FROM (VALUES
  ('v_daily_channel_summary', 'daily_channel_summary'), ('v_campaign_performance', 'campaign_performance'),
  ('v_platform_summary', 'platform_summary'), ('v_weekly_trend', 'weekly_trend'),
  ('v_tiktok_video_funnel', 'video_funnel'), ('v_campaign_quadrant', 'campaign_quadrant'),
  ('v_weekly_momentum', 'weekly_momentum'), ('v_day_of_week', 'day_of_week'),
  ('v_google_quality_score', 'quality_score_impact'), ('v_allocation_gap', 'allocation_gap'),
  ('v_halo_daily', 'halo_daily')) t(view_name, query)
"""
