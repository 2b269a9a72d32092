"""Streaming jobs over newly delivered export files.

* ``start_ingest`` adds each micro-batch's valid rows to the mart, beside what is
  stored there, and its invalid rows to the quarantine. A batch replayed after a
  stop replaces what it wrote before, so every row lands exactly once.
* ``start_upsert`` merges each micro-batch into the current mart with the
  latest-export-wins merge. The merge is idempotent and order-free, so a
  batch replayed after a failure changes nothing.
* ``start_daily_summary`` does the same merge and then recomputes the daily
  channel summary only for the (platform, week) partitions the batch touched.
* ``start_arrival_monitor`` counts deliveries per platform and UTC hour of
  ``exported_at``. Nothing is dropped for lateness, and the state holds one
  row per platform and hour, so it grows with time, not with data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.functions.dates import utc_date, week_start
from adlift.functions.metrics import as_double, money_sum
from adlift.operators.mart import missing_required, normalize
from adlift.operators.views import daily_channel_summary
from adlift.sources.exports import conform
from adlift.sources.schemas import LAYOUTS, MART_SCHEMA
from adlift.sources.sinks import (
    add_load,
    merge_into_mart,
    read_current_mart,
    read_current_weeks,
    read_mart,
    table_exists,
)

QUARANTINE_COLUMNS = ("platform", "date", "campaign_id", "ad_group_id", "exported_at", "reason", "export_row")


# Export files in one micro-batch, so that a long backlog is worked off in steps that fit the cluster.
FILES_PER_BATCH = 256


def export_stream(spark: SparkSession, path: str, platform: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of export files as they are delivered to ``path`` (a folder or a glob).

    Files already there must have the declared columns in order; otherwise the
    stream does not start.
    """
    if table_exists(spark, path):
        conform(spark.read.parquet(path), LAYOUTS[platform].schema, f"{platform} export")
    reader = spark.readStream.schema(LAYOUTS[platform].schema)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def tagged_rows(export: DataFrame, platform: str) -> DataFrame:
    """Export rows in mart columns plus ``exported_at``, ``reason`` (NULL for a valid
    row) and ``export_row`` (the whole export row as JSON, kept for invalid rows)."""
    layout = LAYOUTS[platform]
    reason = missing_required(platform)
    tagged = export.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json(F.struct(*[F.col(c) for c in layout.columns]))).alias("export_row"),
    )
    return normalize(tagged, platform, keep_exported_at=True, carry=("reason", "export_row"))


def with_trigger(writer, available_now: bool):
    """Process what is available and stop, or keep running once a minute."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def tagged_union(streams: dict) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [tagged_rows(s, p) for p, s in streams.items()])


def start_ingest(streams: dict, mart_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Start adding valid rows to the mart and invalid rows to the quarantine.

    Each micro-batch is one load of the mart, named by the stream's id and the
    batch's number; building the mart anew replaces them all.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        add_load(batch.where(F.col("reason").isNull()), mart_path, f"{stream_id}-{batch_id}")
        _write_quarantine_batch(batch.where(F.col("reason").isNotNull()), quarantine_path, batch_id)

    writer = tagged_union(streams).writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def _write_quarantine_batch(invalid: DataFrame, quarantine_path: str, batch_id: int) -> None:
    # One folder per micro-batch, overwritten when a batch is replayed, so a
    # restart never duplicates quarantined rows.
    invalid.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")


def start_upsert(
    streams: dict,
    current_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_week: int | None = None,
    available_now: bool = True,
):
    """Start merging each micro-batch into the current mart (latest export wins)."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where(F.col("reason").isNull()).drop("reason", "export_row")
            merge_into_mart(valid, current_path, files_per_week)
            _write_quarantine_batch(batch.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = tagged_union(streams).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def refresh_summary(spark: SparkSession, current_path: str, touched: list, summary_path: str) -> None:
    """Recompute the daily channel summary of the touched (platform, week)
    partitions of the current mart and replace just those summary partitions."""
    days = read_current_weeks(spark, current_path, touched)
    (
        daily_channel_summary(days)
        .withColumn("week", week_start("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("platform", "week")
        .parquet(summary_path)
    )


def start_daily_summary(
    streams: dict,
    current_path: str,
    summary_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start keeping the daily channel summary of the current mart up to date."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            valid = batch.where(F.col("reason").isNull()).drop("reason", "export_row")
            touched = [
                (r["platform"], r["week"])
                for r in valid.select("platform", week_start("date").alias("week")).distinct().collect()
            ]
            if touched:
                merge_into_mart(valid, current_path)
                refresh_summary(spark, current_path, touched, summary_path)
            _write_quarantine_batch(batch.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = tagged_union(streams).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


SUMMARY_COLUMNS = (
    "date", "platform", "impressions", "clicks", "spend", "conversions", "ctr", "cpc", "cpa", "cvr",
    "video_views", "conversion_value", "likes", "shares", "comments",
)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The stored summary; empty before the first valid row."""
    if not table_exists(spark, summary_path):
        return daily_channel_summary(spark.createDataFrame([], MART_SCHEMA)).select(*SUMMARY_COLUMNS)
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)


def arrivals(streams: dict) -> DataFrame:
    """Every export row (valid or not) as platform, date, exported_at and spend."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            s.select(
                F.lit(p).alias("platform"),
                "date",
                "exported_at",
                F.col(LAYOUTS[p].spend).alias("spend"),
            )
            for p, s in streams.items()
        ],
    )


def hourly_arrivals(rows: DataFrame) -> DataFrame:
    """Per platform and UTC hour of delivery: rows, rows two or more days late, and spend."""
    late = F.datediff(utc_date("exported_at"), F.col("date")) >= 2
    g = rows.groupBy("platform", F.window("exported_at", "1 hour").alias("w")).agg(
        F.count("*").alias("row_count"),
        F.count_if(late).alias("late_rows"),
        money_sum("spend").alias("spend"),
    )
    return g.select(
        "platform",
        F.col("w.start").alias("window_start"),
        "row_count",
        "late_rows",
        as_double("spend").alias("spend"),
    )


def start_arrival_monitor(streams: dict, monitor_path: str, checkpoint: str, available_now: bool = True):
    """Start the hourly delivery monitor; each trigger rewrites the (small) result table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(monitor_path)

    writer = (
        hourly_arrivals(arrivals(streams))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now).start()


def run_to_end(queries) -> None:
    """Wait until each query has processed all data available when it started."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_stream_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return read_mart(spark, mart_path)


def read_stream_current(spark: SparkSession, current_path: str) -> DataFrame:
    return read_current_mart(spark, current_path)
