"""Alert on overspent campaign weeks while export rows arrive.

Each micro-batch stores its rows' versions, then replays all versions of the
campaign weeks it touched in the order of their export, and stores what that says
about these weeks: an alert, or that there is none. A batch replayed after a stop
writes over its own folders, so neither batching, arrival order nor restarts
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.functions.dates import week_start
from adlift.operators.history import overspend_alerts
from adlift.operators.planning import CAMPAIGN, weekly_budgets
from adlift.sources.schemas import MART_KEY
from adlift.sources.sinks import table_exists
from adlift.streaming.ingest import tagged_union, with_trigger

WEEK = (*CAMPAIGN, "week_start")
ALERTS_SCHEMA = (
    "platform string, campaign_id string, week_start date, budget double, alert_at timestamp, known_spend double, batch long"
)


def start_overspend_alerts(streams: dict, budgets: DataFrame, root: str, available_now: bool = True):
    """Start alerting; versions, alerts and progress are kept under ``root``."""
    versions, alerts = f"{root}/versions", f"{root}/alerts"

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where("reason IS NULL").select(*MART_KEY, "exported_at", "spend", "conversions", week_start("date").alias("week_start"))
        rows.write.mode("overwrite").partitionBy("week_start").parquet(f"{versions}/batch={batch_id}")
        new = spark.read.schema(rows.schema).parquet(f"{versions}/batch={batch_id}")
        touched = new.select(*WEEK).distinct()
        # Weeks are few; they prune the stored versions' folders.
        weeks = [r["week_start"] for r in new.select("week_start").distinct().collect()]
        stored = spark.read.schema(rows.schema).option("basePath", versions).parquet(f"{versions}/batch=*")
        stored = stored.where(F.col("week_start").isin(weeks)) if weeks else stored.limit(0)
        found = overspend_alerts(stored.join(touched, [*WEEK], "left_semi"), weekly_budgets(budgets))
        touched.join(found, [*WEEK], "left").write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    writer = tagged_union(streams).writeStream.foreachBatch(check_batch).option("checkpointLocation", f"{root}/_checkpoint")
    return with_trigger(writer, available_now).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts in force: what the last batch that touched a campaign week says about it."""
    if not table_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERTS_SCHEMA).drop("batch")
    stored = spark.read.schema(ALERTS_SCHEMA).parquet(f"{root}/alerts")
    latest = stored.groupBy(*WEEK).agg(F.max_by(F.struct("budget", "alert_at", "known_spend"), "batch").alias("last"))
    return latest.select(*WEEK, "last.*").where("alert_at IS NOT NULL")
