"""Composed jobs: the nightly refresh, the dashboard refresh and the insight report.

What several steps need is computed once and stored: the nightly refresh's mart
and the dashboard's sums per campaign and day. A lost executor recomputes at most
the step it was running. Independent writes run side by side from several driver
threads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.operators import dashboard, insights, quality, scenarios, views
from adlift.operators.mart import build_mart
from adlift.plans.common import (
    load_cpa_targets,
    load_exports,
    load_reallocation_scenarios,
    load_scale_scenarios,
)
from adlift.session import materialize, run_concurrently
from adlift.sources import published_views, sinks, staging


def _record_count(stored: DataFrame, name: str, path: str, label: str) -> DataFrame:
    counted = stored.agg(F.count("*").alias("records"))
    return counted.select(F.lit(name).alias(label), F.lit(path).alias("path"), "records")


def _record_counts(spark: SparkSession, written: dict, fmt: str, label: str) -> DataFrame:
    """One row per written data set: its name, folder and number of records (one job)."""
    parts = [_record_count(spark.read.format(fmt).load(path), name, path, label) for name, path in written.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_dashboard(spark: SparkSession, u: DataFrame, out: str) -> DataFrame:
    """Write every dashboard data set as JSON records under ``out``.

    The mart is scanned once, into sums per campaign and day that all data sets share.
    """
    u = materialize(dashboard.campaign_days(u), "campaign-days")
    written = {name: f"{out}/{name}" for name in dashboard.DASHBOARD_DATASETS}
    run_concurrently(
        {
            name: (lambda build=build, path=written[name]: sinks.write_json_feed(build(u), path))
            for name, build in dashboard.DASHBOARD_DATASETS.items()
        }
    )
    return _record_counts(spark, written, "json", "dataset")


def run_nightly_refresh(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load exports to staging, quarantine invalid rows, rebuild the mart, merge the
    current mart, run the checks, publish the views and refresh the dashboard."""
    exports = load_exports(spark, data_dir)
    mart_path = f"{root}/mart"
    current_path = f"{root}/current_mart"
    loaded = run_concurrently(
        {
            "staging": lambda: staging.load_staging_tables(spark, exports, f"{root}/staging"),
            "quarantine": lambda: staging.write_quarantine(exports, f"{root}/quarantine"),
            "mart": lambda: sinks.write_mart(build_mart(exports), mart_path),
            "current": lambda: sinks.merge_into_mart(build_mart(exports, keep_exported_at=True), current_path),
        }
    )
    quarantine = loaded["quarantine"]
    mart = sinks.read_mart(spark, mart_path)
    checks = {
        "check_row_counts": quality.check_row_counts(mart, exports),
        "check_reconciliation": quality.check_reconciliation(mart, exports),
        "check_required_nulls": quality.check_required_nulls(exports),
        "check_ctr_consistency": quality.check_ctr_consistency(mart),
        "check_duplicate_grain": quality.check_duplicate_grain(exports),
    }
    written = {f"quarantine_{p}": path for p, path in quarantine.items()}
    written["mart"] = mart_path
    check_paths = {name: f"{root}/checks/{name}" for name in checks}
    tasks = {
        name: (lambda df=df, path=check_paths[name]: df.write.mode("overwrite").parquet(path))
        for name, df in checks.items()
    }
    tasks["views"] = lambda: published_views.register_views(spark, mart_path)
    tasks["dashboard"] = lambda: refresh_dashboard(spark, mart, f"{root}/dashboard")
    feeds = run_concurrently(tasks, workers=8)["dashboard"]
    written.update(check_paths)
    steps = _record_counts(spark, written, "parquet", "step")
    steps = steps.unionByName(_record_count(loaded["current"], "current_mart", current_path, "step"))
    return steps.unionByName(feeds.withColumnRenamed("dataset", "step"))


def _finding(df: DataFrame, number: int, topic: str, subject, metrics: dict) -> DataFrame:
    """Long rows (finding, topic, subject, metric, value) from a result DataFrame."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), c.cast("double").alias("value")) for m, c in metrics.items()])
    return df.select(
        F.lit(number).cast("long").alias("finding"),
        F.lit(topic).alias("topic"),
        subject.cast("string").alias("subject"),
        F.explode(cells).alias("c"),
    ).select("finding", "topic", "subject", "c.metric", "c.value")


def build_insight_report(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The twelve findings as one long table: finding, topic, subject, metric, value.

    Each finding scans just its own columns of the mart stored at ``location``
    or, when none is named, of the exports; no copy of the mart is written.
    """
    u = sinks.read_mart(spark, location) if location else build_mart(load_exports(spark, data_dir))
    c = F.col
    quadrants = views.campaign_quadrant(u)
    parts = [
        _finding(insights.allocation_gap_report(u), 1, "allocation gap", c("platform"),
                 {"spend_share_pct": c("spend_share_pct"), "conv_share_pct": c("conv_share_pct"),
                  "gap_pp": c("gap_pp"), "cpa": c("cpa")}),
        _finding(insights.quadrant_summary(quadrants), 2, "campaign quadrants", c("quadrant"),
                 {"campaigns": c("campaigns"), "spend_share": c("spend_share"), "conv_share": c("conv_share")}),
        _finding(scenarios.quadrant_reallocation(quadrants, load_scale_scenarios(spark, data_dir)), 2,
                 "scale reallocation", c("scenario_id"), {"cpa_change": c("cpa_change")}),
        _finding(insights.halo_correlation(u), 3, "halo effect", c("lag"), {"r": c("r"), "pairs": c("pairs")}),
        _finding(insights.quality_score_leverage(u), 4, "quality score", c("quality_score"),
                 {"cpa": c("cpa"), "cpa_change": c("cpa_change"), "mean_change": c("mean_change")}),
        _finding(scenarios.cpa_target_savings(u, load_cpa_targets(spark, data_dir))
                 .groupBy("target_cpa").agg(F.sum("saving").alias("saving")), 4,
                 "cpa target savings", c("target_cpa"), {"saving": c("saving")}),
        _finding(insights.spend_elasticity(u).agg(
                    F.count_if(c("diminishing")).alias("diminishing"), F.avg("elasticity").alias("mean_elasticity")),
                 5, "spend elasticity", F.lit("all campaigns"),
                 {"diminishing_campaigns": c("diminishing"), "mean_elasticity": c("mean_elasticity")}),
        _finding(insights.impression_share_headroom(u).agg(F.first("total_extra").alias("total_extra")), 6,
                 "impression share headroom", F.lit("google"), {"extra_conversions": c("total_extra")}),
        _finding(insights.video_funnel_lift(u), 7, "video funnel", c("campaign_name"),
                 {"completion_lift": c("completion_lift"), "cpv_lift": c("cpv_lift")}),
        _finding(insights.signal_correlation(u), 8, "engagement signals", c("signal"), {"r": c("r"), "rank": c("rank")}),
        _finding(insights.frequency_fatigue(u), 9, "frequency fatigue", c("bin_start"),
                 {"rows": c("rows"), "mean_cpa": c("mean_cpa"), "mean_ctr": c("mean_ctr")}),
        _finding(insights.period_growth(u), 10, "period growth", c("last_week"),
                 {"spend_change": c("spend_change"), "conversions_change": c("conversions_change"),
                  "cpa_change": c("cpa_change")}),
        _finding(insights.weekday_efficiency(u), 11, "weekday efficiency", c("day_name"),
                 {"cpa": c("cpa"), "cpa_rank": c("cpa_rank"), "spread": c("spread")}),
        _finding(scenarios.budget_reallocation(u, load_reallocation_scenarios(spark, data_dir))
                 .where(c("role") == "total"), 12, "budget reallocation", c("scenario_id"),
                 {"conversions_before": c("conversions_before"), "conversions_after": c("conversions_after"),
                  "cpa_after": c("cpa_after")}),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
