"""Data-quality checks over the exports and the mart.

Each check is an aggregate or a filter whose result is small on clean data;
none of them collects rows on the driver, so they run as ordinary Spark jobs
however large the exports are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.dates import utc_date
from adlift.functions.metrics import as_double, money, money_sum, ratio
from adlift.sources.schemas import LAYOUTS, MART_COLUMNS


def export_facts(exports: dict) -> DataFrame:
    """All export rows, valid or not, under mart names: platform, date, ids,
    base metrics and ``exported_at``. Repeats are kept."""
    parts = []
    for platform, df in exports.items():
        layout = LAYOUTS[platform]
        parts.append(
            df.select(
                F.lit(platform).alias("platform"),
                "date",
                "campaign_id",
                F.col(layout.ad_group_id).alias("ad_group_id"),
                "impressions",
                "clicks",
                F.col(layout.spend).alias("spend"),
                "conversions",
                "exported_at",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_row_counts(u: DataFrame, exports: dict) -> DataFrame:
    """Mart rows ('unified_total') beside every stored export row ('<platform>_source')."""
    parts = [u.agg(F.count("*").alias("row_count")).select(F.lit("unified_total").alias("check_name"), "row_count")]
    for platform, df in exports.items():
        parts.append(
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(f"{platform}_source").alias("check_name"), "row_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_reconciliation(u: DataFrame, exports: dict) -> DataFrame:
    """Per platform: the mart's base sums against all its export rows' sums.

    ``matches`` compares money rounded to cents; a missing side is a mismatch.
    """
    mart = u.groupBy("platform").agg(
        money_sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
    )
    source = export_facts(exports).groupBy("platform").agg(
        money_sum("spend").alias("source_spend"),
        F.sum("impressions").alias("source_impressions"),
        F.sum("clicks").alias("source_clicks"),
        F.sum("conversions").alias("source_conversions"),
    )
    joined = source.join(mart, "platform", "left")
    same = (
        (F.round("total_spend", 2) == F.round("source_spend", 2))
        & (F.col("total_impressions") == F.col("source_impressions"))
        & (F.col("total_clicks") == F.col("source_clicks"))
        & (F.col("total_conversions") == F.col("source_conversions"))
    )
    return joined.select(
        "platform",
        as_double("total_spend").alias("total_spend"),
        "total_impressions",
        "total_clicks",
        "total_conversions",
        as_double("source_spend").alias("source_spend"),
        "source_impressions",
        "source_clicks",
        "source_conversions",
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def check_required_nulls(exports: dict) -> DataFrame:
    """NULL counts of the columns every platform must report, before invalid rows are removed."""
    facts = export_facts(exports)
    return facts.agg(
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("platform").isNull()).alias("null_platforms"),
        F.count_if(F.col("campaign_id").isNull()).alias("null_campaign_ids"),
        F.count_if(F.col("impressions").isNull()).alias("null_impressions"),
        F.count_if(F.col("clicks").isNull()).alias("null_clicks"),
        F.count_if(F.col("spend").isNull()).alias("null_spend"),
        F.count_if(F.col("conversions").isNull()).alias("null_conversions"),
    )


def check_ctr_consistency(u: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Mart rows whose stored ctr differs from clicks / impressions by more than ``tolerance``."""
    verified = ratio("clicks", "impressions")
    return (
        u.select(
            "platform",
            "date",
            "campaign_id",
            F.col("ctr").alias("computed_ctr"),
            verified.alias("verified_ctr"),
        )
        .withColumn("diff", F.abs(F.col("computed_ctr") - F.col("verified_ctr")))
        .where(F.col("diff") > tolerance)
    )


def check_source_ctr_drift(google_export: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Google export rows whose reported ctr disagrees with their own clicks / impressions."""
    rows = google_export.where(
        F.col("ctr").isNotNull()
        & F.col("clicks").isNotNull()
        & F.col("impressions").isNotNull()
        & (F.col("impressions") > 0)
    )
    return (
        rows.select(
            "date",
            "campaign_id",
            "ad_group_id",
            "exported_at",
            F.col("ctr").alias("reported_ctr"),
            ratio("clicks", "impressions").alias("verified_ctr"),
        )
        .withColumn("diff", F.abs(F.col("reported_ctr") - F.col("verified_ctr")))
        .where(F.col("diff") > tolerance)
    )


def check_duplicate_grain(exports: dict) -> DataFrame:
    """Ad-group days delivered more than once, as exact repeats or as restatements."""
    # Counting distinct export times alone would shuffle first by key and time, then by key.
    return (
        export_facts(exports)
        .repartition("platform", "date", "campaign_id", "ad_group_id")
        .groupBy("platform", "date", "campaign_id", "ad_group_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("exported_at").alias("export_count"),
            F.min("exported_at").alias("first_export"),
            F.max("exported_at").alias("last_export"),
        )
        .where(F.col("row_count") > 1)
    )


def late_arrival_report(exports: dict) -> DataFrame:
    """Per platform, how many calendar days after the reporting date rows arrive (UTC)."""
    lag = F.datediff(utc_date("exported_at"), F.col("date")).cast("long")
    counts = (
        export_facts(exports)
        .groupBy("platform", lag.alias("lag_days"))
        .agg(F.count("*").alias("row_count"))
    )
    per_platform = Window.partitionBy("platform")
    return counts.withColumn("share", ratio("row_count", F.sum("row_count").over(per_platform)))


def dataset_profile(u: DataFrame) -> DataFrame:
    """One row: date range and distinct platforms, campaigns, ad groups, and rows."""
    return u.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("platform", "campaign_id").alias("campaigns"),
        F.count_distinct("platform", "ad_group_id").alias("ad_groups"),
        F.count("*").alias("rows"),
    )


def restatement_impact(u_all: DataFrame, u_current: DataFrame) -> DataFrame:
    """Per platform and day: totals of every loaded row against the latest-export mart.

    Both sides are aggregated to one row per (platform, date) before the join.
    """
    every = u_all.groupBy("platform", "date").agg(
        F.count("*").alias("rows_all"),
        money_sum("spend").alias("spend_all"),
        F.sum("conversions").alias("conversions_all"),
    )
    current = u_current.groupBy("platform", "date").agg(
        F.count("*").alias("rows_current"),
        money_sum("spend").alias("spend_current"),
        F.sum("conversions").alias("conversions_current"),
    )
    joined = every.join(current, ["platform", "date"], "left")
    return joined.select(
        "platform",
        "date",
        "rows_all",
        F.coalesce("rows_current", F.lit(0)).cast("long").alias("rows_current"),
        as_double("spend_all").alias("spend_all"),
        as_double("spend_current").alias("spend_current"),
        "conversions_all",
        "conversions_current",
        as_double(F.col("spend_all") - F.col("spend_current")).alias("spend_excess"),
        (F.col("conversions_all") - F.col("conversions_current")).alias("conversions_excess"),
    )


def campaign_name_history(u: DataFrame) -> DataFrame:
    """Campaign ids reported under several exact names, with when each name was used."""
    per_name = u.groupBy("platform", "campaign_id", "campaign_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("rows"),
    )
    per_campaign = Window.partitionBy("platform", "campaign_id")
    return per_name.withColumn("names", F.count("*").over(per_campaign)).where(F.col("names") >= 2)


def audit_mart(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per platform and date, rows of the expected mart that the stored one lacks, and rows it has beyond them.

    Rows are compared whole, with NULL equal to NULL, and copies count. Both marts
    go through one aggregate, which combines copies inside each task.
    """
    sides = [
        u.select(*MART_COLUMNS, F.lit(i).alias("stored")) for i, u in enumerate((expected, stored))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy(*MART_COLUMNS)
    copies = rows.agg(F.count_if(F.col("stored") == 0).alias("expected"), F.count_if(F.col("stored") == 1).alias("stored"))
    surplus = F.col("expected") - F.col("stored")
    days = copies.groupBy("platform", "date").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"),
        *[as_double(F.coalesce(F.sum(money("spend") * F.col(c)), F.lit(0))).alias(f"{c}_spend") for c in ("expected", "stored")],
    )
    return days.withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
