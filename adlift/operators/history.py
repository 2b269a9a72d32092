"""What was known when: the export versions of each ad-group day and how they changed the mart's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.dates import utc_date, week_start
from adlift.functions.metrics import as_double, money, ratio
from adlift.operators.mart import many_repeats, row_ratios, with_row_metrics
from adlift.operators.planning import CAMPAIGN
from adlift.sources.schemas import MART_COLUMNS, MART_KEY


def version_changes(rows: DataFrame) -> DataFrame:
    """How each export version of an ad-group day changed its spend and conversions.

    ``rows`` are mart rows with ``exported_at``. The first version adds its whole
    figures, each later one the difference to the version before. So the figures
    known at any instant are the sum of the changes up to it, without merging again.
    Repeated rows are combined inside each task before anything moves.
    """
    versions = rows.groupBy(*MART_KEY, "exported_at").agg(F.max(money("spend")).alias("spend"), F.max("conversions").alias("conversions"))
    before = Window.partitionBy(*MART_KEY).orderBy("exported_at")

    def change(column: str):
        return (F.col(column) - F.lag(column, 1, 0).over(before)).alias(column)

    return versions.select(*MART_KEY, "exported_at", change("spend"), change("conversions"))


def figure_maturity(rows: DataFrame) -> DataFrame:
    """Per platform, spend and conversions known n days after the reporting date, and their shares of today's figures."""
    lag = F.datediff(utc_date("exported_at"), F.col("date")).cast("long")
    changes = version_changes(rows).groupBy("platform", lag.alias("days_after"))
    per_lag = changes.agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    # One row per platform and lag from here on.
    upto = Window.partitionBy("platform").orderBy("days_after")
    final = Window.partitionBy("platform")
    known = per_lag.select(
        "platform",
        "days_after",
        *[F.sum(c).over(upto).alias(f"{c}_known") for c in ("spend", "conversions")],
        *[F.sum(c).over(final).alias(f"{c}_total") for c in ("spend", "conversions")],
    )
    return known.select(
        "platform",
        "days_after",
        as_double("spend_known").alias("spend_known"),
        "conversions_known",
        ratio("spend_known", "spend_total").alias("spend_share"),
        ratio("conversions_known", "conversions_total").alias("conversions_share"),
    )


def overspend_alerts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """When each campaign week's known spend first exceeded its budget.

    ``rows`` are mart rows with ``exported_at``, all versions; ``budgets`` has one row
    per campaign week. The versions are replayed in the order of their export, whatever order they came in.
    """
    week = [*CAMPAIGN, week_start("date").alias("week_start")]
    changes = version_changes(rows).groupBy(*week, "exported_at").agg(F.sum("spend").alias("change"))
    upto = Window.partitionBy(*CAMPAIGN, "week_start").orderBy("exported_at")
    known = changes.withColumn("known_spend", F.sum("change").over(upto))
    over = known.join(budgets.where("budget IS NOT NULL"), [*CAMPAIGN, "week_start"]).where(F.col("known_spend") > F.col("budget"))
    first = over.groupBy(*CAMPAIGN, "week_start").agg(
        F.first("budget").alias("budget"), F.min(F.struct("exported_at", "known_spend")).alias("alert")
    )
    return first.select(
        *CAMPAIGN,
        "week_start",
        as_double("budget").alias("budget"),
        F.col("alert.exported_at").alias("alert_at"),
        as_double("alert.known_spend").alias("known_spend"),
    )


def number_versions(rows: DataFrame) -> DataFrame:
    """Every version of each ad-group day, numbered from the earliest, and when it was current.

    ``rows`` are mart rows with ``exported_at``. They move once, without their ratios, to
    the task of their ad-group day, where copies are dropped and versions numbered. Only
    where many rows are copies are these first collapsed inside each task.
    ``valid_to`` is NULL for the latest.
    """
    days = rows.groupBy("platform", "date").agg(many_repeats(*MART_KEY, "exported_at").alias("repeats"))
    moved = rows.drop(*row_ratios())
    if days.where("repeats").isEmpty():
        moved = moved.repartition(*MART_KEY)
    copies = Window.partitionBy(*MART_KEY, "exported_at").orderBy(F.lit(1))
    versions = moved.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    by_export = Window.partitionBy(*MART_KEY).orderBy("exported_at")
    numbered = versions.withColumns(
        {
            "version": F.row_number().over(by_export).cast("long"),
            "valid_from": F.col("exported_at"),
            "valid_to": F.lead("exported_at").over(by_export),
        }
    )
    return with_row_metrics(numbered).select(*MART_COLUMNS, "version", "valid_from", "valid_to")


def mart_as_of(history: DataFrame, instant) -> DataFrame:
    """The merged mart as it stood at an instant, from the numbered versions."""
    at = F.lit(instant).cast("timestamp")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).select(*MART_COLUMNS, F.col("valid_from").alias("exported_at"))
