"""Build the unified mart from the platform exports.

Normalizing is a projection of each export (tag the platform, rename the ad
group and spend columns, pad the other platforms' columns with typed NULLs,
recompute the ratios), so building the mart never shuffles: the union keeps
each export's scan partitions, and Catalyst prunes columns and pushes
platform filters through it into the Parquet scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.metrics import ratio
from adlift.sources.schemas import (
    CURRENT_MART_COLUMNS,
    LAYOUTS,
    MART_COLUMNS,
    MART_KEY,
    MART_SCHEMA,
)


def _required_filled_sql(platform: str) -> str:
    return " AND ".join(f"`{c}` IS NOT NULL" for c in LAYOUTS[platform].required)


def has_required(platform: str) -> Column:
    """True when every required export column of the row is filled."""
    return F.expr(_required_filled_sql(platform))


def missing_required(platform: str) -> Column:
    """Comma-separated mart names of the required columns that are NULL; NULL if none."""
    layout = LAYOUTS[platform]
    parts = ", ".join(f"CASE WHEN `{c}` IS NULL THEN '{layout.mart_name(c)}' END" for c in layout.required)
    return F.expr(f"nullif(concat_ws(',', {parts}), '')")


def row_ratios() -> dict:
    """Per-row ctr, cpc, cpa and cvr expressions; NULL when the denominator is 0."""
    return {
        "ctr": ratio("clicks", "impressions"),
        "cpc": ratio("spend", "clicks"),
        "cpa": ratio("spend", "conversions"),
        "cvr": ratio("conversions", "clicks"),
    }


def with_row_metrics(df: DataFrame) -> DataFrame:
    """Add per-row ctr, cpc, cpa and cvr."""
    return df.withColumns(row_ratios())


# The same ratios as SQL text over the export's own column names.
_RATIO_SQL = {
    "ctr": "try_divide(CAST(`clicks` AS DOUBLE), CAST(`impressions` AS DOUBLE))",
    "cpc": "try_divide(CAST(`{spend}` AS DOUBLE), CAST(`clicks` AS DOUBLE))",
    "cpa": "try_divide(CAST(`{spend}` AS DOUBLE), CAST(`conversions` AS DOUBLE))",
    "cvr": "try_divide(CAST(`conversions` AS DOUBLE), CAST(`clicks` AS DOUBLE))",
}


def normalize_sql(platform: str, keep_exported_at: bool = False, carry: tuple = ()) -> list:
    """The projection from one platform's export to the mart, as SQL expressions."""
    layout = LAYOUTS[platform]
    exprs = []
    for field in MART_SCHEMA.fields:
        name, kind = field.name, field.dataType.simpleString()
        source = layout.export_name(name)
        if name == "platform":
            exprs.append(f"'{platform}' AS platform")
        elif name in _RATIO_SQL:
            exprs.append(f"{_RATIO_SQL[name].format(spend=layout.spend)} AS {name}")
        elif source is not None:
            exprs.append(f"CAST(`{source}` AS {kind}) AS {name}")
        else:
            exprs.append(f"CAST(NULL AS {kind}) AS {name}")
    if keep_exported_at:
        exprs.append("exported_at")
    exprs.extend(f"`{c}`" for c in carry)
    return exprs


def normalize(
    export: DataFrame, platform: str, keep_exported_at: bool = False, carry: tuple = ()
) -> DataFrame:
    """Map one platform's export rows to the mart's 28 columns, in order.

    The platform's own ``ctr`` and ``avg_cpc`` (google) are dropped and the
    ratios recomputed; text is copied unchanged. The projection is one list of
    SQL expressions, so building it costs one call into the JVM.
    """
    return export.selectExpr(*normalize_sql(platform, keep_exported_at, carry))


def valid_rows(export: DataFrame, platform: str) -> DataFrame:
    """Export rows with every required value present (the loadable rows)."""
    return export.where(_required_filled_sql(platform))


def invalid_rows(export: DataFrame, platform: str) -> DataFrame:
    """Export rows missing a required value, with the export columns and ``reason``."""
    return export.where(f"NOT ({_required_filled_sql(platform)})").withColumn("reason", missing_required(platform))


def build_mart(exports: dict, keep_exported_at: bool = False) -> DataFrame:
    """The mart: every valid export row, repeats and restatements kept.

    ``exports`` maps a platform name to its export DataFrame; platforms that
    are absent contribute no rows.
    """
    parts = [
        normalize(valid_rows(df, platform), platform, keep_exported_at)
        for platform, df in exports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def many_repeats(*keys: str) -> Column:
    """Aggregate: whether more than about a third of the rows repeat the keys of others.

    Such rows are worth collapsing inside each task before they move; otherwise that only adds a sort and a shuffle.
    """
    return F.count("*") > 1.5 * F.approx_count_distinct(F.xxhash64(*keys))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep one row per (platform, date, campaign_id, ad_group_id): the latest export.

    Rows equal in key and ``exported_at`` are identical, so ties never differ.
    Spark plans this as a partial limit of one row per key inside each task,
    then one shuffle on the key, so even a key repeated across a third of all
    rows is collapsed map-side before anything moves.
    """
    w = Window.partitionBy(*MART_KEY).orderBy(F.col("exported_at").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def normalize_facebook(export: DataFrame) -> DataFrame:
    return normalize(export, "facebook")


def normalize_google(export: DataFrame) -> DataFrame:
    return normalize(export, "google")


def normalize_tiktok(export: DataFrame) -> DataFrame:
    return normalize(export, "tiktok")


def unified_ad_performance(facebook: DataFrame, google: DataFrame, tiktok: DataFrame) -> DataFrame:
    """The mart from the three exports (valid rows, repeats kept)."""
    return build_mart({"facebook": facebook, "google": google, "tiktok": tiktok})


def current_mart(exports: dict) -> DataFrame:
    """The mart as of the latest exports: one row per ad group and day, with ``exported_at``."""
    return latest_per_key(build_mart(exports, keep_exported_at=True)).select(*CURRENT_MART_COLUMNS)


def in_mart_order(df: DataFrame, with_exported_at: bool = False) -> DataFrame:
    """Put a mart's columns back in their stated order (a partitioned read moves them)."""
    return df.select(*(CURRENT_MART_COLUMNS if with_exported_at else MART_COLUMNS))
