"""Staging loads and the quarantine of rows that lack a required value.

Staging tables are Parquet folders named ``stg_<platform>_ads`` under a root
folder. An export is loaded only when none of its rows lacks a required
value; otherwise the whole export is refused and the earlier staging content
stays, as a NOT NULL load would behave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.operators.mart import has_required, invalid_rows
from adlift.sources.schemas import LAYOUTS
from adlift.sources.sinks import COMPRESSION, table_exists

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("refused", T.BooleanType()),
    ]
)

QUARANTINE_COLUMNS = ("platform", "date", "campaign_id", "ad_group_id", "exported_at", "reason")


def staging_path(root: str, platform: str) -> str:
    return f"{root.rstrip('/')}/stg_{platform}_ads"


def quarantine_path(root: str, platform: str) -> str:
    return f"{root.rstrip('/')}/quarantine_{platform}_ads"


def loadable_path(root: str, platform: str) -> str:
    return f"{root.rstrip('/')}/loadable_{platform}_ads"


def create_staging_if_absent(spark: SparkSession, root: str, platform: str) -> None:
    """Create an empty staging table with the export's declared schema."""
    path = staging_path(root, platform)
    if not table_exists(spark, path):
        spark.createDataFrame([], LAYOUTS[platform].schema).write.mode("overwrite").parquet(path)


def load_staging_tables(spark: SparkSession, exports: dict, root: str) -> DataFrame:
    """Replace each staging table with its export, unless the export holds a NULL required value.

    One small aggregate per platform decides; accepted exports are then
    written in parallel by the executors. Returns one row per platform.
    """
    stats = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.agg(
                F.lit(platform).alias("platform"),
                F.count("*").alias("source_rows"),
                F.count_if(~has_required(platform)).alias("null_rows"),
            )
            for platform, df in exports.items()
        ],
    ).collect()
    report, accepted = [], set()
    for row in stats:
        platform = row["platform"]
        create_staging_if_absent(spark, root, platform)
        refused = row["null_rows"] > 0
        if not refused:
            accepted.add(platform)
            exports[platform].write.mode("overwrite").option("compression", COMPRESSION).parquet(staging_path(root, platform))
        report.append(
            (platform, row["source_rows"], row["null_rows"], 0 if refused else row["source_rows"], refused)
        )
    for platform in exports:
        # A refused export leaves the view on what was loaded before, wherever that is.
        if platform in accepted or not spark.catalog.tableExists(f"stg_{platform}_ads"):
            spark.read.parquet(staging_path(root, platform)).createOrReplaceTempView(f"stg_{platform}_ads")
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def quarantined_rows(exports: dict) -> DataFrame:
    """Every export row lacking a required value: platform, keys, export time and the reason."""
    parts = []
    for platform, df in exports.items():
        layout = LAYOUTS[platform]
        parts.append(
            invalid_rows(df, platform).select(
                F.lit(platform).alias("platform"),
                "date",
                "campaign_id",
                F.col(layout.ad_group_id).alias("ad_group_id"),
                "exported_at",
                "reason",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_quarantine(exports: dict, root: str) -> dict:
    """Split each export: invalid rows, with all export columns and ``reason``, go to its quarantine table, all
    others to its loadable table, which has the export's layout and can be loaded in its place."""
    paths = {}
    for platform, df in exports.items():
        path = quarantine_path(root, platform)
        invalid_rows(df, platform).write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        df.where(has_required(platform)).write.mode("overwrite").option("compression", COMPRESSION).parquet(loadable_path(root, platform))
        paths[platform] = path
    return paths


def quarantined_rows_from_stored(stored: dict) -> DataFrame:
    """The quarantine report read from stored quarantine tables (export columns plus ``reason``)."""
    parts = []
    for platform, df in stored.items():
        layout = LAYOUTS[platform]
        parts.append(
            df.select(
                F.lit(platform).alias("platform"),
                "date",
                "campaign_id",
                F.col(layout.ad_group_id).alias("ad_group_id"),
                "exported_at",
                "reason",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_staging(spark: SparkSession, export: DataFrame, platform: str, root: str) -> DataFrame:
    """Load one export into ``stg_<platform>_ads`` under ``root`` (see ``load_staging_tables``)."""
    return load_staging_tables(spark, {platform: export}, root)
