"""Typed scans of the platform exports.

An export is read with its declared schema: a missing, extra or reordered
column, or a value that cannot be read as its declared type, fails the job.
Nothing is filtered, trimmed or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.sources.schemas import (
    BUDGETS_SCHEMA,
    CPA_TARGETS_SCHEMA,
    LAYOUTS,
    REALLOCATION_SCENARIOS_SCHEMA,
    SCALE_SCENARIOS_SCHEMA,
)


class ExportSchemaError(ValueError):
    """An export does not have its declared columns."""


# Stored types that widen to the declared type without loss.
_WIDENING = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
}


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check column names and order against ``schema`` and cast to its types.

    A value that does not convert, or not without loss, raises when the rows are read, whether or
    not ANSI mode is on.
    """
    got = [f.name for f in df.schema.fields]
    want = [f.name for f in schema.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise ExportSchemaError(
            f"{what}: columns {got} do not match the declared {want}"
            f" (missing {missing}, extra {extra})"
        )
    if all(h.dataType == d.dataType for h, d in zip(df.schema.fields, schema.fields)):
        return df
    cols = []
    for have, declared in zip(df.schema.fields, schema.fields):
        c = F.col(have.name)
        if have.dataType == declared.dataType:
            cols.append(c)
        elif (have.dataType, declared.dataType) in _WIDENING:
            cols.append(c.cast(declared.dataType).alias(have.name))
        else:
            converted = c.try_cast(declared.dataType)
            lost = converted.isNull()
            if not isinstance(have.dataType, T.StringType):
                # A fraction or a time of day that the declared type cannot hold.
                lost = lost | ~converted.try_cast(have.dataType).eqNullSafe(c)
            cols.append(
                F.when(
                    c.isNotNull() & lost,
                    F.raise_error(
                        F.concat(
                            F.lit(f"{what}: unreadable {declared.dataType.simpleString()} in {have.name}: "),
                            c.cast("string"),
                        )
                    ),
                )
                .otherwise(converted)
                .cast(declared.dataType)
                .alias(have.name)
            )
    return df.select(*cols)


# CSV dialect shared by the readers and the CSV sink: RFC 4180 quoting, an
# empty field for NULL, spaces kept as they are.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Read-side marker for a quoted empty field, so that "" (an empty string) and
# an empty field (NULL) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read CSV with a header that must name ``schema``'s columns in order.

    Fail-fast mode stops the job on a malformed value; a quoted empty field is
    an empty string and an empty field NULL. Large files are split between
    tasks, unless ``line_breaks`` says that quoted fields may hold line breaks:
    then one task reads a whole file.
    """
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", line_breaks)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, what: str, fmt: str = "parquet", line_breaks: bool = False
) -> DataFrame:
    """Read a table and hold it to its declared schema.

    ``fmt`` is ``parquet`` (or any self-describing format) or ``csv``. CSV is
    read with a header that must name the declared columns in order, and in
    fail-fast mode so that a malformed value stops the job.
    """
    if fmt == "csv":
        return read_csv_typed(spark, path, schema, line_breaks)
    return conform(spark.read.format(fmt).load(path), schema, what)


def read_export(
    spark: SparkSession,
    path: str,
    platform: str,
    fmt: str = "parquet",
    has_exported_at: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Typed scan of one platform's export.

    Exports downloaded by hand lack the last column, ``exported_at``. With
    ``has_exported_at=False`` they are read without it, and the time the file
    was written stands in for it.
    """
    schema, what = LAYOUTS[platform].schema, f"{platform} export"
    if has_exported_at:
        return read_table(spark, path, schema, what, fmt, line_breaks)
    rows = read_table(spark, path, T.StructType(schema.fields[:-1]), what, fmt, line_breaks)
    return rows.select("*", F.col("_metadata.file_modification_time").alias("exported_at"))


def read_facebook_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_export(spark, path, "facebook", fmt)


def read_google_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_export(spark, path, "google", fmt)


def read_tiktok_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_export(spark, path, "tiktok", fmt)


def read_exports(spark: SparkSession, paths: dict, fmt: str = "parquet") -> dict:
    """Typed scans of several exports, keyed by platform."""
    return {p: read_export(spark, path, p, fmt) for p, path in paths.items()}


def read_budgets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BUDGETS_SCHEMA, "budgets")


def read_cpa_targets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CPA_TARGETS_SCHEMA, "cpa targets")


def read_reallocation_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REALLOCATION_SCENARIOS_SCHEMA, "reallocation scenarios")


def read_scale_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCALE_SCENARIOS_SCHEMA, "scale scenarios")
