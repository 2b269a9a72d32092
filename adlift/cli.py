"""Run one job from the command line, for example under spark-submit:

    spark-submit --py-files adlift.zip -m adlift nightly_refresh --data s3://exports/2026-05-04

The job reads the tables in ``--data``; its result is written as Parquet (or
CSV or JSON) to ``--out``, or shown when ``--out`` is omitted. Jobs that keep
tables (staging, marts, streams) continue with those in ``--target``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from adlift.plans import dashboard, diagnosis, insights, loading, planning, quality, streaming, views
from adlift.plans.common import EXPORT_FORMAT, EXPORT_HAS_EXPORTED_AT, EXPORT_LINE_BREAKS

MODULES = (loading, quality, views, dashboard, insights, planning, diagnosis, streaming)


def jobs() -> dict:
    """Every job ``name(spark, data_dir, ...) -> DataFrame`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) in ("DataFrame", str(DataFrame))
            if fn.__module__ == module.__name__ and list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="adlift", description="Run one adlift job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--data", required=True, help="folder holding the export and parameter tables")
    parser.add_argument("--target", help="folder of the tables that the job keeps or checks; a new one when omitted")
    parser.add_argument("--exports", choices=["parquet", "csv"], help="format of the exports in --data")
    parser.add_argument("--no-exported-at", action="store_true", help="the exports lack their last column, exported_at")
    parser.add_argument("--line-breaks", action="store_true", help="fields of the CSV exports hold line breaks")
    parser.add_argument("--out", help="where to write the result; shown when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to show when --out is omitted")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adlift-{args.job}").getOrCreate()
    if args.exports:
        spark.conf.set(EXPORT_FORMAT, args.exports)
    if args.no_exported_at:
        spark.conf.set(EXPORT_HAS_EXPORTED_AT, "false")
    if args.line_breaks:
        spark.conf.set(EXPORT_LINE_BREAKS, "true")
    keeps = list(inspect.signature(known[args.job]).parameters)[2:3]
    if args.target and keeps not in (["root"], ["location"], ["path"]):
        parser.error(f"{args.job} keeps no tables")
    result = known[args.job](spark, args.data, *([args.target] if args.target else []))
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
