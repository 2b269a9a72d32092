"""Stored tables keep their content across refused, stopped and repeated runs."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlift import cli
from adlift.functions.quantiles import exact_quantile
from adlift.operators.mart import build_mart
from adlift.plans import common, loading, quality
from adlift.sources import exports, sinks, staging
from adlift.streaming import ingest


def mart_rows(make_exports, *rows):
    return build_mart(make_exports(facebook=list(rows)), keep_exported_at=True)


def test_merge_stopped_before_its_commit_changes_nothing(spark, make_exports, scratch, monkeypatch):
    first, second = {"ad_set_id": "a"}, {"ad_set_id": "b"}
    sinks.merge_into_mart(mart_rows(make_exports, first), scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "commit_merge", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.merge_into_mart(mart_rows(make_exports, second), scratch)
    assert [r["ad_group_id"] for r in sinks.read_current_mart(spark, scratch).collect()] == ["a"]
    merged = sinks.merge_into_mart(mart_rows(make_exports, second), scratch)
    assert sorted(r["ad_group_id"] for r in merged.collect()) == ["a", "b"]


def stored_bytes(folder):
    return sum(p.stat().st_size for p in Path(folder).rglob("*") if p.is_file())


def test_repeated_merges_do_not_grow_the_mart(spark, make_exports, scratch):
    rows = [{"ad_set_id": str(i), "date": date(2026, 1, 1 + i % 28), "exported_at": datetime(2026, 2, 1, tzinfo=timezone.utc)} for i in range(300)]
    sizes = []
    for i in range(5):
        changed = [r | {"spend": float(i), "exported_at": datetime(2026, 2, 1 + i, tzinfo=timezone.utc)} for r in rows[: 50 * i]]
        merged = sinks.merge_into_mart(mart_rows(make_exports, *rows, *changed), scratch)
        assert (merged.count(), merged.where(f"spend = {i}").count()) == (300, 50 * i)
        sizes.append(stored_bytes(scratch))
    assert max(sizes[1:]) < 1.2 * sizes[1] < 2.6 * sizes[0]


def test_merged_mart_stores_no_ratios_but_returns_them(spark, make_exports, scratch):
    rows = mart_rows(make_exports, {"spend": 6.0, "clicks": 3, "conversions": 2, "impressions": 12})
    for merged in (sinks.merge_into_mart(rows, scratch), sinks.merge_into_mart(rows, scratch)):
        assert [tuple(r) for r in merged.select("ctr", "cpc", "cpa", "cvr").collect()] == [(0.25, 2.0, 3.0, 2 / 3)]
    for file in Path(scratch).rglob("weeks/*/*/*/*.parquet"):
        stored = pq.ParquetFile(file)
        assert not {"ctr", "cpc", "cpa", "cvr"} & set(stored.schema_arrow.names)
        assert stored.metadata.row_group(0).column(0).compression == "ZSTD"


def test_deliveries_report_new_and_replaced_keys(spark, make_exports, scratch):
    def at(day):
        return datetime(2026, 1, day, tzinfo=timezone.utc)

    first = mart_rows(make_exports, {"ad_set_id": "a", "exported_at": at(7)}, {"ad_set_id": "b", "exported_at": at(7)})
    second = mart_rows(
        make_exports,
        {"ad_set_id": "a", "exported_at": at(6)},  # older than what is stored
        {"ad_set_id": "b", "exported_at": at(8)},  # equal figures, later export
        {"ad_set_id": "c", "exported_at": at(8)},
        {"ad_set_id": "c", "exported_at": at(9)},
        {"ad_set_id": "a", "date": date(2026, 3, 2)},
    )
    changes = [sinks.merge_delivery(rows, scratch) for rows in (first, second, second, first.limit(0))]
    assert [(c["inserted_keys"], c["updated_keys"]) for c in changes] == [(2, 0), (2, 1), (0, 0), (0, 0)]


def test_rebuild_replaces_all_platforms_under_dynamic_overwrite(spark, make_exports, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sinks.write_mart(build_mart(make_exports(facebook=[{}], google=[{}])), f"{scratch}/m")
        sinks.write_mart(build_mart(make_exports(facebook=[{}])), f"{scratch}/m")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["platform"] for r in sinks.read_mart(spark, f"{scratch}/m").collect()] == ["facebook"]


def test_refused_export_keeps_the_loaded_one(spark, make_exports, scratch):
    staging.load_staging_tables(spark, make_exports(facebook=[{}, {}]), f"{scratch}/1")
    staging.load_staging_tables(spark, make_exports(facebook=[{"clicks": None}]), f"{scratch}/2")
    assert spark.table("stg_facebook_ads").count() == 2


def test_quarantine_passes_the_other_rows_on(spark, make_exports, scratch):
    rows = make_exports(facebook=[{}, {"clicks": None}, {"ad_set_id": "b"}])
    bad = staging.write_quarantine(rows, scratch)["facebook"]
    good = exports.read_facebook_export(spark, staging.loadable_path(scratch, "facebook"))
    assert (spark.read.parquet(bad).count(), good.count()) == (1, 2)


@pytest.mark.parametrize(("column", "value"), [("impressions", 3.7), ("date", datetime(2026, 1, 5, 7, tzinfo=timezone.utc))])
def test_lossy_values_fail(spark, make_exports, scratch, column, value):
    make_exports(facebook=[{}])["facebook"].withColumn(column, F.lit(value)).write.parquet(f"{scratch}/x")
    with pytest.raises(Exception, match="unreadable"):
        exports.read_facebook_export(spark, f"{scratch}/x").collect()


@pytest.mark.parametrize(("value", "fits"), [(2**53, True), (2**53 + 1, False)])
def test_whole_numbers_beyond_a_double_fail(spark, make_exports, scratch, value, fits):
    make_exports(facebook=[{}])["facebook"].withColumn("spend", F.lit(value).cast("long")).write.parquet(f"{scratch}/x")
    read = exports.read_facebook_export(spark, f"{scratch}/x")
    if fits:
        assert read.first()["spend"] == value
    else:
        with pytest.raises(Exception, match="unreadable"):
            read.collect()


def test_stream_of_invalid_rows_gives_an_empty_table_and_missing_columns_fail(spark, make_exports, scratch):
    export = make_exports(facebook=[{"clicks": None}])["facebook"]
    export.write.parquet(f"{scratch}/in")
    streams = {"facebook": ingest.export_stream(spark, f"{scratch}/in", "facebook")}
    ingest.run_to_end(ingest.start_daily_summary(streams, f"{scratch}/c", f"{scratch}/s", f"{scratch}/q", f"{scratch}/p"))
    assert ingest.read_stream_current(spark, f"{scratch}/c").count() == 0
    assert ingest.read_summary(spark, f"{scratch}/s").count() == 0
    export.drop("clicks").write.parquet(f"{scratch}/short")
    with pytest.raises(exports.ExportSchemaError):
        ingest.export_stream(spark, f"{scratch}/short", "facebook")


@pytest.mark.parametrize("values", [[0.0] * 500 + [0.5] * 500, [2.0] * 7, [4.0]])
def test_median_of_heavy_values(spark, values):
    middle = sorted(values)[(len(values) - 1) // 2 : len(values) // 2 + 1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantile(df, "x") == sum(middle) / len(middle)


def test_command_line_merges_accumulate_in_the_target(spark, make_exports, scratch, monkeypatch):
    monkeypatch.setattr(loading, "load_exports", lambda s, folder: make_exports(facebook=[{"ad_set_id": folder}]))
    for day in ("1", "2"):
        cli.main(["upsert_unified_mart", "--data", day, "--target", scratch])
    assert sinks.read_current_mart(spark, scratch).count() == 2


def test_stream_adds_to_a_built_mart_and_a_replayed_batch_adds_nothing(spark, make_exports, scratch):
    mart = f"{scratch}/m"
    sinks.write_mart(build_mart(make_exports(facebook=[{}, {}], google=[{}])), mart)
    make_exports(facebook=[{"ad_set_id": "new"}, {"clicks": None}])["facebook"].write.parquet(f"{scratch}/in")
    streams = {"facebook": ingest.export_stream(spark, f"{scratch}/in", "facebook")}
    ingest.run_to_end(ingest.start_ingest(streams, mart, f"{scratch}/q", f"{scratch}/p"))
    groups = sorted((r["platform"], r["ad_group_id"]) for r in sinks.read_mart(spark, mart).collect())
    assert groups == [("facebook", "g1"), ("facebook", "g1"), ("facebook", "new"), ("google", "g1")]
    late = build_mart(make_exports(facebook=[{"ad_set_id": "late"}]))
    sinks.add_load(late, mart, "batch-7")
    sinks.add_load(late, mart, "batch-7")
    assert sinks.read_mart(spark, mart).count() == 5
    sinks.write_mart(late, mart)
    assert sinks.read_mart(spark, mart).count() == 1


def test_checks_notice_a_fault_in_the_stored_mart(spark, make_exports, scratch, monkeypatch):
    exports = make_exports(facebook=[{"spend": 5.0}, {}])
    monkeypatch.setattr(quality, "load_exports", lambda s, folder: exports)
    sinks.write_mart(build_mart(exports), f"{scratch}/good")
    faulty = build_mart(exports).where("spend = 5").withColumn("ctr", F.lit(0.5))
    sinks.write_mart(faulty, f"{scratch}/bad")
    for mart, sound in ((f"{scratch}/good", True), (f"{scratch}/bad", False)):
        assert quality.check_reconciliation(spark, "", mart).first()["matches"] is sound
        assert (quality.check_ctr_consistency(spark, "", mart).count() == 0) is sound
        assert ({1, 2} <= {v for r in quality.check_row_counts(spark, "", mart).collect() for v in r}) is not sound


def test_command_line_loads_csv_exports_without_export_time(spark, make_exports, scratch):
    for platform, df in make_exports(facebook=[{}], google=[{}], tiktok=[{}]).items():
        df.drop("exported_at").write.options(**exports.CSV_OPTIONS).csv(f"{scratch}/{platform}_ads.csv")
    args = ["--data", scratch, "--exports", "csv", "--no-exported-at", "--target", f"{scratch}/current"]
    try:
        cli.main(["upsert_unified_mart", *args])
    finally:
        spark.conf.unset(common.EXPORT_FORMAT)
        spark.conf.unset(common.EXPORT_HAS_EXPORTED_AT)
    rows = sinks.read_current_mart(spark, f"{scratch}/current").collect()
    assert len(rows) == 3 and all(r["exported_at"] for r in rows)
