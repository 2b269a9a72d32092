"""The mart build, the merge, staging loads, quarantine, readers and sinks."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from adlift.operators import quality
from adlift.operators.history import number_versions
from adlift.operators.mart import build_mart, current_mart
from adlift.sources import exports as readers
from adlift.sources import published_views, sinks, staging
from adlift.sources.schemas import FACEBOOK_SCHEMA, MART_COLUMNS
from tests.conftest import assert_same_rows


def ts(day, hour=6):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def test_mart_has_28_columns_in_order_and_recomputes_ratios(make_exports):
    ex = make_exports(
        google=[{"impressions": 0, "clicks": 0, "conversions": 0, "ctr": 0.5, "avg_cpc": 9.0}],
        tiktok=[{"video_views": 5, "likes": 2}],
    )
    u = build_mart(ex)
    assert tuple(u.columns) == MART_COLUMNS
    g = u.where("platform = 'google'").first()
    assert g.ctr is None and g.cpc is None and g.cpa is None and g.cvr is None
    t = u.where("platform = 'tiktok'").first()
    assert t.video_views == 5 and t.quality_score is None and t.ctr == 0.01


def test_mart_drops_rows_missing_a_required_value_and_keeps_repeats(make_exports):
    row = {"campaign_name": "Dup"}
    ex = make_exports(facebook=[row, row, {"campaign_name": None}, {"spend": None}])
    u = build_mart(ex)
    assert u.count() == 2


def test_merge_keeps_latest_export_and_ignores_order_and_reruns(spark, make_exports, scratch):
    old = {"spend": 5.0, "exported_at": ts(6)}
    new = {"spend": 7.0, "exported_at": ts(9)}
    other = {"ad_set_id": "g2", "spend": 1.0}
    first = build_mart(make_exports(facebook=[new, other]), keep_exported_at=True)
    second = build_mart(make_exports(facebook=[old, new, other]), keep_exported_at=True)
    loc = f"{scratch}/current"
    sinks.merge_into_mart(first, loc)
    merged = sinks.merge_into_mart(second, loc).collect()
    assert {r.ad_group_id: r.spend for r in merged} == {"g1": 7.0, "g2": 1.0}
    again = sinks.merge_into_mart(second, loc).collect()
    assert_same_rows(again, merged)
    one_run = current_mart(make_exports(facebook=[old, new, other, new]))
    assert_same_rows(sinks.read_current_mart(spark, loc).collect(), one_run.collect())


def test_merge_spreads_a_week_over_several_files_with_the_same_result(spark, make_exports, scratch):
    rows = [{"ad_set_id": f"g{i}", "spend": float(i), "exported_at": ts(6 + i % 3)} for i in range(40)]
    inc = build_mart(make_exports(facebook=rows + rows[:5]), keep_exported_at=True)
    # Tiny buckets would be coalesced into one task by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sinks.merge_into_mart(inc, f"{scratch}/many", rows_per_file=7).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same_rows(out, current_mart(make_exports(facebook=rows)).collect())
    files = __import__("glob").glob(f"{scratch}/many/weeks/slot=0/platform=facebook/week=*/*.parquet")
    assert len(files) > 1


def test_merge_and_history_of_mostly_repeated_rows(spark, make_exports, scratch):
    rows = [{"spend": 5.0, "exported_at": ts(6)}, {"spend": 7.0, "exported_at": ts(9)}, {"ad_set_id": "g2"}]
    inc = build_mart(make_exports(facebook=rows * 9), keep_exported_at=True)
    assert_same_rows(sinks.merge_into_mart(inc, scratch).collect(), current_mart(make_exports(facebook=rows)).collect())
    assert sorted((r.ad_group_id, r.version) for r in number_versions(inc).collect()) == [("g1", 1), ("g1", 2), ("g2", 1)]


def test_merge_keeps_untouched_weeks(spark, make_exports, scratch):
    loc = f"{scratch}/current"
    a = {"date": date(2026, 1, 5), "spend": 1.0}
    b = {"date": date(2026, 2, 2), "spend": 2.0, "exported_at": ts(20)}
    sinks.merge_into_mart(build_mart(make_exports(facebook=[a, b]), keep_exported_at=True), loc)
    restated = {"date": date(2026, 1, 5), "spend": 3.0, "exported_at": ts(25)}
    out = sinks.merge_into_mart(build_mart(make_exports(facebook=[restated]), keep_exported_at=True), loc)
    assert sorted((r.date, r.spend) for r in out.collect()) == [(date(2026, 1, 5), 3.0), (date(2026, 2, 2), 2.0)]


def test_staging_refuses_export_with_null_required_value(spark, make_exports, scratch):
    good = make_exports(google=[{}, {}])
    report = staging.load_staging_tables(spark, good, scratch).collect()
    assert [(r.platform, r.source_rows, r.loaded_rows, r.refused) for r in report] == [("google", 2, 2, False)]
    bad = make_exports(google=[{}, {"clicks": None}, {}])
    report = staging.load_staging_tables(spark, bad, scratch).first()
    assert (report.source_rows, report.null_rows, report.loaded_rows, report.refused) == (3, 1, 0, True)
    assert spark.read.parquet(staging.staging_path(scratch, "google")).count() == 2


def test_quarantine_reason_lists_missing_columns_in_export_order(make_exports):
    ex = make_exports(tiktok=[{"cost": None, "campaign_name": None}, {}])
    rows = staging.quarantined_rows(ex).collect()
    assert [(r.platform, r.reason) for r in rows] == [("tiktok", "campaign_name,spend")]


def test_reader_refuses_reordered_or_missing_columns(spark, scratch):
    cols = [f.name for f in FACEBOOK_SCHEMA.fields]
    df = spark.createDataFrame([], FACEBOOK_SCHEMA)
    df.select(*reversed(cols)).write.parquet(f"{scratch}/reordered")
    df.drop("reach").write.parquet(f"{scratch}/missing")
    df.withColumn("extra", F.lit(1)).write.parquet(f"{scratch}/extra")
    for name in ("reordered", "missing", "extra"):
        with pytest.raises(readers.ExportSchemaError):
            readers.read_facebook_export(spark, f"{scratch}/{name}")


def test_reader_fails_on_unreadable_value(spark, scratch):
    # A made-up export whose impressions column holds text.
    schema = ", ".join(
        f"{f.name} {'string' if f.name == 'impressions' else f.dataType.simpleString()}" for f in FACEBOOK_SCHEMA.fields
    )
    row = (date(2026, 1, 5), "1", "C", "g", "G", "many", 1, 1.0, 1, None, None, None, None,
           datetime(2026, 1, 6, tzinfo=timezone.utc))
    spark.createDataFrame([row], schema).write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        readers.read_facebook_export(spark, f"{scratch}/bad").collect()


def test_csv_reader_fails_on_bad_number_and_reordered_header(spark, scratch):
    # Made-up CSV exports: one good, one with a word for a number, one with two columns swapped.
    header = ",".join(f.name for f in FACEBOOK_SCHEMA.fields)
    line = "2026-01-05,1,C,g,G,{imp},1,1.0,1,,,,,2026-01-06T00:00:00Z"
    good = f"{scratch}/good.csv"
    with open(good, "w") as fh:
        fh.write(header + "\n" + line.format(imp=10) + "\n")
    assert readers.read_facebook_export(spark, good, "csv").count() == 1
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as fh:
        fh.write(header + "\n" + line.format(imp="ten") + "\n")
    with pytest.raises(Exception):
        readers.read_facebook_export(spark, bad, "csv").collect()
    swapped = f"{scratch}/swapped.csv"
    with open(swapped, "w") as fh:
        fh.write(header.replace("impressions,clicks", "clicks,impressions") + "\n" + line.format(imp=10) + "\n")
    with pytest.raises(Exception):
        readers.read_facebook_export(spark, swapped, "csv").collect()


def test_csv_round_trip_keeps_odd_text(spark, make_exports, scratch):
    # Made-up names for the test: commas, quotes, a line break, edge spaces, emoji, decomposed accents.
    names = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "emoji 🚀", "Café", ""]
    ex = make_exports(facebook=[{"ad_set_name": n, "ad_set_id": str(i)} for i, n in enumerate(names)])
    u = build_mart(ex)
    sinks.export_csv(u, f"{scratch}/csv")
    back = sinks.read_csv_mart(spark, f"{scratch}/csv")
    assert back.columns == list(MART_COLUMNS)
    assert_same_rows(back.collect(), u.collect())
    with open(next(p for p in __import__("glob").glob(f"{scratch}/csv/*.csv"))) as fh:
        assert fh.readline().strip() == ",".join(MART_COLUMNS)


def test_mart_write_replaces_content_and_restores_column_order(spark, make_exports, scratch):
    loc = f"{scratch}/mart"
    sinks.write_mart(build_mart(make_exports(facebook=[{}, {}])), loc)
    sinks.write_mart(build_mart(make_exports(google=[{}])), loc)
    back = sinks.read_mart(spark, loc)
    assert tuple(back.columns) == MART_COLUMNS
    assert [r.platform for r in back.collect()] == ["google"]


def test_register_views_publishes_eleven_selectable_views(spark, make_exports, scratch):
    u = build_mart(make_exports(facebook=[{}], google=[{"campaign_name": "Brand_Core_Exact"}], tiktok=[{}]))
    sinks.write_mart(u, scratch)
    out = published_views.register_views(spark, scratch).collect()
    assert len(out) == 11
    for r in out:
        assert spark.sql(f"SELECT * FROM {r.view_name}").count() >= 0
    assert spark.sql("SELECT count(*) AS n FROM v_platform_summary").first().n == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_exports_build_the_same_mart_as_parquet(spark, data_root, scratch, folder):
    import os

    from adlift.plans import common
    from adlift.sources.exports import CSV_OPTIONS

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    exports = common.load_exports(spark, path)
    for platform, df in exports.items():
        df.write.options(**CSV_OPTIONS).csv(f"{scratch}/{platform}_ads.csv")
    from_csv = common.load_exports(spark, scratch, fmt="csv")
    assert_same_rows(build_mart(from_csv).collect(), build_mart(exports).collect())


def test_stored_mart_files_are_ordered_by_date(spark, data_root, scratch):
    import glob
    import os

    import pyarrow.parquet as pq

    from adlift.plans import common

    sinks.write_mart(common.load_mart(spark, os.path.join(data_root, "sf0.001")), f"{scratch}/mart")
    files = glob.glob(f"{scratch}/mart/platform=*/load=*/*.parquet")
    assert files
    for f in files:
        dates = pq.read_table(f, columns=["date"]).column(0).to_pylist()
        assert dates == sorted(dates)


def test_audit_counts_copies_and_altered_rows(make_exports):
    rows = [{"ad_set_id": "a"}, {"ad_set_id": "a"}, {"ad_set_id": "b", "reach": None}, {"ad_set_id": "c", "date": date(2026, 1, 6)}]
    expected = build_mart(make_exports(facebook=rows))
    stored = build_mart(make_exports(facebook=[rows[0], {"ad_set_id": "b", "reach": 0}, rows[3], {"date": date(2026, 1, 7)}]))
    found = {r["date"].day: (r["missing_rows"], r["extra_rows"], r["expected_spend"], r["stored_spend"], r["ok"]) for r in quality.audit_mart(expected, stored).collect()}
    assert found == {5: (2, 1, 30.0, 20.0, False), 6: (0, 0, 10.0, 10.0, True), 7: (0, 1, 0.0, 10.0, False)}


def test_rows_move_beside_others_of_their_ad_group(make_exports, monkeypatch):
    days = [{"date": date(2026, 1, 1 + day), "ad_set_id": f"g{group}", "clicks": day} for day in range(20) for group in range(30)]
    rows = build_mart(make_exports(facebook=days), keep_exported_at=True).coalesce(1)
    arrived = [tuple(r) for r in rows.collect()]
    for at_once, runs in ((100_000, 1), (1, 6)):
        monkeypatch.setattr(sinks, "SORTED_ROWS", at_once)
        rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
        try:
            moved = sinks.ad_groups_together(rows).collect()
        finally:
            rows.sparkSession.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert_same_rows([tuple(r) for r in moved], arrived)
        changes = sum(a["ad_group_id"] != b["ad_group_id"] for a, b in zip(moved, moved[1:]))
        assert changes < 30 * runs
