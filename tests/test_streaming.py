"""Streaming loads survive a stop between deliveries and end equal to the batch jobs."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from adlift.operators.mart import build_mart, current_mart
from adlift.operators.views import daily_channel_summary
from adlift.sources.schemas import LAYOUTS
from adlift.streaming import ingest
from tests.conftest import assert_same_rows


def ts(day, hour=6):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def deliver(make_exports, folder, n, **rows):
    for platform, df in make_exports(**rows).items():
        df.coalesce(1).write.mode("append").parquet(f"{folder}/{platform}/drop{n}")


def streams(spark, folder):
    return {p: ingest.export_stream(spark, f"{folder}/{p}/*", p) for p in LAYOUTS}


FIRST = dict(
    facebook=[{"spend": 5.0, "exported_at": ts(9)}, {"spend": 5.0, "exported_at": ts(9)}],
    google=[{"clicks": None}],
    tiktok=[{"date": date(2026, 1, 6)}],
)
SECOND = dict(
    facebook=[{"spend": 3.0, "exported_at": ts(7)}, {"ad_set_id": "g2", "date": date(2026, 1, 2)}],
    google=[{}],
    tiktok=[{"date": date(2026, 1, 6), "cost": 8.0, "exported_at": ts(12)}],
)


def _all_rows(make_exports):
    both = {}
    for part in (FIRST, SECOND):
        for p, rows in part.items():
            both.setdefault(p, []).extend(rows)
    return make_exports(**both)


def test_ingest_restart_neither_loses_nor_repeats_rows(spark, make_exports, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    deliver(make_exports, src, 1, **FIRST)
    ingest.run_to_end(ingest.start_ingest(streams(spark, src), f"{out}/mart", f"{out}/q", f"{out}/cp"))
    deliver(make_exports, src, 2, **SECOND)
    ingest.run_to_end(ingest.start_ingest(streams(spark, src), f"{out}/mart", f"{out}/q", f"{out}/cp"))
    ingest.run_to_end(ingest.start_ingest(streams(spark, src), f"{out}/mart", f"{out}/q", f"{out}/cp"))
    got = ingest.read_stream_mart(spark, f"{out}/mart").collect()
    assert_same_rows(got, build_mart(_all_rows(make_exports)).collect())
    q = spark.read.parquet(f"{out}/q").collect()
    assert [(r.platform, r.reason) for r in q] == [("google", "clicks")]


def test_upsert_stream_ends_at_latest_export_whatever_the_order(spark, make_exports, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    for n, part in enumerate((FIRST, SECOND)):
        deliver(make_exports, src, n, **part)
        q = ingest.start_upsert(streams(spark, src), f"{out}/cur", f"{out}/q", f"{out}/cp")
        ingest.run_to_end(q)
    got = ingest.read_stream_current(spark, f"{out}/cur").collect()
    assert_same_rows(got, current_mart(_all_rows(make_exports)).collect())
    assert {r.spend for r in got if r.platform == "facebook" and r.ad_group_id == "g1"} == {5.0}


def test_daily_summary_stream_counts_restated_days_once(spark, make_exports, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    for n, part in enumerate((FIRST, SECOND)):
        deliver(make_exports, src, n, **part)
        ingest.run_to_end(
            ingest.start_daily_summary(streams(spark, src), f"{out}/cur", f"{out}/sum", f"{out}/q", f"{out}/cp")
        )
    got = ingest.read_summary(spark, f"{out}/sum").collect()
    want = daily_channel_summary(current_mart(_all_rows(make_exports)).drop("exported_at"))
    assert_same_rows(got, want.select(*ingest.SUMMARY_COLUMNS).collect())


def test_arrival_monitor_counts_every_row_per_utc_hour(spark, make_exports, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    deliver(make_exports, src, 1, **FIRST)
    ingest.run_to_end(ingest.start_arrival_monitor(streams(spark, src), f"{out}/h", f"{out}/cp"))
    deliver(make_exports, src, 2, **SECOND)
    ingest.run_to_end(ingest.start_arrival_monitor(streams(spark, src), f"{out}/h", f"{out}/cp"))
    rows = spark.read.parquet(f"{out}/h").where(F.col("platform") == "facebook").collect()
    by_hour = {(r.window_start.day, r.window_start.hour): (r.row_count, r.late_rows) for r in rows}
    assert by_hour == {(9, 6): (2, 2), (7, 6): (1, 1), (6, 6): (1, 1)}


def test_many_micro_batches_in_one_run_give_the_same_tables(spark, make_exports, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    # Newest export first, then an older one, then a repeat: three files, one per micro-batch.
    deliver(make_exports, src, 1, facebook=[{"spend": 9.0, "exported_at": ts(12)}])
    deliver(make_exports, src, 2, facebook=[{"spend": 1.0, "exported_at": ts(8)}])
    deliver(make_exports, src, 3, facebook=[{"spend": 9.0, "exported_at": ts(12)}, {"ad_set_id": "g2"}])
    streams_one = {"facebook": ingest.export_stream(spark, f"{src}/facebook/*", "facebook", max_files_per_trigger=1)}
    ingest.run_to_end(
        ingest.start_daily_summary(streams_one, f"{out}/cur", f"{out}/sum", f"{out}/q", f"{out}/cp")
    )
    everything = make_exports(facebook=[{"spend": 9.0, "exported_at": ts(12)}, {"spend": 1.0, "exported_at": ts(8)},
                                        {"spend": 9.0, "exported_at": ts(12)}, {"ad_set_id": "g2"}])
    want = current_mart(everything)
    assert_same_rows(ingest.read_stream_current(spark, f"{out}/cur").collect(), want.collect())
    summary = ingest.read_summary(spark, f"{out}/sum").first()
    assert summary.spend == 19.0 and summary.conversions == 2
