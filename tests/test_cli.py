import os

from adlift import cli


def test_every_listed_job_is_runnable_by_name():
    names = set(cli.jobs())
    assert {"platform_summary", "nightly_refresh", "stream_upsert_mart", "check_row_counts"} <= names
    assert "load_exports" not in names and "export_streams" not in names


def test_runs_a_job_and_writes_its_result(spark, data_root, scratch):
    out = f"{scratch}/summary"
    cli.main(["platform_summary", "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 3
