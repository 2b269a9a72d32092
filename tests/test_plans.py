"""The physical plans stay JVM-side, pruned and pushed down."""

import os

import pytest
from pyspark.sql import functions as F

from adlift.operators import dashboard, insights, views
from adlift.plans import common


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


JOBS = [
    views.platform_summary,
    views.campaign_performance,
    views.weekly_momentum,
    dashboard.daily_spend_stack,
    dashboard.kpi_totals,
    insights.spend_elasticity,
    insights.signal_correlation,
    insights.frequency_fatigue,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, folder, capsys, job):
    text = plan_text(job(common.load_mart(spark, folder)), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_platform_filter_removes_other_exports(spark, folder, capsys):
    text = plan_text(views.video_funnel(common.load_mart(spark, folder)), capsys)
    assert text.count(") Scan parquet") == 1 and "tiktok_ads" in text


def test_scan_reads_only_needed_columns(spark, folder, capsys):
    text = plan_text(views.platform_summary(common.load_mart(spark, folder)), capsys)
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("exported_at" not in s and "video_views" not in s for s in read_schemas)
    assert "PushedFilters: [IsNotNull(date)" in text


def test_rollups_aggregate_partially_before_the_shuffle(spark, folder, capsys):
    text = plan_text(views.campaign_performance(common.load_mart(spark, folder)), capsys)
    assert "partial_sum" in text


def test_dedupe_keeps_one_shuffle(spark, folder, capsys):
    from adlift.operators.mart import build_mart, latest_per_key

    rows = build_mart(common.load_exports(spark, folder), keep_exported_at=True)
    text = plan_text(latest_per_key(rows), capsys)
    assert text.count(") Exchange") == 1


def test_dedupe_collapses_copies_before_its_shuffle(spark, folder, capsys):
    import re

    from adlift.operators.mart import build_mart, latest_per_key

    rows = build_mart(common.load_exports(spark, folder), keep_exported_at=True)
    text = plan_text(latest_per_key(rows), capsys)
    exchange = int(re.search(r"^\((\d+)\) Exchange", text, re.M).group(1))
    partial = [
        int(m.group(1))
        for m in re.finditer(r"^\((\d+)\) WindowGroupLimit\n(?:.*\n)*?Arguments: .*Partial$", text, re.M)
    ]
    # Plan nodes are numbered from the leaves up: the partial limit runs before the shuffle.
    assert partial and min(partial) < exchange


def test_merged_rows_move_and_are_sorted_once(spark, folder, capsys):
    from adlift.functions.dates import week_start
    from adlift.operators.mart import build_mart
    from adlift.sources.sinks import latest_in_file_order

    rows = build_mart(common.load_exports(spark, folder), keep_exported_at=True)
    rows = rows.withColumns({"week": week_start("date"), "merged_in": F.lit(1)})
    task = F.pmod(F.hash("campaign_id"), F.lit(4))
    text = plan_text(latest_in_file_order(rows, 4, task, F.month("date") % 2), capsys)
    assert (text.count(") Exchange"), text.count(") Sort\n")) == (1, 1)


def test_versions_are_numbered_after_one_shuffle(spark, folder, capsys):
    from adlift.operators.history import number_versions
    from adlift.operators.mart import build_mart

    rows = build_mart(common.load_exports(spark, folder), keep_exported_at=True)
    text = plan_text(number_versions(rows), capsys)
    assert text.count(") Exchange") == 1


def test_repeated_keys_are_counted_after_one_shuffle(spark, folder, capsys):
    from adlift.operators.quality import check_duplicate_grain

    text = plan_text(check_duplicate_grain(common.load_exports(spark, folder)), capsys)
    assert text.count(") Exchange") == 1
