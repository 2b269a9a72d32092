"""The composed jobs write exactly what the individual jobs compute."""

import os

import pytest

from adlift.operators import dashboard, insights, quality, views
from adlift.operators.mart import build_mart, current_mart
from adlift.plans import common, loading, refresh
from adlift.sources import sinks
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dashboard_refresh_writes_every_data_set(spark, folder, scratch):
    out = f"{scratch}/dash"
    report = {r.dataset: r for r in refresh.refresh_dashboard(spark, common.load_mart(spark, folder), out).collect()}
    mart = common.load_mart(spark, folder)
    for name, df in dashboard.dashboard_datasets(mart).items():
        back = sinks.read_json_feed(spark, report[name].path, df)
        assert report[name].records == df.count()
        assert_same_rows(back.collect(), df.collect())


def test_nightly_refresh_builds_merges_and_checks(spark, folder, scratch):
    root = f"{scratch}/nightly"
    steps = {r.step: r.records for r in loading.nightly_refresh(spark, folder, root).collect()}
    exports = common.load_exports(spark, folder)
    assert steps["mart"] == build_mart(exports).count()
    assert steps["current_mart"] == current_mart(exports).count()
    assert_same_rows(
        sinks.read_current_mart(spark, f"{root}/current_mart").collect(), current_mart(exports).collect()
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/checks/check_reconciliation").collect(),
        quality.check_reconciliation(build_mart(exports), exports).collect(),
    )
    assert steps["kpi_totals"] == 4 and spark.sql("SELECT count(*) AS n FROM v_allocation_gap").first().n == 3


def test_insight_report_matches_the_individual_findings(spark, folder):
    report = refresh.build_insight_report(spark, folder).collect()
    u = common.load_mart(spark, folder)
    got = {(r.finding, r.subject, r.metric): r.value for r in report}
    for r in insights.allocation_gap_report(u).collect():
        assert got[(1, r.platform, "gap_pp")] == pytest.approx(r.gap_pp, rel=1e-9)
    for r in insights.weekday_efficiency(u).collect():
        assert got[(11, r.day_name, "cpa")] == pytest.approx(r.cpa, rel=1e-9)
    for r in insights.quadrant_summary(views.campaign_quadrant(u)).collect():
        assert got[(2, r.quadrant, "campaigns")] == r.campaigns
    assert {f for f, _, _ in got} == set(range(1, 13))
