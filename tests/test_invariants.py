"""Invariants over the small tables: totals survive every roll-up, shares add
up, results do not depend on how rows are partitioned."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlift.functions.quantiles import exact_quantile, kth_smallest
from adlift.operators import dashboard, insights, scenarios, views
from adlift.operators.mart import build_mart
from adlift.plans import common


@pytest.fixture(scope="module")
def mart(spark, data_root):
    return common.load_mart(spark, os.path.join(data_root, "sf0.001"))


def totals(df, spend="spend", conversions="conversions"):
    r = df.agg(F.sum(F.col(spend).cast("decimal(38,6)")).alias("s"), F.sum(conversions).alias("c")).first()
    return r.s, r.c


def test_rollups_keep_base_totals(mart):
    want = totals(mart)
    assert totals(views.daily_channel_summary(mart)) == want
    assert totals(views.campaign_performance(mart)) == want
    assert totals(views.weekly_trend(mart)) == want
    assert totals(views.day_of_week(mart), "total_spend", "total_conversions") == want
    assert totals(dashboard.campaign_day_summary(mart)) == want
    assert totals(views.platform_summary(mart), "total_spend", "total_conversions") == want


def test_shares_sum_to_one_and_gaps_to_zero(mart):
    gap = views.allocation_gap(mart).agg(
        F.sum("spend_share"), F.sum("conv_share"), F.sum("click_share"), F.sum("conv_spend_gap_pp")
    ).first()
    assert gap[0] == pytest.approx(1) and gap[1] == pytest.approx(1) and gap[2] == pytest.approx(1)
    assert gap[3] == pytest.approx(0, abs=1e-12)
    pct = dashboard.allocation_shares(mart).groupBy("metric").agg(F.sum("pct").alias("p")).collect()
    assert len(pct) == 4 and all(r.p == pytest.approx(100) for r in pct)
    q = insights.quadrant_summary(views.campaign_quadrant(mart)).agg(F.sum("spend_share"), F.sum("conv_share")).first()
    assert q[0] == pytest.approx(1) and q[1] == pytest.approx(1)


def test_repartitioning_changes_no_result(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exports = common.load_exports(spark, folder)
    shuffled = {p: df.repartition(7, F.rand(seed=3)) for p, df in exports.items()}
    for op in (views.platform_summary, views.campaign_performance, views.weekly_momentum):
        a = sorted(op(build_mart(exports)).collect())
        b = sorted(op(build_mart(shuffled)).collect())
        assert a == b


def test_reallocation_conserves_spend(spark, data_root, mart):
    folder = os.path.join(data_root, "sf0.001")
    rows = scenarios.budget_reallocation(mart, common.load_reallocation_scenarios(spark, folder)).collect()
    by = {(r.scenario_id, r.role): r for r in rows}
    for (sid, role), r in by.items():
        if role == "total":
            assert r.spend_after == pytest.approx(r.spend_before)
            parts = sum(by[(sid, x)].spend_before for x in ("source", "target", "others"))
            assert parts == pytest.approx(r.spend_before)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300), st.floats(0, 1))
def test_distributed_selection_matches_sorting(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    clean = sorted(float(v) for v in values)
    n = len(clean)
    got = kth_smallest(df.select(F.col("x").alias("v")), n, int(q * (n - 1)))
    k = int(q * (n - 1))
    assert got == clean[k:k + 2]
    pos = 0.5 * (n - 1)
    lo, hi = clean[int(pos)], clean[min(n - 1, int(pos) + 1)]
    assert exact_quantile(df, "x") == pytest.approx(lo + (hi - lo) * (pos - int(pos)))


def test_distributed_selection_narrows_over_many_values(spark):
    n = 200_000
    # A permutation of 0..n-1, so the value of rank k is k.
    df = spark.range(n, numPartitions=8).select(((F.col("id") * 7919) % n).cast("double").alias("v"))
    for k in (0, 99_999, 150_001, n - 1):
        assert kth_smallest(df, n, k) == [float(x) for x in range(k, min(n, k + 2))]
