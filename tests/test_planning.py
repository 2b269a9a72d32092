"""Budget plans, alerts, forecasts and daily models on small made-up exports, against brute force."""

import os
import random
from datetime import date, datetime, timedelta, timezone
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlift.operators import history, models, planning
from adlift.operators.mart import build_mart
from adlift.plans import common
from adlift.sources.schemas import LAYOUTS, PLATFORMS
from adlift.streaming import alerts, ingest

MONDAY = date(2026, 1, 5)
BUDGETS = "budget_id long, platform string, campaign_id string, week_start date, budget double"


def at(day, hour=6):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def most_conversions(campaigns):
    """The best total over every order in which campaigns may be filled up to their limits."""
    best = 0.0
    for order in permutations(campaigns):
        spare, total = 0.3 * sum(s for s, _ in order), 0.0
        for spend, conversions in order:
            added = min(spare, 0.6 * spend)
            spare -= added
            total += conversions * (0.7 * spend + added) / spend
        best = max(best, total)
    return best


@pytest.mark.parametrize("seed", range(3))
def test_no_other_plan_gives_more_conversions(make_exports, seed):
    chance = random.Random(seed)
    campaigns = [(chance.choice([10.0, 20.0, 35.5, 0.3]), chance.choice([0, 1, 2, 7])) for _ in range(6)]
    rows = [{"campaign_id": str(i), "spend": s, "conversions": c} for i, (s, c) in enumerate(campaigns)]
    u = build_mart(make_exports(facebook=[*rows, {"campaign_id": "unpaid", "spend": 0.0, "conversions": 4}]))
    plan = {r["campaign_id"]: r for r in planning.optimal_budget_plan(u).collect()}
    unpaid = plan.pop("unpaid")
    assert (unpaid["new_spend"], unpaid["new_conversions"]) == (0.0, 4.0)
    assert sum(r["new_spend"] for r in plan.values()) == pytest.approx(sum(s for s, _ in campaigns))
    assert all(0.7 * r["spend"] - 1e-9 <= r["new_spend"] <= 1.3 * r["spend"] + 1e-9 for r in plan.values())
    assert sum(r["new_conversions"] for r in plan.values()) == pytest.approx(most_conversions(campaigns))
    assert sum(0.7 * r["spend"] + 1e-6 < r["new_spend"] < 1.3 * r["spend"] - 1e-6 for r in plan.values()) <= 1


def test_equal_campaigns_are_filled_by_platform_and_id(make_exports):
    # 0.1 and 0.3 for one and three conversions are equal yields, though not equal as plain quotients.
    rows = [{"campaign_id": c, "spend": s, "conversions": n} for c, s, n in (("b", 0.1, 1), ("a", 0.3, 3), ("c", 0.2, 2))]
    plan = planning.optimal_budget_plan(build_mart(make_exports(google=rows))).collect()
    new = {r["campaign_id"]: round(r["new_spend"], 9) for r in plan}
    assert new == {"a": 0.39, "b": 0.07, "c": 0.14}


def test_plan_and_forecast_of_an_empty_mart(make_exports):
    u = build_mart(make_exports(facebook=[]))
    assert planning.optimal_budget_plan(u).count() == planning.conversion_forecast(u).count() == 0
    assert {r["coefficient"] for r in models.channel_halo_model(u).collect()} == {None}


def test_pacing_of_weeks_on_one_side_and_of_cut_budgets(spark, make_exports):
    u = build_mart(make_exports(facebook=[{"campaign_id": c, "spend": 11.0} for c in ("none", "even", "cut", "null")]))
    lines = [("even", 5, 20.0), ("even", 7, -10.0), ("cut", 5, -3.0), ("null", 5, None), ("idle", 12, 8.0), ("idle0", 12, 0.0)]
    budgets = spark.createDataFrame([(i, "facebook", c, date(2026, 1, d), b) for i, (c, d, b) in enumerate(lines)], BUDGETS)
    found = {r["campaign_id"]: (r["spend"], r["budget"], r["pace"], r["status"]) for r in planning.campaign_pacing(u, budgets).collect()}
    assert found == {
        "none": (11.0, None, None, "unplanned"),
        "null": (11.0, None, None, "unplanned"),
        "even": (11.0, 10.0, 1.1, "on_track"),
        "cut": (11.0, -3.0, None, "over"),
        "idle": (0.0, 8.0, 0.0, "under"),
        "idle0": (0.0, 0.0, None, "on_track"),
    }


def test_alerts_do_not_depend_on_batches_order_or_restarts(spark, make_exports, scratch):
    # Made-up restatements: the second export of group a lowers its spend, and arrives last.
    versions = [("a", 6, 60.0), ("b", 7, 50.0), ("a", 8, 90.0), ("b", 9, 5.0), ("a", 6, 60.0)]
    rows = [{"ad_set_id": g, "spend": s, "exported_at": at(d)} for g, d, s in versions] + [{"ad_set_id": "x", "spend": 900.0, "clicks": None}]
    budgets = spark.createDataFrame([(1, "facebook", "1", MONDAY, 100.0), (2, "facebook", "2", MONDAY, 1.0)], BUDGETS)
    layout = LAYOUTS["facebook"].schema
    for name, order in (("forward", rows), ("backward", rows[::-1]), ("mixed", [rows[i] for i in (3, 0, 5, 2, 4, 1)])):
        root = f"{scratch}/{name}"
        for i, row in enumerate(order):
            make_exports(facebook=[row])["facebook"].coalesce(1).write.mode("append").parquet(f"{root}/in")
            if i % 2:
                # The stream stops after every second delivery and starts again from its checkpoint.
                stream = {"facebook": spark.readStream.schema(layout).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")}
                ingest.run_to_end(alerts.start_overspend_alerts(stream, budgets, root))
        (alert,) = alerts.read_alerts(spark, root).select("campaign_id", F.unix_seconds("alert_at"), "budget", "known_spend").collect()
        assert tuple(alert) == ("1", at(7).timestamp(), 100.0, 110.0)


def test_an_alert_goes_when_an_earlier_export_arrives_late(spark, make_exports, scratch):
    budgets = spark.createDataFrame([(1, "facebook", "1", MONDAY, 100.0)], BUDGETS)
    for group, day, spend, n in (("a", 6, 80.0, 0), ("b", 8, 40.0, 1), ("a", 7, 10.0, 0)):
        make_exports(facebook=[{"ad_set_id": group, "spend": spend, "exported_at": at(day)}])["facebook"].write.mode("append").parquet(f"{scratch}/in")
        stream = {"facebook": ingest.export_stream(spark, f"{scratch}/in", "facebook")}
        ingest.run_to_end(alerts.start_overspend_alerts(stream, budgets, scratch))
        assert alerts.read_alerts(spark, scratch).count() == n


def test_maturity_follows_falling_figures(make_exports):
    rows = [{"spend": s, "conversions": c, "exported_at": at(d)} for d, s, c in ((6, 10.0, 4), (9, 8.0, 5), (9, 8.0, 5))]
    found = history.figure_maturity(build_mart(make_exports(facebook=rows), keep_exported_at=True)).orderBy("days_after").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 10.0, 4, 1.25, 0.8), (4, 8.0, 5, 1.0, 1.0)]


def daily_exports(make_exports, spend, conversions, skip=()):
    """One ad group a platform, with the given figures per day."""
    return build_mart(
        make_exports(
            **{
                p: [
                    {"date": MONDAY + timedelta(i), "spend": float(s), "conversions": int(c)}
                    for i, (s, c) in enumerate(zip(spend[p], conversions[p], strict=True))
                    if i not in skip
                ]
                for p in PLATFORMS
            }
        )
    )


def test_halo_model_matches_a_least_squares_solver(make_exports):
    chance, n = np.random.default_rng(1), 60
    spend = {p: chance.uniform(500, 900, n).round(2) for p in PLATFORMS}
    noise = chance.integers(0, 9, (3, n))
    conversions = {p: (spend["google"] * 0.2 + spend[p] * 0.1 + noise[i] + np.arange(n)).astype(int) for i, p in enumerate(PLATFORMS)}
    found = {(r[0], r[1]): tuple(r)[2:] for r in models.channel_halo_model(daily_exports(make_exports, spend, conversions)).collect()}
    weekday = (np.arange(n) % 7)[:, None] == np.arange(6)
    x = np.column_stack([np.ones(n), np.arange(n), weekday, *(spend[p] for p in PLATFORMS)]).astype(float)
    for response in PLATFORMS:
        y = conversions[response].astype(float)
        beta, (rest,), *_ = np.linalg.lstsq(x, y, rcond=None)
        errors = np.sqrt(rest / (n - 11) * np.diag(np.linalg.inv(x.T @ x)))
        fit = 1 - rest / ((y - y.mean()) ** 2).sum()
        for i, driver in enumerate(PLATFORMS):
            assert found[response, driver] == pytest.approx((beta[8 + i], errors[8 + i], fit, n), rel=1e-6)


@pytest.mark.parametrize("case", ["collinear", "constant spend", "too short", "constant conversions"])
def test_halo_model_is_null_where_it_is_not_determined(make_exports, case):
    n = 11 if case == "too short" else 40
    chance = np.random.default_rng(2)
    spend = {p: chance.uniform(5, 9, n).round(2) for p in PLATFORMS}
    if case == "collinear":
        spend["tiktok"] = 2 * spend["facebook"] + 3 * spend["google"]
    if case == "constant spend":
        spend["tiktok"] = np.full(n, 7.25)
    rows = models.channel_halo_model(daily_exports(make_exports, spend, {p: np.full(n, 3) for p in PLATFORMS})).collect()
    assert len(rows) == 9 and all(r["days"] == n and r["r_squared"] is None for r in rows)
    assert all((r["coefficient"] is None) == (case != "constant conversions") for r in rows)


@pytest.mark.parametrize(("earlier", "found"), [(13, 0), (14, 1)])
def test_anomalies_need_fourteen_days_within_four_weeks(make_exports, earlier, found):
    # Every second day has rows; the last day is far off. Conversions never change before it.
    days = [2 * i for i in range(earlier)] + [2 * earlier]
    spend = [10.0 + i % 2 for i in range(earlier)] + [90.0]
    rows = [{"date": MONDAY + timedelta(d), "spend": s, "conversions": 1 + (s > 50)} for d, s in zip(days, spend, strict=True)]
    result = models.campaign_anomalies(build_mart(make_exports(facebook=rows))).collect()
    assert [(r["metric"], r["value"]) for r in result] == [("spend", 90.0)] * found
    for r in result:
        assert r["score"] == round((90 - np.mean(spend[:-1])) / np.std(spend[:-1], ddof=1), 6)


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    """Absolute errors per campaign and day over four held-out weeks, in two halves of the range."""
    u = common.load_current_mart(spark, os.path.join(data_root, "sf0.01"))
    campaign = ["platform", "campaign_id"]
    for end in (date(2026, 2, 22), date(2026, 4, 5)):
        known = u.where(F.col("date") <= F.lit(end))
        real = u.where((F.col("date") > F.lit(end)) & (F.col("date") <= F.lit(end + timedelta(28))))
        real = real.groupBy(*campaign, "date").agg(F.sum("conversions").alias("real"))
        week = known.where(F.col("date") > F.lit(end - timedelta(7))).groupBy(*campaign, F.weekday("date").alias("d"))
        week = week.agg(F.sum("conversions").alias("repeated"))
        forecast = planning.conversion_forecast(known)
        both = forecast.join(real, [*campaign, "date"], "left").withColumn("d", F.weekday("date")).join(week, [*campaign, "d"], "left").fillna(0)
        ours, repeated, rows = both.agg(
            F.avg(F.abs(F.col("conversions") - F.col("real"))), F.avg(F.abs(F.col("repeated") - F.col("real"))), F.count("*")
        ).first()
        print(f"{end}: mean absolute error {ours:.3f}, repeating the last week {repeated:.3f}, {rows} campaign days")
        assert ours < 0.97 * repeated
