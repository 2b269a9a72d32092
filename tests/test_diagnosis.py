"""Verdicts on ad groups, missing days and the stored history, on small made-up exports."""

import math
import os
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from adlift.operators import diagnosis, history
from adlift.operators.mart import build_mart, latest_per_key
from adlift.plans import diagnosis as jobs
from adlift.sources.schemas import CURRENT_MART_COLUMNS
from adlift.sources.sinks import add_to_history, read_history
from tests.conftest import assert_same_rows


def adjusted(values):
    """Benjamini and Hochberg's values by their definition: the least of all thresholds that take the value in."""
    return [min([1.0] + [q * len(values) / sum(r <= q for r in values) for q in values if q >= p]) for p in values]


def verdicts(rows):
    """Plain loops over the rows of one campaign."""
    surplus = {}
    for r in rows:
        same = [o for o in rows if o["date"] == r["date"]]
        spend, conversions = sum(o["spend"] for o in same), sum(o["conversions"] for o in same)
        s = round(r["conversions"] - r["spend"] * conversions / spend, 6) if spend else 0.0
        surplus.setdefault(r["ad_group_id"], []).append(s)
    p = {g: math.erfc(abs(sum(s)) / math.sqrt(2 * sum(x * x for x in s))) for g, s in surplus.items() if any(s)}
    q = dict(zip(p, adjusted(list(p.values()))))
    return {
        g: (sum(s), p.get(g), q.get(g), "unclear" if q.get(g, 1) > 0.05 else "better" if sum(s) > 0 else "worse") for g, s in surplus.items()
    }


def test_ad_group_verdicts_match_plain_loops(make_exports):
    chance = random.Random(5)
    rates = {"good": 9, "bad": 1, "a": 4, "b": 4, "c": 4, "d": 4}
    rows = [
        {"ad_group_id": g, "date": date(2026, 1, d), "spend": 10.0 + chance.randrange(5), "conversions": chance.randrange(rate, rate + 3)}
        for g, rate in rates.items()
        for d in range(1, 25)
    ]
    rows += [{"ad_group_id": "unpaid", "date": date(2026, 2, 1), "spend": 0.0, "conversions": 3}]
    found = diagnosis.ad_group_winners(build_mart(make_exports(google=rows))).collect()
    expected = verdicts(rows)
    assert {r["verdict"] for r in found} == {"better", "worse", "unclear"} and len(found) == len(expected)
    for r in found:
        surplus, p, q, verdict = expected[r["ad_group_id"]]
        assert r["surplus"] == pytest.approx(surplus, abs=1e-6) and r["verdict"] == verdict
        assert (r["p_value"], r["q_value"]) == (p if p is None else pytest.approx(p, abs=2e-6), q if q is None else pytest.approx(q, abs=2e-6))


def test_adjusted_p_values_with_ties_and_nulls(spark):
    values = [0.01, 0.01, 0.02, 0.6, 0.04, 0.9, 1.0, 0.6]
    rows = [(v,) for v in (*values, None)]
    found = diagnosis.adjusted_p(spark.createDataFrame(rows, "p_value double").repartition(3)).collect()
    assert_same_rows(found, [*zip(values, adjusted(values)), (None, None)])


def test_missing_days_count_unloaded_rows_and_silent_campaigns(make_exports):
    days = {"g1": (1, 2, 7, 8, 10), "g2": (1, 4, 10)}
    rows = [{"ad_group_id": g, "date": date(2026, 1, d)} for g, ds in days.items() for d in ds]
    rows += [{"ad_group_id": "g1", "date": date(2026, 1, d), "clicks": None} for d in (3, 3, 5, 7, 20)]
    rows += [{"campaign_id": "other", "date": date(2026, 1, 6)}]
    found = diagnosis.missing_export_days(make_exports(tiktok=rows)).collect()
    assert {(r[2], r[3].day, r[4].day, *r[5:]) for r in found} == {
        ("g1", 3, 6, 4, 3, 3, 2),
        ("g1", 9, 9, 1, 0, 1, 1),
        ("g2", 2, 3, 2, 0, 1, 1),
        ("g2", 5, 9, 5, 0, 3, 2),
    }


def test_history_takes_late_loads_and_gives_past_marts(make_exports, scratch, spark):
    def version(group, day, clicks):
        return {"ad_group_id": group, "clicks": clicks, "exported_at": datetime(2026, 1, day, 6, tzinfo=timezone.utc)}

    rows = [version("g1", 9, 1), version("g1", 7, 2), version("g2", 8, 3), version("g1", 8, 1), version("g1", 8, 1)]
    every = build_mart(make_exports(facebook=rows), keep_exported_at=True)
    for load, part in (("late", rows[:1]), ("first", rows[1:]), ("late", rows[:1])):
        add_to_history(build_mart(make_exports(facebook=part), keep_exported_at=True), f"{scratch}/history", load)
    stored = read_history(spark, f"{scratch}/history")
    assert_same_rows(stored.collect(), history.number_versions(every).collect())
    assert sorted((r["ad_group_id"], r["version"], r["clicks"]) for r in stored.collect()) == [("g1", 1, 2), ("g1", 2, 1), ("g1", 3, 1), ("g2", 1, 3)]
    for day in (6, 7, 8, 9):
        instant = datetime(2026, 1, day, 6, tzinfo=timezone.utc)
        then = latest_per_key(every.where(F.col("exported_at") <= F.lit(instant))).select(*CURRENT_MART_COLUMNS)
        assert_same_rows(history.mart_as_of(stored, instant).collect(), then.collect())


def test_stored_history_keeps_earlier_exports(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    every = jobs.mart_history(spark, data, f"{scratch}/whole").collect()
    for p in ("facebook", "google", "tiktok"):
        late = F.col("exported_at") >= "2026-02-01"
        export = spark.read.parquet(f"{data}/{p}_ads.parquet")
        export.where(late).write.parquet(f"{scratch}/late/{p}_ads.parquet")
        export.where(~late).write.parquet(f"{scratch}/early/{p}_ads.parquet")
    for part in ("late", "early", "early"):
        grown = jobs.mart_history(spark, f"{scratch}/{part}", f"{scratch}/grown")
    assert_same_rows(grown.collect(), every)


def test_empty_exports_give_no_rows(make_exports):
    exports = make_exports(facebook=[])
    u = build_mart(exports)
    for found in (diagnosis.cpa_change_drivers(u), diagnosis.budget_test_readout(u), diagnosis.ad_group_winners(u), diagnosis.missing_export_days(exports)):
        assert found.count() == 0
