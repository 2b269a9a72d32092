"""Views, dashboard data sets and findings on small hand-made inputs."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from adlift.operators import dashboard, insights, quality, scenarios, views
from adlift.operators.mart import build_mart


def camp(cid, spend, conv, clicks=100, name=None, day=date(2026, 1, 5), **kw):
    return {"campaign_id": cid, "campaign_name": name or f"C{cid}", "spend": spend, "conversions": conv,
            "clicks": clicks, "date": day, **kw}


def test_all_null_platform_column_sums_to_null(make_exports):
    u = build_mart(make_exports(google=[{}], tiktok=[{"video_views": 3}]))
    rows = {r.platform: r for r in views.daily_channel_summary(u).collect()}
    assert rows["google"].video_views is None and rows["tiktok"].video_views == 3


def test_ratio_of_sums_and_zero_denominators(make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 10.0, 1, clicks=10), camp("1", 90.0, 0, clicks=0)]))
    r = views.campaign_performance(u).first()
    assert r.cpa == 100.0 and r.cvr == 0.1 and r.active_days == 1
    zero = build_mart(make_exports(facebook=[camp("2", 5.0, 0, clicks=0, impressions=0)]))
    z = views.campaign_performance(zero).first()
    assert z.ctr is None and z.cpc is None and z.cpa is None and z.cvr is None and z.cpm is None


def test_renamed_campaign_splits_and_shared_name_merges(make_exports):
    u = build_mart(make_exports(tiktok=[camp("1", 1.0, 1, name="A"), camp("1", 1.0, 1, name="A "),
                                        camp("2", 1.0, 1, name="A")]))
    assert views.campaign_performance(u).count() == 3
    assert {r.campaign_name for r in views.video_funnel(u).collect()} == {"A", "A "}


def test_quadrant_medians_interpolate_and_ties_go_to_the_better_side(make_exports):
    rows = [camp(str(i), float(c), 1, clicks=k) for i, (c, k) in enumerate([(10, 10), (20, 20), (30, 40), (40, 50)])]
    u = build_mart(make_exports(facebook=rows))
    q = {r.campaign_id: r for r in views.campaign_quadrant(u).collect()}
    assert q["0"].median_cpa == 25.0 and q["0"].quadrant == "Scale"
    up = {r.campaign_id: r for r in views.campaign_quadrant(u, median="upper").collect()}
    assert up["0"].median_cpa == 30.0
    assert up["2"].quadrant in ("Scale", "Optimize Funnel")
    none = build_mart(make_exports(facebook=[camp("9", 5.0, 0)]))
    assert views.campaign_quadrant(none).first().quadrant == "Fix or Kill"


def test_exact_quantile_matches_brute_force_over_many_values(spark):
    from adlift.functions.quantiles import exact_quantile, kth_smallest

    values = [((i * 7919) % 1000) / 7.0 for i in range(3001)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "cpa double")
    clean = sorted(v for v in values if v is not None)
    n = len(clean)
    assert exact_quantile(df, "cpa", 0.5) == clean[(n - 1) // 2]
    assert exact_quantile(df, "cpa", 0.5, "upper") == clean[n // 2]
    v = df.select(F.col("cpa").alias("v")).where("v IS NOT NULL")
    for k in (0, 1, 1500, 2999):
        assert kth_smallest(v, n, k) == clean[k:k + 2]


def test_global_row_number_matches_a_sort(spark):
    from adlift.functions.ranking import global_row_number

    df = spark.range(0, 2000, numPartitions=7).select(((F.col("id") * 37) % 2000).alias("k"))
    out = global_row_number(df, [F.col("k").desc()], "pos").collect()
    assert sorted((r.pos, r.k) for r in out) == [(i + 1, 1999 - i) for i in range(2000)]


def test_week_boundaries_and_iso_week_numbers(make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 1.0, 1, day=date(2024, 12, 29)),
                                          camp("1", 1.0, 1, day=date(2024, 12, 30))]))
    got = sorted((r.week_start, r.week_num) for r in views.weekly_momentum(u).collect())
    assert got == [(date(2024, 12, 23), 52), (date(2024, 12, 30), 1)]


def test_momentum_lag_steps_over_a_missing_week(make_exports):
    days = [date(2026, 1, 5), date(2026, 1, 19)]
    u = build_mart(make_exports(facebook=[camp("1", 10.0, 2, day=days[0]), camp("1", 10.0, 4, day=days[1])]))
    last = views.weekly_momentum(u).orderBy("week_start").collect()[-1]
    assert last.prev_week_conv == 2 and last.wow_conv_change == 1.0


def test_period_growth_uses_complete_weeks_only(make_exports):
    start = date(2026, 1, 5)
    rows = [camp("1", 10.0, 1, day=start + timedelta(days=i)) for i in range(14)]
    rows.append(camp("1", 99.0, 9, day=start + timedelta(days=14)))
    g = insights.period_growth(build_mart(make_exports(facebook=rows))).first()
    assert (g.first_week, g.last_week, g.spend_first, g.spend_last) == (start, start + timedelta(days=7), 70.0, 70.0)
    empty = insights.period_growth(build_mart(make_exports(facebook=[camp("1", 1.0, 1)]))).first()
    assert empty.first_week is None and empty.cpa_change is None


def test_frequency_bins_are_decimal_and_left_closed(make_exports):
    rows = [camp("1", 10.0, 1, frequency=f) for f in (1.20, 1.24, 1.30, None)]
    bins = {r.bin_start: r.rows for r in insights.frequency_fatigue(build_mart(make_exports(facebook=rows))).collect()}
    assert bins == {1.2: 2, 1.3: 1}


def test_impression_share_headroom_edges(make_exports):
    rows = [camp("1", 1.0, 10, search_impression_share=0.0), camp("2", 1.0, 10, search_impression_share=1.0),
            camp("3", 1.0, 10), camp("4", 1.0, 10, search_impression_share=0.5)]
    h = {r.campaign_id: r for r in insights.impression_share_headroom(build_mart(make_exports(google=rows))).collect()}
    assert h["1"].extra_conversions is None and h["2"].extra_conversions == 0.0
    assert h["3"].avg_share is None and h["4"].extra_conversions == 10.0
    assert h["1"].total_extra == 10.0


def test_quality_score_null_group_and_leverage_steps(make_exports):
    rows = [camp("1", 20.0, 1, quality_score=6), camp("2", 10.0, 1, quality_score=8), camp("3", 5.0, 1)]
    u = build_mart(make_exports(google=rows))
    assert {r.quality_score for r in views.quality_score_impact(u).collect()} == {6, 8, None}
    lev = {r.quality_score: r for r in insights.quality_score_leverage(u).collect()}
    assert lev[6].cpa_change is None and lev[8].cpa_change == -0.5 and lev[8].mean_change == -0.5


def test_leaderboard_equal_cpas_and_null_cpa(make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 10.0, 1), camp("2", 20.0, 2), camp("3", 5.0, 0)]))
    rows = {r.campaign_id: r for r in dashboard.campaign_leaderboard(u).collect()}
    assert rows["1"].tier == "high" and rows["1"].score is None
    assert rows["3"].rank == 3 and rows["3"].tier == "low"


def test_efficiency_matrix_counts_zero_conversions_as_one(make_exports):
    r = dashboard.efficiency_matrix(build_mart(make_exports(facebook=[camp("1", 25.0, 0)]))).first()
    assert (r.x, r.y, r.r) == (25.0, 0, 1.0)


def test_kpi_totals_always_four_rows_and_labels(make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 1234567.5, 3, clicks=1500, impressions=2_450_000)]))
    k = {r.selection: r for r in dashboard.kpi_totals(u).collect()}
    assert set(k) == {"all", "facebook", "google", "tiktok"} and k["google"].spend is None
    labels = {r.selection: r for r in dashboard.kpi_labels(dashboard.kpi_totals(u)).collect()}
    assert labels["all"].spend_label == "$1,234,568"
    assert labels["all"].impressions_label == "2.5M" and labels["all"].clicks_label == "2K"
    assert labels["all"].ctr_label == "0.06%" and labels["google"].cpa_label is None
    # Exact halves round away from zero: 24.69 / 2 = 12.345 and 3 / 20000 = 0.015%.
    tie = build_mart(make_exports(google=[camp("1", 24.69, 2, clicks=3, impressions=20000)]))
    t = {r.selection: r for r in dashboard.kpi_labels(dashboard.kpi_totals(tie)).collect()}["google"]
    assert (t.cpa_label, t.ctr_label, t.cvr_label) == ("$12.35", "0.02%", "66.67%")


def test_daily_matrices_fill_missing_platform(make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 10.0, 0)], google=[camp("2", 7.5, 2)]))
    m = dashboard.daily_spend_matrix(u).first()
    assert (m.facebook, m.google, m.tiktok, m.label) == (10.0, 7.5, 0.0, "01-05")
    c = dashboard.daily_cpa_matrix(u).first()
    assert (c.facebook, c.google, c.tiktok) == (None, 3.75, None)
    stack = [(r.platform, r.position, r.stacked) for r in dashboard.daily_spend_stack(u).orderBy("position").collect()]
    assert stack == [("facebook", 1, 10.0), ("google", 2, 17.5), ("tiktok", 3, 17.5)]


def test_correlations_are_null_for_constant_or_single_pairs(make_exports):
    rows = [camp("1", 5.0, 1, day=date(2026, 1, 5) + timedelta(days=i), likes=i, shares=1) for i in range(3)]
    s = {r.signal: r for r in insights.signal_correlation(build_mart(make_exports(tiktok=rows))).collect()}
    assert s["shares"].r is None and s["completion_rate"].pairs == 0 and s["likes"].r is None
    assert sorted(r.rank for r in s.values()) == [1, 2, 3, 4]


def test_halo_correlation_pairs_next_day(make_exports):
    d0 = date(2026, 1, 5)
    tt = [camp("1", float(s), 0, day=d0 + timedelta(days=i)) for i, s in enumerate([1, 2, 3, 4])]
    g = [camp("9", 1.0, c, day=d0 + timedelta(days=i), name="Brand_Core_Exact") for i, c in enumerate([5, 1, 2, 3])]
    h = {r.lag: r for r in insights.halo_correlation(build_mart(make_exports(tiktok=tt, google=g))).collect()}
    assert h[1].pairs == 3 and abs(h[1].r - 1.0) < 1e-12 and h[0].pairs == 4


def test_spend_elasticity_halves_and_one_day_campaign(make_exports):
    d0 = date(2026, 1, 5)
    rows = [camp("1", float(s), c, day=d0 + timedelta(days=i)) for i, (s, c) in enumerate([(10, 1), (20, 3), (30, 3)])]
    rows.append(camp("2", 5.0, 1))
    e = {r.campaign_id: r for r in insights.spend_elasticity(build_mart(make_exports(facebook=rows))).collect()}
    assert e["1"].days == 3 and e["1"].low_cpa == 10.0 and e["1"].high_cpa == 50.0 / 6
    assert abs(e["1"].elasticity - 2.0 / 1.5) < 1e-12
    assert e["2"].elasticity is None and e["2"].diminishing is None


def test_budget_reallocation_conserves_spend(spark, make_exports):
    u = build_mart(make_exports(facebook=[camp("1", 100.0, 10, name="T")], tiktok=[camp("2", 200.0, 10)],
                                google=[camp("3", 50.0, 5)]))
    sc = spark.createDataFrame([("S", "tiktok", "facebook", "T", 0.1, 0.15)],
                               "scenario_id string, source_platform string, target_platform string, "
                               "target_campaign string, shift_fraction double, cpa_degradation double")
    r = {x.role: x for x in scenarios.budget_reallocation(u, sc).collect()}
    assert r["total"].spend_before == r["total"].spend_after == 350.0
    assert r["source"].spend_after == 180.0 and r["source"].conversions_after == 9.0
    assert abs(r["target"].conversions_after - 120.0 / (10.0 * 1.15)) < 1e-12


def test_checks_catch_planted_faults(spark, make_exports):
    # Made-up faults for the test: a missing spend and a reported ctr that is off by 0.001.
    ex = make_exports(facebook=[{}, {"spend": None}], google=[{"ctr": 0.011, "clicks": 10, "impressions": 1000}])
    u = build_mart(ex)
    counts = {r.check_name: r.row_count for r in quality.check_row_counts(u, ex).collect()}
    assert counts == {"unified_total": 2, "facebook_source": 2, "google_source": 1}
    rec = {r.platform: r for r in quality.check_reconciliation(u, ex).collect()}
    assert rec["facebook"].matches is False and rec["facebook"].source_impressions == 2000
    assert rec["google"].matches is True
    nulls = quality.check_required_nulls(ex).first()
    assert nulls.null_spend == 1 and nulls.null_platforms == 0
    drift = quality.check_source_ctr_drift(ex["google"]).collect()
    assert len(drift) == 1 and abs(drift[0].diff - 0.001) < 1e-12
    edited = u.withColumn("ctr", F.col("ctr") + 0.01)
    assert quality.check_ctr_consistency(edited).count() == 2
    assert quality.check_ctr_consistency(u).count() == 0
    dup = quality.check_duplicate_grain(make_exports(facebook=[{}, {}])).first()
    assert (dup.row_count, dup.export_count) == (2, 1)
