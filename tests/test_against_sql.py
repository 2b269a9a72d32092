"""Every job with an SQL statement of its result is compared with DuckDB running
that statement over the same tables: the regular small tables and a copy with
NULLs, repeated rows and repeated keys."""

import os

import pytest

from adlift.plans import dashboard, diagnosis, insights, loading, planning, quality, streaming, views
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "daily_channel_summary": (views.daily_channel_summary, views.DAILY_CHANNEL_SUMMARY_SQL),
    "campaign_performance": (views.campaign_performance, views.CAMPAIGN_PERFORMANCE_SQL),
    "platform_summary": (views.platform_summary, views.PLATFORM_SUMMARY_SQL),
    "weekly_trend": (views.weekly_trend, views.WEEKLY_TREND_SQL),
    "video_funnel_basic": (views.video_funnel_basic, views.VIDEO_FUNNEL_BASIC_SQL),
    "video_funnel": (views.video_funnel, views.VIDEO_FUNNEL_SQL),
    "day_of_week": (views.day_of_week, views.DAY_OF_WEEK_SQL),
    "quality_score_impact": (views.quality_score_impact, views.QUALITY_SCORE_IMPACT_SQL),
    "halo_daily": (views.halo_daily, views.HALO_DAILY_SQL),
    "allocation_gap": (views.allocation_gap, views.ALLOCATION_GAP_SQL),
    "weekly_momentum": (views.weekly_momentum, views.WEEKLY_MOMENTUM_SQL),
    "weekly_platform_momentum": (views.weekly_platform_momentum, views.WEEKLY_PLATFORM_MOMENTUM_SQL),
    "ad_group_performance": (views.ad_group_performance, views.AD_GROUP_PERFORMANCE_SQL),
    "campaign_quadrant": (views.campaign_quadrant, views.CAMPAIGN_QUADRANT_SQL),
    "campaign_quadrant_upper_median": (
        views.campaign_quadrant_upper_median,
        views.CAMPAIGN_QUADRANT_UPPER_MEDIAN_SQL,
    ),
    "check_row_counts": (quality.check_row_counts, quality.CHECK_ROW_COUNTS_SQL),
    "check_reconciliation": (quality.check_reconciliation, quality.CHECK_RECONCILIATION_SQL),
    "check_required_nulls": (quality.check_required_nulls, quality.CHECK_REQUIRED_NULLS_SQL),
    "check_ctr_consistency": (quality.check_ctr_consistency, quality.CHECK_CTR_CONSISTENCY_SQL),
    "check_source_ctr_drift": (quality.check_source_ctr_drift, quality.CHECK_SOURCE_CTR_DRIFT_SQL),
    "check_duplicate_grain": (quality.check_duplicate_grain, quality.CHECK_DUPLICATE_GRAIN_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "dataset_profile": (quality.dataset_profile, quality.DATASET_PROFILE_SQL),
    "restatement_impact": (quality.restatement_impact, quality.RESTATEMENT_IMPACT_SQL),
    "campaign_name_history": (quality.campaign_name_history, quality.CAMPAIGN_NAME_HISTORY_SQL),
    "daily_extract": (dashboard.daily_extract, dashboard.DAILY_EXTRACT_SQL),
    "campaign_extract": (dashboard.campaign_extract, dashboard.CAMPAIGN_EXTRACT_SQL),
    "daily_spend_matrix": (dashboard.daily_spend_matrix, dashboard.DAILY_SPEND_MATRIX_SQL),
    "daily_cpa_matrix": (dashboard.daily_cpa_matrix, dashboard.DAILY_CPA_MATRIX_SQL),
    "daily_spend_stack": (dashboard.daily_spend_stack, dashboard.DAILY_SPEND_STACK_SQL),
    "campaign_day_summary": (dashboard.campaign_day_summary, dashboard.CAMPAIGN_DAY_SUMMARY_SQL),
    "filter_segment": (dashboard.filter_segment, dashboard.FILTER_SEGMENT_SQL),
    "kpi_totals": (dashboard.kpi_totals, dashboard.KPI_TOTALS_SQL),
    "kpi_labels": (dashboard.kpi_labels, dashboard.KPI_LABELS_SQL),
    "allocation_shares": (dashboard.allocation_shares, dashboard.ALLOCATION_SHARES_SQL),
    "campaign_leaderboard": (dashboard.campaign_leaderboard, dashboard.CAMPAIGN_LEADERBOARD_SQL),
    "best_worst_campaigns": (dashboard.best_worst_campaigns, dashboard.BEST_WORST_CAMPAIGNS_SQL),
    "efficiency_matrix": (dashboard.efficiency_matrix, dashboard.EFFICIENCY_MATRIX_SQL),
    "halo_correlation": (insights.halo_correlation, insights.HALO_CORRELATION_SQL),
    "quality_score_leverage": (insights.quality_score_leverage, insights.QUALITY_SCORE_LEVERAGE_SQL),
    "cpa_target_savings": (insights.cpa_target_savings, insights.CPA_TARGET_SAVINGS_SQL),
    "spend_elasticity": (insights.spend_elasticity, insights.SPEND_ELASTICITY_SQL),
    "impression_share_headroom": (insights.impression_share_headroom, insights.IMPRESSION_SHARE_HEADROOM_SQL),
    "video_funnel_lift": (insights.video_funnel_lift, insights.VIDEO_FUNNEL_LIFT_SQL),
    "signal_correlation": (insights.signal_correlation, insights.SIGNAL_CORRELATION_SQL),
    "frequency_fatigue": (insights.frequency_fatigue, insights.FREQUENCY_FATIGUE_SQL),
    "period_growth": (insights.period_growth, insights.PERIOD_GROWTH_SQL),
    "weekday_efficiency": (insights.weekday_efficiency, insights.WEEKDAY_EFFICIENCY_SQL),
    "allocation_gap_report": (insights.allocation_gap_report, insights.ALLOCATION_GAP_REPORT_SQL),
    "budget_reallocation": (insights.budget_reallocation, insights.BUDGET_REALLOCATION_SQL),
    "quadrant_summary": (insights.quadrant_summary, insights.QUADRANT_SUMMARY_SQL),
    "quadrant_reallocation": (insights.quadrant_reallocation, insights.QUADRANT_REALLOCATION_SQL),
    "read_facebook_export": (loading.read_facebook_export, loading.READ_FACEBOOK_EXPORT_SQL),
    "read_google_export": (loading.read_google_export, loading.READ_GOOGLE_EXPORT_SQL),
    "read_tiktok_export": (loading.read_tiktok_export, loading.READ_TIKTOK_EXPORT_SQL),
    "quarantine_invalid_rows": (loading.quarantine_invalid_rows, loading.QUARANTINE_INVALID_ROWS_SQL),
    "load_staging_tables": (loading.load_staging_tables, loading.LOAD_STAGING_TABLES_SQL),
    "register_views": (loading.register_views, loading.REGISTER_VIEWS_SQL),
    "build_unified_mart": (loading.build_unified_mart, loading.BUILD_UNIFIED_MART_SQL),
    "upsert_unified_mart": (loading.upsert_unified_mart, loading.UPSERT_UNIFIED_MART_SQL),
    "export_unified_csv": (loading.export_unified_csv, loading.EXPORT_UNIFIED_CSV_SQL),
    "stream_ingest_exports": (streaming.stream_ingest_exports, loading.BUILD_UNIFIED_MART_SQL),
    "stream_upsert_mart": (streaming.stream_upsert_mart, loading.UPSERT_UNIFIED_MART_SQL),
    "stream_daily_channel_summary": (
        streaming.stream_daily_channel_summary,
        streaming.STREAM_DAILY_CHANNEL_SUMMARY_SQL,
    ),
    "cpa_change_drivers": (diagnosis.cpa_change_drivers, diagnosis.CPA_CHANGE_DRIVERS_SQL),
    "budget_test_readout": (diagnosis.budget_test_readout, diagnosis.BUDGET_TEST_READOUT_SQL),
    "missing_export_days": (diagnosis.missing_export_days, diagnosis.MISSING_EXPORT_DAYS_SQL),
    "mart_history": (diagnosis.mart_history, diagnosis.MART_HISTORY_SQL),
    "campaign_pacing": (planning.campaign_pacing, planning.CAMPAIGN_PACING_SQL),
    "optimal_budget_plan": (planning.optimal_budget_plan, planning.OPTIMAL_BUDGET_PLAN_SQL),
    "campaign_anomalies": (planning.campaign_anomalies, planning.CAMPAIGN_ANOMALIES_SQL),
    "figure_maturity": (planning.figure_maturity, planning.FIGURE_MATURITY_SQL),
    "stream_overspend_alerts": (planning.stream_overspend_alerts, planning.OVERSPEND_ALERTS_SQL),
    "stream_arrival_monitor": (streaming.stream_arrival_monitor, streaming.STREAM_ARRIVAL_MONITOR_SQL),
}


def table_folder(data_root, folder):
    """A folder of tables beside or inside the data root; skip when it is not there."""
    for path in (os.path.join(data_root, folder), os.path.join(os.path.dirname(data_root.rstrip("/")), folder)):
        if os.path.isdir(path):
            return path
    pytest.skip(f"no {folder} tables")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = table_folder(data_root, folder)
    df = job(spark, path)
    cur = duck_for(path).execute(sql)
    expected = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_quadrant_medians_stay_within_rank_bounds(spark, data_root, folder):
    path = table_folder(data_root, folder)
    approx = views.campaign_quadrant_approx(spark, path).collect()
    exact = views.campaign_quadrant(spark, path).collect()
    def key(r):
        return (r.platform, r.campaign_id, r.campaign_name)

    assert sorted(map(key, approx)) == sorted(map(key, exact))
    for column in ("cpa", "cvr"):
        values = sorted(getattr(r, column) for r in exact if getattr(r, column) is not None)
        m = getattr(approx[0], f"median_{column}")
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.001 * n + 1
    for r in approx:
        cheap, converts = r.cpa is not None and r.cpa <= r.median_cpa, r.cvr is not None and r.cvr >= r.median_cvr
        want = ("Scale" if cheap and converts else "Optimize Funnel" if cheap and r.cvr is not None
                else "Reduce Cost" if r.cpa is not None and converts else "Fix or Kill")
        assert r.quadrant == want
