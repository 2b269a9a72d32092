"""Jobs for the findings and budget scenarios, with their SQL cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import insights, scenarios, views
from adlift.plans.common import (
    load_cpa_targets,
    load_mart,
    load_reallocation_scenarios,
    load_scale_scenarios,
    with_mart,
)
from adlift.plans.refresh import build_insight_report
from adlift.plans.views import CAMPAIGN_QUADRANT_SQL


def halo_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.halo_correlation(load_mart(spark, data_dir, ["tiktok", "google"]), lags=(0, 1))


def quality_score_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.quality_score_leverage(load_mart(spark, data_dir, ["google"]))


def cpa_target_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.cpa_target_savings(load_mart(spark, data_dir), load_cpa_targets(spark, data_dir))


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.spend_elasticity(load_mart(spark, data_dir), floor=0.95)


def impression_share_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.impression_share_headroom(load_mart(spark, data_dir, ["google"]), capture=1.0)


def video_funnel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.video_funnel_lift(load_mart(spark, data_dir, ["tiktok"]))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.signal_correlation(load_mart(spark, data_dir, ["tiktok"]))


def frequency_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.frequency_fatigue(load_mart(spark, data_dir, ["facebook"]), width=0.05, threshold=3.0)


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.period_growth(load_mart(spark, data_dir))


def weekday_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.weekday_efficiency(load_mart(spark, data_dir))


def allocation_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.allocation_gap_report(load_mart(spark, data_dir))


def quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.quadrant_summary(views.campaign_quadrant(load_mart(spark, data_dir)))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.budget_reallocation(load_mart(spark, data_dir), load_reallocation_scenarios(spark, data_dir))


def quadrant_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.quadrant_reallocation(
        views.campaign_quadrant(load_mart(spark, data_dir)), load_scale_scenarios(spark, data_dir)
    )


def insight_report(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The twelve findings of the insight report in one run, as one long table."""
    return build_insight_report(spark, data_dir, location)


HALO_CORRELATION_SQL = with_mart("""
, d AS (SELECT date, sum(spend::DECIMAL(24,6))::DOUBLE AS x FROM mart WHERE platform = 'tiktok' GROUP BY date),
  r AS (SELECT date, sum(conversions)::DOUBLE AS y FROM mart
        WHERE platform = 'google' AND campaign_name = 'Brand_Core_Exact' GROUP BY date),
  lags AS (SELECT * FROM (VALUES (0), (1)) t(lag)),
  p AS (SELECT lag, x, y FROM lags JOIN d ON true JOIN r ON r.date = d.date + lag::INTEGER),
  s AS (SELECT lag, count(*) AS pairs, regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS r
        FROM p GROUP BY lag)
SELECT lags.lag::BIGINT AS lag, coalesce(pairs, 0)::BIGINT AS pairs, r FROM lags LEFT JOIN s ON lags.lag = s.lag
""")

QUALITY_SCORE_LEVERAGE_SQL = with_mart("""
, g AS (SELECT quality_score, sum(spend::DECIMAL(24,6))::DOUBLE / nullif(sum(conversions), 0) AS cpa,
               string_agg(DISTINCT campaign_name, ',' ORDER BY campaign_name) AS campaigns
        FROM mart WHERE platform = 'google' AND quality_score IS NOT NULL GROUP BY quality_score),
  c AS (SELECT *, (cpa - lag(cpa) OVER (ORDER BY quality_score)) / nullif(lag(cpa) OVER (ORDER BY quality_score), 0)
                  AS cpa_change FROM g)
SELECT quality_score, cpa, cpa_change, avg(cpa_change) OVER () AS mean_change, campaigns FROM c
""")

CPA_TARGET_SAVINGS_SQL = with_mart("""
, c AS (SELECT platform, campaign_id, campaign_name, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
               sum(conversions)::BIGINT AS conversions FROM mart GROUP BY 1, 2, 3)
SELECT c.platform, campaign_id, c.campaign_name, target_cpa, spend, conversions,
       spend / nullif(conversions, 0)::DOUBLE AS cpa, spend - conversions * target_cpa AS saving
FROM c JOIN cpa_targets t ON c.platform = t.platform AND c.campaign_name = t.campaign_name
""")

SPEND_ELASTICITY_SQL = with_mart("""
, d AS (SELECT platform, campaign_id, date, sum(spend::DECIMAL(24,6)) AS spend, sum(conversions) AS conv
        FROM mart GROUP BY 1, 2, 3),
  o AS (SELECT *, row_number() OVER (PARTITION BY platform, campaign_id ORDER BY spend, date) AS pos,
               count(*) OVER (PARTITION BY platform, campaign_id) AS n FROM d),
  h AS (SELECT platform, campaign_id, any_value(n) AS days,
               sum(spend) FILTER (WHERE pos <= n // 2)::DOUBLE AS ls, sum(conv) FILTER (WHERE pos <= n // 2)::DOUBLE AS lc,
               sum(spend) FILTER (WHERE pos > n // 2)::DOUBLE AS hs, sum(conv) FILTER (WHERE pos > n // 2)::DOUBLE AS hc,
               count(*) FILTER (WHERE pos <= n // 2) AS ld, count(*) FILTER (WHERE pos > n // 2) AS hd
        FROM o GROUP BY 1, 2),
  m AS (SELECT *, ls / nullif(lc, 0) AS low_cpa, hs / nullif(hc, 0) AS high_cpa,
               lc / nullif(ld, 0) AS mlc, hc / nullif(hd, 0) AS mhc, ls / nullif(ld, 0) AS mls, hs / nullif(hd, 0) AS mhs
        FROM h),
  e AS (SELECT *, ((mhc - mlc) / nullif(mlc, 0)) / nullif((mhs - mls) / nullif(mls, 0), 0) AS elasticity FROM m)
SELECT platform, campaign_id, days::BIGINT AS days, low_cpa, high_cpa,
       (high_cpa - low_cpa) / nullif(low_cpa, 0) AS cpa_change, elasticity, elasticity < 0.95 AS diminishing
FROM e
""")

IMPRESSION_SHARE_HEADROOM_SQL = with_mart("""
, g AS (SELECT campaign_id, campaign_name, avg(search_impression_share) AS avg_share,
               sum(conversions)::BIGINT AS conversions FROM mart WHERE platform = 'google' GROUP BY 1, 2),
  e AS (SELECT campaign_id, campaign_name, avg_share, 1 - avg_share AS lost_share, conversions,
               CASE WHEN avg_share <> 0 THEN 1.0 * conversions * (1 - avg_share) / avg_share END AS extra_conversions
        FROM g)
SELECT *, sum(extra_conversions) OVER () AS total_extra FROM e
""")

VIDEO_FUNNEL_LIFT_SQL = with_mart("""
, f AS (SELECT campaign_name, sum(video_views) AS v, sum(video_watch_50) AS w50, sum(video_watch_100) AS w100,
               sum(conversions) AS c FROM mart WHERE platform = 'tiktok' GROUP BY 1),
  r AS (SELECT campaign_name, w100 / nullif(v, 0)::DOUBLE AS completion_rate, c / nullif(v, 0)::DOUBLE AS conv_per_view,
               w100 / nullif(w50, 0)::DOUBLE AS retention_50_100 FROM f),
  b AS (SELECT campaign_name AS baseline_name, completion_rate AS br, conv_per_view AS bc FROM r
        WHERE completion_rate IS NOT NULL ORDER BY completion_rate, campaign_name LIMIT 1),
  o AS (SELECT sum(w100) / nullif(sum(v), 0)::DOUBLE AS overall_completion FROM f)
SELECT campaign_name, completion_rate, conv_per_view, baseline_name,
       completion_rate / nullif(br, 0) AS completion_lift, conv_per_view / nullif(bc, 0) AS cpv_lift,
       retention_50_100, overall_completion
FROM r LEFT JOIN b ON true CROSS JOIN o
""")

SIGNAL_CORRELATION_SQL = with_mart("""
, t AS (SELECT conversions::DOUBLE AS y, video_watch_100 / nullif(video_views, 0)::DOUBLE AS completion_rate,
               shares::DOUBLE AS shares, comments::DOUBLE AS comments, likes::DOUBLE AS likes
        FROM mart WHERE platform = 'tiktok'),
  l AS (UNPIVOT t ON completion_rate, shares, comments, likes INTO NAME signal VALUE x),
  sig AS (SELECT * FROM (VALUES ('completion_rate'), ('shares'), ('comments'), ('likes')) s(signal)),
  s AS (SELECT signal, count(*) FILTER (WHERE y IS NOT NULL) AS pairs,
               regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS r FROM l GROUP BY signal),
  a AS (SELECT sig.signal, coalesce(pairs, 0)::BIGINT AS pairs, r FROM sig LEFT JOIN s ON sig.signal = s.signal)
SELECT signal, pairs, r, row_number() OVER (ORDER BY r DESC NULLS LAST, signal)::BIGINT AS rank FROM a
""")

# Frequency bands in integer hundredths: 0.05 is 5, so the band index is floor(f * 100 / 5).
FREQUENCY_FATIGUE_SQL = with_mart("""
, b AS (SELECT (round(frequency * 100)::BIGINT // 5) * 5 AS start_c, cpa, ctr
        FROM mart WHERE platform = 'facebook' AND frequency IS NOT NULL)
SELECT start_c / 100.0::DOUBLE AS bin_start, (start_c + 5) / 100.0::DOUBLE AS bin_end, count(*)::BIGINT AS rows,
       avg(cpa) AS mean_cpa, avg(ctr) AS mean_ctr, start_c >= 300 AS reached_threshold
FROM b GROUP BY start_c
""")

PERIOD_GROWTH_SQL = with_mart("""
, w AS (SELECT date_trunc('week', date)::DATE AS ws, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
               sum(conversions)::BIGINT AS conv FROM mart GROUP BY 1 HAVING count(DISTINCT date) = 7),
  e AS (SELECT min(ws) AS first_week, max(ws) AS last_week, arg_min(spend, ws) AS spend_first,
               arg_max(spend, ws) AS spend_last, arg_min(conv, ws) AS conversions_first,
               arg_max(conv, ws) AS conversions_last FROM w),
  c AS (SELECT *, spend_first / nullif(conversions_first, 0) AS cpa_first,
               spend_last / nullif(conversions_last, 0) AS cpa_last FROM e)
SELECT first_week, last_week, spend_first, spend_last, conversions_first, conversions_last,
       (spend_last - spend_first) / nullif(spend_first, 0) AS spend_change,
       (conversions_last - conversions_first) / nullif(conversions_first, 0)::DOUBLE AS conversions_change,
       cpa_first, cpa_last, (cpa_last - cpa_first) / nullif(cpa_first, 0) AS cpa_change
FROM c
""")

WEEKDAY_EFFICIENCY_SQL = with_mart("""
, g AS (SELECT dayname(date) AS day_name, (dayofweek(date) + 1)::BIGINT AS day_num,
               sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conv,
               sum(clicks)::BIGINT AS clicks, count(DISTINCT date)::BIGINT AS num_days FROM mart GROUP BY 1, 2),
  c AS (SELECT *, spend / nullif(conv, 0)::DOUBLE AS cpa, conv / nullif(clicks, 0)::DOUBLE AS cvr FROM g)
SELECT day_name, day_num, num_days, spend / num_days::DOUBLE AS avg_daily_spend,
       conv / num_days::DOUBLE AS avg_daily_conversions, cpa, cvr,
       CASE WHEN cpa IS NOT NULL THEN rank() OVER (ORDER BY cpa ASC NULLS LAST) END::BIGINT AS cpa_rank,
       max(cpa) OVER () / nullif(min(cpa) OVER (), 0) - 1 AS spread
FROM c
""")

ALLOCATION_GAP_REPORT_SQL = with_mart("""
, g AS (SELECT platform, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conv,
               sum(clicks)::BIGINT AS clicks FROM mart GROUP BY 1),
  s AS (SELECT *, spend / nullif(sum(spend) OVER (), 0) AS ss, conv / nullif(sum(conv) OVER (), 0)::DOUBLE AS cs,
               clicks / nullif(sum(clicks) OVER (), 0)::DOUBLE AS ks FROM g)
SELECT platform, ss * 100 AS spend_share_pct, cs * 100 AS conv_share_pct, ks * 100 AS click_share_pct,
       (cs - ss) * 100 AS gap_pp, spend / nullif(conv, 0)::DOUBLE AS cpa
FROM s
""")

# Roles assigned row by row for every scenario (a brute-force statement of the same projection).
BUDGET_REALLOCATION_SQL = with_mart("""
, r AS (
  SELECT s.scenario_id,
         CASE WHEN m.platform = s.target_platform AND m.campaign_name = s.target_campaign THEN 'target'
              WHEN m.platform = s.source_platform THEN 'source' ELSE 'others' END AS role,
         sum(m.spend::DECIMAL(24,6)) AS spend, sum(m.conversions) AS conv
  FROM reallocation_scenarios s CROSS JOIN mart m GROUP BY 1, 2),
  p AS (
  SELECT s.scenario_id, s.shift_fraction AS f, s.cpa_degradation AS g,
         coalesce(max(spend) FILTER (WHERE role = 'source'), 0)::DOUBLE AS ss,
         coalesce(max(conv) FILTER (WHERE role = 'source'), 0)::DOUBLE AS sc,
         coalesce(max(spend) FILTER (WHERE role = 'target'), 0)::DOUBLE AS ts,
         coalesce(max(conv) FILTER (WHERE role = 'target'), 0)::DOUBLE AS tc,
         coalesce(max(spend) FILTER (WHERE role = 'others'), 0)::DOUBLE AS os,
         coalesce(max(conv) FILTER (WHERE role = 'others'), 0)::DOUBLE AS oc
  FROM reallocation_scenarios s LEFT JOIN r ON s.scenario_id = r.scenario_id
  GROUP BY 1, 2, 3),
  v AS (
  SELECT *, f * ss AS moved,
         (ts + f * ss) / nullif((ts / nullif(tc, 0)) * (1 + g), 0) AS tca
  FROM p),
  rows AS (
  SELECT scenario_id, 'source' AS role, ss AS spend_before, sc AS conversions_before,
         ss - moved AS spend_after, sc * (1 - f) AS conversions_after FROM v
  UNION ALL SELECT scenario_id, 'target', ts, tc, ts + moved, tca FROM v
  UNION ALL SELECT scenario_id, 'others', os, oc, os, oc FROM v
  UNION ALL SELECT scenario_id, 'total', ss + ts + os, sc + tc + oc, (ss - moved) + (ts + moved) + os,
                   sc * (1 - f) + tca + oc FROM v)
SELECT *, spend_before / nullif(conversions_before, 0) AS cpa_before,
       spend_after / nullif(conversions_after, 0) AS cpa_after
FROM rows
""")

_QUADRANTS_SQL = "WITH q AS (" + CAMPAIGN_QUADRANT_SQL + ")"

QUADRANT_SUMMARY_SQL = _QUADRANTS_SQL + """
, g AS (SELECT quadrant, count(*)::BIGINT AS campaigns, sum(spend::DECIMAL(24,6))::DOUBLE AS spend,
               sum(conversions)::BIGINT AS conversions FROM q GROUP BY quadrant)
SELECT quadrant, campaigns, spend, conversions, spend / nullif(sum(spend) OVER (), 0) AS spend_share,
       conversions / nullif(sum(conversions) OVER (), 0)::DOUBLE AS conv_share
FROM g
"""

QUADRANT_REALLOCATION_SQL = _QUADRANTS_SQL + """
, t AS (SELECT coalesce(sum(spend::DECIMAL(24,6)) FILTER (WHERE quadrant = 'Scale'), 0)::DOUBLE AS s,
               coalesce(sum(conversions) FILTER (WHERE quadrant = 'Scale'), 0)::DOUBLE AS cs,
               coalesce(sum(spend::DECIMAL(24,6)) FILTER (WHERE quadrant = 'Fix or Kill'), 0)::DOUBLE AS fk,
               coalesce(sum(conversions) FILTER (WHERE quadrant = 'Fix or Kill'), 0)::DOUBLE AS cf,
               sum(spend::DECIMAL(24,6))::DOUBLE AS total_spend, sum(conversions)::DOUBLE AS c FROM q),
  m AS (SELECT k.scenario_id, k.scale_factor, t.*, greatest(0, least((k.scale_factor - 1) * s, fk)) AS moved
        FROM scale_scenarios k, t),
  a AS (SELECT *, c + CASE WHEN moved = 0 THEN 0 ELSE cs * moved / nullif(s, 0) END
                    - CASE WHEN moved = 0 THEN 0 ELSE cf * moved / nullif(fk, 0) END AS after FROM m)
SELECT scenario_id, scale_factor, s AS scale_spend, fk AS fix_spend, moved AS moved_spend,
       c AS conversions_before, after AS conversions_after,
       total_spend / nullif(c, 0) AS blended_cpa_before, total_spend / nullif(after, 0) AS blended_cpa_after,
       (total_spend / nullif(after, 0)) / nullif(total_spend / nullif(c, 0), 0) - 1 AS cpa_change
FROM a
"""
