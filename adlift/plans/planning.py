"""Jobs that plan budgets and judge how far recent figures can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import history, models, planning
from adlift.operators.mart import build_mart
from adlift.plans.common import load_budgets, load_current_mart, load_exports, with_mart
from adlift.plans.streaming import export_streams
from adlift.session import run_folder
from adlift.streaming import alerts
from adlift.streaming.ingest import run_to_end


def campaign_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against the weekly budget of every campaign."""
    return planning.campaign_pacing(load_current_mart(spark, data_dir), load_budgets(spark, data_dir))


def optimal_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaigns should get more and which less of the same total spend."""
    return planning.optimal_budget_plan(load_current_mart(spark, data_dir))


def conversion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's expected daily conversions over the next four weeks."""
    return planning.conversion_forecast(load_current_mart(spark, data_dir))


def channel_halo_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a platform's spend does to every platform's conversions."""
    return models.channel_halo_model(load_current_mart(spark, data_dir))


def campaign_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign days far off the campaign's four weeks before."""
    return models.campaign_anomalies(load_current_mart(spark, data_dir))


def figure_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete a day's figures are after so many days."""
    return history.figure_maturity(build_mart(load_exports(spark, data_dir), keep_exported_at=True))


def stream_overspend_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Process the export files that have arrived and return all alerts so far."""
    root = root or run_folder(spark, "overspend-alerts")
    run_to_end(alerts.start_overspend_alerts(export_streams(spark, data_dir), load_budgets(spark, data_dir), root))
    return alerts.read_alerts(spark, root)


_CURRENT_SQL = """
, cur AS (
  SELECT * FROM mart
  QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1)
"""

_WEEK_BUDGET_SQL = """
, week_budget AS (
  SELECT platform, campaign_id, date_trunc('week', week_start)::DATE AS week_start, sum(budget::DECIMAL(24,6)) AS budget
  FROM budgets GROUP BY 1, 2, 3)
"""

CAMPAIGN_PACING_SQL = with_mart(_CURRENT_SQL + _WEEK_BUDGET_SQL + """
, spent AS (
  SELECT platform, campaign_id, date_trunc('week', date)::DATE AS week_start, sum(spend::DECIMAL(24,6)) AS spend
  FROM cur GROUP BY 1, 2, 3)
, both_sides AS (
  SELECT platform, campaign_id, week_start, coalesce(spend, 0)::DOUBLE AS spend, budget::DOUBLE AS budget
  FROM spent FULL JOIN week_budget USING (platform, campaign_id, week_start))
, paced AS (SELECT *, CASE WHEN budget > 0 THEN round(spend / budget, 6) END AS pace FROM both_sides)
SELECT *, CASE WHEN budget IS NULL THEN 'unplanned'
               WHEN budget > 0 THEN CASE WHEN pace > 1.1 THEN 'over' WHEN pace < 0.9 THEN 'under' ELSE 'on_track' END
               WHEN spend > 0 THEN 'over' ELSE 'on_track' END AS status
FROM paced
""")

OPTIMAL_BUDGET_PLAN_SQL = with_mart(_CURRENT_SQL + """
, c AS (
  SELECT platform, campaign_id, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions
  FROM cur GROUP BY 1, 2)
, ranked AS (
  SELECT *, 0.3 * sum(spend) OVER () AS pool,
         coalesce(sum(spend) OVER (ORDER BY conversions / round(spend * 1000000) DESC, platform, campaign_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM c WHERE spend > 0)
, planned AS (
  SELECT platform, campaign_id, spend, conversions,
         0.7 * spend + greatest(0, least(0.6 * spend, pool - 0.6 * before)) AS new_spend
  FROM ranked)
SELECT *, conversions * new_spend / spend AS new_conversions FROM planned
UNION ALL SELECT platform, campaign_id, spend, conversions, spend, conversions::DOUBLE FROM c WHERE spend <= 0
""")

CAMPAIGN_ANOMALIES_SQL = with_mart(_CURRENT_SQL + """
, d AS (
  SELECT platform, campaign_id, date, sum(spend::DECIMAL(24,6))::DOUBLE AS spend, sum(conversions)::DOUBLE AS conversions
  FROM cur GROUP BY 1, 2, 3)
, m AS (
  SELECT platform, campaign_id, date, 'spend' AS metric, spend AS value FROM d
  UNION ALL SELECT platform, campaign_id, date, 'conversions', conversions FROM d)
, b AS (
  SELECT a.platform, a.campaign_id, a.date, a.metric, a.value, avg(p.value) AS mean, stddev_samp(p.value) AS deviation
  FROM m a JOIN m p ON a.platform = p.platform AND a.campaign_id = p.campaign_id AND a.metric = p.metric
                   AND p.date BETWEEN a.date - 28 AND a.date - 1
  GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 14 AND max(p.value) > min(p.value))
SELECT *, round((value - mean) / deviation, 6) AS score FROM b WHERE abs(round((value - mean) / deviation, 6)) > 3
""")

# One merge for each number of days.
FIGURE_MATURITY_SQL = with_mart("""
, v AS (SELECT *, CAST(timezone('UTC', exported_at) AS DATE) - date AS lag FROM mart)
, n AS (SELECT DISTINCT platform, lag AS days_after FROM v)
, known AS (
  SELECT n.platform, days_after, spend, conversions
  FROM n JOIN v ON v.platform = n.platform AND v.lag <= n.days_after
  QUALIFY row_number() OVER (PARTITION BY n.platform, days_after, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1)
, s AS (
  SELECT platform, days_after, sum(spend::DECIMAL(24,6))::DOUBLE AS spend_known, sum(conversions)::BIGINT AS conversions_known
  FROM known GROUP BY 1, 2)
SELECT platform, days_after::BIGINT AS days_after, spend_known, conversions_known,
       spend_known / nullif(last_value(spend_known) OVER w, 0) AS spend_share,
       conversions_known / nullif(last_value(conversions_known) OVER w, 0) AS conversions_share
FROM s WINDOW w AS (PARTITION BY platform ORDER BY days_after ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
""")

# Every instant at which a campaign week got a row is judged by a merge of its own.
OVERSPEND_ALERTS_SQL = with_mart(_WEEK_BUDGET_SQL + """
, v AS (SELECT DISTINCT platform, campaign_id, date_trunc('week', date)::DATE AS week_start, date, ad_group_id, exported_at,
               spend::DECIMAL(24,6) AS spend FROM mart)
, t AS (SELECT DISTINCT platform, campaign_id, week_start, exported_at AS alert_at FROM v)
, known AS (
  SELECT t.*, v.spend FROM t JOIN v USING (platform, campaign_id, week_start) WHERE v.exported_at <= t.alert_at
  QUALIFY row_number() OVER (PARTITION BY platform, campaign_id, week_start, alert_at, date, ad_group_id
                             ORDER BY exported_at DESC) = 1)
, s AS (SELECT platform, campaign_id, week_start, alert_at, sum(spend) AS known_spend FROM known GROUP BY ALL)
SELECT platform, campaign_id, week_start, budget::DOUBLE AS budget, alert_at, known_spend::DOUBLE AS known_spend
FROM s JOIN week_budget USING (platform, campaign_id, week_start) WHERE known_spend > budget
QUALIFY row_number() OVER (PARTITION BY platform, campaign_id, week_start ORDER BY alert_at) = 1
""")
