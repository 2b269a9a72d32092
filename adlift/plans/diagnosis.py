"""Jobs that explain changes, judge ad groups and budget tests, and find missing export days."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import diagnosis
from adlift.operators.mart import build_mart
from adlift.plans.common import load_current_mart, load_exports, with_mart
from adlift.session import run_folder
from adlift.sources.sinks import add_to_history, read_history


def cpa_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaigns raised or lowered the overall CPA each week."""
    return diagnosis.cpa_change_drivers(load_current_mart(spark, data_dir))


def budget_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each campaign's CPA changed in the two-week budget test, against its platform."""
    return diagnosis.budget_test_readout(load_current_mart(spark, data_dir))


def ad_group_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad groups that convert better or worse for their money than their campaign."""
    return diagnosis.ad_group_winners(load_current_mart(spark, data_dir))


def missing_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges to request again, or to explain as pauses."""
    return diagnosis.missing_export_days(load_exports(spark, data_dir))


def mart_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Add the exports to the stored history of all versions and return it.

    Each run is a load of its own, so earlier exports stay; rows that are already stored change nothing.
    """
    load = uuid.uuid4().hex
    location = location or f"{run_folder(spark, 'mart-history')}/versions"
    for platform, export in load_exports(spark, data_dir).items():
        add_to_history(build_mart({platform: export}, keep_exported_at=True), location, load)
    return read_history(spark, location)


_CURRENT_SQL = """
, cur AS (
  SELECT * FROM mart
  QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at DESC) = 1)
"""

CPA_CHANGE_DRIVERS_SQL = with_mart(_CURRENT_SQL + """
, c AS (
  SELECT date_trunc('week', date)::DATE AS w, platform, campaign_id,
         sum(spend::DECIMAL(24,6))::DOUBLE AS s, sum(conversions)::BIGINT AS v
  FROM cur GROUP BY 1, 2, 3)
, t AS (SELECT date_trunc('week', date)::DATE AS w, sum(spend::DECIMAL(24,6))::DOUBLE AS s, sum(conversions)::BIGINT AS v
        FROM cur GROUP BY 1)
, pairs AS (SELECT t.w, t.s, nullif(t.v, 0) AS v, b.s AS s0, nullif(b.v, 0) AS v0 FROM t JOIN t b ON b.w = t.w - 7)
, keys AS (SELECT w, platform, campaign_id FROM c UNION SELECT (w + 7)::DATE, platform, campaign_id FROM c)
, sums AS (
  SELECT k.*, coalesce(b.s, 0) AS spend_before, coalesce(a.s, 0) AS spend, coalesce(b.v, 0) AS conversions_before, coalesce(a.v, 0) AS conversions
  FROM keys k LEFT JOIN c a USING (w, platform, campaign_id)
              LEFT JOIN c b ON b.w = k.w - 7 AND b.platform = k.platform AND b.campaign_id = k.campaign_id)
SELECT w AS week_start, platform, campaign_id, spend_before, spend, conversions_before, conversions,
       (spend - conversions * s0 / v0) / p.v - (spend_before - conversions_before * s0 / v0) / v0 AS contribution,
       p.s / p.v - s0 / v0 AS cpa_change
FROM sums JOIN pairs p USING (w)
""")

# Every campaign is compared with each other one of its platform.
BUDGET_TEST_READOUT_SQL = with_mart(_CURRENT_SQL + """
, c AS (
  SELECT platform, campaign_id, date >= DATE '2026-03-02' AS during, sum(spend::DECIMAL(24,6)) AS s, sum(conversions)::BIGINT AS v
  FROM cur WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-03-15' GROUP BY 1, 2, 3)
, own AS (
  SELECT b.platform, b.campaign_id, b.s AS s0, d.s AS s1, b.v AS v0, d.v AS v1
  FROM c b JOIN c d USING (platform, campaign_id) WHERE d.during AND NOT b.during)
, control AS (
  SELECT own.platform, own.campaign_id, sum(o.s) FILTER (NOT o.during)::DOUBLE AS s0, sum(o.s) FILTER (o.during)::DOUBLE AS s1,
         nullif(sum(o.v) FILTER (NOT o.during), 0) AS v0, nullif(sum(o.v) FILTER (o.during), 0) AS v1
  FROM own JOIN c o ON o.platform = own.platform AND o.campaign_id <> own.campaign_id GROUP BY 1, 2)
, changes AS (
  SELECT own.*, (own.s1::DOUBLE / nullif(own.v1, 0)) / nullif(own.s0::DOUBLE / nullif(own.v0, 0), 0) - 1 AS cpa_change,
         (k.s1 / k.v1) / nullif(k.s0 / k.v0, 0) - 1 AS control_change
  FROM own LEFT JOIN control k USING (platform, campaign_id))
, e AS (SELECT *, round(cpa_change - control_change, 6) AS effect FROM changes)
SELECT platform, campaign_id, s0::DOUBLE AS spend_before, s1::DOUBLE AS spend_during, v0 AS conversions_before, v1 AS conversions_during,
       cpa_change, control_change, effect,
       (SELECT avg((abs(o.effect) >= abs(e.effect))::INT) FROM e o
        WHERE o.platform = e.platform AND o.campaign_id <> e.campaign_id AND o.effect IS NOT NULL) AS placebo_share
FROM e
""")

# Every date between an ad group's first and last is looked up in the mart.
MISSING_EXPORT_DAYS_SQL = with_mart("""
, d AS (SELECT DISTINCT platform, campaign_id, ad_group_id, date FROM mart)
, spans AS (SELECT platform, campaign_id, ad_group_id, min(date) AS a, max(date) AS b FROM d GROUP BY 1, 2, 3)
, every AS (SELECT platform, campaign_id, ad_group_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS date FROM spans)
, missing AS (SELECT *, date - row_number() OVER (PARTITION BY platform, campaign_id, ad_group_id ORDER BY date)::INT AS run
              FROM every ANTI JOIN d USING (platform, campaign_id, ad_group_id, date))
, raw AS (
  SELECT 'facebook' AS platform, campaign_id, ad_set_id AS ad_group_id, date FROM facebook_ads
  UNION ALL SELECT 'google', campaign_id, ad_group_id, date FROM google_ads
  UNION ALL SELECT 'tiktok', campaign_id, adgroup_id, date FROM tiktok_ads)
, n AS (SELECT platform, campaign_id, ad_group_id, date, count(*) AS n FROM raw GROUP BY ALL)
, campaign AS (SELECT DISTINCT platform, campaign_id, date, 1 AS seen FROM d)
, platform_date AS (SELECT DISTINCT platform, date, 1 AS seen FROM d)
SELECT m.platform, m.campaign_id, m.ad_group_id, min(m.date) AS gap_start, max(m.date) AS gap_end, count(*) AS days,
       coalesce(sum(n), 0)::BIGINT AS invalid_rows, count(*) - count(c.seen) AS campaign_days, count(*) - count(p.seen) AS platform_days
FROM missing m LEFT JOIN n USING (platform, campaign_id, ad_group_id, date)
     LEFT JOIN campaign c ON c.platform = m.platform AND c.campaign_id = m.campaign_id AND c.date = m.date
     LEFT JOIN platform_date p ON p.platform = m.platform AND p.date = m.date
GROUP BY m.platform, m.campaign_id, m.ad_group_id, run
""")

MART_HISTORY_SQL = with_mart("""
, v AS (SELECT * FROM mart QUALIFY row_number() OVER (PARTITION BY platform, date, campaign_id, ad_group_id, exported_at) = 1)
SELECT * EXCLUDE (exported_at), row_number() OVER w AS version, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY platform, date, campaign_id, ad_group_id ORDER BY exported_at)
""")
