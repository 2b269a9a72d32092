"""Budgets and plans per campaign: pacing, the best split of the same money, and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.functions.dates import week_start
from adlift.functions.metrics import as_double, money_sum, ratio
from adlift.functions.ranking import running_total

CAMPAIGN = ("platform", "campaign_id")

# The part of its spend by which a campaign's budget may change.
LEEWAY = "0.3"


def weekly_budgets(budgets: DataFrame) -> DataFrame:
    """Budget per campaign and Monday-start week: the exact sum of its approved lines, NULL if there are none."""
    return budgets.groupBy(*CAMPAIGN, week_start("week_start").alias("week_start")).agg(money_sum("budget").alias("budget"))


def campaign_pacing(u: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend against budget per campaign and week, for weeks with either.

    More than a tenth above the budget is ``over``, more than a tenth below
    ``under``; any spend is over a budget of 0 or less.
    """
    spent = u.groupBy(*CAMPAIGN, week_start("date").alias("week_start")).agg(money_sum("spend").alias("spend"))
    weeks = spent.join(weekly_budgets(budgets), [*CAMPAIGN, "week_start"], "full")
    spend, budget = F.coalesce(as_double("spend"), F.lit(0.0)), as_double("budget")
    weeks = weeks.select(*CAMPAIGN, "week_start", spend.alias("spend"), budget.alias("budget"))
    pace = F.when(F.col("budget") > 0, F.round(F.col("spend") / F.col("budget"), 6))
    status = (
        F.when(F.col("budget").isNull(), "unplanned")
        .when((F.col("pace") > 1.1) | (F.col("pace").isNull() & (F.col("spend") > 0)), "over")
        .when(F.col("pace") < 0.9, "under")
        .otherwise("on_track")
    )
    return weeks.withColumn("pace", pace).withColumn("status", status)


def optimal_budget_plan(u: DataFrame, leeway: str = LEEWAY) -> DataFrame:
    """The split of the same total spend over all campaigns that gives the most conversions.

    No campaign's spend changes by more than the leeway, and each keeps its cost per
    conversion. So every campaign gets its least budget, and what is left goes to
    the campaigns with the most conversions per spend first, each up to its limit:
    a running total over the campaigns in that order says how much reaches each.
    Campaigns without spend keep what they have.
    """
    sums = u.groupBy(*CAMPAIGN).agg(money_sum("spend").cast("decimal(28,6)").alias("spend"), F.sum("conversions").alias("conversions"))
    takes_part = F.col("spend") > 0
    # Whole numbers of millionths, so that equal yields are equal doubles.
    worth = F.col("conversions") / (F.col("spend") * 1_000_000).cast("double")
    ordered = running_total(
        sums.select("*", F.when(takes_part, worth).alias("worth"), F.when(takes_part, F.col("spend")).alias("part")),
        [F.col("worth").desc_nulls_last(), F.col("platform"), F.col("campaign_id")],
        "part",
    )
    total = ordered.agg(F.coalesce(F.sum("part"), F.lit(0)).cast("decimal(28,6)")).first()[0]
    share = F.lit(leeway).cast("decimal(3,2)")
    spare = share * F.lit(total) - 2 * share * F.col("before").cast("decimal(28,6)")
    added = F.greatest(F.lit(0).cast("decimal(38,8)"), F.least(spare.cast("decimal(38,8)"), (2 * share * F.col("spend")).cast("decimal(38,8)")))
    new_spend = F.when(takes_part, (1 - share) * F.col("spend") + added).otherwise(F.col("spend"))
    planned = ordered.select(*CAMPAIGN, as_double("spend").alias("spend"), "conversions", as_double(new_spend).alias("new_spend"))
    new_conversions = F.when(F.col("spend") > 0, F.col("conversions") * F.col("new_spend") / F.col("spend"))
    return planned.withColumn("new_conversions", F.coalesce(new_conversions, as_double("conversions")))


# Days ahead that are forecast.
HORIZON = 28
# What a day counts less for the level than the day after it.
MEMORY = 0.82
# Days that teach the weekday pattern, and conversions that the platform's pattern counts for beside the campaign's own.
PATTERN_DAYS, PATTERN_WEIGHT = 84, 200.0


def conversion_forecast(u: DataFrame, horizon: int = HORIZON, memory: float = MEMORY) -> DataFrame:
    """Expected conversions of each campaign on each of the ``horizon`` days after the mart's last.

    A campaign has a level, an average of its days since its first in which recent
    days count most and days without rows count as 0, and a weekday pattern: the
    weekdays' shares of its last twelve weeks, drawn towards its platform's the more,
    the fewer conversions it has. Campaigns that stopped thus fade out. Everything
    comes from sums, so a campaign of any size is reduced inside each task.
    """
    last = u.agg(F.max("date")).first()[0]
    age = F.datediff(F.lit(last).cast("date"), "date")
    recent = F.when(age < PATTERN_DAYS, F.col("conversions"))
    by_weekday = [F.sum(F.when(F.weekday("date") == d, recent)).alias(f"d{d}") for d in range(7)]
    level = F.sum(F.col("conversions") * F.pow(F.lit(memory), age)).alias("weighted")
    campaigns = u.groupBy(*CAMPAIGN).agg(F.max(age).alias("age"), level, *by_weekday)
    days = [F.coalesce(f"d{d}", F.lit(0)) for d in range(7)]
    # One row per platform.
    platforms = campaigns.groupBy("platform").agg(*[F.sum(c).alias(f"p{d}") for d, c in enumerate(days)])
    joined = campaigns.join(F.broadcast(platforms), "platform")
    everything, own = sum(F.col(f"p{d}") for d in range(7)), sum(days)
    pattern = [
        7 * (c + PATTERN_WEIGHT * F.coalesce(ratio(F.col(f"p{d}"), everything), F.lit(1 / 7))) / (own + PATTERN_WEIGHT)
        for d, c in enumerate(days)
    ]
    # The level is what, spread by the pattern, would have given the weighted days.
    weight = (1 - F.pow(F.lit(memory), F.col("age") + 1)) / (1 - memory)
    level = F.col("weighted") / weight
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead")
    rows = joined.select(*CAMPAIGN, level.alias("level"), F.array(*pattern).alias("pattern"), ahead)
    day = F.date_add(F.lit(last).cast("date"), F.col("days_ahead"))
    rows = rows.select(*CAMPAIGN, day.alias("date"), "level", "pattern")
    return rows.select(*CAMPAIGN, "date", (F.col("level") * F.get("pattern", F.weekday("date"))).alias("conversions"))
