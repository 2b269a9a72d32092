"""Budget scenarios: closed-form projections of campaign aggregates, one
result per row of a scenario table.

Scenario tables are small parameter tables; the fact data is first reduced
to per-platform and per-campaign sums and then joined to the scenarios on
equality keys, so no fact row is ever paired with every scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.functions.metrics import as_double, money, money_sum, ratio
from adlift.operators.views import campaign_performance


def cpa_target_savings(u: DataFrame, targets: DataFrame) -> DataFrame:
    """Money saved if each campaign met its target cpa at its current conversions.

    Campaigns and targets match on platform and exact campaign name; one
    target can match several campaign ids that share a name.
    """
    perf = campaign_performance(u).select(
        "platform", "campaign_id", "campaign_name", "spend", "conversions", "cpa"
    )
    matched = perf.join(targets, ["platform", "campaign_name"], "inner")
    return matched.select(
        "platform",
        "campaign_id",
        "campaign_name",
        "target_cpa",
        "spend",
        "conversions",
        "cpa",
        (F.col("spend") - F.col("conversions") * F.col("target_cpa")).alias("saving"),
    )


def budget_reallocation(u: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Project spend and conversions when a share of one platform's spend moves to one campaign.

    Roles per scenario: 'target' (the target platform and exact campaign
    name), else 'source' (the source platform), else 'others'; 'total' adds
    them. The source loses conversions pro rata; the target converts its
    whole new budget at its cpa worsened by ``cpa_degradation``.
    """
    by_name = u.groupBy("platform", "campaign_name").agg(
        money_sum("spend").alias("t_spend"), F.sum("conversions").alias("t_conv")
    )
    by_platform = u.groupBy("platform").agg(
        money_sum("spend").alias("p_spend"), F.sum("conversions").alias("p_conv")
    )
    grand = by_platform.agg(
        F.struct(F.sum("p_spend").alias("spend"), F.sum("p_conv").alias("conv")).alias("g")
    ).scalar()
    all_spend, all_conv = grand.getField("spend"), grand.getField("conv")

    s = (
        scenarios.join(
            by_name.withColumnRenamed("platform", "target_platform").withColumnRenamed(
                "campaign_name", "target_campaign"
            ),
            ["target_platform", "target_campaign"],
            "left",
        )
        .join(F.broadcast(by_platform.withColumnRenamed("platform", "source_platform")), "source_platform", "left")
    )
    zero = F.lit(0).cast("decimal(38,6)")
    t_spend = F.coalesce("t_spend", zero)
    t_conv = F.coalesce("t_conv", F.lit(0))
    overlap = F.col("target_platform") == F.col("source_platform")
    src_spend = F.coalesce("p_spend", zero) - F.when(overlap, t_spend).otherwise(zero)
    src_conv = F.coalesce("p_conv", F.lit(0)) - F.when(overlap, t_conv).otherwise(F.lit(0))
    oth_spend = F.coalesce(all_spend, zero) - t_spend - src_spend
    oth_conv = F.coalesce(all_conv, F.lit(0)) - t_conv - src_conv

    base = s.select(
        "scenario_id",
        "shift_fraction",
        "cpa_degradation",
        as_double(t_spend).alias("t_spend"),
        t_conv.cast("double").alias("t_conv"),
        as_double(src_spend).alias("s_spend"),
        src_conv.cast("double").alias("s_conv"),
        as_double(oth_spend).alias("o_spend"),
        oth_conv.cast("double").alias("o_conv"),
    )
    moved = F.col("shift_fraction") * F.col("s_spend")
    target_cpa = ratio("t_spend", "t_conv")
    t_spend_after = F.col("t_spend") + moved
    t_conv_after = ratio(t_spend_after, target_cpa * (1 + F.col("cpa_degradation")))
    s_spend_after = F.col("s_spend") - moved
    s_conv_after = F.col("s_conv") * (1 - F.col("shift_fraction"))

    def role(name, sb, cb, sa, ca):
        return F.struct(
            F.lit(name).alias("role"),
            sb.alias("spend_before"),
            cb.alias("conversions_before"),
            sa.alias("spend_after"),
            ca.alias("conversions_after"),
        )

    roles = F.array(
        role("source", F.col("s_spend"), F.col("s_conv"), s_spend_after, s_conv_after),
        role("target", F.col("t_spend"), F.col("t_conv"), t_spend_after, t_conv_after),
        role("others", F.col("o_spend"), F.col("o_conv"), F.col("o_spend"), F.col("o_conv")),
        role(
            "total",
            F.col("s_spend") + F.col("t_spend") + F.col("o_spend"),
            F.col("s_conv") + F.col("t_conv") + F.col("o_conv"),
            s_spend_after + t_spend_after + F.col("o_spend"),
            s_conv_after + t_conv_after + F.col("o_conv"),
        ),
    )
    long = base.select("scenario_id", F.explode(roles).alias("r")).select("scenario_id", "r.*")
    return long.withColumns(
        {
            "cpa_before": ratio("spend_before", "conversions_before"),
            "cpa_after": ratio("spend_after", "conversions_after"),
        }
    )


def quadrant_reallocation(quadrants: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Project blended cpa if 'Scale' spend were multiplied by ``scale_factor``,
    funded pro rata by 'Fix or Kill' campaigns (capped at their spend), at
    constant campaign cpas."""
    q = F.col("quadrant")
    sums = {
        "S": money_sum(F.when(q == "Scale", money("spend"))),
        "Cs": F.sum(F.when(q == "Scale", F.col("conversions"))),
        "Fk": money_sum(F.when(q == "Fix or Kill", money("spend"))),
        "Cf": F.sum(F.when(q == "Fix or Kill", F.col("conversions"))),
        "T": money_sum("spend"),
        "C": F.sum("conversions"),
    }
    totals = quadrants.agg(
        F.struct(*[c.cast("double").alias(name) for name, c in sums.items()]).alias("t")
    ).scalar()
    t = {c: F.coalesce(totals.getField(c), F.lit(0.0)) for c in ("S", "Cs", "Fk", "Cf")}
    total_spend = totals.getField("T")
    total_conv = totals.getField("C")
    moved = F.greatest(F.lit(0.0), F.least((F.col("scale_factor") - 1) * t["S"], t["Fk"]))
    gain = F.when(moved == 0, F.lit(0.0)).otherwise(ratio(t["Cs"] * moved, t["S"]))
    loss = F.when(moved == 0, F.lit(0.0)).otherwise(ratio(t["Cf"] * moved, t["Fk"]))
    after = total_conv + gain - loss
    before_cpa = ratio(total_spend, total_conv)
    after_cpa = ratio(total_spend, after)
    return scenarios.select(
        "scenario_id",
        "scale_factor",
        t["S"].alias("scale_spend"),
        t["Fk"].alias("fix_spend"),
        moved.alias("moved_spend"),
        total_conv.alias("conversions_before"),
        after.alias("conversions_after"),
        before_cpa.alias("blended_cpa_before"),
        after_cpa.alias("blended_cpa_after"),
        (ratio(after_cpa, before_cpa) - 1).alias("cpa_change"),
    )
