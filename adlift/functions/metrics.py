"""Ratio and money helpers.

Three rules hold for every aggregate metric in this library:

* a ratio of an aggregate is a ratio of sums, never a mean of row ratios
  (unless the metric says so explicitly, as the frequency bands do);
* a zero or NULL denominator gives NULL instead of an error or infinity;
* money is summed exactly, as decimals, and only then turned into a double,
  so a total does not depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact type for summing money: up to 6 decimals and 18 integer digits per row.
MONEY = T.DecimalType(24, 6)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def money(c) -> Column:
    """A money column as an exact decimal."""
    return col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of a money column (a decimal; NULL when every value is NULL)."""
    return F.sum(money(c))


def as_double(c) -> Column:
    return col(c).cast("double")


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero.

    Decimal inputs are rounded on their exact value; doubles on their shortest
    decimal representation.
    """
    return F.round(col(c), scale)


def pearson(y, x) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    NULL for fewer than two pairs or a constant side, where ``corr`` would
    divide by zero.
    """
    y, x = col(y).cast("double"), col(x).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def base_sums(prefix: str = "") -> list:
    """Sums of the four base metrics, money exact."""
    return [
        F.sum("impressions").alias(f"{prefix}impressions"),
        F.sum("clicks").alias(f"{prefix}clicks"),
        money_sum("spend").alias(f"{prefix}spend"),
        F.sum("conversions").alias(f"{prefix}conversions"),
    ]
