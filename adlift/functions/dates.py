"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlift.functions.metrics import col


def week_start(d) -> Column:
    """The Monday on or before a date (also the start of its ISO week)."""
    return F.trunc(col(d), "week")


def iso_week(d) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(col(d)).cast("long")


def weekday_name(d) -> Column:
    """English full weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(col(d), "EEEE")


def weekday_number(d) -> Column:
    """Weekday number with Sunday as 1 and Saturday as 7."""
    return F.dayofweek(col(d)).cast("long")


def month_day_label(d) -> Column:
    """'MM-dd' label for chart axes."""
    return F.date_format(col(d), "MM-dd")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_hour_start(ts) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / 3600) * 3600)
