"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def has_time(column: str = "created_utc") -> Column:
    """Match rows with a known timestamp (neither null nor 0)."""
    return F.col(column) != 0


def known_time(column: str = "created_utc") -> Column:
    """Return the timestamp, or null if unknown, so that aggregates and differences skip it."""
    return F.when(has_time(column), F.col(column))


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def month_number(epoch: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    day = utc_day(epoch)
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month_no: Column) -> Column:
    """Format a month number as `YYYY-MM`, preserving nulls."""
    label = F.format_string(
        "%04d-%02d", F.floor(month_no / 12), F.pmod(month_no, F.lit(12)) + 1
    )
    return F.when(month_no.isNotNull(), label)
