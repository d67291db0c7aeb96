"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 24 * 60 * 60


def days(num_days: int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per calendar day from `start` to a later `end`, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to a later `end`, truncated to whole seconds."""
    return (end - start).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's week."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
