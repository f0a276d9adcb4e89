"""Date and time arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds; negative when end precedes start, NULL if either is."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """end - start in minutes with fractions, as a double."""
    return microseconds_between(start, end).cast("double") / F.lit(60_000_000.0)


def days_after(day: Column | str, days: int) -> Column:
    """A date moved by a whole number of days."""
    return F.date_add(_col(day), days)


def minutes_after(ts: Column | str, minutes: int | Column) -> Column:
    """A timestamp moved by a number of minutes."""
    amount = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return _col(ts) + F.make_dt_interval(mins=amount)


def month_start(day: Column | str) -> Column:
    """The first day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(day)), "month")
