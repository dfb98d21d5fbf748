"""Calendar expressions over ``timestamp_ntz`` shipment times."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """Accept a ``date``, a ``datetime`` (its calendar day) or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def calendar_day(ts: Column) -> Column:
    """Calendar date of a timestamp: all times of one day fall together."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def iso_week(day: Column) -> Column:
    """ISO 8601 week number (1-53, weeks start Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(day)


def iso_week_year(day: Column) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the Thursday of the day's week."""
    # dayofweek: Sunday=1 .. Saturday=7; ISO weekday: Monday=1 .. Sunday=7.
    iso_dow = ((F.dayofweek(day) + 5) % 7) + 1
    return F.year(F.date_add(day, (F.lit(4) - iso_dow).cast("int")))


def day_offset(day: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``day``."""
    return F.datediff(day, start)
