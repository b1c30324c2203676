"""The reporting calendar and its keys as plain column expressions.

The calendar dimension is one row per day of a contiguous range, so linking a
fact row to it needs no join: a date is in the calendar exactly when it lies in
the range, and its key is the date written as ``yyyymmdd``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reporting calendar: both ends included, 731 days.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def in_calendar(date: Column, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> Column:
    return date.between(F.lit(start), F.lit(end))


def date_key(date: Column, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> Column:
    """``yyyymmdd`` integer of a calendar date; NULL outside the calendar."""
    return F.when(in_calendar(date, start, end),
                  (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)))


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (Spark's ``dayofweek`` is 1 on Sunday, 7 on Saturday)."""
    return F.dayofweek(date).isin(1, 7)
