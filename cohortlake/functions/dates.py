"""Date and time expressions.

Times without a zone (``timestamp_ntz``) hold UTC wall time. Interval
arithmetic keeps the time of day (``add_months`` on a date column would drop
it), weeks start on Sunday, and month differences count calendar-month
boundaries crossed rather than whole elapsed months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (UTC wall time)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def utc_wall(col: Column) -> Column:
    """An instant as UTC wall time; the session zone is pinned to UTC."""
    return col.cast("timestamp_ntz")


def add_days(col: Column, days: int | Column) -> Column:
    """``col`` plus whole days, keeping the time of day."""
    if isinstance(days, Column):
        return col + F.make_dt_interval(days=days)
    return col + F.expr(f"INTERVAL {int(days)} DAYS")


def add_hours(col: Column, hours: int) -> Column:
    return col + F.expr(f"INTERVAL {int(hours)} HOURS")


def add_months(col: Column, months: int) -> Column:
    """``col`` plus calendar months, day clamped to the month end, time kept."""
    return col + F.expr(f"INTERVAL {int(months)} MONTHS")


def week_start_sunday(col: Column) -> Column:
    """The Sunday that starts the week of ``col``, as a date."""
    d = F.to_date(col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_index(col: Column) -> Column:
    """Months since year 0, so differences count month boundaries crossed."""
    return F.year(col).cast("bigint") * 12 + F.month(col) - 1


def months_between_boundaries(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (Jan 31 -> Feb 1 is 1)."""
    return month_index(end) - month_index(start)


def trunc_grain(col: Column, grain: str) -> Column:
    """Truncate to day, week (Sunday start), month, quarter or year, as ``timestamp_ntz``."""
    grain = grain.lower()
    if grain == "week":
        return week_start_sunday(col).cast("timestamp_ntz")
    if grain in ("day", "month", "quarter", "year"):
        return F.trunc(F.to_date(col), grain).cast("timestamp_ntz") if grain != "day" \
            else F.to_date(col).cast("timestamp_ntz")
    raise ValueError(f"unknown grain {grain!r}")
