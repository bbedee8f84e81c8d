"""Date and time helpers that are independent of the session time zone."""

from calendar import monthrange
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_sub,
    dayofmonth,
    expr,
    hour,
    last_day,
    lit,
    make_dt_interval,
    trunc,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, reusable

# Sentinel end date for an open-ended validity range.
OPEN_END_DATE = date(9999, 12, 31)


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def month_end(day: ColumnOrName) -> Column:
    return last_day(day)


@reusable
def month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from `start` to `end`, e.g. 1 for 31 January to 1 February."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def date_text(day: ColumnOrName) -> Column:
    """Format the date as yyyy-MM-dd."""
    return as_column(day).cast("date").cast("string")


def range_end(next_start: ColumnOrName) -> Column:
    """Return the day before `next_start`, or `OPEN_END_DATE` if there is no next range."""
    return coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def on_or_before(time: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls on or before `day`.

    The column is compared without a cast to allow predicate pushdown.
    """
    return as_column(time) < lit(day + timedelta(days=1))


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column's value is in `days`.

    Unlike `isin`, this makes a single JVM call regardless of the number of dates.
    """
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"`{column}` IN ({literals})" if days else "false")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(time))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds between `timestamp_ntz` values as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


@reusable
def day_bit(day: ColumnOrName) -> Column:
    """Return a single-bit mask for the day of the month, where day 1 maps to bit 0."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def previous_month_start(day: date) -> date:
    """Return the first day of the previous month, relative to `day`."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def last_month_end(day: date) -> date:
    """Return the latest month-end date on or before `day`."""
    return (day + timedelta(days=1)).replace(day=1) - timedelta(days=1)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def expand_to_full_months(days: Iterable[date]) -> list[date]:
    """Return every date in the months that contain any of `days`."""
    months = sorted({(day.year, day.month) for day in days})
    return [
        date(*month, day + 1)
        for month in months
        for day in range(monthrange(*month)[1])
    ]
