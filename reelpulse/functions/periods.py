"""Report clock and reporting periods.

Reports read a single injected clock, ``as_of``, never the wall clock, so a
rerun gives the same answer. Periods are inclusive calendar-date ranges:
``7d`` on 2025-12-31 spans 2025-12-24 to 2025-12-31 (eight dates).

Filters are written as plain range bounds on the stored column so that the
Parquet scan receives them as pushed filters and row-group statistics can
skip data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The close of the reporting window of the current exports.
DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)

PERIOD_DAYS = {"today": 0, "7d": 7, "30d": 30, "90d": 90}


def resolve_as_of(spark: SparkSession | None = None, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """The report clock: an explicit value, else the session conf ``reelpulse.as_of``, else the default."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get("reelpulse.as_of", None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def period_dates(period: str, as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last calendar date of ``period``; unknown labels mean seven days."""
    days = PERIOD_DAYS.get(period, 7)
    end = as_of.date()
    return end - dt.timedelta(days=days), end


def in_dates(column: str | Column, start: dt.date, end: dt.date) -> Column:
    """Rows whose calendar date lies in ``[start, end]``.

    Works for date and timestamp columns: a timestamp is bounded by
    ``start 00:00`` inclusive and the day after ``end`` exclusive, which
    Parquet can use directly.
    """
    c = F.col(column) if isinstance(column, str) else column
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_date_range(column: str | Column, start: dt.date, end: dt.date) -> Column:
    """Date-column form of :func:`in_dates`."""
    c = F.col(column) if isinstance(column, str) else column
    return c.between(F.lit(start), F.lit(end))


def in_period(column: str | Column, period: str, as_of: dt.datetime, *, is_date: bool = False) -> Column:
    """Rows whose date lies in the named period ending on ``as_of``'s date."""
    start, end = period_dates(period, as_of)
    return in_date_range(column, start, end) if is_date else in_dates(column, start, end)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_micros(column: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` column, whatever the session's time zone."""
    c = F.col(column) if isinstance(column, str) else column
    seconds = (c - _epoch()).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_wall_micros(column: str | Column) -> Column:
    """The ``timestamp_ntz`` that lies so many microseconds after 1970-01-01 00:00."""
    c = F.col(column) if isinstance(column, str) else column
    return _epoch() + F.make_dt_interval(secs=(c.cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(18,6)"))
