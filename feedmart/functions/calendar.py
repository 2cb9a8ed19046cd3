"""Time helpers: UTC days, ISO weekdays and the trailing-day window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)

# Column names of the weekday counts, Monday (ISO weekday 1) to Sunday (7).
WEEKDAY_COLUMNS = [
    "monday_count", "tuesday_count", "wednesday_count", "thursday_count",
    "friday_count", "saturday_count", "sunday_count",
]


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """An ISO 8601 date or time as a naive UTC datetime; without an offset it is UTC."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(value.strip())
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal (the session time zone is UTC)."""
    return F.lit(as_instant(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def epoch_ts() -> Column:
    return ts_lit(EPOCH)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7 (``weekday`` counts Monday as 0)."""
    return (F.weekday(day) + 1).cast("int")


def in_last_day(ts: Column, as_of: str | dt.datetime) -> Column:
    """Rolling 24 hours ending at ``as_of``, both ends included."""
    end = as_instant(as_of)
    start = end - dt.timedelta(hours=24)
    return ts.between(ts_lit(start), ts_lit(end))
