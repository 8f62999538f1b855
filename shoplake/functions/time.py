"""Timestamp helpers for zone-less (timestamp_ntz) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

EPOCH = "1970-01-01 00:00:00"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal from 'yyyy-MM-dd HH:mm:ss' text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def month_bucket(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_c(c).cast("date"), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero (negative if end is earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def epoch_rescale(c: Column | str) -> Column:
    """Read whole epoch seconds as microseconds: 1970-01-01 plus e µs, e = seconds since epoch."""
    seconds = seconds_between(ts_literal(EPOCH), c)
    return F.timestamp_add("MICROSECOND", seconds, ts_literal(EPOCH))


def shift_timestamp(c: Column | str, minus_days: Column, plus_days: Column, plus_hours: Column) -> Column:
    """c − minus_days days + plus_days days + plus_hours hours, staying zone-less."""
    shifted = F.timestamp_add("DAY", -minus_days, _c(c))
    shifted = F.timestamp_add("DAY", plus_days, shifted)
    return F.timestamp_add("HOUR", plus_hours, shifted)


def format_ts(c: Column | str, pattern: str) -> Column:
    """Format with a Spark datetime pattern such as yyyy-MM-dd or yyyyMMdd_HHmmss."""
    return F.date_format(_c(c), pattern)
