"""Time parsing, flooring and bounds, always in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(col: str | Column) -> Column:
    """ISO-8601 text to a UTC timestamp.

    Honours a numeric offset or 'Z', accepts 'T' or a space between date and
    time, with or without fractional seconds.  Null or unparsable text gives
    null, and so does a time without a date (requires the session time zone to
    be UTC for offset-free text).
    """
    c = F.col(col) if isinstance(col, str) else col
    # a cast alone would put today's date before a bare time
    return F.when(F.rlike(c.cast("string"), F.lit(r"^\s*[+-]?[0-9]{4}")), c.try_cast("timestamp"))


def hour_floor(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c)


def block_floor(col: str | Column, hours: int | Column) -> Column:
    """Start of the time block, blocks of ``hours`` (1 to 24, a divisor of 24) being counted from 00:00 UTC."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = (F.lit(hours) if isinstance(hours, int) else hours) * 3600
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (microsecond exact)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(60_000_000.0)


def bound_literal(value: str | _dt.date | _dt.datetime | None) -> Column | None:
    """A user-given time bound as a UTC timestamp literal.

    A date alone means 00:00:00 UTC of that day, so an end bound of
    '2026-08-03' excludes everything after that midnight.
    """
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")
