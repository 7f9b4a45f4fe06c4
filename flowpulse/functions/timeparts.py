"""Time expressions computed from epoch numbers.

Everything here is independent of the session time zone: buckets, hours of day
and dates are derived from epoch seconds, so a job gives UTC results whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def parse_instant(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_micros(value) -> int:
    dt = parse_instant(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, exact to the microsecond."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def seconds(col: Column) -> Column:
    """Whole epoch seconds, floored (works for instants before 1970 too)."""
    return F.floor(F.unix_micros(col) / MICROS).cast("long")


def floor_to(col: Column, size_seconds: int) -> Column:
    """The instant floored to a multiple of ``size_seconds`` since the epoch."""
    step = size_seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(col) / step).cast("long") * step)


def utc_date(col: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / (86_400 * MICROS)).cast("int"))


def date_as_timestamp(col: Column) -> Column:
    """A DATE at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(col).cast("long") * 86_400)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, each floored to the second first."""
    return seconds(later) - seconds(earlier)
