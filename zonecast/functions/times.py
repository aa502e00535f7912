"""Time expressions in UTC. They use epoch arithmetic, so the session's time zone has no effect."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.text import matches_fully

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_OFFSET_LABEL_PATTERN = "UTC[+-](0[0-9]|1[0-4])(:[0-5][0-9])?"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return to_micros(dt - datetime.fromtimestamp(0, UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so that timestamps before 1970 are bucketed like later ones."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def micros_to_date(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a date."""
    return F.date_from_unix_date(floor_div(epoch_micros, DAY_MICROS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_date(F.unix_micros(timestamp))


def is_on_utc_date(timestamp: Column, day: date) -> Column:
    """Return whether a timestamp falls on a UTC date, using a range filter to allow Parquet predicate pushdown."""
    midnight = datetime.combine(day, time.min)
    return (timestamp >= timestamp_literal(midnight)) & (
        timestamp < timestamp_literal(midnight + timedelta(days=1))
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_NTZ_EPOCH))


def ntz_to_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), timestamp_ntz)


def parse_offset_minutes(label: Column | str) -> Column:
    """Parse a label like `UTC-08` or `UTC+05:45` into an offset in minutes, or null for any other text."""
    hours = F.substring(label, 5, 2).try_cast("int")
    minutes = F.when(
        F.length(label) > 6, F.substring(label, 8, 2).try_cast("int")
    ).otherwise(0)
    sign = F.when(F.substring(label, 4, 1) == "-", -1).otherwise(1)
    return F.when(
        matches_fully(label, _OFFSET_LABEL_PATTERN), sign * (hours * 60 + minutes)
    )
