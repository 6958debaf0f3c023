"""UTC date and time expressions, computed from epoch microseconds to be independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    rint,
    timestamp_micros,
    when,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The origin for raw time offsets, and the inclusive range of night hours.
TIME_ORIGIN = datetime(2013, 1, 1, tzinfo=UTC)
NIGHT_HOURS = (0, 5)

# Exceeds the supported date range, but still fits in a long when converted to microseconds.
_MAX_OFFSET_SECONDS = 1e12


def to_epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def ntz_to_utc(column: str) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return expr(f"cast(trim(string(`{column}`)) || 'Z' AS timestamp_ltz)")


def format_utc_timestamp(timestamp: str = "transaction_ts") -> Column:
    """Format a timestamp as a SQL timestamp string in UTC, without a zone suffix."""
    elapsed = f"INTERVAL '0.000001' SECOND * unix_micros(`{timestamp}`)"
    return expr(f"string(TIMESTAMP_NTZ'1970-01-01 00:00:00' + {elapsed})")


def offset_to_timestamp(
    seconds: str = "time_seconds", origin: datetime = TIME_ORIGIN
) -> Column:
    """Add elapsed seconds to ``origin``, rounding to the nearest microsecond; null outside the years 1 to 9999."""
    offset = when(F.abs(seconds) < _MAX_OFFSET_SECONDS, col(seconds))
    whole_secs = floor(offset)
    micros = (
        whole_secs * MICROS_PER_SECOND
        + rint((offset - whole_secs) * MICROS_PER_SECOND).cast("long")
        + to_epoch_micros(origin)
    )
    min_micros, max_micros = (
        to_epoch_micros(bound.replace(tzinfo=UTC))
        for bound in (datetime.min, datetime.max)
    )
    return when(micros.between(min_micros, max_micros), timestamp_micros(micros))


def utc_date(timestamp: str = "transaction_ts") -> Column:
    """Return the UTC calendar date of a timestamp column."""
    micros = f"unix_micros(`{timestamp}`)"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def utc_hour(timestamp: str = "transaction_ts") -> Column:
    """Return the UTC hour of a timestamp column, from 0 to 23."""
    return expr(
        f"int(pmod(unix_micros(`{timestamp}`), {MICROS_PER_DAY}) div {MICROS_PER_HOUR})"
    )


def is_night(hour: Column, night_hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Return whether the hour is within ``night_hours`` (inclusive); false if it is null."""
    return coalesce(hour.between(*night_hours), lit(False))
