"""Date and time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def utc_week(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def time_bucket_start(timestamp: Column, bucket_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-width, epoch-aligned bucket."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(bucket_micros)))
