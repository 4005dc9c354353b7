"""UTC dates and time buckets. They are computed from epoch time, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Truncate epoch seconds to the start timestamp of their UTC time bucket of length `period_seconds`."""
    whole_seconds = floor(seconds)
    return timestamp_seconds(whole_seconds - pmod(whole_seconds, lit(period_seconds)))


def epoch_seconds(instant: Column) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return unix_micros(instant) / 1_000_000


def format_epoch(seconds: Column) -> Column:
    """Format epoch seconds as a UTC string with second precision. Null and zero mean unset and become 'N/A'."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    formatted = date_format(
        timestamp_add("SECOND", floor(seconds), epoch), "yyyy-MM-dd HH:mm:ss"
    )
    return when(seconds != 0, formatted).otherwise("N/A")
