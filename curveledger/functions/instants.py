"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def instant(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def period_number(at: Column | str, period_seconds: int) -> Column:
    """Return the index of the ``period_seconds`` time bucket containing ``at``, counted from the Unix epoch."""
    return floor(unix_seconds(at) / period_seconds)


def utc_date(at: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(at, SECONDS_PER_DAY).cast("int"))


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def format_utc_timestamp(at: str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm' in UTC."""
    second_of_day = pmod(unix_seconds(at), lit(SECONDS_PER_DAY))
    hour = floor(second_of_day / SECONDS_PER_HOUR)
    minute = floor(second_of_day % SECONDS_PER_HOUR / 60)
    return format_string("%s %02d:%02d", utc_date(at).cast("string"), hour, minute)
