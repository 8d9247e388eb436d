"""Date and time expressions. Timestamps are UTC TIMESTAMP_NTZ, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    month,
    timestamp_add,
    timestamp_diff,
    to_date,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999.
LAST_EPOCH_MS = 253_402_300_799_999


def _unix_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def is_epoch_ms(millis: Column) -> Column:
    """Return whether epoch milliseconds fall within the years 1970 to 9999."""
    return millis.between(0, LAST_EPOCH_MS)


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return when(
        is_epoch_ms(millis), timestamp_add("MILLISECOND", millis, _unix_epoch())
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", _unix_epoch(), timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first date of its week (Monday)."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first date of its month."""
    return trunc(to_date(timestamp), "month")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract date parts: `week` is ISO, `year` is the calendar year, and Monday is weekday 0."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
