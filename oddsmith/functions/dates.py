"""Convert epoch seconds to UTC timestamps and durations, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import column

SECONDS_PER_DAY = 86_400
# The first second of year 1 and the last second of year 9999.
EARLIEST_SECOND = -62_135_596_800
LATEST_SECOND = 253_402_300_799


def epoch_to_timestamp(epoch_seconds: str | Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    epoch_seconds = column(epoch_seconds)
    timestamp = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + epoch_seconds * F.expr(
        "interval 1 second"
    )
    return F.when(epoch_seconds.between(EARLIEST_SECOND, LATEST_SECOND), timestamp)


def month_of(epoch_seconds: str | Column) -> Column:
    """Extract the UTC month (1 to 12) from epoch seconds."""
    return F.month(epoch_to_timestamp(epoch_seconds))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Return the elapsed days, rounded down: one second short of 30 days is 29, and minus one second is -1.

    Whole days and remaining seconds are subtracted separately to avoid 64-bit overflow.
    """
    start = column(start)
    end = column(end)
    seconds_per_day = F.lit(SECONDS_PER_DAY)
    days = F.call_function("div", end, seconds_per_day) - F.call_function(
        "div", start, seconds_per_day
    )
    return days + F.floor(
        (end % seconds_per_day - start % seconds_per_day) / seconds_per_day
    )
