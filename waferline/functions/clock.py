"""Date and time arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Functions such as `date_trunc` and `unix_micros` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers use interval arithmetic to avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.functions.numbers import ColumnOrName, to_column, integer_divide

# Time unit conversion factors.
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval_seconds(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end` as an integer, for exact arithmetic."""
    return integer_divide(
        to_column(end) - to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def time_bin(timestamp: ColumnOrName, width_sec: int) -> Column:
    """Return the index of the clock-aligned bin of `width_sec` that contains `timestamp`."""
    return integer_divide(
        to_column(timestamp) - F.expr(_ORIGIN), interval_seconds(width_sec)
    )


def floor_time(timestamp: ColumnOrName, width_sec: int) -> Column:
    """Round `timestamp` down to the start of its clock-aligned bin of `width_sec`."""
    return F.expr(_ORIGIN) + interval_seconds(
        time_bin(timestamp, width_sec) * width_sec
    )


def date_of(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def start_of_day(date: ColumnOrName) -> Column:
    """Return the midnight timestamp at the start of `date`."""
    return to_column(date).cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.date_sub(date_of(timestamp), F.weekday(date_of(timestamp)))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from `start` to `end`, inclusive."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))
