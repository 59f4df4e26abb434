"""UTC date and time arithmetic, computed on epoch microseconds to be independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch and negative before it."""
    epoch_micros = unix_micros(instant)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from `period_index`."""
    return timestamp_micros(index.cast("long") * to_micros(duration))


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_monday(instant: Column | str) -> Column:
    return trunc(utc_day(instant), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def is_within(left: Column | str, right: Column | str, tolerance: timedelta) -> Column:
    """Check whether two timestamps are at most `tolerance` apart, in either direction."""
    return F.abs(unix_micros(left) - unix_micros(right)) <= to_micros(tolerance)
