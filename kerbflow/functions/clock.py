"""Time arithmetic in UTC microseconds, so that no result depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return f"{duration // MILLISECOND} milliseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / micros(SECOND)


def is_within_gap(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Check whether `end` is at most `max_gap` after `start`."""
    return micros_between(start, end) <= micros(max_gap)


def shifted(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def interpolate_time(
    start: Column | str, end: Column | str, fraction: Column
) -> Column:
    """Linearly interpolate the timestamp at `fraction` of the interval from `start` to `end`."""
    return F.timestamp_micros(
        F.unix_micros(start)
        + F.rint(micros_between(start, end) * fraction).cast("bigint")
    )


def _floor_micros(timestamp: Column | str, width: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned bucket of the given width."""
    return F.timestamp_micros(_floor_micros(timestamp, width))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains `timestamp`."""
    return F.call_function("div", _floor_micros(timestamp, width), F.lit(micros(width)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), 24).cast("int")
