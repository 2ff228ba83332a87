"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestamp_diff`` and ``lit(datetime)`` all apply a time zone conversion, so they
shift values around daylight-saving changes. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The resolution of a timestamp.
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

UNIX_EPOCH = datetime(1970, 1, 1)

# How often the feed is polled.
CADENCE = timedelta(minutes=10)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``timestamp``."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def as_utc_timestamp(time: Column) -> Column:
    """Interpret ``time`` as UTC, for operators that need a time-zone-aware timestamp."""
    return F.timestamp_seconds(
        (time - timestamp_ntz_literal(UNIX_EPOCH)).cast("decimal(18, 6)")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return seconds_between(start, end) / 60


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end) / 3600


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, truncated toward zero."""
    return (end - start).cast("long")


def time_bucket_index(time: Column, interval: timedelta) -> Column:
    """Return the bucket index of ``time``: the number of whole intervals since ``datetime.min``.

    Arithmetic on bucket indices is much cheaper than on timestamps.
    """
    return F.floor(
        whole_seconds_between(timestamp_ntz_literal(datetime.min), time)
        / interval.total_seconds()
    )


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start time of the bucket with the given ``time_bucket_index``."""
    return timestamp_ntz_literal(datetime.min) + bucket_index * interval


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval``, which must divide a day evenly."""
    return time_bucket_start(time_bucket_index(time, interval), interval)


def ceil_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``interval``."""
    return floor_time(time + (interval - MICROSECOND), interval)


def aligned_timestamps_between(
    start: Column, end: Column, interval: timedelta
) -> Column:
    """Return the interval-aligned timestamps from ``start`` to ``end`` inclusive; null if none."""
    first = ceil_time(start, interval)
    return F.when(first <= end, F.sequence(first, end, F.lit(interval)))


def is_weekend(time: Column) -> Column:
    """Return whether ``time`` falls on a Saturday or Sunday."""
    return F.weekday(time) >= 5


def minute_of_day(time: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(time) * 60 + F.minute(time)
