"""Epoch, timestamp and local time helpers, all independent of the session time zone.

Sort only by epochs or UTC timestamps: local times are ambiguous when daylight saving time ends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Edmonton"
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def epoch_seconds(text: Column) -> Column:
    """Parse a string of 1 to 10 ASCII digits as epoch seconds; return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint"))


def epoch_instant(text: Column) -> Column:
    """Parse a string of epoch seconds as a timestamp; return null for any other input."""
    return F.timestamp_seconds(epoch_seconds(text))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_slice(seconds: Column, width: int) -> Column:
    """Return the index of the `width`-second bucket containing `seconds`, counted from 1970."""
    return F.floor(seconds / width)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(time_slice(seconds, DAY).cast("int"))


def local_seconds(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Shift epoch seconds by the UTC offset in effect in `zone` at that time."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def wall_clock(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to the local time in `zone`, as TIMESTAMP_NTZ."""
    unix_epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", local_seconds(seconds, zone), unix_epoch)


def local_day(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to the local date in `zone`."""
    return utc_day(local_seconds(seconds, zone))


def local_hour(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to the local hour of the day (0 to 23) in `zone`."""
    return F.hour(wall_clock(seconds, zone))
