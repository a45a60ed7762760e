"""UTC timestamp arithmetic and conversions for the timezone-naive device time in message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.protocol import DEVICE_CLOCK_SEPARATOR

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Devices zero-pad each field and separate date and time with a newline, but readers accept unpadded
# fields and any ASCII whitespace. Year 0 is invalid.
_DEVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\s+\d\d?:\d\d?:\d\d?\z"


def arrival_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY))


def arrival_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), DAY) / HOUR).cast("int")


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to an epoch-aligned interval of `seconds`."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded towards negative infinity."""
    return F.unix_millis(F.timestamp_micros(micros_between(start, end)))


def format_device_time(ts: Column | str, utc_offset_minutes: Column) -> Column:
    """Format a timestamp as device local time, truncated to seconds."""
    seconds = F.unix_seconds(ts) + utc_offset_minutes.cast("bigint") * MINUTE
    local_time = F.expr("timestamp_ntz'1970-01-01'") + seconds.cast("interval second")
    return F.replace(
        local_time.cast("string"), F.lit(" "), F.lit(DEVICE_CLOCK_SEPARATOR)
    )


def parse_device_time(text: Column | str) -> Column:
    """Parse a device time string as `timestamp_ntz`, or return null if it is invalid."""
    normalized = F.regexp_replace(text, r"\s+", " ")
    return F.when(
        F.rlike(text, F.lit(_DEVICE_TIME_PATTERN)), normalized.try_cast("timestamp_ntz")
    )


def clock_seconds(device_time: str) -> Column:
    """Return the seconds from 1970-01-01 00:00:00 to a `timestamp_ntz`, ignoring time zones."""
    return F.expr(f"cast({device_time} - timestamp_ntz'1970-01-01' as bigint)")


def device_time_to_utc(device_time: str, utc_offset_minutes: Column) -> Column:
    """The instant at which a clock that runs `utc_offset_minutes` ahead of UTC shows this time."""
    return F.timestamp_seconds(
        clock_seconds(device_time) - utc_offset_minutes.cast("bigint") * MINUTE
    )
