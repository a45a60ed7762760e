"""Device clock offset estimation and event time correction.

A message's clock skew (`lead`) is its device time, interpreted as UTC, minus its arrival time.
Delivery latency can only lower the skew, so a device's offset is the highest skew confirmed by
several distinct device timestamps. Requiring confirmation rejects erratic timestamps, and taking
the maximum prevents a backlog of late messages from biasing the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import DAY, MINUTE, clock_seconds, parse_device_time
from dewline.operators.decoding import (
    decode,
    filter_identified_messages,
    with_device_id,
    with_device_time,
)
from dewline.operators.registry import with_site
from dewline.protocol import MESSAGE_TTL_SECONDS

_QUARTER_HOUR = 900


def estimate_clock_offsets(
    messages: DataFrame, confirmations: int = 5, jitter_seconds: int = 2
) -> DataFrame:
    """Estimate `offset_seconds` per device and count its `messages` with a valid device time.

    The offset is the highest observed skew for which at least `confirmations` distinct device
    timestamps have a skew 0 to `jitter_seconds` below it, or null if there is none.
    """
    skew_counts = (
        with_device_time(filter_identified_messages(messages))
        .groupBy("device_id", _clock_skew_seconds().alias("lead"), "device_time")
        .count()
    )
    message_counts = skew_counts.groupBy("device_id").agg(
        F.expr("sum(count) as messages")
    )
    row_number_sql = (
        "row_number() over (partition by device_id, lead order by device_time)"
    )
    confirmed_offsets = (
        skew_counts.selectExpr("*", f"{row_number_sql} as place")
        .filter(f"place <= {confirmations}")
        .selectExpr(
            "*", f"explode(sequence(lead, lead + {jitter_seconds})) as offset_seconds"
        )
        .groupBy("device_id", "offset_seconds")
        .agg(
            F.expr("size(collect_set(device_time)) as clocks"),
            F.expr("sum(if(lead = offset_seconds, count, 0)) as shown"),
        )
        .filter(f"shown > 0 and clocks >= {confirmations}")
    )
    max_offsets = confirmed_offsets.groupBy("device_id").agg(
        F.expr("max(offset_seconds) as offset_seconds")
    )
    return message_counts.join(max_offsets, "device_id", "left")


def estimate_clock_errors(
    messages: DataFrame, registry: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Estimate how many seconds each device's clock is ahead of its registered time zone.

    The `verdict` is 'unknown' unless two device timestamps confirm the offset. Allowing for the
    tolerance, it is 'right' if the error is zero, 'wrong_zone' if the error is a multiple of
    15 minutes and less than a day, and 'wrong_time' otherwise.
    """
    ahead_sql = (
        f"offset_seconds - bigint(utc_offset_minutes) * {MINUTE} as ahead_seconds"
    )
    nearest_zone_sql = f"round(ahead_seconds / {_QUARTER_HOUR}) * {_QUARTER_HOUR}"
    verdict_sql = f"""case
        when ahead_seconds is null then 'unknown'
        when abs(ahead_seconds) <= {tolerance_seconds} then 'right'
        when abs(ahead_seconds) < {DAY}
         and abs(ahead_seconds - {nearest_zone_sql}) <= {tolerance_seconds}
        then 'wrong_zone'
        else 'wrong_time' end as verdict"""
    offsets = with_site(estimate_clock_offsets(messages, confirmations=2), registry)
    return offsets.selectExpr("device_id", "messages", ahead_sql).selectExpr(
        "*", verdict_sql
    )


def with_reading_time(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `device_id`, `offset_seconds`, `reading_time` and `time_source` to every message.

    Uses the offset-corrected device time ('clock') if it falls within the message TTL before
    arrival, and otherwise falls back to the arrival time ('arrival').
    """
    messages_with_offsets = (
        decode(with_device_id(messages), {"timestamp": "string"})
        .withColumn("device_time", parse_device_time("timestamp"))
        .join(offsets.select("device_id", "offset_seconds"), "device_id", "left")
    )
    is_within_ttl = (F.col("offset_seconds") - _clock_skew_seconds()).between(
        0, MESSAGE_TTL_SECONDS
    )
    corrected_time = F.timestamp_seconds(
        clock_seconds("device_time") - F.col("offset_seconds")
    )
    return messages_with_offsets.select(
        *messages.columns,
        "device_id",
        "offset_seconds",
        F.when(is_within_ttl, corrected_time)
        .otherwise(F.col("enqueued_time"))
        .alias("reading_time"),
        F.when(is_within_ttl, "clock").otherwise("arrival").alias("time_source"),
    )


def _clock_skew_seconds() -> Column:
    return clock_seconds("device_time") - F.unix_seconds("enqueued_time")
