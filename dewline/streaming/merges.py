"""Tables updated incrementally from the live stream. Batches may arrive in any order."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import (
    HOUR,
    device_time_to_utc,
    floor_time,
    parse_device_time,
)
from dewline.functions.numeric import is_finite
from dewline.operators.decoding import decode, filter_identified_messages
from dewline.operators.registry import with_site
from dewline.protocol import MEASUREMENTS
from dewline.schemas import READING_BODY_SCHEMA
from dewline.streaming.jobs import HourlyMergeJob, MergingJob
from dewline.streaming.state import INITIAL_BATCH_ID


class DeviceState(MergingJob):
    """Maintains one row per device: message count, first and last arrival, and latest reading."""

    SCHEMA = (
        "device_id string, messages bigint, first_seen timestamp, last_seen timestamp, "
        "reading_time timestamp, temperature double, humidity double"
    )

    def begin_with(self, history_df: DataFrame) -> Self:
        """Bootstrap the table from historical readings, unless it already exists."""
        if self.state.latest() is None:
            identified_df = history_df.filter("device_id is not null")
            self.state.write(
                self.merge(self._as_state(identified_df)), INITIAL_BATCH_ID
            )
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._as_state(
            decode(filter_identified_messages(stream_df), READING_BODY_SCHEMA)
        )

    @staticmethod
    def _as_state(readings_df: DataFrame) -> DataFrame:
        return readings_df.withColumn("complete", is_finite(*MEASUREMENTS)).selectExpr(
            "device_id",
            "1L as messages",
            "enqueued_time as first_seen",
            "enqueued_time as last_seen",
            "if(complete, enqueued_time, null) as reading_time",
            *(f"if(complete, {name}, null) as {name}" for name in MEASUREMENTS),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("device_id")
            .agg(
                F.expr("sum(messages) as messages"),
                F.expr("min(first_seen) as first_seen"),
                F.expr("max(last_seen) as last_seen"),
                F.expr("max(struct(reading_time, temperature, humidity)) as reading"),
            )
            .select("device_id", "messages", "first_seen", "last_seen", "reading.*")
        )


@dataclass(frozen=True)
class ReadingHours(HourlyMergeJob):
    """Aggregates readings by device and event-time hour, with no limit on lateness.

    Event time is the device timestamp in UTC, or the arrival time if that is missing or invalid.
    """

    SCHEMA = (
        "device_id string, hour_start timestamp, readings bigint, late_readings bigint, "
        "degrees double, max_temperature double"
    )

    registry: DataFrame

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = decode(
            filter_identified_messages(stream_df),
            {"timestamp": "string", "temperature": "double"},
        )
        return decoded_df.filter(is_finite("temperature")).select(
            "device_id",
            "enqueued_time",
            "temperature",
            parse_device_time("timestamp").alias("clock"),
        )

    def updates(self, batch_df: DataFrame) -> DataFrame:
        event_time = device_time_to_utc("clock", F.col("utc_offset_minutes"))
        hourly_df = with_site(batch_df, self.registry).withColumn(
            "hour_start", floor_time(F.coalesce(event_time, "enqueued_time"), HOUR)
        )
        return hourly_df.selectExpr(
            "device_id",
            "hour_start",
            "1 as readings",
            "int(enqueued_time >= hour_start + interval 1 hour) as late_readings",
            "temperature as degrees",
            "temperature as max_temperature",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("device_id", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "late_readings", "degrees")
            ),
            F.expr("max(max_temperature) as max_temperature"),
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .selectExpr(
                "device_id",
                "hour_start",
                "readings",
                "late_readings",
                "degrees / readings as mean_temperature",
                "max_temperature",
            )
        )


@dataclass(frozen=True)
class TopSenders(HourlyMergeJob):
    """Tracks heavy-hitter devices per hour in a Misra-Gries summary of at most `counters` rows.

    Counts are never overestimated, and are underestimated by at most 1 / (`counters` + 1) of the
    hour's messages, regardless of batch boundaries (Agarwal et al., 2012). The row with a null
    `device_id` holds the exact total.
    """

    SCHEMA = "hour_start timestamp, device_id string, messages bigint"

    counters: int = 200

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_identified_messages(stream_df).select(
            floor_time("enqueued_time", HOUR).alias("hour_start"), "device_id"
        )

    def updates(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "hour_start",
            "explode(array(device_id, null)) as device_id",
            "1 as messages",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # The total has rank 1. The largest evicted count is subtracted from every device's count.
        cutoff_rank = self.counters + 2
        hour_window = "partition by hour_start"
        return (
            df.groupBy("hour_start", "device_id")
            .agg(F.expr("sum(messages) as sent"))
            .selectExpr(
                "*",
                f"row_number() over ({hour_window} order by sent desc, device_id) as place",
            )
            .filter(f"place <= {cutoff_rank}")
            .selectExpr(
                "*",
                f"max(if(place = {cutoff_rank}, sent, 0)) over ({hour_window}) as toll",
            )
            .selectExpr(
                "hour_start",
                "device_id",
                "if(place = 1, sent, sent - toll) as messages",
            )
            .filter("messages > 0")
        )

    def above(self, fraction: float) -> DataFrame:
        """Return the devices guaranteed to have sent more than `fraction` of an hour's messages."""
        return (
            self.read()
            .selectExpr(
                "hour_start",
                "device_id",
                "max(messages) over (partition by hour_start) as hour_messages",
                "messages as estimate",
            )
            .filter(f"device_id is not null and estimate > {fraction}D * hour_messages")
        )
