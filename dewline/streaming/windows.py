"""Watermarked time window and session window aggregations backed by Spark's state store.

Batches must be in arrival-time order to within `lateness`, or the job fails. A closed window is
written once and evicted from the state store; open windows can be read from the checkpoint.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.bounded import create_local_dataframe
from dewline.functions.clock import DAY, add_seconds
from dewline.operators.alerts import flag_alerts
from dewline.operators.decoding import (
    filter_identified_messages,
    with_device_id,
    with_temperature,
)
from dewline.operators.registry import with_site
from dewline.session import setting
from dewline.sources.sinks import build_stream_writer
from dewline.storage import Files, cached
from dewline.streaming.jobs import StreamJob, require_arrival_order

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# The watermark starts at the Unix epoch and drops earlier rows, so event times are shifted forward
# by 2,300 years on input and shifted back on output.
_EVENT_TIME_SHIFT = 840_000 * DAY


@dataclass(frozen=True, kw_only=True)
class WatermarkedJob(StreamJob):
    """A streaming aggregation whose windows are finalized when the watermark passes them."""

    KEY: ClassVar[tuple[str, ...]]

    lateness: str = "1 minute"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        shifted_df = stream.withColumn(
            "enqueued_time", add_seconds("enqueued_time", _EVENT_TIME_SHIFT)
        )
        watermarked_df = shifted_df.withWatermark("enqueued_time", self.lateness)
        # The aggregation silently drops late rows, so union in the arrival times to detect them.
        arrivals_df = shifted_df.selectExpr("unix_millis(enqueued_time) as arrival")
        combined_df = self._aggregate(watermarked_df).unionByName(
            arrivals_df, allowMissingColumns=True
        )
        with setting(stream.sparkSession, _MERGE_BEFORE_SHUFFLE, "true"):
            return (
                build_stream_writer(combined_df, self.checkpoint, every)
                .foreachBatch(self._write)
                .start()
            )

    def still_open(self) -> DataFrame:
        """Return the open windows, as they would be written if the stream ended now."""
        if not Files(self.spark).glob(f"{self.checkpoint}/commits/[0-9]*"):
            return create_local_dataframe(self.spark, [], self.SCHEMA)
        return self._from_state(
            self.spark.read.format("statestore").load(self.checkpoint)
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        offset_log = Files(self.spark).read_bytes(
            f"{self.checkpoint}/offsets/{batch_id}"
        )
        watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        with cached(batch_df):
            require_arrival_order(
                not batch_df.filter(f"arrival < {watermark_ms}").count()
            )
            self._append(
                self._describe(batch_df.filter("arrival is null")), batch_id, self.KEY
            )

    @abstractmethod
    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _describe(self, aggregated_df: DataFrame) -> DataFrame:
        """Convert aggregated rows to the output schema."""

    @abstractmethod
    def _from_state(self, state_df: DataFrame) -> DataFrame:
        """Convert the state store's `key` and `value` columns to the output schema."""


@dataclass(frozen=True)
class DeviceSessions(WatermarkedJob):
    """Sessionizes messages per device. More than `gap_seconds` of inactivity ends a session."""

    KEY = ("device_id", "start_time")
    SCHEMA = (
        "device_id string, start_time timestamp, end_time timestamp, messages bigint"
    )

    gap_seconds: int = 300

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        session_window = F.session_window(
            "enqueued_time", f"{self.gap_seconds} seconds"
        )
        return (
            filter_identified_messages(messages_df)
            .groupBy("device_id", session_window)
            .count()
        )

    def _from_state(self, state_df: DataFrame) -> DataFrame:
        return self._describe(state_df.select("value.*"))

    def _describe(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.select(
            "device_id",
            add_seconds("session_window.start", -_EVENT_TIME_SHIFT).alias("start_time"),
            add_seconds(
                "session_window.end", -_EVENT_TIME_SHIFT - self.gap_seconds
            ).alias("end_time"),
            F.col("count").alias("messages"),
        )


@dataclass(frozen=True)
class SiteWindows(WatermarkedJob):
    """Sliding-window temperature and alert metrics per site.

    State is keyed by device, and the site lookup runs when a window closes. The join therefore
    processes one row per device and window instead of every message from a gateway.
    """

    KEY = ("site", "window_start")
    SCHEMA = (
        "site string, window_start timestamp, readings bigint, alerts bigint, "
        "mean_temperature double, max_temperature double"
    )

    registry: DataFrame
    length: str = "10 minutes"
    slide: str = "5 minutes"

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        return (
            flag_alerts(with_temperature(with_device_id(messages_df)))
            .groupBy("device_id", F.window("enqueued_time", self.length, self.slide))
            .agg(
                F.expr("count(1) as readings"),
                F.expr("count_if(alert) as alerts"),
                F.expr("sum(temperature) as degrees"),
                F.expr("max(temperature) as highest"),
            )
        )

    def _from_state(self, state_df: DataFrame) -> DataFrame:
        # The state store holds one unnamed value per aggregate, in the order used in `_aggregate`.
        value_schema = (
            "struct<readings: bigint, alerts: bigint, degrees: double, highest: double>"
        )
        named_df = state_df.select("key", F.col("value").cast(value_schema))
        return self._describe(named_df.select("key.*", "value.*"))

    def _describe(self, aggregated_df: DataFrame) -> DataFrame:
        return (
            with_site(aggregated_df, self.registry)
            .groupBy(
                "site",
                add_seconds("window.start", -_EVENT_TIME_SHIFT).alias("window_start"),
            )
            .agg(
                F.expr("sum(readings) as readings"),
                F.expr("sum(alerts) as alerts"),
                F.expr("sum(degrees) / sum(readings) as mean_temperature"),
                F.expr("max(highest) as max_temperature"),
            )
        )
