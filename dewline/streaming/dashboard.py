"""Streaming jobs for the live dashboard: message counts and the latest chart points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dewline.operators.charts import chart_points, get_last_n_rows
from dewline.operators.decoding import decode, with_device_id
from dewline.protocol import CHART_LENGTH
from dewline.schemas import ARRIVAL_ORDER
from dewline.streaming.jobs import MergingJob, PublishedStateJob
from dewline.streaming.state import Snapshot

_POINT_SCHEMA = (
    "enqueued_time timestamp, partition_id bigint, log_offset bigint, "
    "device_time timestamp_ntz, temperature double, humidity double"
)


class LiveCounts(MergingJob):
    """Maintains running totals per device."""

    SCHEMA = "device_id string, messages bigint, unreadable bigint, body_bytes bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(with_device_id(stream), {}).selectExpr(
            "device_id",
            "1 as messages",
            "int(not readable) as unreadable",
            "coalesce(length(body), 0) as body_bytes",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self.columns[1:])
        return df.groupBy("device_id").agg(*sum_exprs)


@dataclass(frozen=True)
class LiveFeed(PublishedStateJob):
    """Maintains the last `n` chart points received across all devices and a total message count."""

    SCHEMA = f"slot int, {_POINT_SCHEMA}, received bigint"

    n: int = CHART_LENGTH

    def advance(
        self, batch_df: DataFrame, previous_state: Snapshot | None, batch_id: int
    ) -> None:
        observation = Observation()
        batch_points_df = chart_points(
            batch_df.observe(observation, F.expr("count(1) as messages"))
        )
        latest_df = get_last_n_rows(
            batch_points_df.drop("device_id"), ARRIVAL_ORDER, self.n
        ).drop("slot")
        points_df = batch_df.sparkSession.createDataFrame(
            latest_df.toArrow(), latest_df.schema
        )
        message_count = observation.get["messages"]
        if previous_state:
            points_df = points_df.unionByName(
                previous_state.rows.select(points_df.columns)
            )
            message_count += previous_state.facts["received"]
        buffer_df = get_last_n_rows(points_df, ARRIVAL_ORDER, self.n).selectExpr(
            "*", f"{message_count}L as received"
        )
        self.state.write(buffer_df, batch_id, received=message_count)

    def received(self) -> int:
        """Return the number of messages received, even if none produced a chart point."""
        snapshot = self.state.latest()
        return snapshot.facts["received"] if snapshot else 0


@dataclass(frozen=True)
class LiveDeviceCharts(MergingJob):
    """Maintains the last `n` chart points per device. Batches may arrive out of order."""

    SCHEMA = f"device_id string, slot int, {_POINT_SCHEMA}, added_in bigint"

    n: int = CHART_LENGTH

    def prepare(self, stream: DataFrame) -> DataFrame:
        return chart_points(stream).filter("device_id is not null")

    def advance(
        self, batch_df: DataFrame, previous_state: Snapshot | None, batch_id: int
    ) -> None:
        super().advance(
            batch_df.selectExpr("*", f"{batch_id}L as added_in"),
            previous_state,
            batch_id,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return get_last_n_rows(df.drop("slot"), ARRIVAL_ORDER, self.n, by="device_id")

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return the full buffers of devices with points added after `batch_id`, for redrawing."""
        buffers_df = self.read()
        return buffers_df.join(
            buffers_df.filter(f"added_in > {batch_id}"), "device_id", "semi"
        )
