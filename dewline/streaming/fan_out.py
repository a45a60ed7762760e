"""Fan out one message log to several independent consumers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.charts import chart_points
from dewline.operators.decoding import to_telemetry
from dewline.schemas import ENVELOPE_SCHEMA
from dewline.sources.archive import archive_raw, read_archive
from dewline.sources.sinks import build_stream_writer, clustered
from dewline.sources.telemetry import PARTITION_COLUMNS
from dewline.streaming.jobs import StreamJob


class TableIngest(StreamJob):
    """Stores one telemetry row per message, including its log partition and offset."""

    SCHEMA = (
        "messageId int, date_enqueued date, hour_enqueued int, enqueued_time timestamp, "
        "device_id string, temperature double, humidity double, partition_id bigint, "
        "log_offset bigint"
    )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        telemetry_df = to_telemetry(stream, keep=["partition_id", "log_offset"])
        with clustered(telemetry_df, PARTITION_COLUMNS) as rebalanced_df:
            writer = build_stream_writer(
                rebalanced_df, self.checkpoint, every
            ).partitionBy(*PARTITION_COLUMNS)
            return writer.start(self.target, "parquet")


class RawArchive(StreamJob):
    """Stores every message unchanged."""

    SCHEMA = ENVELOPE_SCHEMA

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        return archive_raw(stream, self.target, self.checkpoint, every)

    def read(self) -> DataFrame:
        return read_archive(self.spark, self.target)


class ChartHistory(StreamJob):
    """Stores every chart point."""

    SCHEMA = (
        "device_id string, enqueued_time timestamp, partition_id bigint, log_offset bigint, "
        "device_time timestamp_ntz, temperature double, humidity double"
    )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = build_stream_writer(chart_points(stream), self.checkpoint, every)
        return writer.start(self.target, "parquet")


@dataclass(frozen=True)
class Consumer:
    """A named streaming job with its micro-batch size limit and trigger interval."""

    name: str
    job: StreamJob
    bytes_per_batch: int
    every: str | None = None


def build_default_consumers(
    spark: SparkSession, base_dir: str, every: str | None = None
) -> list[Consumer]:
    """Build ingest, archive and dashboard consumers. Dashboard batches are small for low latency."""
    num_cores = spark.sparkContext.defaultParallelism

    def build_consumer(
        name: str, job_class: type[StreamJob], megabytes_per_core: int
    ) -> Consumer:
        job = job_class(
            spark, f"{base_dir}/{name}/target", f"{base_dir}/{name}/checkpoint"
        )
        return Consumer(name, job, megabytes_per_core * num_cores * 2**20, every)

    return [
        build_consumer("table_ingest", TableIngest, 256),
        build_consumer("raw_archive", RawArchive, 1024),
        build_consumer("dashboard", ChartHistory, 32),
    ]


def fan_out(
    stream_factory: Callable[..., DataFrame], consumers: Iterable[Consumer]
) -> dict[str, StreamingQuery]:
    """Start a separate streaming query per consumer, so that none blocks or affects another.

    `stream_factory` takes file source options and returns a stream of envelopes.
    """
    return {
        consumer.name: consumer.job.start(
            stream_factory(maxBytesPerTrigger=consumer.bytes_per_batch), consumer.every
        )
        for consumer in consumers
    }


def count_stored_rows(consumers: Iterable[Consumer]) -> DataFrame:
    """Return the stored row count and offset range per consumer and log partition."""
    consumer_dfs = (
        consumer.job.read().select(
            F.lit(consumer.name).alias("consumer"), "partition_id", "log_offset"
        )
        for consumer in consumers
    )
    return (
        reduce(DataFrame.unionByName, consumer_dfs)
        .groupBy("consumer", "partition_id")
        .agg(
            F.expr("count(1) as stored_rows"),
            F.expr("min(log_offset) as first_offset"),
            F.expr("max(log_offset) as last_offset"),
        )
    )
