"""Base classes for streaming jobs: output locations and idempotent micro-batch writes.

Window and session aggregations, which Spark partially aggregates before the shuffle, use the state
store. Logic that depends on per-device message order does not: a stateful function would receive
all of a gateway's rows in one task. Those jobs run batch operators inside `foreachBatch` and
persist their state in a table between batches. Spark may retry a batch after a failure, so every
write here is keyed by the batch id.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.bounded import create_local_dataframe
from dewline.functions.clock import DAY, HOUR, arrival_date, arrival_hour
from dewline.sources.sinks import build_stream_writer, clustered, replace_partitions
from dewline.storage import Files, cached, new_scratch_path
from dewline.streaming.state import Snapshot, Snapshots

# Out-of-range timestamps are clamped to the first and last partitions, in 1970 and 2099.
_MAX_PARTITION_HOUR = 130 * 365 * DAY // HOUR
_PARTITION_COLUMNS = ["day", "hour"]


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query that writes rows of `SCHEMA` to `target`."""

    SCHEMA: ClassVar[str]

    spark: SparkSession
    target: str
    checkpoint: str

    @classmethod
    def in_new_folder(cls, spark: SparkSession, **options: Any) -> Self:
        """Create the job with new target and checkpoint paths in the shared scratch directory."""
        base_path = new_scratch_path(spark, cls.__name__)
        return cls(spark, f"{base_path}/target", f"{base_path}/checkpoint", **options)

    @property
    def columns(self) -> list[str]:
        """The column names in `SCHEMA`."""
        return StructType.fromDDL(self.SCHEMA).names

    @abstractmethod
    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it stops once caught up."""

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
        return self

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        return self._read_target(self.SCHEMA)

    def _read_target(self, schema: str) -> DataFrame:
        if not Files(self.spark).exists(self.target):
            return create_local_dataframe(self.spark, [], schema)
        struct_type = StructType.fromDDL(schema)
        return (
            self.spark.read.schema(struct_type)
            .parquet(self.target)
            .select(struct_type.names)
        )

    def _append(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Append a batch's rows, which must be unique on `keys`, to the target.

        The write is idempotent: a retry appends only the rows that earlier attempts did not write.
        """
        batch_path = f"{self.target}/batch_id={batch_id}"
        df = df.select(self.columns)
        attempts = Files(self.spark).glob(f"{batch_path}/attempt=*")
        if attempts:
            stored_df = self.spark.read.schema(df.select(*keys).schema).parquet(
                batch_path
            )
            df = df.join(
                stored_df,
                [df[name].eqNullSafe(stored_df[name]) for name in keys],
                "anti",
            )
        df.write.parquet(f"{batch_path}/attempt={len(attempts)}")


def require_arrival_order(is_ordered: bool) -> None:
    """Raise on an out-of-order batch, before an order-dependent job writes incorrect results."""
    if not is_ordered:
        raise ValueError(
            "A batch is out of order: it holds rows older than those already processed. "
            "Feed the job in order of arrival, for example through a Replay."
        )


class CarryingJob(StreamJob):
    """A job that computes its output and new state from each batch and the previous state."""

    @cached_property
    def state(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.checkpoint}/carried")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the input stream."""
        return stream_df

    @abstractmethod
    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        """Write the batch's output, then its `state`. The state must be written last."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = build_stream_writer(
            self.prepare(stream_df), self.checkpoint, trigger_interval
        )
        return writer.foreachBatch(self._advance_once).start()

    def _advance_once(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_state = self.state.at_start_of(batch_id)
        if prev_state is None or prev_state.batch_id < batch_id:
            self.advance(batch_df, prev_state, batch_id)


class PublishedStateJob(CarryingJob):
    """A job whose state table is also its output."""

    @cached_property
    def state(self) -> Snapshots:
        return Snapshots(self.spark, self.target)

    def read(self) -> DataFrame:
        latest = self.state.latest()
        return (
            latest.rows
            if latest
            else create_local_dataframe(self.spark, [], self.SCHEMA)
        )


class MergingJob(PublishedStateJob):
    """A job with an order-independent merge. Each batch writes only its delta."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate prepared or previously merged rows."""

    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        self.state.write(self.merge(batch_df), batch_id, prev_state, self.merge)

    def read(self) -> DataFrame:
        return self.merge(super().read())


class HourlyMergeJob(StreamJob):
    """A job that merges each batch into a plain Parquet table with an `hour_start` column.

    The table is partitioned by day and hour, and a batch overwrites only the affected partitions.
    Merged rows are staged before the overwrite, so a retried batch writes the same rows again
    instead of merging twice.
    """

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the input stream."""

    @abstractmethod
    def updates(self, batch_df: DataFrame) -> DataFrame:
        """Convert a prepared batch to rows of `SCHEMA` that `combine` can aggregate."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate rows of `SCHEMA`, preserving the schema."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = build_stream_writer(
            self.prepare(stream_df), self.checkpoint, trigger_interval
        )
        return writer.foreachBatch(self._merge).start()

    @cached_property
    def _merged_hours(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.checkpoint}/merged")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = self._merged_hours.at_start_of(batch_id)
        if staged is None or staged.batch_id < batch_id:
            with cached(self.combine(self.updates(batch_df))) as updates_df:
                merged_df = self.combine(
                    updates_df.unionByName(self._stored_in_hours_of(updates_df))
                )
                self._merged_hours.write(_with_partition_columns(merged_df), batch_id)
        with clustered(
            self._merged_hours.latest().rows, _PARTITION_COLUMNS
        ) as clustered_df:
            replace_partitions(clustered_df, self.target, _PARTITION_COLUMNS)

    def _stored_in_hours_of(self, updates_df: DataFrame) -> DataFrame:
        epoch_hour = F.expr("24 * unix_date(day) + hour")
        affected_hours = (
            _with_partition_columns(updates_df)
            .select(epoch_hour)
            .distinct()
            .take(_MAX_PARTITION_HOUR + 1)
        )
        stored_df = self._read_target(f"{self.SCHEMA}, day date, hour int")
        return stored_df.filter(
            epoch_hour.isin([hour for (hour,) in affected_hours])
        ).drop(*_PARTITION_COLUMNS)


def _with_partition_columns(df: DataFrame) -> DataFrame:
    clamped_hour = F.expr(
        f"timestamp_seconds(least(greatest(unix_seconds(hour_start), 0), {_MAX_PARTITION_HOUR * HOUR}))"
    )
    return df.withColumns(
        {"day": arrival_date(clamped_hour), "hour": arrival_hour(clamped_hour)}
    )
