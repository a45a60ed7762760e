"""Replay a stored table through a streaming job in time order.

A file stream does not deliver files in a useful order, but logic such as sessionization and
deduplication depends on arrival order. To run those jobs over historical data, the table is split
into consecutive periods, which are released to the stream one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.functions.clock import MICROS_PER_SECOND
from dewline.functions.search import find_first_index_above
from dewline.sources.envelopes import stream_files
from dewline.storage import Files, new_scratch_path
from dewline.streaming.jobs import StreamJob

Job = TypeVar("Job", bound=StreamJob)

_ROWS_PER_CORE_AND_BATCH = 2_000_000


class StreamReplay:
    """Stages a table and moves it into a streaming source directory, one period at a time.

    `position` is an integer SQL expression that orders the rows, and each value in `boundaries`
    starts a new period. Rows with equal positions are always released together.
    """

    def __init__(self, df: DataFrame, position: str, boundaries: Sequence[int]):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._files = Files(self._spark)
        self._folder = new_scratch_path(self._spark, "replay")
        self._released = 0
        self.periods = len(boundaries) + 1
        self._files.make_folder(f"{self._folder}/arrived")
        period = find_first_index_above(
            F.expr(position),
            nested_literal(sorted(boundaries), "array<bigint>"),
            len(boundaries),
        )
        writer = df.withColumn("period", period).write.partitionBy("period")
        writer.parquet(f"{self._folder}/waiting")

    @classmethod
    def evenly(
        cls,
        df: DataFrame,
        position: str = "unix_micros(enqueued_time)",
        min_periods: int = 2,
    ) -> StreamReplay:
        """Create a replay with similarly sized periods that each fit one batch on this cluster."""
        rows_per_batch = (
            _ROWS_PER_CORE_AND_BATCH * df.sparkSession.sparkContext.defaultParallelism
        )
        num_periods = max(min_periods, math.ceil(df.count() / rows_per_batch))
        quantiles = [k / num_periods for k in range(1, num_periods)]
        last_positions = df.agg(
            F.percentile_approx(F.expr(position), quantiles)
        ).first()[0]
        return cls(df, position, sorted({last + 1 for last in last_positions or []}))

    @classmethod
    def at(cls, messages_df: DataFrame, *start_times: datetime) -> StreamReplay:
        """Create a replay that starts a new period at each of the given arrival times."""
        boundaries = [
            round(start.timestamp() * MICROS_PER_SECOND) for start in start_times
        ]
        return cls(messages_df, "unix_micros(enqueued_time)", boundaries)

    def stream(self, **options: str | int) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        path = f"{self._folder}/arrived"
        return stream_files(
            self._spark, path, self._schema, recursiveFileLookup=True, **options
        )

    def arrived(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(f"{self._folder}/arrived", recursiveFileLookup=True)

    def release(self) -> None:
        """Release the next period in a single rename. This is a no-op after the last period."""
        staged_path = f"{self._folder}/waiting/period={self._released}"
        if self._files.exists(staged_path):
            self._files.rename(staged_path, f"{self._folder}/arrived/{self._released}")
        self._released += 1

    def __iter__(self) -> Iterator[DataFrame]:
        """Release the remaining periods one by one, yielding the stream after each."""
        while self._released < self.periods:
            self.release()
            yield self.stream()

    def through(self, job: Job) -> Job:
        """Run `job` after releasing each period, resuming from the previous run's checkpoint."""
        for stream_df in self:
            job.catch_up(stream_df)
        return job
