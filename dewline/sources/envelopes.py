"""Read the hub's message log as envelope rows and filter it by offset or arrival time."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded
from dewline.schemas import CONNECTOR_EVENT_SCHEMA, ENVELOPE_SCHEMA
from dewline.storage import Files

EARLIEST_OFFSET = -1
MAX_LOG_PARTITIONS = 10_000
BATCH_BYTES_SETTING = "spark.dewline.stream.maxBytesPerBatch"

_BATCH_BYTES_PER_CORE = 256 * 2**20


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Read a directory or a single file as a stream.

    The `maxFilesPerTrigger` or `maxBytesPerTrigger` option limits the micro-batch size. If neither
    is set, `BATCH_BYTES_SETTING` applies, so a large backlog is split across batches.
    """
    if not {"maxfilespertrigger", "maxbytespertrigger"} & set(map(str.lower, options)):
        default_batch_bytes = (
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options["maxBytesPerTrigger"] = spark.conf.get(
            BATCH_BYTES_SETTING, str(default_batch_bytes)
        )
    if Files(spark).file_size(path) is not None:
        # The file source only accepts directories and glob patterns.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return spark.readStream.schema(schema).format(format).options(**options).load(path)


def read_envelopes(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    streaming: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read the log at `path` as a batch DataFrame, or stream it from the beginning."""
    if streaming:
        return stream_files(spark, path, ENVELOPE_SCHEMA, format, **options)
    return (
        spark.read.schema(ENVELOPE_SCHEMA).format(format).options(**options).load(path)
    )


def from_hub_connector(events: DataFrame) -> DataFrame:
    """Convert events from the hub's Spark connector to the envelope schema."""
    return events.selectExpr(
        "cast(offset as bigint) as log_offset",
        "cast(partition as bigint) as partition_id",
        "enqueuedTime as enqueued_time",
        "partitionKey as partition_key",
        "body",
        "properties as app_properties",
        "systemProperties as system_properties",
    )


@dataclass(frozen=True)
class LogSource:
    """A message source: files at `path`, or the connector named by `format` if `path` is None.

    Connector rows use `CONNECTOR_EVENT_SCHEMA`, as do files when `connector_layout` is set.
    `batch_bound` is the maximum number of files, or connector events, per micro-batch.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    connector_layout: bool = False
    batch_bound: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the envelopes as a streaming DataFrame."""
        options = dict(self.options)
        if self.batch_bound:
            options["maxFilesPerTrigger" if self.path else "maxEventsPerTrigger"] = (
                self.batch_bound
            )
        if self.path is None:
            return from_hub_connector(
                spark.readStream.load(format=self.format, **options)
            )
        return self._envelopes(
            stream_files(spark, self.path, self._schema, self.format, **options)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Read the envelopes received so far as a batch DataFrame."""
        if self.path is None:
            return from_hub_connector(
                spark.read.load(format=self.format, **self.options)
            )
        df = spark.read.load(self.path, self.format, self._schema, **self.options)
        return self._envelopes(df)

    @property
    def _schema(self) -> str:
        return CONNECTOR_EVENT_SCHEMA if self.connector_layout else ENVELOPE_SCHEMA

    def _envelopes(self, df: DataFrame) -> DataFrame:
        return from_hub_connector(df) if self.connector_layout else df


def filter_from_position(
    messages: DataFrame,
    start: int | datetime | Mapping[int, int],
    inclusive: bool = True,
) -> DataFrame:
    """Return messages starting from an offset, an arrival time, or per-partition offsets.

    Partitions missing from a mapping are read from the beginning. The filter uses only simple
    comparisons, so predicate pushdown can skip files before the starting position.
    """
    if not isinstance(start, Mapping):
        position_col = F.col(
            "enqueued_time" if isinstance(start, datetime) else "log_offset"
        )
        return messages.filter(
            position_col >= start if inclusive else position_col > start
        )
    if not start:
        return messages
    op = ">=" if inclusive else ">"
    predicates = [
        f"(partition_id = {p}L and log_offset {op} {offset}L)"
        for p, offset in start.items()
    ]
    partition_ids = ", ".join(f"{partition}L" for partition in start)
    return messages.filter(
        " or ".join([*predicates, f"partition_id not in ({partition_ids})"])
    )


def get_log_end_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the highest offset of each non-empty log partition."""
    end_offsets_df = messages.groupBy("partition_id").agg(F.max("log_offset"))
    return dict(collect_bounded(end_offsets_df, MAX_LOG_PARTITIONS, "log partitions"))
