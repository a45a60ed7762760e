"""The telemetry table, partitioned by arrival date and hour.

The table is a plain directory, so both streaming and batch jobs can write to it, one at a time.
Spark's built-in file sink would rule out batch writes. Instead, each micro-batch is written to a
hidden staging directory, committed with a `sealed.json` manifest, and then moved into the table.
If a failure occurs after the commit, only the move is retried.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.bounded import create_local_dataframe
from dewline.schemas import ARRIVAL_ORDER, LOG_POSITION
from dewline.sources.sinks import (
    build_stream_writer,
    clustered,
    replace_partitions,
    require_batch_table,
)
from dewline.storage import Files, ScratchDirs, unique_name

PARTITION_COLUMNS = ("date_enqueued", "hour_enqueued")


@dataclass(frozen=True)
class TelemetryTable:
    """A telemetry table's catalog name, storage path and file format."""

    name: str
    path: str
    format: str = "parquet"

    @classmethod
    def inside(cls, base_dir: str) -> TelemetryTable:
        """Return a uniquely named table located under `base_dir`."""
        return cls(unique_name("telemetry"), f"{base_dir}/telemetry")

    def location(self, spark: SparkSession) -> str:
        """Return the absolute path, since the catalog resolves relative paths in its warehouse."""
        return Files(spark).absolute(self.path)

    def attach(self, spark: SparkSession) -> bool:
        """Return whether the table exists, registering it in the catalog if only its files do."""
        if spark.catalog.tableExists(self.name):
            return True
        if not Files(spark).glob(f"{self.path}/{PARTITION_COLUMNS[0]}=*"):
            return False
        spark.catalog.createTable(self.name, self.location(spark), self.format)
        spark.catalog.recoverPartitions(self.name)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh the table and return all rows published so far."""
        self.attach(spark)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


def write_telemetry(
    df: DataFrame,
    table: TelemetryTable,
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append rows to the table, creating it if needed.

    Streaming requires a checkpoint, writes each micro-batch exactly once, and returns the query.
    A stream's log position columns are used only to skip messages recorded by `mark_backfilled`.
    """
    spark = df.sparkSession
    require_batch_table(spark, table.path)
    table_exists = table.attach(spark)
    if df.isStreaming:
        if not table_exists:
            write_telemetry(
                create_local_dataframe(
                    spark, [], df.drop(*LOG_POSITION).schema.toDDL()
                ),
                table,
            )
        appender = _BatchAppender(spark, table, checkpoint)
        return (
            build_stream_writer(df, checkpoint, every)
            .foreachBatch(appender.append)
            .start()
        )
    with clustered(df, PARTITION_COLUMNS) as rebalanced_df:
        writer = rebalanced_df.write.mode("append").partitionBy(*PARTITION_COLUMNS)
        writer.saveAsTable(table.name, table.format, path=table.location(spark))
    return None


def mark_backfilled(messages: DataFrame, table: TelemetryTable) -> None:
    """Record the messages a backfill is about to write, so that streams do not duplicate them.

    Batches committed by a stopped stream are published first, so the backfill can overwrite them.
    """
    spark = messages.sparkSession
    for manifest in Files(spark).glob(f"{table.path}/_batches/*/sealed.json"):
        _publish_batch(spark, posixpath.dirname(manifest), table)
    messages.select(*ARRIVAL_ORDER).write.mode("append").parquet(
        f"{table.path}/_repairs/messages"
    )


class _BatchAppender:
    """Idempotently appends one stream's micro-batches to a table."""

    def __init__(self, spark: SparkSession, table: TelemetryTable, checkpoint: str):
        self._spark = spark
        self._table = table
        self._checkpoint = checkpoint
        self._files = Files(spark)
        self._batches = ScratchDirs(spark, f"{table.path}/_batches")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_id = self._files.read_json(f"{self._checkpoint}/metadata")["id"]
        batch_key = f"{stream_id}_{batch_id}"
        if manifests := self._files.glob(
            f"{self._table.path}/_batches/{batch_key}_*/sealed.json"
        ):
            staging_dir = posixpath.dirname(manifests[0])
        else:
            self._batches.discard()
            staging_dir = self._batches.make(batch_key)
            with clustered(
                self._unrestored(batch_df).drop(*LOG_POSITION), PARTITION_COLUMNS
            ) as rebalanced_df:
                writer = rebalanced_df.write.partitionBy(*PARTITION_COLUMNS)
                writer.save(f"{staging_dir}/rows", self._table.format)
            partition_dirs = self._files.glob(f"{staging_dir}/rows/*=*/*=*")
            self._files.write_json(
                f"{staging_dir}/sealed.json",
                [p.split("/")[-2:] for p in partition_dirs],
            )
        _publish_batch(self._spark, staging_dir, self._table)

    def _unrestored(self, batch_df: DataFrame) -> DataFrame:
        backfill_log_path = f"{self._table.path}/_repairs/messages"
        if not (
            set(LOG_POSITION) <= set(batch_df.columns)
            and self._files.exists(backfill_log_path)
        ):
            return batch_df
        min_enqueued_micros = (
            batch_df.agg(F.unix_micros(F.min("enqueued_time"))).first()[0] or 0
        )
        backfilled_df = self._spark.read.schema(
            batch_df.select(*ARRIVAL_ORDER).schema
        ).parquet(backfill_log_path)
        recent_backfilled_df = backfilled_df.filter(
            f"enqueued_time >= timestamp_micros({min_enqueued_micros}L)"
        )
        return batch_df.join(recent_backfilled_df, list(LOG_POSITION), "anti")


def _publish_batch(
    spark: SparkSession, staging_dir: str, table: TelemetryTable
) -> None:
    """Move a committed batch's remaining files into the table and register its partitions."""
    fs = Files(spark)

    def merge_dirs(source_dir: str, target_dir: str) -> None:
        for path in fs.glob(f"{source_dir}/[^_.]*"):
            target_path = f"{target_dir}/{posixpath.basename(path)}"
            (merge_dirs if fs.exists(target_path) else fs.rename)(path, target_path)

    merge_dirs(f"{staging_dir}/rows", table.path)
    if partitions := fs.read_json(f"{staging_dir}/sealed.json"):
        partition_clauses = " ".join(map(partition_clause, partitions))
        spark.sql(f"alter table {table.name} add if not exists {partition_clauses}")


def partition_clause(folders: Sequence[str]) -> str:
    """Build a SQL PARTITION clause from nested `column=value` directory names."""
    column_specs = (folder.replace("=", "='") + "'" for folder in folders)
    return f"partition ({', '.join(column_specs)})"


def replace_hours(df: DataFrame, table: TelemetryTable, **options: str | int) -> None:
    """Overwrite the hourly partitions present in `df`, creating the Parquet table if needed."""
    spark = df.sparkSession
    if table.attach(spark):
        replace_partitions(df, table.path, PARTITION_COLUMNS, **options)
        spark.catalog.recoverPartitions(table.name)
    else:
        writer = df.write.partitionBy(*PARTITION_COLUMNS).options(**options)
        writer.saveAsTable(table.name, "parquet", path=table.location(spark))
