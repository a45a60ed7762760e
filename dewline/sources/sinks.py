"""Shared helpers for batch and streaming writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dewline.session import setting
from dewline.storage import Files


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that resumes from `checkpoint` on restart.

    If `every` is a trigger interval such as "30 seconds", the query runs until stopped. Otherwise
    it processes all available data and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


@contextmanager
def clustered(rows: DataFrame, partition_by: Sequence[str]) -> Iterator[DataFrame]:
    """Rebalance `rows` by the partition columns to avoid small files. Start the write in the block.

    Skewed partitions are split across tasks. Small partitions are not coalesced into one task,
    because creating their files takes longer than writing their data.
    """
    with setting(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "4k",
    ):
        yield rows.hint("rebalance", *partition_by)


def is_stream_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a streaming file sink, whose readers only see files in its log."""
    return Files(spark).exists(f"{path}/_spark_metadata")


def require_batch_table(spark: SparkSession, path: str) -> None:
    """Raise if `path` is a streaming file sink, whose metadata log would not reflect batch writes."""
    if is_stream_table(spark, path):
        raise ValueError(
            f"{path} belongs to a streaming file sink; a batch job cannot change it"
        )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options: str | int
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in `rows`."""
    require_batch_table(rows.sparkSession, path)
    (
        rows.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*partition_by)
        .parquet(path)
    )
