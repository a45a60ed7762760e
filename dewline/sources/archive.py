"""The Avro archive of raw messages, partitioned by arrival date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.clock import arrival_date
from dewline.schemas import ENVELOPE_SCHEMA
from dewline.sources.envelopes import filter_from_position
from dewline.sources.sinks import build_stream_writer, require_batch_table

# Spark ships the format, but its short name is registered only by an optional package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def archive_raw(
    messages: DataFrame,
    path: str,
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append raw envelopes to the archive. Streaming requires a checkpoint and returns the query."""
    dated_df = messages.withColumn("date_enqueued", arrival_date("enqueued_time"))
    if dated_df.isStreaming:
        writer = build_stream_writer(dated_df, checkpoint, every)
        return writer.format(AVRO_FORMAT).partitionBy("date_enqueued").start(path)
    require_batch_table(messages.sparkSession, path)
    dated_df.write.format(AVRO_FORMAT).mode("append").partitionBy("date_enqueued").save(
        path
    )
    return None


def read_archive(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read archived envelopes, optionally from arrival time `since`, pruning earlier partitions."""
    archive_df = (
        spark.read.format(AVRO_FORMAT)
        .schema(f"{ENVELOPE_SCHEMA}, date_enqueued date")
        .load(path)
    )
    if since is not None:
        archive_df = archive_df.filter(
            F.col("date_enqueued") >= arrival_date(F.lit(since))
        )
        archive_df = filter_from_position(archive_df, since)
    return archive_df.drop("date_enqueued")
