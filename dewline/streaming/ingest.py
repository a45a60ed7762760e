"""Ingest the hub's message log into the telemetry table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.bounded import create_local_dataframe
from dewline.operators.decoding import query_view, to_telemetry
from dewline.schemas import LOG_POSITION
from dewline.sources.envelopes import (
    LogSource,
    filter_from_position,
    get_log_end_offsets,
)
from dewline.sources.sinks import build_stream_writer
from dewline.sources.telemetry import TelemetryTable, write_telemetry
from dewline.storage import Files, ScratchDirs, new_scratch_path

DECODED_VIEW = "live_telemetry"
SELECT_ALL_SQL = f"select * from {DECODED_VIEW}"

COMPLETENESS_BY_HOUR = f"""
    select date_enqueued, hour_enqueued, count(*) as messages,
           count(device_id) as with_device, count(messageId) as with_message_id,
           count(temperature) as with_temperature, count(humidity) as with_humidity
    from {DECODED_VIEW}
    group by date_enqueued, hour_enqueued
"""


@dataclass(frozen=True)
class Inspection:
    """A SQL query over the decoded stream, with its running result exposed as the view `name`.

    If `echo` is set, the first rows of each micro-batch are also printed.
    """

    name: str = "debug_telemetry_data"
    sql: str = SELECT_ALL_SQL
    echo: bool = False


def ingest(
    spark: SparkSession,
    log_source: LogSource,
    target: TelemetryTable,
    checkpoint: str,
    start: Literal["beginning", "end"] | int = "beginning",
    debug: Inspection | None = None,
    **options,
) -> StreamingQuery:
    """Call `run_ingest` from the log's beginning, its end, or a given offset in every partition."""
    source = log_source.stream(spark)
    if start == "end" and debug:
        source = filter_from_position(
            source, get_log_end_offsets(log_source.table(spark)), inclusive=False
        )
    elif start == "end":
        source = filter_after_log_end(source, log_source.table(spark), checkpoint)
    elif start != "beginning":
        source = filter_from_position(source, int(start))
    return run_ingest(source, target, checkpoint, debug, **options)


def run_ingest(
    source: DataFrame,
    target: TelemetryTable,
    checkpoint: str,
    debug: Inspection | None = None,
    with_message_id: bool = True,
    every: str | None = None,
    with_loader: bool = False,
) -> StreamingQuery:
    """Decode a stream of envelopes and append one row per message to `target`, exactly once.

    The decoded stream is available to SQL as `live_telemetry`. If `debug` is set, only the debug
    query runs, leaving the table and its checkpoint unchanged. `with_loader` adds a `loaded_by`
    column to distinguish ingested rows from backfilled rows.
    """
    telemetry_df = to_telemetry(source, with_message_id, keep=LOG_POSITION)
    debug_df = query_view(
        telemetry_df.drop(*LOG_POSITION),
        DECODED_VIEW,
        debug.sql if debug else SELECT_ALL_SQL,
    )
    if debug:
        return start_debug_sink(debug_df, debug.name, debug.echo, every)
    if with_loader:
        telemetry_df = telemetry_df.withColumn("loaded_by", F.lit("ingest"))
    return write_telemetry(telemetry_df, target, checkpoint, every)


def start_debug_sink(
    stream: DataFrame, view_name: str, echo: bool = False, every: str | None = None
) -> StreamingQuery:
    """Expose a stream's running result as a temporary view, printing each batch if `echo` is set.

    Results are stored in the shared directory, so they need not fit in memory. Each micro-batch is
    appended, except for aggregations, which use complete mode and replace the result.
    """
    spark = stream.sparkSession
    debug_dir = new_scratch_path(spark, "debug")
    scratch_dirs = ScratchDirs(spark, f"{debug_dir}/rows")
    batch_paths = []

    def read_output(path: str) -> DataFrame:
        return spark.read.schema(stream.schema).parquet(path, recursiveFileLookup=True)

    def write_batch(batch_df: DataFrame, batch_id: int, complete_mode: bool) -> None:
        batch_paths.append(scratch_dirs.make(f"batch_{batch_id}"))
        batch_df.write.parquet(f"{batch_paths[-1]}/part")
        read_output(
            batch_paths[-1] if complete_mode else f"{debug_dir}/rows"
        ).createOrReplaceTempView(view_name)
        if complete_mode:
            scratch_dirs.discard(keep=batch_paths[-3:])
        if echo:
            read_output(batch_paths[-1]).show(truncate=False)

    create_local_dataframe(spark, [], stream.schema.toDDL()).createOrReplaceTempView(
        view_name
    )
    writer = build_stream_writer(stream, f"{debug_dir}/checkpoint", every)
    try:
        return writer.foreachBatch(partial(write_batch, complete_mode=False)).start(
            outputMode="append"
        )
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("STREAMING_OUTPUT_MODE"):
            raise
        return writer.foreachBatch(partial(write_batch, complete_mode=True)).start(
            outputMode="complete"
        )


def filter_after_log_end(
    source: DataFrame, log_df: DataFrame, checkpoint: str
) -> DataFrame:
    """Filter `source` to messages after the end offsets of `log_df` when the job first started.

    The offsets are stored with the checkpoint. Recomputing them on restart would skip messages
    that arrived while the job was stopped.
    """
    fs = Files(source.sparkSession)
    offsets_path = f"{checkpoint}/log_end.json"
    if not fs.exists(offsets_path):
        fs.write_json(offsets_path, sorted(get_log_end_offsets(log_df).items()))
    return filter_from_position(
        source, dict(fs.read_json(offsets_path)), inclusive=False
    )
