"""Ingest the hub log into tables and track consumer offsets."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.envelope import format_properties
from dewline.operators.consumers import compute_consumer_lag, get_pending_messages
from dewline.operators.decoding import TELEMETRY_COLUMNS, to_telemetry
from dewline.sources.tables import FleetReader
from dewline.sources.telemetry import TelemetryTable
from dewline.storage import new_scratch_path, unique_name
from dewline.streaming.fan_out import (
    RawArchive,
    fan_out,
    build_default_consumers,
    count_stored_rows,
)
from dewline.streaming.ingest import (
    COMPLETENESS_BY_HOUR,
    Inspection,
    filter_after_log_end,
    run_ingest,
)
from dewline.streaming.merges import DeviceState, ReadingHours
from dewline.streaming.replay import StreamReplay


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole log into telemetry rows in one batch, for ad-hoc queries without a table."""
    return to_telemetry(FleetReader(spark, data_dir).messages())


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log from the earliest offsets into a new telemetry table and return its rows."""
    scratch_dir = new_scratch_path(spark, "ingest")
    table = TelemetryTable.inside(scratch_dir)
    run_ingest(
        FleetReader(spark, data_dir).stream(), table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read(spark).select(*TELEMETRY_COLUMNS)


def ingest_from_log_end(
    spark: SparkSession,
    data_dir: str,
    attached_at: datetime = datetime(2024, 2, 29, tzinfo=UTC),
) -> DataFrame:
    """Ingest only the messages after the log end offsets as of `attached_at`."""
    scratch_dir = new_scratch_path(spark, "ingest")
    table = TelemetryTable.inside(scratch_dir)
    checkpoint = f"{scratch_dir}/checkpoint"
    replay = StreamReplay.at(FleetReader(spark, data_dir).messages(), attached_at)
    for stream in replay:
        new_messages = filter_after_log_end(stream, replay.arrived(), checkpoint)
        run_ingest(
            new_messages, table, checkpoint, with_message_id=False
        ).awaitTermination()
    return table.read(spark).select(*TELEMETRY_COLUMNS[1:])


def debug_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion in debug mode and return hourly completeness counts for the decoded fields."""
    scratch_dir = new_scratch_path(spark, "ingest")
    debug_query = Inspection(unique_name("completeness"), COMPLETENESS_BY_HOUR)
    source = FleetReader(spark, data_dir).stream()
    table = TelemetryTable.inside(scratch_dir)
    run_ingest(
        source, table, f"{scratch_dir}/checkpoint", debug=debug_query
    ).awaitTermination()
    return spark.table(debug_query.name)


def debug_decoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion in debug mode and return the decoded rows."""
    scratch_dir = new_scratch_path(spark, "ingest")
    debug_query = Inspection()
    source = FleetReader(spark, data_dir).stream()
    table = TelemetryTable.inside(scratch_dir)
    run_ingest(
        source, table, f"{scratch_dir}/checkpoint", debug=debug_query
    ).awaitTermination()
    return spark.table(debug_query.name)


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an Avro archive, and list its contents with a checksum of each body."""
    archive = RawArchive.in_new_folder(spark).catch_up(
        FleetReader(spark, data_dir).stream()
    )
    return archive.read().select(
        "partition_id",
        "log_offset",
        "enqueued_time",
        "partition_key",
        F.expr("bigint(length(body)) as body_bytes"),
        F.expr("sha2(body, 256) as body_sha256"),
        format_properties("app_properties").alias("app_text"),
        format_properties("system_properties").alias("system_text"),
    )


def fan_out_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the log out to the ingestion, archive and dashboard consumers, and count rows per sink.

    The dashboard stops after the first period and catches up once the others have finished.
    """
    replay = StreamReplay.evenly(FleetReader(spark, data_dir).messages())
    consumers = *other_consumers, dashboard = build_default_consumers(
        spark, new_scratch_path(spark, "consumers")
    )
    active_consumers = consumers
    for _ in replay:
        for query in fan_out(replay.stream, active_consumers).values():
            query.awaitTermination()
        active_consumers = other_consumers
    fan_out(replay.stream, [dashboard])[dashboard.name].awaitTermination()
    return count_stored_rows(consumers)


def replay_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages for each consumer group, starting from its committed offsets."""
    reader = FleetReader(spark, data_dir)
    return get_pending_messages(reader.messages(), reader.table("consumer_positions"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each consumer group per log partition."""
    reader = FleetReader(spark, data_dir)
    return compute_consumer_lag(
        reader.table("hub_messages"), reader.table("consumer_positions")
    )


def upsert_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap one state row per device from telemetry history, then upsert from the live log."""
    reader = FleetReader(spark, data_dir)
    job = DeviceState.in_new_folder(spark).begin_with(reader.table("telemetry_history"))
    return job.catch_up(reader.stream()).read()


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates by event time, updating past hours as late data arrives."""
    reader = FleetReader(spark, data_dir)
    job = ReadingHours.in_new_folder(spark, registry=reader.table("device_registry"))
    return job.catch_up(reader.stream()).read()
