"""Edge device pipelines: producing, filtering, routing, scoring and forwarding messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import millis_between
from dewline.functions.envelope import get_property
from dewline.operators import routing
from dewline.operators.commands import with_command_state, count_messages_during_pauses
from dewline.operators.decoding import decode, with_device_id
from dewline.operators.encoding import build_basic_messages, build_timed_messages
from dewline.protocol import ALERT_PROPERTY, SCORER_MODULE
from dewline.schemas import BODY_SCHEMAS, INGESTED_BODY_SCHEMA
from dewline.sources.tables import FleetReader
from dewline.sources.telemetry import TelemetryTable
from dewline.storage import new_scratch_path, write_and_read
from dewline.streaming.scoring import ARRIVAL_COLUMNS, EdgeScoring, Uplink


def publish_basic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sensor reads as basic messages, write them, and return the decoded rows."""
    reader = FleetReader(spark, data_dir)
    messages = build_basic_messages(
        reader.table("sensor_reads"), reader.table("device_commands")
    )
    stored_messages = write_and_read(
        messages, new_scratch_path(spark, "basic_messages")
    )
    return (
        decode(with_device_id(stored_messages), INGESTED_BODY_SCHEMA)
        .withColumn("temperature_alert", get_property("app_properties", ALERT_PROPERTY))
        .selectExpr(
            "read_id",
            "device_id",
            "messageId as message_no",
            "temperature",
            "humidity",
            "temperature_alert",
            "string(body) as body",
        )
    )


def publish_timed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sensor reads as timed messages, write them, and return the decoded rows."""
    reader = FleetReader(spark, data_dir)
    messages = build_timed_messages(
        reader.table("sensor_reads"), reader.table("device_registry")
    )
    stored_messages = write_and_read(
        messages, new_scratch_path(spark, "timed_messages")
    )
    return decode(stored_messages, BODY_SCHEMAS["timed"]).selectExpr(
        "read_id",
        "device_id",
        "messageCount as message_count",
        "temperature",
        "humidity",
        "timestamp as device_clock",
        "correlation_id",
        "output_name",
        "message_id",
        "string(body) as body",
    )


def gate_reads_by_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each sensor read with the active command and whether sending was enabled."""
    reader = FleetReader(spark, data_dir)
    reads = reader.table("sensor_reads").select("read_id", "device_id", "read_time")
    return with_command_state(reads, reader.table("device_commands"))


def messages_while_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages a device sent during each pause triggered by a stop command."""
    reader = FleetReader(spark, data_dir)
    return count_messages_during_pauses(
        reader.table("device_commands"), reader.table("hub_messages")
    )


def route_edge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the routing rules, write the deliveries partitioned by destination, and return them."""
    reader = FleetReader(spark, data_dir)
    deliveries = routing.route(
        reader.table("edge_messages"), reader.table("edge_routes")
    )
    stored_deliveries = routing.write_deliveries(
        deliveries, new_scratch_path(spark, "deliveries")
    )
    return stored_deliveries.select(
        "entry_id", "route_name", "device_id", "destination", "input_name"
    )


def running_received_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring module's running count of accepted messages at every delivery."""
    reader = FleetReader(spark, data_dir)
    deliveries = (
        routing.route(reader.table("edge_messages"), reader.table("edge_routes"))
        .filter(F.col("destination") == SCORER_MODULE)
        .withColumn("accepted", routing.is_accepted())
    )
    return routing.with_running_received_count(deliveries).select(
        "entry_id", "route_name", "device_id", "accepted", "received_so_far"
    )


def scoring_module_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages accepted by each device's scoring module, by validation status."""
    reader = FleetReader(spark, data_dir)
    return routing.count_scorer_inputs(
        reader.table("edge_messages"), reader.table("edge_routes")
    )


def drop_expired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that could be forwarded within their TTL, with their queue wait time."""
    return routing.drop_expired(
        FleetReader(spark, data_dir).table("edge_messages")
    ).select(
        "entry_id",
        "device_id",
        "message_id",
        "sent_time",
        "uplink_time",
        millis_between("sent_time", "uplink_time").alias("waited_ms"),
    )


def edge_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's peak queue depth and expired message count, for buffer sizing."""
    return routing.compute_queue_depth(
        FleetReader(spark, data_dir).table("edge_messages")
    )


def edge_delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each module output loses messages: no route, wrong input or invalid body."""
    reader = FleetReader(spark, data_dir)
    return routing.compute_delivery_funnel(
        reader.table("edge_messages"), reader.table("edge_routes")
    )


def score_edge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring module on the stream of broker entries and return the forwarded messages."""
    reader = FleetReader(spark, data_dir)
    job = EdgeScoring.in_new_folder(
        spark, rules=reader.table("edge_routes"), model=reader.deployed_model()
    )
    forwarded_messages = job.catch_up(reader.stream("edge_messages")).forwarded()
    return decode(forwarded_messages, BODY_SCHEMAS["scored"]).selectExpr(
        "entry_id",
        "route_name",
        "device_id",
        "timestamp as device_clock",
        "temperature",
        "humidity",
        "prediction",
        "probability",
        "message_id as out_message_id",
    )


def edge_to_telemetry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and forward broker entries, ingest them into a telemetry table, and return its rows."""
    reader = FleetReader(spark, data_dir)
    uplink = Uplink.in_new_folder(
        spark, rules=reader.table("edge_routes"), model=reader.deployed_model()
    )
    uplink.catch_up(reader.stream("edge_messages"))
    scratch_dir = new_scratch_path(spark, "ingest")
    table = TelemetryTable.inside(scratch_dir)
    uplink.ingest(table, f"{scratch_dir}/checkpoint").awaitTermination()
    return table.read(spark).select(*ARRIVAL_COLUMNS)
