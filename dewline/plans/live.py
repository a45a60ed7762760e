"""Streaming monitoring jobs, run to completion over a stored log.

Order-independent jobs read the log files directly. Jobs that depend on arrival order
read the log through a `StreamReplay`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators.charts import POINT_VALUES
from dewline.operators.commands import build_device_events
from dewline.sources.models import get_latest_model
from dewline.sources.tables import FleetReader
from dewline.storage import new_scratch_path
from dewline.streaming.dashboard import LiveCounts, LiveDeviceCharts, LiveFeed
from dewline.streaming.merges import TopSenders
from dewline.streaming.per_device import (
    AlertTransitions,
    LateReadings,
    LiveCommandFilter,
)
from dewline.streaming.replay import StreamReplay
from dewline.streaming.resends import DropResends
from dewline.streaming.responses import CommandResponses, union_commands_and_messages
from dewline.streaming.scoring import HubScoring
from dewline.streaming.windows import DeviceSessions, SiteWindows

_SENDER_COLUMNS = ("enqueued_time", "system_properties")
_SENDER_AND_BODY_COLUMNS = (*_SENDER_COLUMNS, "partition_id", "log_offset", "body")
_DEPLOYMENT_TIMES = (
    datetime(2024, 2, 28, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
)


def dashboard_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last ten chart points received across all devices and a total message count."""
    feed = LiveFeed.in_new_folder(spark).catch_up(FleetReader(spark, data_dir).stream())
    return feed.read().select(
        "slot", "partition_id", "log_offset", *POINT_VALUES, "received"
    )


def live_last_points_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten latest chart points for each device."""
    charts = LiveDeviceCharts.in_new_folder(spark).catch_up(
        FleetReader(spark, data_dir).stream()
    )
    return charts.read().select(
        "device_id", "slot", "partition_id", "log_offset", *POINT_VALUES
    )


def live_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of messages, unparseable messages and bytes per device."""
    return (
        LiveCounts.in_new_folder(spark)
        .catch_up(FleetReader(spark, data_dir).stream())
        .read()
    )


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (devices sending over 2% of an hour's messages) in bounded memory."""
    top_senders = TopSenders.in_new_folder(spark).catch_up(
        FleetReader(spark, data_dir).stream()
    )
    # Counts can be low by up to 0.5% of the total, so a 1.5% threshold misses no device above 2%.
    return top_senders.above(0.015)


def live_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and alert metrics per site over ten-minute sliding windows."""
    reader = FleetReader(spark, data_dir)
    job = SiteWindows.in_new_folder(spark, registry=reader.table("device_registry"))
    StreamReplay.evenly(reader.messages().select(*_SENDER_COLUMNS, "body")).through(job)
    return job.read().unionByName(job.still_open())


def live_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's messages using a five-minute inactivity gap."""
    replay = StreamReplay.evenly(
        FleetReader(spark, data_dir).table("hub_messages").select(*_SENDER_COLUMNS)
    )
    job = replay.through(DeviceSessions.in_new_folder(spark))
    return job.read().unionByName(job.still_open())


def live_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates caused by at-least-once delivery and return the remaining messages."""
    job = StreamReplay.evenly(FleetReader(spark, data_dir).messages()).through(
        DropResends.in_new_folder(spark)
    )
    return job.read().select(
        "partition_id", "log_offset", "enqueued_time", "device_id", "message_id"
    )


def live_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order readings more than a minute behind their device's latest event time."""
    replay = StreamReplay.evenly(
        FleetReader(spark, data_dir).messages().select(*_SENDER_AND_BODY_COLUMNS)
    )
    return replay.through(LateReadings.in_new_folder(spark)).read()


def live_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise or clear heat alerts only after three consecutive readings agree, to avoid flapping."""
    replay = StreamReplay.evenly(
        FleetReader(spark, data_dir).messages().select(*_SENDER_AND_BODY_COLUMNS)
    )
    return replay.through(AlertTransitions.in_new_folder(spark)).read()


def live_gate_and_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter streaming sensor reads by start/stop commands and assign sequence numbers to attempts."""
    reader = FleetReader(spark, data_dir)
    events = build_device_events(
        reader.table("sensor_reads"), reader.table("device_commands")
    )
    return (
        StreamReplay.evenly(events, "unix_micros(_time)")
        .through(LiveCommandFilter.in_new_folder(spark))
        .read()
    )


def live_command_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the command and message streams to check for a response within a minute of each start."""
    reader = FleetReader(spark, data_dir)
    command_replay = StreamReplay.evenly(
        reader.table("device_commands").drop("payload")
    )
    message_replay = StreamReplay.evenly(
        reader.table("hub_messages").select(*_SENDER_COLUMNS, "log_offset")
    )
    job = CommandResponses.in_new_folder(spark)
    for _ in range(max(command_replay.periods, message_replay.periods)):
        command_replay.release()
        message_replay.release()
        job.catch_up(
            union_commands_and_messages(
                command_replay.stream(), message_replay.stream()
            )
        )
    return job.read().unionByName(job.still_open())


def live_model_redeploy(
    spark: SparkSession,
    data_dir: str,
    deployments: Sequence[datetime] = _DEPLOYMENT_TIMES,
) -> DataFrame:
    """Score the log in one run per deployment, each pinned to the latest model at its start time."""
    reader = FleetReader(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "redeploy")
    replay = StreamReplay.at(
        reader.messages().select(*_SENDER_AND_BODY_COLUMNS), *deployments[1:]
    )
    for started_at, stream in zip(deployments, replay, strict=True):
        model = get_latest_model(reader.table("model_versions"), as_of=started_at)
        job = HubScoring(
            spark, f"{scratch_dir}/target", f"{scratch_dir}/checkpoint", model
        ).catch_up(stream)
    return job.read()
