"""Apply start and stop commands to device reads and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.operators.asof import MERGED_ORDER, asof_join, interleave
from dewline.operators.decoding import filter_identified_messages
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import START_COMMAND, STOP_COMMAND
from dewline.schemas import ARRIVAL_ORDER
from dewline.storage import materialize

COMMAND_ORDER = ("enqueued_time", "command_id")
READ_ORDER = ("read_time", "read_id")


def filter_start_stop_commands(commands: DataFrame) -> DataFrame:
    """Return start and stop commands with a `switch_on` flag (true for start, false for stop)."""
    return commands.filter(
        F.col("command").isin(START_COMMAND, STOP_COMMAND)
    ).selectExpr(
        "device_id", *COMMAND_ORDER, f"command = '{START_COMMAND}' as switch_on"
    )


def build_device_events(reads: DataFrame, commands: DataFrame) -> DataFrame:
    """Merge reads and start/stop commands into one timeline. Commands sort first on time ties."""
    return interleave(
        filter_start_stop_commands(commands), COMMAND_ORDER, reads, READ_ORDER
    )


def with_command_state(reads: DataFrame, commands: DataFrame) -> DataFrame:
    """Deduplicate reads and add the active `command_id` and the device's `enabled` state.

    Devices are enabled by default.
    """
    reads_with_state, _ = _apply_command_state(reads, commands)
    return reads_with_state.select(*reads.columns, "_in_force.command_id", "enabled")


def number_enabled_reads(reads: DataFrame, commands: DataFrame) -> DataFrame:
    """Return deduplicated reads taken while enabled, with a 1-based `message_no` per device.

    The command state lookup and the numbering share one shuffle.
    """
    reads_with_state, series = _apply_command_state(reads, commands)
    numbered = series.running(
        reads_with_state.filter("enabled"), message_no=WindowAggregate("sum", "1")
    )
    return numbered.select(*reads.columns, "message_no")


def _apply_command_state(
    reads: DataFrame, commands: DataFrame
) -> tuple[DataFrame, Series]:
    events = build_device_events(reads, commands)
    series = Series.plan(events, ["device_id"], MERGED_ORDER)
    command_sql = "if(switch_on is null, null, struct(command_id, switch_on))"
    reads_with_state = (
        series.running(
            series.collapse(events), _in_force=WindowAggregate("nearest", command_sql)
        )
        .filter("switch_on is null")
        .selectExpr("*", "coalesce(_in_force.switch_on, true) as enabled")
    )
    return reads_with_state, series


def find_pauses(commands: DataFrame) -> DataFrame:
    """Return one row per stop of a running device, with the `start_time` it resumed at, if any."""
    start_stop_commands = filter_start_stop_commands(commands)
    series = Series.plan(start_stop_commands, ["device_id"], COMMAND_ORDER)
    transitions = series.running(
        series.collapse(start_stop_commands),
        was_on=WindowAggregate("nearest", "switch_on", Frame.BEFORE),
    ).filter("switch_on != coalesce(was_on, true)")
    return (
        series.running(
            transitions,
            start_time=WindowAggregate("nearest", "enqueued_time", Frame.AFTER),
        )
        .filter("not switch_on")
        .selectExpr(
            "command_id", "device_id", "enqueued_time as stop_time", "start_time"
        )
    )


def count_messages_during_pauses(commands: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each pause with the count and latest arrival time of messages received during it."""
    pauses = materialize(find_pauses(commands))
    arrivals = filter_identified_messages(messages).select("device_id", *ARRIVAL_ORDER)
    message_stats = (
        asof_join(arrivals, ARRIVAL_ORDER, pauses, ("stop_time", "command_id"))
        .filter(
            "command_id is not null and (start_time is null or enqueued_time < start_time)"
        )
        .groupBy("command_id")
        .agg(
            F.expr("count(1) as messages"), F.expr("max(enqueued_time) as last_message")
        )
    )
    return pauses.join(message_stats, "command_id", "left").fillna({"messages": 0})
