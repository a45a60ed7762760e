"""Join commands with messages to check whether devices respond to start commands in time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.functions.clock import MICROS_PER_SECOND
from dewline.operators.asof import asof_join
from dewline.operators.decoding import with_device_id
from dewline.protocol import START_COMMAND
from dewline.storage import cached
from dewline.streaming.jobs import CarryingJob, require_arrival_order
from dewline.streaming.state import Snapshot

_NO_ARRIVAL_MICROS = -(2**62)


def union_commands_and_messages(
    commands_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Union both streams into the input for `CommandResponses`. Each source keeps its own offsets.

    Non-start commands and messages without a device are kept because they advance the watermarks.
    """
    command_events_df = commands_df.selectExpr(
        "device_id",
        "enqueued_time",
        "true as is_command",
        f"if(command = '{START_COMMAND}', command_id, null) as command_id",
    )
    message_events_df = with_device_id(messages_df).selectExpr(
        "device_id", "enqueued_time", "false as is_command", "log_offset"
    )
    return command_events_df.unionByName(message_events_df, allowMissingColumns=True)


@dataclass(frozen=True)
class CommandResponses(CarryingJob):
    """Matches each start command to its first message within `within_seconds`, or emits a timeout.

    Each stream must be in arrival order, but either may run ahead of the other. Commands are
    buffered until they are answered or the message watermark passes their deadline; messages are
    buffered until the command watermark passes them. Matching uses an as-of join, because an
    interval join would pair every command to a gateway with all its messages in the timeout window.

    A buffered message is written once, and reread only if it is in range of the pending commands.
    Each batch rewrites the pending commands, tagging them with its batch id in `as_of`.
    """

    SCHEMA = (
        "command_id bigint, device_id string, command_time timestamp, first_message timestamp, "
        "answered boolean"
    )

    within_seconds: int = 60

    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        with cached(
            batch_df.selectExpr("*", "false as settled", "bigint(null) as as_of")
        ) as events_df:
            watermarks, message_time_range = _compute_stream_progress(
                events_df, prev_state
            )
            commands_df = events_df.filter("command_id is not null")
            messages_df = new_messages_df = events_df.filter(
                "not is_command and device_id is not null"
            )
            if prev_state:
                commands_df = commands_df.unionByName(
                    prev_state.rows.filter(f"as_of = {prev_state.batch_id}")
                )
                messages_df = messages_df.unionByName(
                    self._within_reach(prev_state.rows, commands_df)
                )

            # Rows at or after the command watermark may still answer or duplicate a future command.
            is_unexpired = F.col("enqueued_time") >= F.timestamp_micros(
                F.lit(watermarks["commands"])
            )
            with cached(
                self._outcomes(commands_df, messages_df, watermarks["messages"])
            ) as outcomes_df:
                self._append(
                    outcomes_df.filter("certain and not settled"),
                    batch_id,
                    ["command_id"],
                )
                command_state_df = _as_state(outcomes_df, batch_id).filter(
                    ~F.col("settled") | is_unexpired
                )
                self.state.write(
                    command_state_df.unionByName(
                        new_messages_df.filter(is_unexpired), allowMissingColumns=True
                    ),
                    batch_id,
                    prev_state,
                    lambda df: df.filter(
                        F.coalesce(F.col("as_of") == batch_id, is_unexpired)
                    ),
                    span=message_time_range,
                    expiry=watermarks["commands"],
                    **watermarks,
                )

    def _within_reach(self, state_df: DataFrame, commands_df: DataFrame) -> DataFrame:
        """Return buffered messages in the commands' response range, using a pushdown filter."""
        command_micros = F.unix_micros("enqueued_time")
        bounds = commands_df.agg(
            F.min(command_micros),
            F.max(command_micros) + self.within_seconds * MICROS_PER_SECOND,
        ).first()
        start, end = (
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds
        )
        return state_df.filter("not is_command").filter(
            F.col("enqueued_time").between(start, end)
        )

    def _outcomes(
        self, commands_df: DataFrame, messages_df: DataFrame, message_watermark: int
    ) -> DataFrame:
        """Return each start command with its current outcome; `certain` marks it as final."""
        start_commands_df = commands_df.groupBy(
            "command_id", "device_id", F.col("enqueued_time").alias("command_time")
        ).agg(F.expr("bool_or(settled) as settled"))
        replies_df = messages_df.selectExpr(
            "device_id", "enqueued_time as reply_time", "log_offset"
        )
        deadline = (
            f"unix_micros(command_time) + {self.within_seconds * MICROS_PER_SECOND}"
        )
        matched_df = asof_join(
            start_commands_df,
            ["command_time", "command_id"],
            replies_df,
            ["reply_time", "log_offset"],
            forward=True,
        )
        return matched_df.selectExpr(
            "*", f"(unix_micros(reply_time) <= {deadline}) is true as answered"
        ).selectExpr(
            "*",
            "if(answered, reply_time, null) as first_message",
            f"settled or answered or {message_watermark} > {deadline} as certain",
        )

    def still_open(self) -> DataFrame:
        """Return unanswered commands whose deadline the message watermark has not yet passed."""
        latest = self.state.latest()
        if latest is None:
            return create_local_dataframe(self.spark, [], self.SCHEMA)
        return latest.rows.filter(
            f"as_of = {latest.batch_id} and not settled"
        ).selectExpr(
            "command_id",
            "device_id",
            "enqueued_time as command_time",
            "timestamp(null) as first_message",
            "false as answered",
        )


def _as_state(outcomes_df: DataFrame, batch_id: int) -> DataFrame:
    return outcomes_df.selectExpr(
        "device_id",
        "command_time as enqueued_time",
        "true as is_command",
        "command_id",
        "certain as settled",
        f"{batch_id}L as as_of",
    )


def _compute_stream_progress(
    events_df: DataFrame, prev_state: Snapshot | None
) -> tuple[dict[str, int], tuple[int, int] | None]:
    """Return each stream's watermark (latest arrival) and the new messages' time range.

    All values are in microseconds.
    """
    watermarks = (
        dict(prev_state.facts)
        if prev_state
        else {"commands": _NO_ARRIVAL_MICROS, "messages": _NO_ARRIVAL_MICROS}
    )
    arrival = F.unix_micros("enqueued_time")
    by_stream = events_df.groupBy(F.expr("if(is_command, 'commands', 'messages')"))
    time_ranges = {
        row[0]: row[1:]
        for row in by_stream.agg(F.min(arrival), F.max(arrival)).collect()
    }
    for stream_name, (min_time, max_time) in time_ranges.items():
        require_arrival_order(min_time >= watermarks[stream_name])
        watermarks[stream_name] = max_time
    return watermarks, time_ranges.get("messages")
