"""Jobs that process each device's events in order, with one state row per device.

Batches must arrive in that order, or the job fails. Rows within a batch may be unordered.
"""

from __future__ import annotations

from abc import abstractmethod
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import clock_seconds
from dewline.operators.alerts import flag_alerts
from dewline.operators.asof import MERGED_ORDER
from dewline.operators.decoding import (
    filter_identified_messages,
    with_device_time,
    with_temperature,
)
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import ALERT_THRESHOLD, MEASUREMENTS
from dewline.schemas import ARRIVAL_ORDER, LOG_POSITION
from dewline.storage import cached
from dewline.streaming.jobs import CarryingJob, require_arrival_order
from dewline.streaming.state import Snapshot


class PerDeviceJob(CarryingJob):
    """Joins each batch with its devices' previous state and passes the result to `trace`.

    `ORDER` is the per-device sort key, `KEY` is the output's unique key, and `STATE` is the SQL
    type of the state column.
    """

    ORDER: ClassVar[tuple[str, ...]] = ARRIVAL_ORDER
    KEY: ClassVar[tuple[str, ...]] = LOG_POSITION
    STATE: ClassVar[str]

    @abstractmethod
    def trace(self, events_df: DataFrame, series: Series) -> DataFrame:
        """Add the columns `emit` (whether to output the row) and `state` (device state after it).

        The input column `carried` holds the device's state before the batch; null for a new device.
        """

    def condensed(
        self, events_df: DataFrame, series: Series
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the input for `trace`; by default, all events.

        Overrides must keep each device's first and last event, for the order check and the state.
        """
        return nullcontext(events_df)

    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        with cached(batch_df):
            series = Series.plan(batch_df, ["device_id"], self.ORDER)
            events_df = self._with_carried_state(batch_df, series, prev_state)
            with (
                self.condensed(events_df, series) as condensed_df,
                cached(self._outcome(condensed_df, series)) as result_df,
            ):
                require_arrival_order(
                    not prev_state or result_df.filter("out_of_order").isEmpty()
                )
                self._append(result_df.filter("emit"), batch_id, self.KEY)
                states_df = result_df.selectExpr(
                    "device_id", f"{self._position} as position", "state"
                )
                self.state.write(
                    _get_latest_states(states_df),
                    batch_id,
                    prev_state,
                    _get_latest_states,
                )

    @property
    def _position(self) -> str:
        return f"struct({', '.join(self.ORDER)})"

    def _outcome(self, events_df: DataFrame, series: Series) -> DataFrame:
        """Run `trace` and keep rows that are emitted, out of order, or may hold the final state."""
        is_last = F.lead(F.lit(False), default=True).over(series.window)
        result_df = self.trace(events_df.withColumn("is_last", is_last), series)
        required_columns = dict.fromkeys(
            [*self.columns, *self.ORDER, "emit", "state", "out_of_order"]
        )
        return result_df.filter("emit or out_of_order or is_last").select(
            *required_columns
        )

    def _with_carried_state(
        self, batch_df: DataFrame, series: Series, prev_state: Snapshot | None
    ) -> DataFrame:
        events_df = series.collapse(batch_df)
        if prev_state is None:
            return events_df.selectExpr(
                "*", f"cast(null as {self.STATE}) as carried", "false as out_of_order"
            )
        devices_df = batch_df.select("device_id").distinct()
        states_df = _get_latest_states(
            prev_state.rows.join(devices_df, "device_id", "semi")
        )
        joined_df = series.attach(
            events_df, states_df.withColumnRenamed("state", "carried"), "left"
        )
        # A batch can start with a duplicate of the last row already processed.
        new_df = joined_df.filter(f"not position <=> {self._position}")
        return new_df.selectExpr(
            "*", f"{self._position} < position as out_of_order"
        ).drop("position")


def _get_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("device_id").agg(
        F.expr("max(position) as position"), F.expr("max_by(state, position) as state")
    )


@dataclass(frozen=True)
class LiveCommandFilter(PerDeviceJob):
    """Filters reads by start and stop commands and numbers each device's read attempts.

    The input is the stream of reads and commands from `build_device_events`. A read on a stopped
    device consumes no sequence number; a failed read consumes one but is not emitted.
    """

    ORDER = MERGED_ORDER
    KEY = ("read_id",)
    STATE = "struct<enabled: boolean, message_no: bigint>"
    SCHEMA = (
        "read_id bigint, device_id string, read_time timestamp, message_no bigint, "
        "temperature double, humidity double"
    )

    first_number: int = 1

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "device_id",
            *MERGED_ORDER,
            "switch_on",
            "read_id",
            "read_time",
            *MEASUREMENTS,
            "error_text is not null as failed",
        )

    def trace(self, events_df: DataFrame, series: Series) -> DataFrame:
        flagged_df = (
            series.running(
                events_df, last_switch=WindowAggregate("nearest", "switch_on")
            )
            .selectExpr("*", "coalesce(last_switch, carried.enabled, true) as enabled")
            .selectExpr("*", "enabled and switch_on is null as attempted")
        )
        return (
            series.running(
                flagged_df, attempts=WindowAggregate("sum", "int(attempted)")
            )
            .selectExpr(
                "*",
                f"coalesce(carried.message_no, {self.first_number - 1}) + attempts as message_no",
            )
            .selectExpr(
                "*",
                "attempted and not failed as emit",
                "struct(enabled, message_no) as state",
            )
        )


@dataclass(frozen=True)
class LateReadings(PerDeviceJob):
    """Emits messages more than `tolerance_seconds` behind their device's latest timestamp."""

    STATE = "timestamp_ntz"
    SCHEMA = (
        "partition_id bigint, log_offset bigint, device_id string, device_time timestamp_ntz, "
        "newest_time timestamp_ntz, seconds_behind bigint"
    )

    tolerance_seconds: int = 60

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = with_device_time(filter_identified_messages(stream_df))
        return timestamped_df.select("device_id", *ARRIVAL_ORDER, "device_time")

    def trace(self, events_df: DataFrame, series: Series) -> DataFrame:
        return (
            series.running(
                events_df,
                newest_in_batch=WindowAggregate("max", "device_time", Frame.BEFORE),
            )
            .withColumn("newest_time", F.greatest("newest_in_batch", "carried"))
            .withColumn(
                "seconds_behind",
                clock_seconds("newest_time") - clock_seconds("device_time"),
            )
            .selectExpr(
                "*",
                f"seconds_behind > {self.tolerance_seconds} as emit",
                "greatest(newest_time, device_time) as state",
            )
        )


@dataclass(frozen=True)
class AlertTransitions(PerDeviceJob):
    """Raises or clears a device's heat alert once `confirmations` consecutive readings agree."""

    STATE = "struct<alert: boolean, streak: bigint, raised: boolean>"
    SCHEMA = (
        "partition_id bigint, log_offset bigint, device_id string, enqueued_time timestamp, "
        "temperature double, transition string"
    )

    threshold: float = ALERT_THRESHOLD
    confirmations: int = 3

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = with_temperature(filter_identified_messages(stream_df))
        return readings_df.select("device_id", *ARRIVAL_ORDER, "temperature")

    def condensed(
        self, events_df: DataFrame, series: Series
    ) -> AbstractContextManager[DataFrame]:
        """Provide the events with `readings`, the number of readings each row represents.

        With a skewed device, every step of `trace` would repeat the input shuffle and state lookup,
        so the input is cached. In a run of hot or cool readings, only the first `confirmations`
        can change the alert, so the rest are collapsed into the run's last row.
        """
        if not series.slicing:
            return nullcontext(events_df.withColumn("readings", F.lit(1)))
        lookback = max(self.confirmations, 1)
        run_window = series.window.rowsBetween(-lookback, 1)
        is_mid_run = (
            F.abs(F.expr("sum(if(alert, 1, -1))").over(run_window)) == lookback + 2
        )
        run_boundaries_df = (
            flag_alerts(events_df, threshold=self.threshold)
            .withColumns(
                {"mid_run": is_mid_run, "number": F.row_number().over(series.window)}
            )
            .filter("not mid_run")
        )
        reading_count = F.col("number") - F.lag("number", default=0).over(series.window)
        return cached(
            run_boundaries_df.select(
                *events_df.columns, reading_count.alias("readings")
            )
        )

    def trace(self, events_df: DataFrame, series: Series) -> DataFrame:
        numbered_df = series.running(
            flag_alerts(events_df, threshold=self.threshold),
            place=WindowAggregate("sum", "readings"),
        )
        prev_streak = "if(carried.alert = alert, carried.streak, 0)"
        streak_start = f"coalesce(if(alert, last_cool, last_hot), -{prev_streak})"
        streaks_df = (
            series.running(
                numbered_df,
                last_hot=WindowAggregate("max", "if(alert, place, null)"),
                last_cool=WindowAggregate("max", "if(alert, null, place)"),
            )
            .selectExpr("*", f"place - {streak_start} as streak")
            .selectExpr(
                "*", f"if(streak >= {self.confirmations}, alert, null) as verdict"
            )
        )
        return (
            series.running(
                streaks_df,
                last_verdict=WindowAggregate("nearest", "verdict", Frame.BEFORE),
            )
            .selectExpr(
                "*", "coalesce(last_verdict, carried.raised, false) as was_raised"
            )
            .selectExpr(
                "*",
                "verdict != was_raised as emit",
                "if(alert, 'raised', 'cleared') as transition",
                "struct(alert, streak, coalesce(verdict, was_raised) as raised) as state",
            )
        )
