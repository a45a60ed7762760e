"""Deduplicate messages resent under at-least-once delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import MICROS_PER_SECOND, add_seconds
from dewline.functions.envelope import get_property
from dewline.operators.decoding import with_device_id
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import MESSAGE_ID_PROPERTY, MESSAGE_TTL_SECONDS
from dewline.schemas import ARRIVAL_ORDER, ENVELOPE_SCHEMA, LOG_POSITION
from dewline.storage import cached
from dewline.streaming.jobs import CarryingJob, require_arrival_order
from dewline.streaming.state import Snapshot


@dataclass(frozen=True)
class DropResends(CarryingJob):
    """Drops a message if a duplicate arrived at most `within_seconds` earlier.

    Duplicates share a device, message id and body. Every occurrence, kept or dropped, resets the
    TTL, so Spark's `dropDuplicatesWithinWatermark` is not suitable. The state holds one digest per
    message seen within the TTL, and each batch appends only its own digests. Batches must be in
    arrival order, or the job fails.
    """

    SCHEMA = f"{ENVELOPE_SCHEMA}, device_id string, message_id string"

    within_seconds: int = MESSAGE_TTL_SECONDS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_device_id(stream_df)
            .withColumn(
                "message_id", get_property("system_properties", MESSAGE_ID_PROPERTY)
            )
            .selectExpr(
                "*",
                "unhex(sha2(to_json(struct(device_id, message_id, body)), 256)) as digest",
            )
        )

    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        # Only the output needs full messages. Caching them would make all other passes read them.
        with cached(batch_df.select("digest", *ARRIVAL_ORDER)) as digests_df:
            arrival = F.unix_micros("enqueued_time")
            row_count, min_time, max_time = digests_df.agg(
                F.count("*"), F.min(arrival), F.max(arrival)
            ).first()
            watermark = prev_state.facts["front"] if prev_state else None
            require_arrival_order(
                min_time is None or watermark is None or min_time >= watermark
            )
            messages_df = batch_df
            if watermark is not None and min_time is not None:
                # All stored digests expire within one TTL of the watermark.
                candidates_df = digests_df.filter(
                    arrival <= watermark + self.within_seconds * MICROS_PER_SECOND
                )
                # State rows have a null log position, so they sort first when timestamps tie.
                unexpired_df = prev_state.rows.filter(self._still_counts(min_time))
                matched_df = unexpired_df.join(
                    candidates_df.select("digest").distinct(), "digest", "semi"
                )
                messages_df = batch_df.unionByName(matched_df, allowMissingColumns=True)
            series = Series.plan(digests_df, ["digest"], ARRIVAL_ORDER, row_count)
            lagged_df = series.running(
                series.partitioned(messages_df),
                last_copy=WindowAggregate("nearest", "enqueued_time", Frame.BEFORE),
            )
            is_duplicate = F.col("enqueued_time") <= add_seconds(
                "last_copy", self.within_seconds
            )
            new_df = lagged_df.filter("log_offset is not null")
            self._append(
                new_df.filter(F.isnull("last_copy") | ~is_duplicate),
                batch_id,
                LOG_POSITION,
            )

            watermark = watermark if max_time is None else max_time
            self.state.write(
                _get_last_seen_times(digests_df, self._still_counts(watermark)),
                batch_id,
                prev_state,
                lambda df: _get_last_seen_times(df, self._still_counts(watermark)),
                span=(
                    None
                    if min_time is None
                    else (max(min_time, self._expiry(max_time)), max_time)
                ),
                expiry=self._expiry(watermark),
                front=watermark,
            )

    def _expiry(self, now_micros: int | None) -> int | None:
        return (
            None
            if now_micros is None
            else now_micros - self.within_seconds * MICROS_PER_SECOND
        )

    def _still_counts(self, now_micros: int | None) -> Column:
        return F.col("enqueued_time") >= F.timestamp_micros(
            F.lit(self._expiry(now_micros)).cast("long")
        )


def _get_last_seen_times(copies: DataFrame, is_unexpired: Column) -> DataFrame:
    return (
        copies.filter(is_unexpired)
        .groupBy("digest")
        .agg(F.expr("max(enqueued_time) as enqueued_time"))
    )
