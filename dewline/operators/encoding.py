"""Encode sensor reads and scored readings as device messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.body import format_body
from dewline.functions.clock import format_device_time
from dewline.functions.envelope import make_properties, message_id
from dewline.functions.numeric import finite_or_null
from dewline.operators.alerts import flag_alerts
from dewline.operators.commands import READ_ORDER, number_enabled_reads
from dewline.operators.registry import with_site
from dewline.operators.series import WindowAggregate, Series
from dewline.protocol import (
    ALERT_PROPERTY,
    CORRELATION_ID,
    DEVICE_PROPERTY,
    MEASUREMENTS,
    TELEMETRY_OUTPUT,
)
from dewline.schemas import BODY_SCHEMAS


def encode(df: DataFrame, schema_name: str) -> DataFrame:
    """Replace the columns of the 'basic', 'timed' or 'scored' schema with a UTF-8 JSON `body`."""
    schema = BODY_SCHEMAS[schema_name]
    return df.withColumn("body", format_body(schema).cast("binary")).drop(*schema)


def assign_sequence(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    start: int = 1,
    output_column: str = "sequence",
) -> DataFrame:
    """Deduplicate rows and number them in order within each group, beginning at `start`."""
    series = Series.plan(df, partition_by, order_by)
    numbered = series.running(
        series.collapse(df), _position=WindowAggregate("sum", "1")
    )
    return numbered.selectExpr(
        *df.columns, f"_position - 1 + {start} as {output_column}"
    )


def build_basic_messages(reads: DataFrame, commands: DataFrame) -> DataFrame:
    """Build the envelopes sent by basic producers: `read_id`, `body` and both property maps.

    Stopped devices attempt no reads. A failed read consumes a sequence number but sends nothing.
    Basic bodies are strict JSON, so non-finite values become null after the alert is evaluated.
    """
    successful_reads = number_enabled_reads(
        _select_read_attempts(reads, "basic"), commands
    ).filter("not failed")
    messages = flag_alerts(successful_reads).withColumns(
        {
            "messageId": F.col("message_no"),
            "deviceId": F.col("device_id"),
            **{name: finite_or_null(name) for name in MEASUREMENTS},
            "app_properties": make_properties({ALERT_PROPERTY: F.col("alert")}),
            "system_properties": make_properties({DEVICE_PROPERTY: F.col("device_id")}),
        }
    )
    return encode(messages, "basic").select(
        "read_id", "body", "app_properties", "system_properties"
    )


def build_timed_messages(reads: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the envelopes that timed producers send to their broker, timestamped in local time.

    Read attempts are numbered from 0 and commands do not apply. Failed reads leave sequence gaps.
    """
    numbered = assign_sequence(
        _select_read_attempts(reads, "timed"),
        ["device_id"],
        READ_ORDER,
        0,
        "messageCount",
    )
    messages = with_site(numbered.filter("not failed"), registry).withColumns(
        {
            "timestamp": format_device_time("read_time", F.col("utc_offset_minutes")),
            "message_id": message_id("device_id", "read_id"),
            "correlation_id": F.lit(CORRELATION_ID),
            "output_name": F.lit(TELEMETRY_OUTPUT),
        }
    )
    return encode(messages, "timed").select(
        "read_id", "device_id", "output_name", "message_id", "correlation_id", "body"
    )


def _select_read_attempts(reads: DataFrame, producer: str) -> DataFrame:
    return reads.filter(F.col("producer") == producer).selectExpr(
        "device_id", *READ_ORDER, *MEASUREMENTS, "error_text is not null as failed"
    )
