"""Data quality checks on device messages: fields, device IDs, counters and clocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.body import decode_body, json_type, parse_body
from dewline.functions.clock import device_time_to_utc, millis_between
from dewline.functions.envelope import get_property
from dewline.functions.numeric import finite_or_null
from dewline.operators.decoding import (
    decode,
    filter_identified_messages,
    with_device_id,
    validate,
    with_device_time,
)
from dewline.operators.quantiles import nearest_rank_sql, compute_order_statistics
from dewline.operators.registry import with_site
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import (
    ALERT_PROPERTY,
    ALERT_THRESHOLD,
    FIRMWARE_PROPERTY,
    MESSAGE_TTL_SECONDS,
)
from dewline.schemas import ARRIVAL_ORDER
from dewline.storage import materialize


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return message and device counts and first/last seen per top-level field and JSON type."""
    fields = (
        with_device_id(messages)
        .withColumn("fields", parse_body(decode_body("body")))
        .selectExpr(
            "device_id", "enqueued_time", "explode_outer(fields) as (field_name, value)"
        )
        .filter("field_name is not null")
    )
    return fields.groupBy("field_name", json_type("value").alias("json_type")).agg(
        F.expr("count(1) as messages"),
        F.expr("count(distinct device_id) as devices"),
        F.expr("min(enqueued_time) as first_seen"),
        F.expr("max(enqueued_time) as last_seen"),
    )


def count_envelope_mismatches(
    messages: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count body/envelope device ID mismatches and invalid or incorrect alert flags per device."""
    decoded = decode(
        filter_identified_messages(messages),
        {"deviceId": "string", "temperature": "double"},
    )
    return (
        decoded.withColumns(
            {
                "flag": get_property("app_properties", ALERT_PROPERTY),
                "hot": finite_or_null("temperature") > threshold,
            }
        )
        .groupBy("device_id")
        .agg(
            F.expr("count(1) as messages"),
            F.expr("count_if(deviceId != device_id) as id_mismatches"),
            F.expr("count_if(flag not in ('true', 'false')) as odd_flags"),
            F.expr("count_if(flag = 'true' and not hot) as false_alerts"),
            F.expr("count_if(flag = 'false' and hot) as missed_alerts"),
        )
    )


def rejections_by_firmware(messages: DataFrame) -> DataFrame:
    """Count messages and devices per firmware and validation status.

    `share` is the fraction of the firmware's messages that have that status.
    """
    return (
        validate(with_device_id(messages))
        .groupBy(
            get_property("app_properties", FIRMWARE_PROPERTY).alias("firmware"),
            "status",
        )
        .agg(
            F.expr("count(1) as messages"),
            F.expr("count(distinct device_id) as devices"),
        )
        .selectExpr(
            "*", "messages / sum(messages) over (partition by firmware) as share"
        )
    )


def find_counter_discontinuities(messages: DataFrame) -> DataFrame:
    """Return messages whose counter is not the device's previous counter plus one."""
    identified = filter_identified_messages(messages)
    counters = (
        decode(identified, {"messageId": "int", "messageCount": "bigint"})
        .selectExpr(
            "device_id", *ARRIVAL_ORDER, "coalesce(messageId, messageCount) as counter"
        )
        .filter("counter >= 0")
    )
    return (
        Series.plan(identified, ["device_id"], ARRIVAL_ORDER)
        .running(
            counters,
            previous_counter=WindowAggregate("nearest", "counter", Frame.BEFORE),
        )
        .selectExpr("*", "counter - previous_counter as step")
        .filter("step != 1")
        .selectExpr(
            "partition_id",
            "log_offset",
            "device_id",
            "counter",
            "previous_counter",
            "case when step > 0 then 'gap' when step = 0 then 'repeat' else 'backward' end as kind",
            "greatest(step - 1, 0) as skipped",
        )
    )


def delay_percentiles(
    messages: DataFrame, registry: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact per-site percentiles of the delay from device time to arrival, in milliseconds.

    `ahead` counts messages with a negative delay, and `over_lifetime` counts those whose delay
    exceeds the broker's message TTL. Both indicate incorrect device clocks.
    """
    sent_time = device_time_to_utc("device_time", F.col("utc_offset_minutes"))
    delay_counts = materialize(
        with_site(with_device_time(with_device_id(messages)), registry)
        .groupBy("site", millis_between(sent_time, "enqueued_time").alias("delay"))
        .count()
    )
    return compute_order_statistics(
        delay_counts,
        Series.plan(delay_counts, ["site"], ["delay"]),
        {
            f"p{percentile}_ms": nearest_rank_sql(percentile, 100)
            for percentile in percentiles
        },
        F.expr("sum(if(delay < 0, occurrences, 0)) as ahead"),
        F.expr(
            f"sum(if(delay > {MESSAGE_TTL_SECONDS * 1000}, occurrences, 0)) as over_lifetime"
        ),
        weight="count",
    ).withColumnRenamed("n", "messages")


def sample_per_device(messages: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Return a uniform sample of `size` messages per device, with the device's message count.

    Messages are ranked by a seeded hash of their partition and offset, so the sample is
    deterministic. Each task keeps only its top `size` rows per device before the shuffle.
    """
    identified = filter_identified_messages(messages).select(
        "partition_id", "log_offset", "device_id", "enqueued_time"
    )
    hash_window = Window.partitionBy("device_id").orderBy(
        F.xxhash64(F.lit(seed), "partition_id", "log_offset"),
        "partition_id",
        "log_offset",
    )
    sampled = identified.withColumn("draw", F.row_number().over(hash_window)).filter(
        f"draw <= {size}"
    )
    message_counts = identified.groupBy("device_id").agg(
        F.expr("count(1) as device_messages")
    )
    return sampled.join(message_counts, "device_id").select(
        *identified.columns, "device_messages"
    )
