"""Message traffic and measurement summaries at the device, site and fleet level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    arrival_date,
    floor_time,
)
from dewline.functions.numeric import finite_or_null, is_finite
from dewline.operators.alerts import flag_alerts
from dewline.operators.decoding import query_view, with_device_id
from dewline.operators.registry import with_site
from dewline.protocol import MEASUREMENTS

HOURLY_SUMMARY = """
    select device_id, hour_start, count(*) as messages, count_if(alert) as alerts,
           min(finite_temperature) as min_temperature,
           avg(finite_temperature) as mean_temperature,
           max(finite_temperature) as max_temperature,
           min(finite_humidity) as min_humidity,
           avg(finite_humidity) as mean_humidity,
           max(finite_humidity) as max_humidity
    from stored_telemetry
    group by device_id, hour_start
"""

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_messages(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `messages` per group, including malformed ones. On a stream this is a running total."""
    return messages.groupBy(*by).agg(F.expr("count(1) as messages"))


def union_arrivals(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the device IDs and arrival times of stored readings and messages still in the log."""
    columns = ("device_id", "enqueued_time")
    return readings.select(*columns).unionByName(
        with_device_id(messages).select(*columns)
    )


def summarize_by_hour(readings: DataFrame) -> DataFrame:
    """Summarize readings per device and UTC hour. The `stored_telemetry` view stays registered."""
    telemetry = flag_alerts(readings).withColumns(
        {
            "hour_start": floor_time("enqueued_time", HOUR),
            **{f"finite_{name}": finite_or_null(name) for name in MEASUREMENTS},
        }
    )
    return query_view(telemetry, "stored_telemetry", HOURLY_SUMMARY)


def compute_site_rollup(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate traffic, devices, alerts and mean temperature per site and local day.

    All subtotals are included. Readings are pre-aggregated per device and minute before the
    registry join, and per device and day before the grouping sets expand the rows.
    """
    device_minutes = (
        flag_alerts(readings)
        .withColumn("temperature", finite_or_null("temperature"))
        .groupBy("device_id", floor_time("enqueued_time", MINUTE).alias("minute"))
        .agg(
            F.expr("count(1) as messages"),
            F.expr("count_if(alert) as alerts"),
            F.expr("sum(temperature) as degrees"),
            F.expr("count(temperature) as measured"),
        )
    )
    local_time = add_seconds(
        "minute", F.col("utc_offset_minutes").cast("bigint") * MINUTE
    )
    device_days = (
        with_site(device_minutes, registry)
        .groupBy("site", arrival_date(local_time).alias("local_day"), "device_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "alerts", "degrees", "measured")
            )
        )
    )
    level = F.expr(
        "array('site_day', 'site', 'day', 'fleet')[int(grouping_id())] as rollup_level"
    )
    return (
        device_days.cube("site", "local_day")
        .agg(
            level,
            F.expr("sum(messages) as messages"),
            F.expr("count(distinct device_id) as devices"),
            F.expr("sum(alerts) as alerts"),
            F.expr("try_divide(sum(degrees), sum(measured)) as mean_temperature"),
        )
        .select(
            "rollup_level",
            "site",
            "local_day",
            "messages",
            "devices",
            "alerts",
            "mean_temperature",
        )
    )


def classify_liveness(
    traffic: DataFrame, registry: DataFrame, silent_after_seconds: int = DAY
) -> DataFrame:
    """Classify every registered or observed device as 'active', 'silent' or 'never_heard'.

    The reference time is the latest arrival in `traffic`, so results do not depend on the run time.
    """
    last_seen_df = (
        traffic.filter("device_id is not null")
        .groupBy("device_id")
        .agg(F.expr("max(enqueued_time) as last_seen"))
    )
    reference_time = traffic.agg(F.max("enqueued_time")).scalar()
    status = (
        F.when(F.isnull("last_seen"), "never_heard")
        .when(add_seconds("last_seen", silent_after_seconds) < reference_time, "silent")
        .otherwise("active")
    )
    return (
        registry.selectExpr("device_id", "true as registered", "site")
        .join(last_seen_df, "device_id", "full")
        .fillna({"registered": False})
        .withColumn("status", status)
    )


def unpivot_measurements(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot finite measurements into `feature` and `value`, retaining the `keep` columns."""
    unpivoted_df = df.unpivot(list(keep), list(MEASUREMENTS), "feature", "value")
    return unpivoted_df.filter(is_finite("value"))


def estimate_daily_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each measurement per UTC day using mergeable sketches."""
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        unpivot_measurements(readings, keep=["enqueued_time"])
        .groupBy("feature", arrival_date("enqueued_time").alias("date_enqueued"))
        .agg(F.expr("count(1) as readings"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "feature", "date_enqueued", "readings", "inline(arrays_zip(pct, estimate))"
        )
        .select("feature", "date_enqueued", "pct", "readings", "estimate")
    )


def build_hourly_device_sketches(traffic: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the devices seen in each UTC hour."""
    return (
        traffic.filter("device_id is not null").groupBy(
            floor_time("enqueued_time", HOUR).alias("hour_start")
        )
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("device_id"), _SKETCH_BITS).alias("sketch"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour, per day and overall by merging the hourly sketches."""
    periods = sketches.withColumn(
        "day_start", floor_time("hour_start", DAY)
    ).selectExpr(
        "sketch",
        "stack(3, 'hour', hour_start, 'day', day_start, 'total', null) as (grain, period_start)",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as devices")
    )
