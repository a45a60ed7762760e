"""Sensor health checks: read failures, stuck values, spikes and peer deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import HOUR, MICROS_PER_SECOND, floor_time
from dewline.operators.commands import READ_ORDER
from dewline.operators.readings import select_valid_readings, get_temperature_points
from dewline.operators.registry import filter_known_sites
from dewline.operators.runs import find_runs
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import MEASUREMENTS
from dewline.storage import materialize


def summarize_read_failures(reads: DataFrame) -> DataFrame:
    """Compute each device's read failure rate, longest failure streak and most frequent error."""
    attempts = reads.selectExpr(
        "device_id", *READ_ORDER, "error_text is not null as failed"
    )
    series = Series.plan(attempts, ["device_id"], READ_ORDER)
    failure_stats = (
        find_runs(series.collapse(attempts), series, same=["failed"])
        .groupBy("device_id")
        .agg(
            F.expr("sum(points) as attempts"),
            F.expr("sum(if(failed, points, 0)) as failures"),
            F.expr("sum(if(failed, points, 0)) / sum(points) as failure_rate"),
            F.expr("max(if(failed, points, 0)) as longest_streak"),
        )
    )
    top_errors = (
        reads.filter("error_text is not null")
        .groupBy("device_id", F.substring_index("error_text", "\n", 1).alias("error"))
        .agg(F.expr("count(distinct read_id) as occurrences"))
        .groupBy("device_id")
        .agg(F.expr("min(struct(-occurrences, error)).error as top_error"))
    )
    return failure_stats.join(top_errors, "device_id", "left")


def find_stuck_runs(readings: DataFrame, min_points: int = 20) -> DataFrame:
    """Find runs of at least `min_points` in which both of a device's measurements are constant."""
    series = Series.plan(readings, ["device_id"], ["enqueued_time", *MEASUREMENTS])
    points = series.collapse(select_valid_readings(readings, *MEASUREMENTS))
    runs = find_runs(points, series, same=MEASUREMENTS, keep=f"points >= {min_points}")
    return runs.select("device_id", "start_time", "end_time", "points", *MEASUREMENTS)


def flag_spikes(
    readings: DataFrame,
    window_seconds: int = 300,
    min_points: int = 5,
    margin: float = 5.0,
) -> DataFrame:
    """Return each temperature point with its device's trailing window statistics and a spike flag.

    A sliding frame would cost O(window size) per point. Instead, time is split into blocks of the
    window's length, so each window is the head of the point's own block plus the tail of the
    previous block. Each point is copied to the next block at the same offset (flagged as `lent`),
    which turns both parts into running aggregates regardless of the device's reporting rate.
    """
    window_micros = window_seconds * MICROS_PER_SECOND

    def expand_to_blocks(points: DataFrame) -> DataFrame:
        offset_sql = f"pmod(unix_micros(enqueued_time), {window_micros})"
        block_sql = f"unix_micros(enqueued_time) - {offset_sql}"
        return points.selectExpr(
            "device_id",
            "temperature",
            f"{offset_sql} as offset",
            f"stack(2, {block_sql}, false, {block_sql} + {window_micros}, true) as (block, lent)",
        )

    aggregates = {}
    for part, condition, frame in (
        ("head", "not lent", Frame.BEFORE),
        ("tail", "lent", Frame.AFTER),
    ):
        aggregates[f"{part}_points"] = WindowAggregate(
            "sum", f"int({condition})", frame
        )
        for function in ("sum", "min", "max"):
            aggregates[f"{part}_{function}"] = WindowAggregate(
                function, f"if({condition}, temperature, null)", frame
            )

    series = Series.plan(
        expand_to_blocks(readings), ["device_id", "block"], ["offset", "lent"]
    )
    return (
        series.running(expand_to_blocks(get_temperature_points(readings)), **aggregates)
        .filter("not lent")
        .selectExpr(
            "device_id",
            "timestamp_micros(block + offset) as enqueued_time",
            "temperature",
            "head_points + tail_points as prior_points",
            "least(head_min, tail_min) as prior_min",
            "try_divide(head_sum + tail_sum, head_points + tail_points) as prior_mean",
            "greatest(head_max, tail_max) as prior_max",
        )
        .selectExpr(
            "*",
            f"prior_points >= {min_points} and (temperature > prior_max + {margin}D "
            f"or temperature < prior_min - {margin}D) as spike",
        )
    )


def compute_peer_deviation(
    readings: DataFrame, registry: DataFrame, min_devices: int = 3
) -> DataFrame:
    """Compute the deviation of each device's hourly mean temperature from its site's median."""
    hourly_means = (
        select_valid_readings(readings, "temperature")
        .groupBy("device_id", floor_time("enqueued_time", HOUR).alias("hour_start"))
        .agg(F.expr("avg(temperature) as device_mean"))
    )
    means_with_site = materialize(filter_known_sites(hourly_means, registry))
    series = Series.plan(
        means_with_site, ["site", "hour_start"], ["device_mean", "device_id"]
    )
    ranked = series.running(
        means_with_site,
        place=WindowAggregate("sum", "1"),
        devices=WindowAggregate("sum", "1", Frame.ALL),
    )
    with_median_bounds = series.running(
        ranked.filter(f"devices >= {min_devices}"),
        lower_middle=WindowAggregate(
            "max", "if(place = (devices + 1) div 2, device_mean, null)", Frame.ALL
        ),
        upper_middle=WindowAggregate(
            "max", "if(place = devices div 2 + 1, device_mean, null)", Frame.ALL
        ),
    )
    return with_median_bounds.selectExpr(
        "device_id",
        "hour_start",
        "site",
        "devices",
        "device_mean",
        "lower_middle / 2 + upper_middle / 2 as site_median",
    ).selectExpr("*", "device_mean - site_median as deviation")
