"""Heat alerts: per-reading flags, alert episodes, and time spent above the threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    arrival_date,
    floor_time,
    micros_between,
)
from dewline.functions.numeric import is_above
from dewline.operators.readings import build_temperature_series
from dewline.operators.registry import with_site
from dewline.operators.runs import find_runs
from dewline.operators.series import WindowAggregate, Frame
from dewline.protocol import ALERT_THRESHOLD


def flag_alerts(
    df: DataFrame, column: str = "temperature", threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Add `alert`: true if the value is strictly above the threshold, false for null and NaN."""
    return df.withColumn("alert", is_above(column, threshold))


def find_alert_episodes(
    readings: DataFrame, threshold: float = ALERT_THRESHOLD, max_gap_seconds: int = 300
) -> DataFrame:
    """Return one row per episode of consecutive alerts on a device.

    A reading at or below the threshold, or a gap longer than `max_gap_seconds`, ends the episode.
    """
    points, series = build_temperature_series(readings)
    episodes = find_runs(
        flag_alerts(points, threshold=threshold),
        series,
        same=["alert"],
        keep="alert",
        max_gap_seconds=max_gap_seconds,
        maxima={
            "peak": "struct(temperature, -unix_micros(enqueued_time) as earliness)"
        },
    )
    return episodes.selectExpr(
        "device_id",
        "start_time",
        "end_time",
        "points",
        "peak.temperature as peak_temperature",
        "timestamp_micros(-peak.earliness) as peak_time",
    )


def estimate_survival(
    readings: DataFrame, registry: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each site's Kaplan-Meier probability of running longer than `hours` without an alert.

    A spell is a run of consecutive readings from one device at or below the threshold. The alert
    that ends it is the failure event; an ongoing spell is right-censored at its last reading.
    """
    points, series = build_temperature_series(readings)
    flagged = series.running(
        flag_alerts(points, threshold=threshold),
        was_alert=WindowAggregate("nearest", "alert", Frame.BEFORE),
        last_time=WindowAggregate("max", "enqueued_time", Frame.ALL),
    )
    spell_start_sql = "if(not alert and was_alert is not false, enqueued_time, null)"
    hours = F.floor(
        micros_between("begun", "enqueued_time") / (HOUR * MICROS_PER_SECOND)
    ).alias("hours")
    spell_counts = (
        series.running(flagged, begun=WindowAggregate("max", spell_start_sql))
        .filter("if(alert, not was_alert, enqueued_time = last_time)")
        .groupBy("device_id", hours)
        .agg(
            F.expr("count_if(alert) as failures"),
            F.expr("count_if(not alert) as censored"),
        )
    )
    cumulative_window = "over (partition by site order by hours)"
    at_risk_sql = "sum(failures + censored) over (partition by site order by hours desc) as at_risk"
    survival_sql = f"if(failures = at_risk, 0D, exp(sum(log1p(-failures / at_risk)) {cumulative_window}))"
    return (
        with_site(spell_counts, registry)
        .groupBy("site", "hours")
        .agg(F.expr("sum(failures) as failures"), F.expr("sum(censored) as censored"))
        .selectExpr("site", "hours", at_risk_sql, "failures", "censored")
        .selectExpr("*", f"{survival_sql} as survival")
    )


def compute_heat_exposure(
    readings: DataFrame, threshold: float = ALERT_THRESHOLD, max_hold_seconds: int = 300
) -> DataFrame:
    """Compute seconds covered by readings and seconds above the threshold per device and UTC day.

    Each temperature is carried forward until the next reading, for at most `max_hold_seconds`,
    which must not exceed a day. The mean temperature is weighted by that duration.
    """
    points, series = build_temperature_series(readings)
    intervals = series.running(
        points, next_time=WindowAggregate("nearest", "enqueued_time", Frame.AFTER)
    ).withColumns(
        {
            "until": F.least(
                "next_time", add_seconds("enqueued_time", max_hold_seconds)
            ),
            "midnight": add_seconds(floor_time("enqueued_time", DAY), DAY),
        }
    )
    split_intervals = (
        intervals.selectExpr(
            "device_id",
            "temperature",
            "stack(2, enqueued_time, least(until, midnight), midnight, until) as (since, until)",
        )
        .filter("since < until")
        .withColumn("held", micros_between("since", "until"))
    )
    return split_intervals.groupBy(
        "device_id", arrival_date("since").alias("utc_day")
    ).agg(
        F.expr(f"sum(held) / {MICROS_PER_SECOND} as covered_seconds"),
        F.expr(
            f"sum(if(temperature > {threshold}D, held, 0)) / {MICROS_PER_SECOND} as alert_seconds"
        ),
        F.expr("sum(temperature * held) / sum(held) as mean_temperature"),
    )
