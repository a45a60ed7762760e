"""Resampling, smoothing, trends and change point detection for irregular per-device time series."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, floor_time
from dewline.operators.quantiles import nearest_rank_sql, compute_order_statistics
from dewline.operators.readings import select_valid_readings, build_temperature_series
from dewline.operators.scan import State, scan
from dewline.operators.series import Series
from dewline.protocol import MEASUREMENTS
from dewline.storage import materialize


def resample_to_minutes(readings: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Average measurements per device and minute, filling short gaps by linear interpolation.

    Interpolated minutes have 0 `readings`. The window runs over one row per minute, so its size is
    bounded by the time range rather than by a device's message volume.
    """
    minute_means = (
        select_valid_readings(readings, *MEASUREMENTS)
        .groupBy(
            "device_id",
            F.unix_seconds(floor_time("enqueued_time", MINUTE)).alias("second"),
        )
        .agg(
            F.expr("count(1) as readings"),
            *(F.avg(name).alias(name) for name in MEASUREMENTS),
        )
    )
    return (
        minute_means.selectExpr(
            "*",
            f"lead(struct(second, {', '.join(MEASUREMENTS)})) "
            "over (partition by device_id order by second) as next",
        )
        .selectExpr("*", f"(next.second - second) div {MINUTE} as gap")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(gap <= {max_gap_minutes}, gap - 1, 0))) as step",
        )
        .selectExpr(
            "device_id",
            f"timestamp_seconds(second + step * {MINUTE}) as minute_start",
            "if(step = 0, readings, 0) as readings",
            *(
                f"if(step = 0, {name}, {name} + (next.{name} - {name}) * (step / gap)) as {name}"
                for name in MEASUREMENTS
            ),
        )
    )


def compute_trends(readings: DataFrame) -> DataFrame:
    """Compute each device's least-squares temperature slope and temperature-humidity correlation.

    Moments are computed per day, using time since midnight, and then pooled. With epoch timestamps,
    doubles would lose precision for closely spaced readings.
    """
    day_micros = DAY * MICROS_PER_SECOND
    daily_moments = (
        select_valid_readings(readings, *MEASUREMENTS)
        .selectExpr(
            "device_id",
            f"floor(unix_seconds(enqueued_time) / {DAY}) as day",
            f"double(pmod(unix_micros(enqueued_time), {day_micros})) as x",
            "temperature as t",
            "humidity as h",
        )
        .groupBy("device_id", "day")
        .agg(
            F.expr("count(1) as n"),
            *(
                F.expr(f"{f}({v}) as {f}_{v}")
                for v in "xth"
                for f in ("avg", "min", "max")
            ),
            *(
                F.expr(f"covar_pop({a}, {b}) as {a}{b}")
                for a, b in ("xx", "xt", "tt", "th", "hh")
            ),
        )
    )
    window = "over (partition by device_id)"
    centred_moments = (
        daily_moments.selectExpr(
            "*", f"(day - min(day) {window}) * {day_micros} as midnight"
        )
        .withColumns(
            {f"{f}_x": F.expr(f"midnight + {f}_x") for f in ("avg", "min", "max")}
        )
        .selectExpr(
            "*",
            *(
                f"avg_{v} - sum(n * avg_{v}) {window} / sum(n) {window} as d{v}"
                for v in "xth"
            ),
        )
    )

    def comoment_sql(a: str, b: str) -> str:
        return f"sum(n * ({a}{b} + d{a} * d{b}))"

    def varies_sql(v: str) -> str:
        return f"min(min_{v}) < max(max_{v})"

    slope = (
        f"try_divide({comoment_sql('x', 't')}, {comoment_sql('x', 'x')}) * {day_micros}"
    )
    denominator = f"sqrt({comoment_sql('t', 't')}) * sqrt({comoment_sql('h', 'h')})"
    correlation = f"try_divide({comoment_sql('t', 'h')}, {denominator})"
    return centred_moments.groupBy("device_id").agg(
        F.expr("sum(n) as readings"),
        F.expr("sum(n * avg_t) / sum(n) as mean_temperature"),
        F.expr(f"if({varies_sql('x')}, {slope}, null) as slope_per_day"),
        F.expr(
            f"if({varies_sql('t')} and {varies_sql('h')}, {correlation}, null) as humidity_correlation"
        ),
    )


def smooth(readings: DataFrame, weight: float = 0.1) -> DataFrame:
    """Return temperature points with `smoothed`, the per-device exponential moving average."""
    points, series = build_temperature_series(readings)
    return scan(
        points,
        series,
        "temperature",
        "smoothed",
        partial(_ema_step, weight),
        initial=(),
    )


def detect_change_points(
    readings: DataFrame, slack: float = 2.0, limit: float = 50.0
) -> DataFrame:
    """Detect sustained shifts from each device's median temperature (Page's two-sided CUSUM).

    Deviations beyond `slack` degrees accumulate in separate upper and lower sums. When either sum
    exceeds `limit`, the point is reported with that sum as `excess`, and both sums are reset.
    """
    points, time_series = build_temperature_series(readings)
    histogram = points.groupBy("device_id", "temperature").count()
    value_series = Series.plan(readings, ["device_id"], ["temperature"])
    medians = compute_order_statistics(
        histogram, value_series, {"baseline": nearest_rank_sql(1, 2)}, weight="count"
    )
    baselines = materialize(medians.drop("n"))
    deviations = time_series.attach(points, baselines).selectExpr(
        *time_series.partition,
        "enqueued_time",
        "baseline",
        "temperature - baseline as deviation",
    )
    step = partial(_cusum_step, slack, limit)
    return (
        scan(deviations, time_series, "deviation", "alarm", step, initial=(0.0, 0.0))
        .where("alarm != 0")
        .selectExpr(
            "device_id",
            "enqueued_time",
            "baseline",
            "if(alarm > 0, 'up', 'down') as direction",
            "abs(alarm) as excess",
        )
    )


def _ema_step(
    weight: float, state: State, values: np.ndarray
) -> tuple[State, np.ndarray]:
    """Update the EMA. The state starts empty for each device and then holds the latest average."""
    averages = (
        pd.Series(np.append(state, values))
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()
    )
    return (float(averages[-1]),), averages[len(state) :]


def _cusum_step(
    slack: float, limit: float, state: State, deviations: np.ndarray
) -> tuple[State, np.ndarray]:
    """Update the CUSUM. Emit the upper or negated lower sum where it exceeds `limit`, else 0.

    Zero sums stay at zero until a deviation exceeds `slack`, so only excursions are processed.
    """
    upper_sum, lower_sum = state
    alarms = np.zeros(len(deviations))
    values, index = deviations.tolist(), 0
    for start in [0, *np.flatnonzero(np.abs(deviations) > slack).tolist()]:
        if start < index:
            continue
        index = start
        while index < len(values) and (upper_sum or lower_sum or index == start):
            upper_sum = max(0.0, upper_sum + values[index] - slack)
            lower_sum = max(0.0, lower_sum - values[index] - slack)
            if upper_sum > limit or lower_sum > limit:
                alarms[index] = upper_sum if upper_sum > limit else -lower_sum
                upper_sum = lower_sum = 0.0
            index += 1
    return (upper_sum, lower_sum), alarms
