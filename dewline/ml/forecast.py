"""Hourly forecasts of each device's temperature and humidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    arrival_hour,
    floor_time,
)
from dewline.operators.registry import with_site
from dewline.operators.summaries import unpivot_measurements
from dewline.storage import materialize

_SERIES_KEYS = ("device_id", "site", "utc_offset_minutes", "feature")
_TRIMMED_MEAN = "if(count(1) > 2, (sum(value) - min(value) - max(value)) / (count(1) - 2), avg(value))"
_RECENT_HOURS = 48
_HOURLY_TREND_DAMPING = 0.98
# The trend gets half weight when the older and newer halves differ by this many standard errors.
_TREND_EVIDENCE = 4
# Weight of the fleet-wide noise prior, in equivalent hours of device data.
_PRIOR_HOURS = 6
_HOURS_TO_DOUBLE_VARIANCE = 240
_MIN_NOISE = 1e-3


def forecast(
    readings: DataFrame, registry: DataFrame, hours: int = 12, coverage: float = 0.8
) -> DataFrame:
    """Forecast each device's measurements for the next `hours`, with prediction intervals.

    Devices report in bursts and provide only a few hours of data each, so daily seasonality is
    estimated fleet-wide, in local time. Each device adds its recent level and a damped trend,
    weighted by its significance relative to the device's noise. Trimmed means and medians make
    the estimates robust to spikes and error codes.

    The interval from `lower` to `upper` targets the given `coverage`. It widens with the device's
    noise and the time since its last reading, and is calibrated on holdout errors from the last
    24 hours (split conformal prediction). It is null if there is no earlier history to train on.
    """
    hourly_means = (
        unpivot_measurements(
            readings.filter("device_id is not null"),
            keep=["device_id", "enqueued_time"],
        )
        .groupBy(
            "device_id",
            "feature",
            floor_time("enqueued_time", HOUR).alias("hour_start"),
        )
        .agg(F.expr(f"{_TRIMMED_MEAN} as value"))
    )
    hourly = materialize(_with_local_hour(with_site(hourly_means, registry)))
    last_hour = F.timestamp_seconds(
        F.lit(hourly.agg(F.unix_seconds(F.max("hour_start"))).first()[0] or 0)
    )

    is_holdout = F.col("hour_start") > add_seconds(last_hour, -DAY)
    train_states, train_seasonality = _fit(hourly.filter(~is_holdout))
    error_quantiles = (
        _predict(
            hourly.filter(is_holdout).join(train_states, list(_SERIES_KEYS)),
            train_seasonality,
        )
        .groupBy("feature")
        .agg(
            F.percentile_approx(
                F.expr("abs(value - forecast) / spread"), coverage
            ).alias("error")
        )
    )

    states, seasonality = _fit(hourly)
    future_hours = states.selectExpr(
        "*", f"explode(sequence(1, {hours})) as hours_ahead"
    ).withColumn("hour_start", add_seconds(last_hour, F.col("hours_ahead") * HOUR))
    return (
        _predict(_with_local_hour(future_hours), seasonality)
        .join(error_quantiles, "feature", "left")
        .selectExpr(
            "device_id",
            "site",
            "feature",
            "hour_start",
            "hours_ahead",
            "forecast",
            "forecast - spread * error as lower",
            "forecast + spread * error as upper",
            "hours_observed",
        )
    )


def _with_local_hour(df: DataFrame) -> DataFrame:
    offset = F.col("utc_offset_minutes").cast("bigint") * MINUTE
    return df.withColumn("local_hour", arrival_hour(add_seconds("hour_start", offset)))


def _fit(hourly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate the state of each series and the seasonal offset (`swing`) of each local hour."""
    baselines = hourly.groupBy(*_SERIES_KEYS).agg(
        F.expr("median(value) as level"), F.expr("count(1) as n")
    )
    seasonality = materialize(
        hourly.join(baselines.filter("n > 1"), list(_SERIES_KEYS))
        .groupBy("feature", "local_hour")
        .agg(F.expr("percentile_approx(value - level, 0.5) as swing"))
    )
    adjusted = _with_seasonality(hourly, seasonality).selectExpr(
        *_SERIES_KEYS,
        f"unix_seconds(hour_start) / {HOUR} as hour",
        "value - swing as value",
    )
    return _estimate_states(materialize(_get_recent_hours(adjusted))), seasonality


def _get_recent_hours(hours: DataFrame) -> DataFrame:
    """Return the latest observed hours of each series with absolute first differences (`jump`)."""
    partition_clause = f"partition by {', '.join(_SERIES_KEYS)}"
    return (
        hours.selectExpr(
            "*",
            f"row_number() over ({partition_clause} order by hour desc) as age",
            f"abs(value - lead(value) over ({partition_clause} order by hour desc)) as jump",
            f"count(1) over ({partition_clause}) as hours_observed",
        )
        .filter(f"age <= {_RECENT_HOURS}")
        .selectExpr("*", f"2 * age <= least(hours_observed, {_RECENT_HOURS}) as newer")
    )


def _estimate_states(recent: DataFrame) -> DataFrame:
    """Estimate `noise` per series and fit a line through its older and newer halves' medians."""
    fleet_noise = recent.groupBy("feature").agg(
        F.expr("percentile_approx(jump, 0.5) as usual_jump")
    )
    series_stats = recent.groupBy(*_SERIES_KEYS, "hours_observed").agg(
        F.expr("count(1) as n"),
        F.expr("max(hour) as last_hour"),
        F.expr("coalesce(median(jump), 0) as jump"),
        F.expr(
            "median(if(newer, value, null)) - median(if(newer, null, value)) as rise"
        ),
        F.expr("median(if(newer, hour, null)) - median(if(newer, null, hour)) as run"),
    )
    pooled_noise = (
        f"((n - 1) * jump + {_PRIOR_HOURS} * usual_jump) / (n - 1 + {_PRIOR_HOURS})"
    )
    trend_weight = (
        f"1 - 1 / (1 + pow(rise * sqrt(n) / (2.5 * noise * {_TREND_EVIDENCE}), 4))"
    )
    trends = (
        series_stats.join(fleet_noise, "feature")
        .selectExpr("*", f"greatest({pooled_noise}, {_MIN_NOISE}D) as noise")
        .selectExpr("*", f"if(n >= 6, ({trend_weight}) * rise / run, 0) as slope")
        .select(*_SERIES_KEYS, "hours_observed", "n", "last_hour", "noise", "slope")
    )
    level = F.expr("median(value + slope * (last_hour - hour)) as level")
    with_trend = recent.drop("hours_observed").join(trends, list(_SERIES_KEYS))
    return with_trend.groupBy(trends.columns).agg(level)


def _with_seasonality(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    return df.join(seasonality, ["feature", "local_hour"], "left").fillna(
        {"swing": 0.0}
    )


def _predict(states: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Add the `forecast` for each row's hour and the `spread` used to normalise its error."""
    horizon = f"(unix_seconds(hour_start) / {HOUR} - last_hour)"
    damped_horizon = f"(1 - pow({_HOURLY_TREND_DAMPING}, {horizon})) / {1 / _HOURLY_TREND_DAMPING - 1}D"
    noise_spread = f"noise * sqrt(1 + 1 / n + {horizon} / {_HOURS_TO_DOUBLE_VARIANCE})"
    return _with_seasonality(states, seasonality).selectExpr(
        "*",
        f"level + swing + slope * {damped_horizon} as forecast",
        f"{noise_spread} + abs(slope) * least({horizon} - {damped_horizon}, {damped_horizon}) as spread",
    )
