"""Unsupervised multivariate outlier detection on each device's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.numeric import is_above
from dewline.operators.readings import select_valid_readings
from dewline.operators.series import Series
from dewline.protocol import MEASUREMENTS


def find_mahalanobis_outliers(
    readings: DataFrame,
    cutoff: float = 13.8,
    min_readings: int = 30,
    added_variance: float = 0.01,
) -> DataFrame:
    """Return deduplicated readings whose squared Mahalanobis distance (`score`) exceeds `cutoff`.

    Mean and covariance are estimated per device. `added_variance` keeps the covariance matrix of a
    stuck sensor invertible. The default cutoff flags 0.1% of normally distributed readings.
    """
    series = Series.plan(readings, ["device_id"], ["enqueued_time", *MEASUREMENTS])
    deduplicated = series.collapse(select_valid_readings(readings, *MEASUREMENTS))
    device_stats = (
        deduplicated.groupBy("device_id")
        .agg(
            F.expr("count(1) as n"),
            F.expr("avg(temperature) as mean_t"),
            F.expr("avg(humidity) as mean_h"),
            F.expr(f"var_pop(temperature) + {added_variance}D as var_t"),
            F.expr(f"var_pop(humidity) + {added_variance}D as var_h"),
            F.expr("covar_pop(temperature, humidity) as covar"),
        )
        .filter(f"n >= {min_readings}")
    )
    return (
        series.attach(deduplicated, device_stats)
        .selectExpr("*", "temperature - mean_t as dt", "humidity - mean_h as dh")
        .selectExpr(
            "device_id",
            "enqueued_time",
            *MEASUREMENTS,
            "try_divide(var_h * dt * dt - 2 * covar * dt * dh + var_t * dh * dh, "
            "var_t * var_h - covar * covar) as score",
        )
        .filter(is_above("score", cutoff))
    )
