"""Base views of stored readings for downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.numeric import is_finite
from dewline.operators.series import Series


def select_valid_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select device ID, arrival time and `columns` from rows with a device and finite values."""
    return (
        readings.filter("device_id is not null")
        .filter(is_finite(*columns))
        .select("device_id", "enqueued_time", *columns)
    )


def get_temperature_points(readings: DataFrame) -> DataFrame:
    """Return the maximum finite temperature per device and arrival time."""
    return (
        select_valid_readings(readings, "temperature")
        .groupBy("device_id", "enqueued_time")
        .agg(F.expr("max(temperature) as temperature"))
    )


def build_temperature_series(readings: DataFrame) -> tuple[DataFrame, Series]:
    """Return the same rows as `get_temperature_points`, along with their `Series`.

    The rows are already partitioned for per-device window operations.
    """
    series = Series.plan(readings, ["device_id"], ["enqueued_time"])
    points = series.collapse(
        select_valid_readings(readings, "temperature"),
        F.expr("max(temperature) as temperature"),
    )
    return points, series
