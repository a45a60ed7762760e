"""Jobs that build chart data from the message log and stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.numeric import is_finite
from dewline.operators import charts
from dewline.protocol import MEASUREMENTS
from dewline.sources.tables import FleetReader


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert plottable log messages to points with device time, temperature and humidity."""
    points = charts.chart_points(FleetReader(spark, data_dir).messages())
    return points.select("partition_id", "log_offset", *charts.POINT_VALUES)


def selected_device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart for each device selection as of just before the viewer's next selection."""
    reader = FleetReader(spark, data_dir)
    return charts.build_selection_charts(
        reader.table("viewer_selections"), reader.messages()
    )


def last_readings_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten stored readings with finite measurements to initialize a dashboard."""
    readings = (
        FleetReader(spark, data_dir)
        .table("telemetry_history")
        .filter(is_finite(*MEASUREMENTS))
    )
    return charts.get_last_n_rows(
        readings, ["enqueued_time", "device_id", "message_no", *MEASUREMENTS]
    )


def last_readings_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest ten stored readings with finite measurements."""
    readings = (
        FleetReader(spark, data_dir)
        .table("telemetry_history")
        .filter(is_finite(*MEASUREMENTS))
    )
    order_cols = ["enqueued_time", "message_no", *MEASUREMENTS]
    return charts.get_last_n_rows(
        readings.filter("device_id is not null"), order_cols, by="device_id"
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's temperatures for long-range charts, preserving minima and maxima."""
    return charts.downsample(FleetReader(spark, data_dir).table("telemetry_history"))
