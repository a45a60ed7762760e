"""Sensor health checks and time series cleaning for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.ml.outliers import find_mahalanobis_outliers
from dewline.operators import health, signals
from dewline.operators.clipping import compute_sigma_clipped_baselines
from dewline.sources.tables import FleetReader


def sensor_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's read failure rate, longest failure streak and most frequent error."""
    return health.summarize_read_failures(
        FleetReader(spark, data_dir).table("sensor_reads")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reported identical values."""
    return health.find_stuck_runs(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def rolling_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes by comparing each point with its device's trailing five-minute window."""
    return health.flag_spikes(FleetReader(spark, data_dir).table("telemetry_history"))


def site_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's hourly mean with its site's median to detect miscalibration."""
    reader = FleetReader(spark, data_dir)
    return health.compute_peer_deviation(
        reader.table("telemetry_history"), reader.table("device_registry")
    )


def clipped_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature range by sigma clipping until convergence."""
    return compute_sigma_clipped_baselines(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def unlabeled_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's temperature and humidity outliers by Mahalanobis distance."""
    return find_mahalanobis_outliers(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to one-minute intervals and interpolate short gaps."""
    return signals.resample_to_minutes(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def device_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's linear temperature trend and temperature-humidity correlation."""
    return signals.compute_trends(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each device's full temperature series."""
    return signals.smooth(FleetReader(spark, data_dir).table("telemetry_history"))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained shifts from a device's baseline temperature, even below the alert threshold."""
    return signals.detect_change_points(
        FleetReader(spark, data_dir).table("telemetry_history")
    )
