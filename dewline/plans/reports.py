"""Reports on traffic, climate and heat alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import alerts, summaries
from dewline.operators.co_alerts import find_co_alert_groups
from dewline.sources.tables import FleetReader
from dewline.storage import new_scratch_path, write_and_read


def hourly_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored readings by device and hour, write the result to a table and return it."""
    summary = summaries.summarize_by_hour(
        FleetReader(spark, data_dir).table("telemetry_history")
    )
    return write_and_read(summary, new_scratch_path(spark, "hourly_summary"))


def site_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, devices and alerts per site and local day, with subtotals and a total."""
    fleet = FleetReader(spark, data_dir)
    return summaries.compute_site_rollup(
        fleet.table("telemetry_history"), fleet.table("device_registry")
    )


def device_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registry with all traffic to find inactive, never-seen and unregistered devices."""
    fleet = FleetReader(spark, data_dir)
    traffic = summaries.union_arrivals(
        fleet.table("telemetry_history"), fleet.table("hub_messages")
    )
    return summaries.classify_liveness(traffic, fleet.table("device_registry"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's daily temperature and humidity percentiles, for setting thresholds."""
    return summaries.estimate_daily_quantiles(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct devices by hour, day and overall."""
    fleet = FleetReader(spark, data_dir)
    traffic = summaries.union_arrivals(
        fleet.table("telemetry_history"), fleet.table("hub_messages")
    )
    sketches = summaries.build_hourly_device_sketches(traffic)
    return summaries.estimate_active_devices(
        write_and_read(sketches, new_scratch_path(spark, "device_sketches"))
    )


def flag_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every stored reading whose temperature is above the alert threshold."""
    return alerts.flag_alerts(FleetReader(spark, data_dir).table("telemetry_history"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive readings above the threshold into one row per alert episode."""
    return alerts.find_alert_episodes(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def alert_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-site survival curves for time to the next heat alert, to plan maintenance."""
    fleet = FleetReader(spark, data_dir)
    return alerts.estimate_survival(
        fleet.table("telemetry_history"), fleet.table("device_registry")
    )


def daily_heat_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each device spent above the alert threshold on each day."""
    return alerts.compute_heat_exposure(
        FleetReader(spark, data_dir).table("telemetry_history")
    )


def co_alerting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's devices by co-occurring heat alerts to help find a shared root cause."""
    fleet = FleetReader(spark, data_dir)
    return find_co_alert_groups(
        fleet.table("telemetry_history"), fleet.table("device_registry")
    )
