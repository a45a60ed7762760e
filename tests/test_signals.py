"""Test sequential and iterative analyses against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations
from math import isfinite
from random import Random
from statistics import fmean, median_low, pstdev

import pytest

from dewline.bounded import create_local_dataframe
from dewline.operators.clipping import compute_sigma_clipped_baselines
from dewline.operators.co_alerts import find_co_alert_groups
from dewline.operators.components import connected_components
from dewline.plans import health, reports, reports_sql
from tests.builders import at, read_table, write_tables
from tests.compare import assert_same_rows, run_sql


def read_finite_temperatures(data_dir):
    """Return (timestamp, temperature) pairs per device, keeping only finite values."""
    readings_by_device = defaultdict(list)
    for row in read_table(data_dir, "telemetry_history").to_pylist():
        value = row["temperature"]
        if row["device_id"] is not None and value is not None and isfinite(value):
            readings_by_device[row["device_id"]].append((row["enqueued_time"], value))
    return readings_by_device


def points(data_dir):
    """Return each device's maximum temperature per timestamp, in chronological order."""
    return {
        device: dict(sorted(readings))
        for device, readings in read_finite_temperatures(data_dir).items()
    }


def compute_expected_change_points(spark, data_dir):
    rows = []
    for device, series in points(data_dir).items():
        baseline = median_low(series.values())
        cusum_up = 0.0
        cusum_down = 0.0
        for time, value in series.items():
            cusum_up = max(0, cusum_up + (value - baseline) - 2)
            cusum_down = max(0, cusum_down + (baseline - value) - 2)
            if max(cusum_up, cusum_down) > 50:
                rows.append(
                    (
                        device,
                        time,
                        baseline,
                        "up" if cusum_up > 50 else "down",
                        max(cusum_up, cusum_down),
                    )
                )
                cusum_up = cusum_down = 0.0
    assert rows
    schema = (
        "device_id string, enqueued_time timestamp, baseline double, direction string, "
        "excess double"
    )
    return create_local_dataframe(spark, rows, schema)


def compute_expected_baselines(spark, data_dir):
    rows = []
    for device, readings in read_finite_temperatures(data_dir).items():
        values, iterations = [value for _, value in readings], 0
        while True:
            mean, stddev = fmean(values), pstdev(values)
            inliers = [
                value for value in values if abs(value - mean) <= 3 * stddev + 0.001
            ]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        rows.append((device, len(readings), len(values), iterations, mean, stddev))
    schema = (
        "device_id string, readings bigint, kept bigint, rounds int, mean_temperature double, "
        "sd_temperature double"
    )
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_exponential_smoothing_does_not_reset_within_a_series(
    spark, data_dir, either_way
):
    rows = []
    for device, series in points(data_dir).items():
        smoothed = None
        for time, value in series.items():
            smoothed = value if smoothed is None else 0.1 * value + 0.9 * smoothed
            rows.append((device, time, value, smoothed))
    schema = (
        "device_id string, enqueued_time timestamp, temperature double, smoothed double"
    )
    assert_same_rows(
        health.smoothed_temperature(spark, data_dir),
        create_local_dataframe(spark, rows, schema),
    )


def test_change_points_match_reference(spark, data_dir, either_way):
    actual = health.temperature_change_points(spark, data_dir)
    assert_same_rows(actual, compute_expected_change_points(spark, data_dir))


def test_change_points_stay_periodic_during_sustained_level_shift(
    spark, tmp_path, hot_keys
):
    readings = [
        ("gateway", at(i), None, 20.0 if i < 400 else 39.0, None) for i in range(700)
    ]
    data_dir = write_tables(tmp_path, telemetry_history=readings)
    actual = health.temperature_change_points(spark, data_dir)
    assert_same_rows(actual, compute_expected_change_points(spark, data_dir))


def test_sigma_clipping_matches_reference(spark, data_dir):
    actual = health.clipped_device_baselines(spark, data_dir)
    assert_same_rows(actual, compute_expected_baselines(spark, data_dir))


def test_sigma_clipping_handles_device_with_many_distinct_values(spark):
    readings = spark.range(300_001).selectExpr(
        "'gateway' as device_id",
        "timestamp_seconds(id) as enqueued_time",
        "if(id = 300000, 255D, 20 + id / 300000) as temperature",
    )
    (actual,) = compute_sigma_clipped_baselines(readings).collect()
    assert actual[1:] == pytest.approx((300_001, 300_000, 1, 20.5, 12**-0.5), abs=1e-5)


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled = Random(2).sample(range(1000, 1200), 200)
    edges = [(i, i + 1) for i in range(200)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(2999, leaf) for leaf in range(2000, 2100)] + [(5000, 5000), (1, 0)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    nodes = sorted({node for edge in edges for node in edge} - {5000})
    assert sorted(actual) == [(node, node // 1000 * 1000) for node in nodes]


def test_site_wide_alert_avoids_pairwise_join(spark):
    registry = spark.range(100_000).selectExpr(
        "string(id) as device_id", "'plant' as site"
    )
    readings = registry.selectExpr(
        "device_id",
        "explode(array(timestamp_seconds(0), timestamp_seconds(60))) as enqueued_time",
        "31D as temperature",
    )
    groups = (
        find_co_alert_groups(readings, registry)
        .groupBy("links", "group_id", "group_size")
        .count()
    )
    assert groups.collect() == [(99_999, "0", 100_000, 100_000)]


def test_co_alert_groups_for_site_spanning_multiple_bitmap_words(spark, tmp_path):
    rng = Random(3)
    devices = [f"node-{i:03}" for i in range(300)]
    co_alerts = [devices[::3]] * 2 + 2 * rng.sample(list(combinations(devices, 2)), 90)
    co_alerts += [rng.sample(devices, 20) for _ in range(3)]
    data_dir = write_tables(
        tmp_path,
        device_registry=[
            (d, None, "east" if d < "node-270" else "west", 0) for d in devices
        ],
        telemetry_history=[
            (device, at(60 * minute), None, 31.0, None)
            for minute, alerting_devices in enumerate(co_alerts)
            for device in alerting_devices
        ],
    )
    expected = run_sql(reports_sql.CO_ALERT_GROUPS, data_dir)
    assert len(set(expected["group_id"].to_pylist())) > 5
    assert_same_rows(reports.co_alerting_groups(spark, data_dir), expected)
