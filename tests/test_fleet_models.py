"""Tests for clustering, overheating prediction and forecasting, including holdout evaluation."""

from math import pi, sin
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.ml.evaluation import ranking_metrics
from dewline.ml.forecast import forecast
from dewline.ml.overheating import WARNING_FEATURES, build_overheating_samples
from dewline.plans import training
from dewline.plans.common_sql import HAS_FINITE_MEASUREMENTS, floor_timestamp
from dewline.sources.tables import FleetReader
from tests.builders import at, write_tables
from tests.compare import assert_same_rows, run_sql


def write_telemetry_history(tmp_path, measurements):
    return write_tables(
        tmp_path, telemetry_history=[(None, at(0), None, t, h) for t, h in measurements]
    )


def min_cost_over_restarts(points, num_restarts=25):
    rng, costs = np.random.default_rng(5), []
    for _ in range(num_restarts):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == i].mean(axis=0) for i in np.unique(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "medium_dir"])
def test_regime_clustering_converges_to_near_optimal_cost(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"select temperature, humidity from telemetry_history where {HAS_FINITE_MEASUREMENTS}"
    values = run_sql(sql, data_dir).to_pandas().to_numpy()
    regimes = np.array(sorted(training.operating_regimes(spark, data_dir).collect()))
    points = values / values.std(axis=0)
    centroids = regimes[:, 1:3] / values.std(axis=0)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert regimes[:, 0].tolist() == [1, 2, 3, 4]
    assert centroids.tolist() == sorted(centroids.tolist())
    for index, (*_, reading_count, cost) in enumerate(regimes):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert (reading_count, cost) == pytest.approx(
            (in_cluster.sum(), squared_distances[in_cluster, index].sum())
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) <= 0.01
        )
    assert regimes[:, 4].sum() <= 1.02 * min_cost_over_restarts(points)


@pytest.mark.parametrize("spike", [1e6, 3.4e38])
def test_regime_clustering_separates_points_despite_extreme_outliers(
    spark, tmp_path, spike
):
    points = [(20.0, 50.0), (20.5, 50.0), (21.0, spike), (spike, 50.0)]
    regimes = training.operating_regimes(
        spark, write_telemetry_history(tmp_path, points * 3)
    ).collect()
    assert np.array(regimes)[:, 1:4] == pytest.approx(
        np.array([(*point, 3) for point in points])
    )


def test_regime_clustering_requires_four_distinct_points(spark, tmp_path):
    with pytest.raises(ValueError, match="distinct"):
        training.operating_regimes(
            spark,
            write_telemetry_history(tmp_path, [(0.1, 2.0), (0.2, 2.0), (0.7, 1.0)] * 3),
        )


def test_overheating_features_do_not_leak_future_data(spark, odd_dir):
    readings_df = FleetReader(spark, odd_dir).table("telemetry_history")
    columns = ["device_id", "minute_start", *WARNING_FEATURES]
    full_history_df = build_overheating_samples(readings_df).where(
        F.col("minute_start") < at(300)
    )
    point_in_time_df = build_overheating_samples(
        readings_df.where(F.col("enqueued_time") < at(300))
    )
    assert_same_rows(point_in_time_df.select(columns), full_history_df.select(columns))


def test_overheating_label_covers_exactly_the_next_ten_minutes(spark, tmp_path):
    temperature_by_minute = {0: 25.0, 1: 26.0, 11: 31.0, 12: 30.0}
    readings = [
        ("d", at(60 * minute), None, value, None)
        for minute, value in temperature_by_minute.items()
    ]
    fleet = FleetReader(spark, write_tables(tmp_path, telemetry_history=readings))
    samples = (
        build_overheating_samples(fleet.table("telemetry_history"))
        .orderBy("minute_start")
        .collect()
    )
    assert [row.overheated for row in samples] == [0, 1, None]


def test_overheating_model_outperforms_temperature_baseline(spark, large_dir):
    labeled_df = (
        training.predict_overheating(spark, large_dir)
        .where("overheated is not null")
        .withColumn("outcome", F.col("overheated").cast("int"))
    )
    model_metrics, baseline_metrics = (
        ranking_metrics(labeled_df, F.col(score_col), "outcome").first()
        for score_col in ("p_overheat", "temperature")
    )
    overheat_rates = dict(labeled_df.groupBy("warning").avg("outcome").collect())
    assert model_metrics.roc_auc > max(0.75, baseline_metrics.roc_auc)
    assert model_metrics.average_precision > baseline_metrics.average_precision
    assert overheat_rates[True] > 3 * overheat_rates[False]


def test_overheating_model_handles_edge_case_rows(spark, odd_dir):
    predictions = training.predict_overheating(spark, odd_dir).toArrow().to_pandas()
    assert (
        len(predictions)
        and predictions.p_overheat.between(0, 1, inclusive="neither").all()
    )


def test_forecast_captures_local_daily_seasonality_despite_spikes(spark, tmp_path):
    rng = Random(4)
    utc_offsets = {f"node-{i}": 180 * (i % 4) for i in range(8)}

    def true_temperature(device, hour):
        return (
            15
            + int(device[-1])
            + 3 * sin(2 * pi * (hour + utc_offsets[device] / 60) / 24)
        )

    readings = [
        (device, at(3600 * hour + second), None, value, float("nan"))
        for device in utc_offsets
        for hour in range(96)
        for second, value in enumerate(
            [85.0, *(rng.gauss(true_temperature(device, hour), 0.1) for _ in "abcd")]
        )
    ]
    registry = [(device, None, None, offset) for device, offset in utc_offsets.items()]
    data_dir = write_tables(
        tmp_path, telemetry_history=readings, device_registry=registry
    )
    forecasts = training.forecast_device_climate(spark, data_dir).collect()
    assert len(forecasts) == 12 * len(utc_offsets)
    for row in forecasts:
        assert row.lower <= row.forecast <= row.upper
        assert row.forecast == pytest.approx(
            true_temperature(row.device_id, 95 + row.hours_ahead), abs=0.2
        )


def test_forecast_tracks_drift_and_widens_interval_for_noisy_sensor(spark, tmp_path):
    rng = Random(5)
    sensors = {f"steady-{n}": (0, 0.1) for n in range(8)}
    sensors |= {"drift": (10 / 168, 0.1), "noisy": (0, 2)}
    readings = [
        (device, at(3600 * hour), None, rng.gauss(20 + slope * hour, noise), None)
        for device, (slope, noise) in sensors.items()
        for hour in range(168)
    ]
    data_dir = write_tables(tmp_path, telemetry_history=readings)
    forecast_df = training.forecast_device_climate(spark, data_dir)
    rows = {(row.device_id, row.hours_ahead): row for row in forecast_df.collect()}
    width = {key: row.upper - row.lower for key, row in rows.items()}
    assert rows["drift", 1].forecast == pytest.approx(30, abs=0.2)
    assert rows["drift", 12].forecast == pytest.approx(30.65, abs=0.25)
    assert rows["noisy", 12].forecast == pytest.approx(20, abs=1)
    assert (
        width["noisy", 1] > 8 * width["steady-0", 1]
        and width["drift", 12] > width["drift", 1]
    )


def test_forecast_handles_edge_case_rows(spark, odd_dir):
    forecasts = training.forecast_device_climate(spark, odd_dir).toArrow().to_pandas()
    assert set(forecasts.groupby(["device_id", "feature"]).size()) == {12}
    assert np.isfinite(forecasts[["lower", "forecast", "upper"]]).all(axis=None)


def test_forecast_intervals_have_nominal_coverage_on_holdout_day(spark, large_dir):
    fleet = FleetReader(spark, large_dir)
    train_df = fleet.table("telemetry_history").where(
        F.col("enqueued_time") < at(-86400)
    )
    predicted = (
        forecast(train_df, fleet.table("device_registry"), hours=24)
        .toArrow()
        .to_pandas()
    )
    observed = run_sql(
        f"""select device_id, feature, {floor_timestamp("enqueued_time", 3600)} as hour_start,
                   median(value) as value
            from (unpivot telemetry_history on temperature, humidity into name feature value value)
            where isfinite(value) group by all order by hour_start""",
        large_dir,
    ).to_pandas()
    history = observed[observed.hour_start < at(-86400)]
    last_observed = history.groupby(["device_id", "feature"]).value.last()
    comparison = predicted.merge(observed).join(
        last_observed.rename("naive"), ["device_id", "feature"]
    )
    for _, rows in comparison.groupby("feature"):
        assert rows.value.between(rows.lower, rows.upper).mean() == pytest.approx(
            0.8, abs=0.07
        )
        assert (rows.forecast - rows.value).abs().mean() < (
            rows.naive - rows.value
        ).abs().mean()
