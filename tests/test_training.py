"""Tests for splits, model fitting and training runs. Fits are checked against a reference solver."""

from math import ceil, sqrt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from dewline.bounded import create_local_dataframe
from dewline.ml.linear import FormulaModel
from dewline.ml.logistic import fit_arrays, fit_classifier, fit_per_group
from dewline.ml.newton import ridge_penalty
from dewline.ml.samples import select_features
from dewline.ml.scoring import score_as_of_arrival, score_latest
from dewline.ml.splits import split
from dewline.ml.training import train_and_publish
from dewline.plans import edge_sql, training
from dewline.plans.common_sql import SAMPLES, utc_day
from dewline.protocol import FEATURES, MODEL_NAME, MODEL_TAGS
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.models import load_model, get_latest_model, read_registry
from dewline.sources.tables import FleetReader
from dewline.sources.training_set import read_training_set, stage_training_set
from dewline.streaming.learning import OnlineClassifier
from tests.builders import (
    StreamingInputDir,
    at,
    delete_last_commit,
    split_table,
    read_table,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

WEIGHT_COLUMNS = ["w_temperature", "w_humidity", "intercept"]
SAMPLE_SCHEMA = "ambient_temperature double, ambient_humidity double, anomaly int"


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_valid_samples(data_dir):
    sql = f"""with {SAMPLES} select *, {utc_day("recorded_time")} as day
              from samples left join device_registry using (device_id) order by sample_id"""
    return run_sql(sql, data_dir).to_pandas()


def compute_log_losses(samples, weights):
    logits = (
        samples[list(FEATURES)].to_numpy() @ np.array(weights[:2], float) + weights[2]
    )
    return np.logaddexp(0, logits) - samples.anomaly.to_numpy() * logits


def fit_irls(samples, c=1.0):
    """Fit L2-regularized logistic regression with damped iteratively reweighted least squares."""
    design_matrix = np.column_stack([samples[list(FEATURES)], np.ones(len(samples))])
    ridge = np.diag([1 / c, 1 / c, 0])
    weights = np.zeros(3)
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (p - samples.anomaly.to_numpy()) + ridge @ weights
        weights -= 0.3 * np.linalg.solve(
            (design_matrix.T * p * (1 - p)) @ design_matrix + ridge, gradient
        )
    return weights


@pytest.mark.parametrize(
    "plan", [training.split_train_test, training.split_growing_set]
)
def test_splits_are_complete_and_unbiased(spark, data_dir, plan):
    actual = plan(spark, data_dir).toPandas().sort_values("sample_id")
    assert actual.sample_id.tolist() == load_valid_samples(data_dir).sample_id.tolist()
    assert set(actual.subset) == {"train", "test"}
    half = len(actual) // 2
    for group in (
        actual[actual.anomaly == 0],
        actual[actual.anomaly == 1],
        actual[:half],
        actual[half:],
    ):
        assert (group.subset == "test").mean() == pytest.approx(
            0.25, abs=2 / sqrt(len(group))
        )


@pytest.mark.parametrize("rows", [0, 1, 4, 5, 1001, 12_000_001])
def test_exact_split_holds_out_one_quarter_rounded_up(spark, rows):
    assert split(spark.range(rows), "id").where("subset = 'test'").count() == ceil(
        rows / 4
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline_df = split(spark.range(500), "id")
    assert_same_rows(split(spark.range(499, -1, -1).repartition(7), "id"), baseline_df)
    assert not split(spark.range(500), "id", seed=1).exceptAll(baseline_df).isEmpty()


def test_split_assignment_is_stable_as_table_grows(spark):
    larger_split_df = split(spark.range(2000), "id", exact=False)
    assert (
        split(spark.range(500), "id", exact=False).exceptAll(larger_split_df).isEmpty()
    )


def test_staging_overwrites_training_set_and_accounts_for_every_row(
    spark, odd_dir, tmp_path
):
    source_df = read_training_set(spark, f"{odd_dir}/labeled_readings.parquet")
    stage_training_set(source_df.limit(50), str(tmp_path))
    staged_df = stage_training_set(source_df, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert_same_rows(staged_df.unionByName(rejected_df.drop("reason")), source_df)
    assert rejected_df.select("reason").distinct().count() == 4


def test_read_training_set_rejects_missing_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="ambient_humidity"):
        read_training_set(spark, f"{odd_dir}/telemetry_history.parquet")


def test_fit_converges_to_optimum(spark, data_dir):
    samples = load_valid_samples(data_dir)
    count, *weights, objective = training.fit_anomaly_classifier(
        spark, data_dir
    ).first()
    expected = fit_irls(samples)
    assert count == len(samples)
    assert weights == pytest.approx(expected, abs=1e-6)
    assert objective == pytest.approx(
        compute_log_losses(samples, expected).sum() + expected[:2] @ expected[:2] / 2,
        rel=1e-10,
    )


def test_fit_matches_mllib(spark, small_dir):
    samples_df = FleetReader(spark, small_dir).samples()
    fit = fit_classifier(samples_df, c=0.01)
    estimator = LogisticRegression(
        regParam=100 / fit.samples, standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(select_features(samples_df))
    assert fit.model.weights == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-5
    )


EDGE_CASE_DATASETS = {
    "separable": [(20.0, 40.0, 0), (85.0, 255.0, 1)],
    "constant": [(25.0, 50.0, 0), (25.0, 50.0, 0), (25.0, 50.0, 1)],
    "collinear": [(t, 2 * t, int(t % 3 == 0)) for t in np.arange(20.0, 40.0)],
    "spike": [(1e9, 50.0, 1)]
    + [(t, 50 - t % 4, int(t > 30) ^ (t == 22)) for t in np.arange(20.0, 40.0)],
    "rare": [(20.0 + i % 7, 50.0, 0) for i in range(500)] + [(60.0, 10.0, 1)],
    "healthy": [(20.0, 40.0, 0), (21.0, 41.0, 0)],
}


@pytest.mark.parametrize("max_rows_per_task", [0, 20, 1000])
def test_group_fits_are_independent_of_max_rows_per_task(spark, max_rows_per_task):
    rows = [
        (name, t, h, int(y))
        for name, dataset in EDGE_CASE_DATASETS.items()
        for t, h, y in dataset
    ]
    df = create_local_dataframe(spark, rows, f"site string, {SAMPLE_SCHEMA}")
    fits_df = fit_per_group(df, "site", max_rows_per_task=max_rows_per_task)
    weights_by_site = dict(fits_df.select("site", "weights").collect())
    assert weights_by_site.pop("healthy") is None
    for site, samples in df.where("site != 'healthy'").toPandas().groupby("site"):
        assert weights_by_site[site] == pytest.approx(fit_irls(samples), abs=1e-5), site


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DATASETS["healthy"]])
def test_fit_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both classes"):
        fit_classifier(create_local_dataframe(spark, rows, SAMPLE_SCHEMA))


def build_outlier_case(samples, magnitude, direction, label):
    """Return a synthetic outlier and the optimal weights subject to classifying it correctly."""
    direction = np.array(direction, float)
    outlier = (*np.where(direction, magnitude * direction, [25, 50]).tolist(), label)
    weights = fit_irls(samples)
    if (2 * label - 1) * (weights[:2] @ direction) > 0:
        return outlier, weights
    projection = np.eye(2) - np.outer(direction, direction) / (direction @ direction)
    projected_samples = samples.copy()
    projected_samples[list(FEATURES)] = samples[list(FEATURES)].to_numpy() @ projection
    return outlier, fit_irls(projected_samples)


@pytest.mark.parametrize("size", [1e9, 1e15, 3.4e38, 1e300])
@pytest.mark.parametrize("direction", [(1, 0), (0, 1), (1, 1)])
@pytest.mark.parametrize("label", [0, 1])
def test_in_memory_fit_converges_with_extreme_outlier(
    medium_dir, size, direction, label
):
    samples = load_valid_samples(medium_dir)
    outlier, expected = build_outlier_case(samples, size, direction, label)
    rows = np.vstack([samples[[*FEATURES, "anomaly"]], outlier])
    actual = fit_arrays(rows[:, :2], rows[:, 2], np.ones(len(rows)), ridge_penalty(2))
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("case", [(3.4e38, (1, 0), 1), (1e15, (1, 1), 0)])
def test_spark_fit_converges_with_extreme_outlier(spark, medium_dir, case):
    samples = load_valid_samples(medium_dir)
    outlier, expected = build_outlier_case(samples, *case)
    df = FleetReader(spark, medium_dir).samples().select(*FEATURES, "anomaly")
    fit = fit_classifier(
        df.union(create_local_dataframe(spark, [outlier], SAMPLE_SCHEMA))
    )
    assert fit.model.weights == pytest.approx(expected, abs=1e-5)
    assert fit.objective == pytest.approx(
        compute_log_losses(samples, expected).sum() + expected[:2] @ expected[:2] / 2
    )


def test_site_models(spark, data_dir):
    models_by_site = {
        row.site: row for row in training.fit_site_models(spark, data_dir).collect()
    }
    for site, samples in load_valid_samples(data_dir).groupby("site"):
        _, count, anomalies, *weights = models_by_site.pop(site)
        assert (count, anomalies) == (len(samples), samples.anomaly.sum())
        expected = fit_irls(samples) if 0 < anomalies < count else [None] * 3
        assert weights == pytest.approx(expected, abs=1e-5)
    assert not models_by_site


def test_cross_validation_pools_log_loss_across_held_out_days(spark, data_dir):
    samples = load_valid_samples(data_dir).dropna(subset="day")
    days = set(samples.day)
    actual = sorted(training.tune_regularization(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (e, len(days), len(samples)) for e in range(-4, 1)
    ]
    for row in actual:
        models = {
            day: fit_irls(samples[samples.day != day], 10.0**row.c_exponent)
            for day in days
        }
        total_loss = sum(
            compute_log_losses(samples[samples.day == day], models[day]).sum()
            for day in days
        )
        assert row.log_loss == pytest.approx(total_loss / len(samples), rel=1e-7)
    assert [row for row in actual if row.chosen] == [
        min(actual, key=lambda row: row.log_loss)
    ]


def test_folds_with_single_class_training_data_are_skipped(spark, tmp_path):
    labels_by_day = [(0, 0), (0, 0), (1, 0), (1, 1), (2, 0)]
    rows = [
        (i, None, at(86400 * day), 20.0 + i, 50.0, None, None, label)
        for i, (day, label) in enumerate(labels_by_day)
    ]
    data_dir = write_tables(tmp_path, labeled_readings=rows)
    assert training.tune_regularization(spark, data_dir).first()[1:3] == (2, 3)
    (backtest_row,) = training.daily_retraining_backtest(spark, data_dir).collect()
    assert backtest_row[:3] == (at(2 * 86400).date(), 4, 1)


def test_backtest_trains_on_earlier_days_only(spark, data_dir):
    samples = load_valid_samples(data_dir).dropna(subset="day")
    actual = sorted(training.daily_retraining_backtest(spark, data_dir).collect())
    assert [row.test_day for row in actual] == sorted(set(samples.day))[1:]
    frozen_weights = fit_irls(samples[samples.day < actual[0].test_day])
    for day, *metrics in actual:
        train = samples[samples.day < day]
        test = samples[samples.day == day]
        weights = fit_irls(train)
        mean_losses = [
            compute_log_losses(test, weights).mean(),
            compute_log_losses(test, frozen_weights).mean(),
        ]
        assert metrics == pytest.approx(
            [len(train), len(test), *weights, *mean_losses], rel=1e-6, abs=1e-7
        )


def test_training_run_fits_on_train_and_evaluates_on_test(spark, data_dir):
    samples = load_valid_samples(data_dir)
    actual = (
        training.train_and_register_model(spark, data_dir)
        .orderBy("sample_id")
        .toPandas()
    )
    is_test = actual.subset == "test"
    weights = actual[WEIGHT_COLUMNS].drop_duplicates().to_numpy().ravel()
    assert is_test.sum() == ceil(len(samples) / 4)
    assert weights == pytest.approx(fit_irls(samples[~is_test]), abs=1e-6)
    assert (
        actual.prediction == (samples[list(FEATURES)] @ weights[:2] + weights[2] > 0)
    ).all()
    assert actual.accuracy[0] == pytest.approx(
        (actual.prediction == actual.anomaly)[is_test].mean()
    )
    assert set(actual.model_version) == {
        FleetReader(spark, data_dir).deployed_model().version + 1
    }


def test_each_successful_run_registers_next_version(spark, odd_dir, tmp_path):
    registry_dir, export_dir, workspace_dir = (
        f"{tmp_path}/{name}" for name in ("registry", "export", "work")
    )

    def run_training(data_dir):
        data_path = f"{data_dir}/labeled_readings.parquet"
        return train_and_publish(
            spark, data_path, registry_dir, export_dir, workspace_dir
        )

    with pytest.raises(LookupError):
        get_latest_model(read_registry(spark, registry_dir))
    run_training(odd_dir)
    with pytest.raises(ValueError, match="both classes"):
        run_training(write_tables(tmp_path))
    second_run = run_training(odd_dir)

    versions_df = read_registry(spark, registry_dir).orderBy("model_version")
    assert versions_df.select(
        "model_name", "model_version", "model_tags", "features"
    ).collect() == [
        (MODEL_NAME, version, MODEL_TAGS, list(FEATURES)) for version in (1, 2)
    ]
    assert (
        load_model(spark, export_dir)
        == get_latest_model(versions_df)
        == second_run.model
    )
    assert spark.read.parquet(f"{workspace_dir}/reports").count() == 10


def test_failed_export_does_not_register_model(spark, odd_dir, tmp_path):
    (tmp_path / "export").write_text("a file where a folder should be")
    output_dirs = (f"{tmp_path}/{name}" for name in ("registry", "export", "work"))
    with pytest.raises(Exception, match="export"):
        train_and_publish(spark, f"{odd_dir}/labeled_readings.parquet", *output_dirs)
    assert read_registry(spark, f"{tmp_path}/registry").isEmpty()


def test_custom_model_is_registered_alongside_existing_versions(
    spark, odd_dir, tmp_path
):
    def build_threshold_model(samples_df):
        return FormulaModel(FEATURES, "if({0} > 30 or {1} > 90, 2D, -2D)")

    fleet = FleetReader(spark, odd_dir)
    output_dirs = [f"{tmp_path}/{name}" for name in "rew"]
    fleet.table("model_versions").write.parquet(output_dirs[0])
    run = train_and_publish(
        spark,
        fleet.path("labeled_readings"),
        *output_dirs,
        learner=build_threshold_model,
    )
    registry_df = read_registry(spark, output_dirs[0])
    assert (
        load_model(spark, output_dirs[1]) == get_latest_model(registry_df) == run.model
    )
    rows = [(at(4e9), 20.0, 95.0), (at(4e9), 20.0, 50.0)]
    schema = "enqueued_time timestamp, temperature double, humidity double"
    readings_df = create_local_dataframe(spark, rows, schema)
    for score_fn in (score_latest, score_as_of_arrival):
        assert [
            row.prediction for row in score_fn(readings_df, registry_df).collect()
        ] == [1, 0]


def test_cubic_model_deploys_to_edge_and_outperforms_baseline(spark, large_dir):
    actual = training.deploy_custom_model(spark, large_dir).toArrow().to_pandas()
    expected_edge_count = run_sql(edge_sql.SCORED_MESSAGE_VALUES, large_dir).num_rows
    assert (actual.source == "edge").sum() == expected_edge_count
    scored_samples = actual[actual.source == "sample"].set_index("row_id")
    samples = load_valid_samples(large_dir).join(scored_samples, "sample_id")
    test, train = (samples[samples.subset == subset] for subset in ("test", "train"))
    loss = -np.log(
        np.where(test.anomaly == 1, test.p_anomaly, 1 - test.p_anomaly)
    ).mean()
    assert loss <= 0.95 * compute_log_losses(test, fit_irls(train)).mean()


@pytest.mark.parametrize(
    "order", ["anomaly", "ambient_temperature", "machine_pressure"]
)
def test_online_learning_is_robust_to_input_order(spark, medium_dir, tmp_path, order):
    input_dir = StreamingInputDir(
        spark, tmp_path / "samples", TABLE_SCHEMAS["labeled_readings"]
    )
    for batch in split_table(read_table(medium_dir, "labeled_readings", order), 4):
        input_dir.deliver(batch)
    job = OnlineClassifier.in_new_folder(spark, max_cells=1_000)
    weights = job.catch_up(input_dir.stream(maxFilesPerTrigger=1)).model().weights
    samples = load_valid_samples(medium_dir)
    assert job.state.latest().rows.count() <= 1_000
    assert (
        compute_log_losses(samples, weights).mean()
        <= 1.001 * compute_log_losses(samples, fit_irls(samples, 1e9)).mean()
    )


def test_online_learning_approximates_batch_fit(spark, medium_dir):
    samples = load_valid_samples(medium_dir)
    count, anomalies, *weights = training.live_model_updates(spark, medium_dir).first()
    assert (count, anomalies) == (len(samples), samples.anomaly.sum())
    assert (
        compute_log_losses(samples, weights).mean()
        <= 1.05 * compute_log_losses(samples, fit_irls(samples, 1e9)).mean()
    )


def test_online_learning_is_idempotent_and_handles_single_class_batches(
    spark, odd_dir, tmp_path
):
    input_dir = StreamingInputDir(
        spark, tmp_path / "samples", TABLE_SCHEMAS["labeled_readings"]
    )
    job = OnlineClassifier.in_new_folder(spark)
    for batch in split_table(read_table(odd_dir, "labeled_readings", "anomaly"), 3):
        job.catch_up(input_dir.deliver(batch))
    model = job.model()
    delete_last_commit(job.checkpoint)
    assert job.catch_up(input_dir.stream()).model() == model
    assert job.read().first().samples == len(load_valid_samples(odd_dir))
    assert np.isfinite(model.weights).all()


@pytest.mark.parametrize(
    ("tables", "factor"), [("odd_dir", None), ("medium_dir", 0.95), ("large_dir", 0.85)]
)
def test_challenger_outperforms_baseline_on_last_day(spark, request, tables, factor):
    data_dir = request.getfixturevalue(tables)
    samples = load_valid_samples(data_dir).dropna(subset="day")
    is_last_day = samples.day == samples.day.max()
    actual = (
        training.train_challenger_model(spark, data_dir).orderBy("sample_id").toPandas()
    )
    assert actual.sample_id.tolist() == samples[is_last_day].sample_id.tolist()
    assert actual.p_anomaly.between(0, 1, inclusive="neither").all()
    if factor:
        loss = -np.log(
            np.where(actual.anomaly == 1, actual.p_anomaly, 1 - actual.p_anomaly)
        ).mean()
        assert (
            loss
            <= factor
            * compute_log_losses(
                samples[is_last_day], fit_irls(samples[~is_last_day])
            ).mean()
        )
