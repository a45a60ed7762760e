"""Training plans for the anomaly classifier, its variants and the fleet's climate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.functions.clock import MINUTE
from dewline.ml.clustering import cluster_readings
from dewline.ml.forecast import forecast
from dewline.ml.logistic import fit_classifier, fit_per_group
from dewline.ml.overheating import (
    HORIZON_MINUTES,
    EarlyWarningModel,
    build_overheating_samples,
)
from dewline.ml.polynomial import (
    fit_polynomial_classifier,
    hold_out_last_day,
    with_probability,
)
from dewline.ml.splits import split
from dewline.ml.training import Learner, cubic_learner, train_and_publish
from dewline.ml.validation import backtest_retraining, cross_validate
from dewline.operators.decoding import decode
from dewline.operators.registry import filter_known_sites
from dewline.protocol import FEATURES, LABEL, MEASUREMENTS
from dewline.schemas import READING_BODY_SCHEMA
from dewline.sources import training_set
from dewline.sources.models import export_model, load_model
from dewline.sources.tables import FleetReader
from dewline.storage import materialize, new_scratch_path
from dewline.streaming.learning import OnlineClassifier
from dewline.streaming.replay import StreamReplay
from dewline.streaming.scoring import EdgeScoring

_WEIGHT_COLUMNS = ("w_temperature", "w_humidity", "intercept")
_ALL_SENSOR_COLUMNS = (*FEATURES, "machine_temperature", "machine_pressure")


def stage_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the labeled data twice at the same path and return the stored training set."""
    labeled_readings = training_set.read_training_set(
        spark, FleetReader(spark, data_dir).path("labeled_readings")
    )
    staging_path = new_scratch_path(spark, "training_set")
    training_set.stage_training_set(labeled_readings, staging_path)
    return training_set.stage_training_set(labeled_readings, staging_path)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly a quarter of the valid samples."""
    return split(
        FleetReader(spark, data_dir).samples().select("sample_id", LABEL), "sample_id"
    )


def split_growing_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about a quarter of the samples, keeping assignments stable as new data arrives."""
    return split(
        FleetReader(spark, data_dir).samples().select("sample_id", LABEL),
        "sample_id",
        exact=False,
    )


def fit_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all valid samples, save it, and return its weights and objective."""
    fit = fit_classifier(FleetReader(spark, data_dir).samples())
    export_model(spark, fit.model, new_scratch_path(spark, "model"))
    return create_local_dataframe(
        spark,
        [(fit.samples, *fit.model.weights, fit.objective)],
        "samples bigint, w_temperature double, w_humidity double, intercept double, "
        "objective double",
    )


def train_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on a copy of the registry and return per-sample results."""
    fleet = FleetReader(spark, data_dir)
    work_dir = new_scratch_path(spark, "training")
    registry_path = f"{work_dir}/registry"
    export_path = f"{work_dir}/export"
    fleet.table("model_versions").write.parquet(registry_path)
    run = train_and_publish(
        spark, fleet.path("labeled_readings"), registry_path, export_path, work_dir
    )
    exported_model = load_model(spark, export_path)
    return run.predictions.select(
        "sample_id", "subset", LABEL, "prediction"
    ).withColumns(
        {
            "model_version": F.lit(exported_model.version).cast("bigint"),
            **dict(
                zip(_WEIGHT_COLUMNS, map(F.lit, exported_model.weights), strict=True)
            ),
            "accuracy": F.lit(run.accuracy),
        }
    )


def deploy_custom_model(
    spark: SparkSession, data_dir: str, learner: Learner = cubic_learner
) -> DataFrame:
    """Train, register and export a model with `learner`, then score samples and the edge stream."""
    fleet = FleetReader(spark, data_dir)
    work_dir = new_scratch_path(spark, "training")
    registry_path = f"{work_dir}/registry"
    export_path = f"{work_dir}/export"
    fleet.table("model_versions").write.parquet(registry_path)
    data_path = fleet.path("labeled_readings")
    run = train_and_publish(
        spark, data_path, registry_path, export_path, work_dir, learner=learner
    )
    model = load_model(spark, export_path)
    job = EdgeScoring.in_new_folder(
        spark, rules=fleet.table("edge_routes"), model=model
    )
    forwarded = decode(
        job.catch_up(fleet.stream("edge_messages")).forwarded(), READING_BODY_SCHEMA
    )
    samples = run.predictions.selectExpr(
        "'sample' as source",
        "sample_id as row_id",
        "null as route_name",
        "subset",
        *FEATURES,
    )
    readings = forwarded.selectExpr(
        "'edge'", "entry_id", "route_name", "null", *MEASUREMENTS
    )
    return with_probability(samples.union(readings), model, "p_anomaly").selectExpr(
        *samples.columns[:4],
        f"{model.version}L as model_version",
        "p_anomaly",
        "int(p_anomaly > 0.5) as prediction",
    )


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier's regularization with leave-one-day-out cross-validation."""
    return cross_validate(FleetReader(spark, data_dir).samples())


def daily_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining by fitting on all earlier days and testing on the next."""
    return backtest_retraining(FleetReader(spark, data_dir).samples())


def fit_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one classifier per site, for climates where a fleet-wide model performs poorly."""
    fleet = FleetReader(spark, data_dir)
    samples = filter_known_sites(fleet.samples(), fleet.table("device_registry"))
    return fit_per_group(samples, "site").selectExpr(
        "site",
        "samples",
        "positives as anomalies",
        *(f"weights[{index}] as {name}" for index, name in enumerate(_WEIGHT_COLUMNS)),
    )


def train_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a non-linear classifier on all four sensors and score the held-out last day."""
    samples = (
        FleetReader(spark, data_dir)
        .samples()
        .select("sample_id", "recorded_time", *_ALL_SENSOR_COLUMNS, LABEL)
    )
    train_df, test_df = hold_out_last_day(samples, "recorded_time")
    model_path = new_scratch_path(spark, "challenger")
    export_model(
        spark,
        fit_polynomial_classifier(train_df, _ALL_SENSOR_COLUMNS, LABEL),
        model_path,
    )
    scored = with_probability(test_df, load_model(spark, model_path), "p_anomaly")
    return scored.select("sample_id", LABEL, "p_anomaly")


def live_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier online on micro-batches of labeled readings and return its weights."""
    labeled_readings = (
        FleetReader(spark, data_dir)
        .table("labeled_readings")
        .select("sample_id", *FEATURES, LABEL)
    )
    replay = StreamReplay.evenly(labeled_readings, "sample_id", min_periods=4)
    return replay.through(OnlineClassifier.in_new_folder(spark)).read()


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored readings into four fleet-wide climate regimes."""
    return cluster_readings(FleetReader(spark, data_dir).table("telemetry_history"))


def predict_overheating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days to predict heat alerts and return warnings for the last day.

    Returns one row per device and alert-free minute. `overheated` is the observed outcome over
    the next ten minutes, or null if the device sent no readings.
    """
    samples = materialize(
        build_overheating_samples(
            FleetReader(spark, data_dir).table("telemetry_history")
        )
    )
    train_df, test_df = hold_out_last_day(
        samples, "minute_start", HORIZON_MINUTES * MINUTE
    )
    return (
        EarlyWarningModel.learn(train_df)
        .assess(test_df)
        .selectExpr(
            "device_id",
            "minute_start",
            "temperature",
            "p_overheat",
            "warning",
            "boolean(overheated) as overheated",
        )
    )


def forecast_device_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 hours of temperature and humidity per device, with 80% prediction intervals."""
    fleet = FleetReader(spark, data_dir)
    return forecast(fleet.table("telemetry_history"), fleet.table("device_registry"))
