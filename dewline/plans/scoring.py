"""Scoring, evaluation and monitoring plans for the registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.numeric import sigmoid
from dewline.ml import evaluation, monitoring
from dewline.ml.metrics import report_table
from dewline.ml.scoring import predict, score_as_of_arrival, score_latest
from dewline.protocol import FEATURES, MEASUREMENTS
from dewline.sources.models import list_models
from dewline.sources.tables import FleetReader
from dewline.storage import new_scratch_path, write_and_read

_READING_COLUMNS = ("device_id", "enqueued_time", *MEASUREMENTS)


def score_history_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored readings with the latest model, write them to a table and return it."""
    fleet = FleetReader(spark, data_dir)
    scored = score_latest(
        fleet.table("telemetry_history"), fleet.table("model_versions")
    )
    predictions = scored.select(
        *_READING_COLUMNS, "model_version", "prediction", "p_anomaly", "probability"
    )
    return write_and_read(predictions, new_scratch_path(spark, "scored_history"))


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct past predictions using the latest model as of each reading's arrival time."""
    fleet = FleetReader(spark, data_dir)
    readings = fleet.table("telemetry_history").select(*_READING_COLUMNS)
    return score_as_of_arrival(readings, fleet.table("model_versions"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's per-class precision, recall and F1, plus accuracy and averages."""
    fleet = FleetReader(spark, data_dir)
    return report_table(predict(fleet.samples(), fleet.deployed_model(), FEATURES))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model to check whether the latest version performs best."""
    fleet = FleetReader(spark, data_dir)
    return evaluation.compare_models(
        fleet.samples(), list_models(fleet.table("model_versions"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's precision, recall and false positive rate at each threshold."""
    fleet = FleetReader(spark, data_dir)
    probability = sigmoid(fleet.deployed_model().log_odds(FEATURES))
    return evaluation.sweep_thresholds(fleet.samples(), probability)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's exact ROC AUC and average precision."""
    fleet = FleetReader(spark, data_dir)
    return evaluation.ranking_metrics(
        fleet.samples(), fleet.deployed_model().log_odds(FEATURES)
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest model's anomaly probabilities against the observed anomaly rates."""
    fleet = FleetReader(spark, data_dir)
    probability = sigmoid(fleet.deployed_model().log_odds(FEATURES))
    return evaluation.calibration(fleet.samples(), probability)


def alert_rule_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed heat alert rule and the latest model as anomaly detectors, per site."""
    fleet = FleetReader(spark, data_dir)
    return evaluation.compare_rule_and_model(
        fleet.samples(), fleet.table("device_registry"), fleet.deployed_model()
    )


def edge_prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare edge predictions with the latest model's to find devices that need redeployment."""
    fleet = FleetReader(spark, data_dir)
    return monitoring.edge_agreement(fleet.messages(), fleet.deployed_model())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) of live data against the training data."""
    fleet = FleetReader(spark, data_dir)
    return monitoring.population_stability(fleet.samples(), fleet.messages())


def anomaly_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten devices by predicted anomaly count, to prioritize maintenance."""
    fleet = FleetReader(spark, data_dir)
    return monitoring.build_watchlist(
        fleet.table("telemetry_history"),
        fleet.table("device_registry"),
        fleet.deployed_model(),
    )
