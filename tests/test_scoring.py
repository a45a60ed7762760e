"""Test model scoring and metrics against hand-calculated examples."""

import pytest

from dewline.bounded import create_local_dataframe
from dewline.functions.numeric import confidence
from dewline.ml.linear import LinearModel
from dewline.ml.metrics import accuracy, class_metrics, report_table
from dewline.ml.scoring import predict_proba, score, score_latest
from dewline.protocol import FEATURES, MEASUREMENTS
from dewline.sources.tables import FleetReader

MODEL = LinearModel(FEATURES, (0.0625, 0.03125), -6.25)


@pytest.fixture
def readings(spark):
    rows = [(20.0, 40.0), (75.0, 50.0), (100.0, 80.0)]
    return create_local_dataframe(spark, rows, "temperature double, humidity double")


def create_predictions_df(spark, labels, predictions):
    return create_local_dataframe(
        spark, zip(labels, predictions, strict=True), "anomaly int, prediction int"
    )


def test_probability_matches_predicted_class_and_ties_predict_normal(readings):
    scored_df = predict_proba(score(readings, MODEL), MODEL, MEASUREMENTS)
    actual = scored_df.withColumn("confidence", confidence("probabilities")).toPandas()
    assert actual.prediction.tolist() == [0, 0, 1]
    assert actual.probability.tolist() == pytest.approx(
        [0.977023, 0.5, 0.924142], abs=1e-6
    )
    assert actual.confidence.tolist() == actual.probability.tolist()
    assert actual.probabilities[0] == pytest.approx([0.977023, 0.022977], abs=1e-6)


def test_latest_model_is_selected_by_version_number_and_exact_name(
    spark, odd_dir, readings
):
    registry = FleetReader(spark, odd_dir).table("model_versions")
    assert score_latest(readings, registry).first().model_version == 10
    with pytest.raises(LookupError):
        score_latest(readings, registry, "no such model")


def test_classification_report(spark):
    predictions_df = create_predictions_df(
        spark, [0, 0, 0, 0, 0, 1, 1, 1], [0, 0, 0, 0, 1, 1, 0, 0]
    )
    expected = {
        "0": [0.666667, 0.8, 0.727273, 5],
        "1": [0.5, 0.333333, 0.4, 3],
        "accuracy": [0.625] * 4,
        "macro avg": [0.583333, 0.566667, 0.563636, 8],
        "weighted avg": [0.604167, 0.625, 0.604545, 8],
    }
    actual = {
        name: metrics for name, *metrics in report_table(predictions_df).collect()
    }
    assert actual == {
        name: pytest.approx(row, abs=1e-6) for name, row in expected.items()
    }
    assert accuracy(predictions_df).first().accuracy == 0.625


def test_metrics_are_zero_for_classes_missing_from_labels_or_predictions(spark):
    actual = sorted(
        class_metrics(create_predictions_df(spark, [0, 0], [1, 1])).collect()
    )
    assert actual == [(0, 0.0, 0.0, 0.0, 2), (1, 0.0, 0.0, 0.0, 0)]
