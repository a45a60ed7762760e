"""Model scoring with native column expressions, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded, nested_literal
from dewline.functions.numeric import confidence, is_finite, sigmoid
from dewline.functions.search import find_first_index_above
from dewline.ml.linear import Model, selected_model_log_odds
from dewline.protocol import MEASUREMENTS, MODEL_NAME
from dewline.sources.models import MAX_MODELS, model_from_row, get_latest_model


def predict(
    df: DataFrame, model: Model, features: Sequence[str] | None = None
) -> DataFrame:
    """Add `prediction`: 1 if the log-odds are positive, else 0."""
    return df.withColumn("prediction", _predicted_class(model.log_odds(features)))


def predict_proba(
    df: DataFrame, model: Model, features: Sequence[str] | None = None
) -> DataFrame:
    """Add `probabilities`, an array of the class 0 and class 1 probabilities."""
    log_odds = model.log_odds(features)
    return df.withColumn(
        "probabilities", F.array(sigmoid(-log_odds), sigmoid(log_odds))
    )


def score(
    readings: DataFrame, model: Model, features: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Add `prediction` and the `probability` of the predicted class (at least 0.5)."""
    return _with_prediction(readings, model.log_odds(features))


def score_latest(
    readings: DataFrame, registry: DataFrame, name: str = MODEL_NAME
) -> DataFrame:
    """Score readings with finite measurements using the latest model version.

    Adds `model_version`, `prediction`, `probability` and `p_anomaly`, the probability of class 1.
    """
    model = get_latest_model(registry, name)
    valid_readings = readings.filter(is_finite(*MEASUREMENTS))
    return predict_proba(
        predict(valid_readings, model, MEASUREMENTS), model, MEASUREMENTS
    ).select(
        *readings.columns,
        "prediction",
        confidence("probabilities").alias("probability"),
        F.lit(model.version).cast("bigint").alias("model_version"),
        F.col("probabilities")[1].alias("p_anomaly"),
    )


def score_as_of_arrival(
    readings: DataFrame, registry: DataFrame, name: str = MODEL_NAME
) -> DataFrame:
    """Score readings with finite measurements using the highest model version as of arrival.

    Adds `model_version`, `prediction` and `probability`, all null before the first version was
    registered. Versions are looked up in a small array literal to avoid shuffling the readings.
    """
    versions = registry.filter(F.col("model_name") == name).selectExpr(
        "unix_micros(registered_time) as since", "*"
    )
    start_times, models = [], []
    version_rows = collect_bounded(versions, MAX_MODELS, "model versions")
    for row in sorted(version_rows, key=lambda row: row.since):
        if not models or row.model_version > models[-1].version:
            start_times.append(row.since)
            models.append(model_from_row(row))

    start_times_array = nested_literal(start_times, "array<long>")
    next_index = find_first_index_above(
        F.unix_micros("enqueued_time"), start_times_array, len(start_times)
    )
    version = F.get(
        nested_literal([model.version for model in models], "array<long>"), "_model"
    )
    indexed = readings.filter(is_finite(*MEASUREMENTS)).withColumn(
        "_model", next_index - 1
    )
    return _with_prediction(
        indexed, selected_model_log_odds(models, "_model", MEASUREMENTS)
    ).select(
        *readings.columns, version.alias("model_version"), "prediction", "probability"
    )


def _predicted_class(log_odds: Column) -> Column:
    return (log_odds > 0).cast("int")


def _with_prediction(df: DataFrame, log_odds: Column) -> DataFrame:
    return df.withColumns(
        {
            "prediction": _predicted_class(log_odds),
            "probability": sigmoid(F.abs(log_odds)),
        }
    )
