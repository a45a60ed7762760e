"""Training pipeline, from the labelled input file to a registered and exported model."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.ml.linear import Model
from dewline.ml.logistic import fit_classifier
from dewline.ml.metrics import accuracy, report_table
from dewline.ml.polynomial import fit_polynomial_classifier
from dewline.ml.scoring import predict
from dewline.ml.splits import split
from dewline.protocol import FEATURES, LABEL, MODEL_NAME, MODEL_TAGS
from dewline.sources.models import (
    assign_next_version,
    pending_export,
    read_registry,
    register_model,
)
from dewline.sources.training_set import read_training_set, stage_training_set
from dewline.storage import unique_name, write_and_read

Learner = Callable[[DataFrame], Model]
"""A function that fits a model on the two ambient features of valid samples."""


def linear_learner(samples: DataFrame) -> Model:
    """Fit a logistic regression on the unscaled features (the default learner)."""
    return fit_classifier(samples).model


def cubic_learner(samples: DataFrame) -> Model:
    """Fit a logistic regression on polynomial features up to degree 3."""
    return fit_polynomial_classifier(samples, FEATURES, LABEL)


class TrainingRun(NamedTuple):
    """The registered model, its test set accuracy and report, and predictions for all samples."""

    model: Model
    accuracy: float
    report: DataFrame
    predictions: DataFrame


def train_and_publish(
    spark: SparkSession,
    data_path: str,
    registry_path: str,
    export_path: str,
    workspace: str,
    name: str = MODEL_NAME,
    description: str = "Anomaly classifier on ambient temperature and humidity",
    tags: Mapping[str, str] = MODEL_TAGS,
    learner: Learner = linear_learner,
) -> TrainingRun:
    """Stage the data, train and evaluate on a 75/25 split, then register and export the model.

    The staged data is written to `workspace/training_set` and the report to `workspace/reports`.
    The model is registered without refitting, regardless of its accuracy. Registration happens only
    after the report and export are written, so an earlier failure leaves the registry unchanged.
    """
    staged = stage_training_set(
        read_training_set(spark, data_path), f"{workspace}/training_set"
    )
    samples = split(staged, "sample_id")
    fitted_model = learner(samples.filter("subset = 'train'"))
    model = assign_next_version(read_registry(spark, registry_path), fitted_model, name)

    predictions = predict(samples, model)
    test_predictions = predictions.filter("subset = 'test'")
    report = write_and_read(
        report_table(test_predictions).withColumns(
            {
                "model_name": F.lit(name),
                "model_version": F.lit(model.version).cast("bigint"),
            }
        ),
        f"{workspace}/reports/run={unique_name('training')}",
    )
    run = TrainingRun(
        model, accuracy(test_predictions).first().accuracy, report, predictions
    )
    with pending_export(spark, model, export_path):
        register_model(spark, model, registry_path, description, tags)
    return run
