"""Validation and feature assembly for labelled training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.numeric import is_finite
from dewline.protocol import FEATURES, LABEL


def filter_valid_samples(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the rows with finite features and a label of 0 or 1. No values are imputed."""
    return df.filter(is_finite(*features)).filter(f"{label} in (0, 1)")


def get_rejected_samples(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the invalid rows, with the first failed check in `reason`."""
    reason = (
        F.when(
            F.expr(" or ".join(f"{name} is null" for name in features)),
            "missing_feature",
        )
        .when(~is_finite(*features), "feature_not_finite")
        .when(F.isnull(label), "missing_label")
        .when(F.expr(f"{label} not in (0, 1)"), "unknown_label")
    )
    return df.withColumn("reason", reason).filter("reason is not null")


def select_features(
    samples: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the `features` vector (in the given order) and `label` for MLlib estimators."""
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(samples)
    return assembled.selectExpr("features", f"double({label}) as label")
