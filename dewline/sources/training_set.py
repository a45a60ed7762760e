"""Read labelled data and stage a validated copy for training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dewline.ml.samples import get_rejected_samples, filter_valid_samples
from dewline.protocol import FEATURES, LABEL


def read_training_set(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Read the sample ID, feature and label columns from Parquet. Raise if any are missing."""
    df = spark.read.parquet(path)
    required_columns = ["sample_id", *features, label]
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise ValueError(
            f"{path} lacks the training columns {', '.join(missing_columns)}"
        )
    return df.select(required_columns)


def stage_training_set(
    df: DataFrame,
    staging_dir: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Overwrite the staged training set with the valid rows of `df` and read it back.

    Valid rows go to `staging_dir/usable`. Invalid rows go to `staging_dir/rejected` with a reason.
    """
    get_rejected_samples(df, features, label).write.mode("overwrite").parquet(
        f"{staging_dir}/rejected"
    )
    filter_valid_samples(df, features, label).write.mode("overwrite").parquet(
        f"{staging_dir}/usable"
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/usable")
