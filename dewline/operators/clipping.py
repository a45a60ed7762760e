"""Sigma clipping: per-device temperature baselines that exclude spikes and error codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.operators.readings import select_valid_readings

_COLUMNS = (
    "device_id",
    "readings",
    "kept",
    "rounds",
    "mean_temperature",
    "sd_temperature",
)
_TYPES = ("string", "bigint", "bigint", "int", "double", "double")


def compute_sigma_clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, tolerance: float = 0.001
) -> DataFrame:
    """Compute each device's temperature mean and standard deviation after iterative sigma clipping.

    Each pass removes values more than `sigmas` standard deviations plus `tolerance` from the mean
    of the remaining values, until no outliers are left. `rounds` counts passes that removed values.

    Sensors have a finite resolution, so even a gateway's readings aggregate to a small histogram
    before a task clips them.
    """

    def sigma_clip(values: np.ndarray, counts: np.ndarray) -> tuple:
        total_count, iterations = counts.sum(), 0
        while True:
            inlier_count = counts.sum()
            mean = (values * counts).sum() / inlier_count
            deviations = np.abs(values - mean)
            stddev = np.sqrt((deviations**2 * counts).sum() / inlier_count)
            is_outlier = deviations > sigmas * stddev + tolerance
            if not is_outlier.any():
                return total_count, inlier_count, iterations, mean, stddev
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (device_id, *sigma_clip(values, counts))
                for device_id, values, counts in batch.to_numpy()
            ]
            yield pd.DataFrame(rows, columns=_COLUMNS)

    histogram = (
        select_valid_readings(readings, "temperature")
        .groupBy("device_id", "temperature")
        .count()
    )
    return (
        histogram.groupBy("device_id")
        .agg(F.expr("sort_array(collect_list((temperature, count))) as bins"))
        .select("device_id", "bins.temperature", "bins.count")
        .mapInPandas(
            clip_batches, ", ".join(map(" ".join, zip(_COLUMNS, _TYPES, strict=True)))
        )
    )
