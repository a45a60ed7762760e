"""Detect hot keys (too many rows for one task) and range-partition them into slices."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.functions.search import find_first_index_above
from dewline.session import get_shuffle_partitions

# Slice ID column: 0 for non-hot keys, otherwise an ID that is unique across all keys.
SLICE = "_slice"

SLICES_SETTING = "spark.dewline.series.slices"
MIN_SLICE_ROWS_SETTING = "spark.dewline.series.minSliceRows"

# Caps the number of boundaries, and so the size of all collected or broadcast slice metadata.
MAX_SLICES = 100_000
_MIN_SLICE_ROWS = 5_000
_ROWS_PER_TASK = 500_000
_SLICES_PER_PARTITION = 4
_MIN_SAMPLES = 10_000
_MIN_SAMPLES_PER_SLICE = 20
_MAX_KEYS_IN_FILTER = 100
_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for a table's hot keys.

    `hot_keys` and `ranges` list the keys and their slice IDs. Element n of the array `ends` is
    slice n's upper bound on the sort key `position`. The array is a literal in the query plan, so
    it is not copied into rows, and every stage and retried task uses the same boundaries.
    """

    hot_keys: pa.Table
    ranges: list[range]
    position: Column
    ends: Column
    heavy_ties: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column with each row's slice ID."""
        bounds = F.col("_first"), F.col("_last")
        slice_id = find_first_index_above(
            self.position, self.ends, max(map(len, self.ranges)), bounds
        )
        return self._with_bounds(df).select(
            *df.columns, F.when(F.isnull("_first"), 0).otherwise(slice_id).alias(SLICE)
        )

    def copy_to_slices(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `SLICE` of its key."""
        slice_ids = F.expr("coalesce(sequence(_first, _last), array(0))")
        return self._with_bounds(df).select(
            *df.columns, F.explode(slice_ids).alias(SLICE)
        )

    def is_hot(self) -> Column:
        """Return a predicate matching hot-key rows, eligible for pushdown where possible."""
        if not self.hot_keys.num_columns:
            return F.lit(True)
        key_values = self.hot_keys[0]
        can_use_isin = (
            len(key_values) <= _MAX_KEYS_IN_FILTER and not key_values.null_count
        )
        if self.hot_keys.schema.types == [pa.string()] and can_use_isin:
            return F.col(self.hot_keys.column_names[0]).isin(key_values.to_pylist())
        return F.col(SLICE) > 0

    def _with_bounds(self, df: DataFrame) -> DataFrame:
        """Add the `_first` and `_last` slice IDs of each row's key, or null for non-hot keys."""
        keys = self.hot_keys.column_names
        bounds = {
            "_first": [r[0] for r in self.ranges],
            "_last": [r[-1] for r in self.ranges],
        }
        if not keys:
            return df.withColumns(
                {name: F.lit(slice_id) for name, (slice_id,) in bounds.items()}
            )
        lookup = pa.table(
            {f"_hot_{key}": self.hot_keys[key] for key in keys}
            | {
                name: pa.array(slice_ids, pa.int32())
                for name, slice_ids in bounds.items()
            }
        )
        join_condition = F.expr(" and ".join(f"{key} <=> _hot_{key}" for key in keys))
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(lookup)), join_condition, "left"
        )


def plan_tasks(spark: SparkSession, total: int) -> int | None:
    """Return the task count for `total` rows, or None if Spark's default is sufficient.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count. Once sorted and grouped, the same rows can take 40 times their compressed size in memory.
    """
    required_tasks = math.ceil(total / _ROWS_PER_TASK)
    default_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_tasks if required_tasks > default_tasks else None


def plan_slicing(
    profile_df: DataFrame, total: int, keys: Sequence[str], order_cols: Sequence[str]
) -> SlicePlan | None:
    """Plan slices for keys too large for one shuffle partition, or return None if there are none.

    `total` is the row count of `profile_df`.
    """
    spark = profile_df.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    num_slices = min(
        _get_target_slice_count(spark, total), total // min_slice_rows, MAX_SLICES
    )
    if num_slices <= _SLICES_PER_PARTITION:
        return None
    samples_per_slice = min(
        max(_MIN_SAMPLES_PER_SLICE, _MIN_SAMPLES // num_slices), total // num_slices
    )
    sample_df = profile_df.select(*keys, *order_cols).sample(
        samples_per_slice * num_slices / total, seed=0
    )
    boundary_table = _compute_hot_key_boundaries(
        sample_df, keys, order_cols, samples_per_slice
    ).toArrow()
    if not boundary_table.num_rows:
        return None

    boundaries = [json.loads(text) for text in boundary_table["_cuts"].to_pylist()]
    # The first order column is cheaper to compare and usually enough to distinguish all boundaries.
    prefixes = [
        [bound.get(order_cols[0]) for bound in key_bounds] for key_bounds in boundaries
    ]
    sort_key, boundaries = (
        (F.struct(*order_cols), boundaries)
        if _has_duplicate_boundaries(prefixes)
        else (F.col(order_cols[0]), prefixes)
    )
    sort_key_type = sample_df.select(sort_key).schema[0].dataType.simpleString()

    # Slice 0 and the last slice of each key have no upper bound.
    upper_bounds = [
        None,
        *(bound for key_bounds in boundaries for bound in [*key_bounds, None]),
    ]
    first_slice_ids = accumulate(
        (len(key_bounds) + 1 for key_bounds in boundaries), initial=1
    )
    return SlicePlan(
        hot_keys=boundary_table.select(keys),
        ranges=[range(start, stop) for start, stop in pairwise(first_slice_ids)],
        position=sort_key,
        ends=nested_literal(upper_bounds, f"array<{sort_key_type}>"),
        heavy_ties=_has_duplicate_boundaries(boundaries),
    )


def _get_target_slice_count(spark: SparkSession, total: int) -> int:
    tasks = plan_tasks(spark, total) or 0
    partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism, tasks
    )
    return int(spark.conf.get(SLICES_SETTING, str(_SLICES_PER_PARTITION * partitions)))


def _compute_hot_key_boundaries(
    sample_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    samples_per_slice: int,
) -> DataFrame:
    """Return each hot key with `_cuts`, a JSON array of every `samples_per_slice`-th sort key."""
    window = Window.partitionBy(*keys)
    boundaries = F.sort_array(F.collect_list(F.struct(*order_cols)))
    return (
        sample_df.withColumns(
            {
                "_rank": F.row_number().over(window.orderBy(*order_cols)),
                "_samples": F.count("*").over(window),
            }
        )
        .filter(
            f"_samples > {_SLICES_PER_PARTITION * samples_per_slice} and _rank % {samples_per_slice} = 0"
        )
        .groupBy(*keys)
        .agg(F.to_json(boundaries, _MICROSECOND_JSON_OPTIONS).alias("_cuts"))
        .filter("_cuts != '[]'")
    )


def _has_duplicate_boundaries(boundaries: list[list]) -> bool:
    """Return True if any key repeats a boundary, meaning one sort key value fills a whole slice."""
    return any(
        lower == upper
        for key_bounds in boundaries
        for lower, upper in pairwise(key_bounds)
    )
