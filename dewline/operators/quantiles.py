"""Exact order statistics without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators.series import WindowAggregate, Frame, Series


def nearest_rank_sql(numerator: int, denominator: int) -> str:
    """Return SQL for ceil(n * numerator / denominator) using integer arithmetic."""
    return f"(n * {numerator} + {denominator - 1}) div {denominator}"


def compute_order_statistics(
    df: DataFrame,
    series: Series,
    ranks: Mapping[str, str],
    *extra_aggregates: Column,
    weight: str = "1",
) -> DataFrame:
    """Compute the value count `n` and the value at each 1-based rank, per key.

    `series` must be ordered by the value column. `ranks` maps output columns to SQL expressions
    over `n`. Each row counts as `weight` values. `extra_aggregates` are evaluated over one row per
    distinct value, with its frequency in `occurrences`.
    """
    (value_column,) = series.order
    ranked = series.running(
        series.collapse(df, F.expr(f"sum({weight}) as occurrences")),
        _highest_rank=WindowAggregate("sum", "occurrences"),
        n=WindowAggregate("sum", "occurrences", Frame.ALL),
    )
    rank_aggregates = (
        F.expr(f"min({value_column}) filter (where _highest_rank >= {rank}) as {name}")
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*series.keys).agg(
        F.expr("max(n) as n"), *rank_aggregates, *extra_aggregates
    )
