"""Detect runs of consecutive rows with equal values in a series (gaps and islands)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import MICROS_PER_SECOND
from dewline.operators.series import Frame, Series
from dewline.operators.slicing import SLICE


def find_runs(
    df: DataFrame,
    series: Series,
    same: Sequence[str],
    keep: str = "true",
    max_gap_seconds: int | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal `same` columns.

    The series' first order column must be the timestamp. A gap longer than `max_gap_seconds` also
    ends a run. The result contains the keys, the `same` columns, `start_time`, `end_time`,
    `points` and the maximum of each SQL expression in `maxima`. Only runs that satisfy the SQL
    predicate `keep` are returned.

    Runs are first detected within each slice. Only the first and last run in a hot key's slice
    can continue into an adjacent slice, so only those are considered for merging.
    """
    maxima = maxima or {}
    time_column = series.order[0]
    window = f"over (partition by {', '.join(series.partition)} order by {', '.join(series.order)})"
    runs = (
        series.sliced(df)
        .selectExpr(
            "*",
            f"{_continues_run_sql(same, time_column, time_column, max_gap_seconds, window)} as _continues",
            f"lag(true) {window} is null or lead(true) {window} is null as _at_cut",
        )
        .selectExpr("*", _run_number_sql("_piece", series.partition, series.order))
        .groupBy(*series.partition, "_piece", *same)
        .agg(
            F.expr(f"min({time_column}) as start_time"),
            F.expr(f"max({time_column}) as end_time"),
            F.expr("count(1) as points"),
            F.expr("bool_or(_at_cut) as _at_cut"),
            *(
                F.expr(f"max({expression}) as {name}")
                for name, expression in maxima.items()
            ),
        )
    )
    if series.slicing:
        runs = _merge_runs_across_slices(
            runs, series, same, keep, max_gap_seconds, list(maxima)
        )
    return runs.filter(keep).select(
        *series.keys, *same, "start_time", "end_time", "points", *maxima
    )


def _merge_runs_across_slices(
    slice_runs: DataFrame,
    series: Series,
    same: Sequence[str],
    keep: str,
    max_gap_seconds: int | None,
    maxima: Sequence[str],
) -> DataFrame:
    # Each complete run gets its own group; a hot key's runs at slice boundaries share one group.
    group_keys = (*series.keys, "_complete")
    window = f"over (partition by {', '.join(group_keys)} order by {SLICE}, _piece)"
    continues_sql = _continues_run_sql(
        same, "start_time", "end_time", max_gap_seconds, window
    )
    return (
        slice_runs.selectExpr(
            "*",
            f"if(_at_cut and {SLICE} > 0, null, struct({SLICE}, _piece)) as _complete",
        )
        .filter(f"_complete is null or ({keep})")
        .selectExpr(
            "*", f"{continues_sql} and {SLICE} != lag({SLICE}) {window} as _continues"
        )
        .selectExpr("*", _run_number_sql("_run", group_keys, (SLICE, "_piece")))
        .groupBy(*group_keys, "_run", *same)
        .agg(
            F.expr("min(start_time) as start_time"),
            F.expr("max(end_time) as end_time"),
            F.expr("sum(points) as points"),
            *(F.expr(f"max({name}) as {name}") for name in maxima),
        )
    )


def _continues_run_sql(
    same: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap_seconds: int | None,
    window: str,
) -> str:
    """Return a SQL predicate that is true if a row belongs to the same run as the previous row."""
    conditions = [f"{name} <=> lag({name}) {window}" for name in same]
    if max_gap_seconds is not None:
        gap_sql = (
            f"unix_micros({start_column}) - unix_micros(lag({end_column}) {window})"
        )
        conditions.append(f"{gap_sql} <= {max_gap_seconds * MICROS_PER_SECOND}")
    return " and ".join(conditions)


def _run_number_sql(
    output_column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    return f"count_if(_continues is not true) {Frame.UP_TO.over(partition_by, order_by)} as {output_column}"
