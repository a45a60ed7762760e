"""As-of joins implemented as a union and a window, avoiding the row explosion of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dewline.operators.series import WindowAggregate, Frame, Series

MERGED_ORDER = ("_time", "_side", "_tie_1", "_tie_2")


def interleave(
    first: DataFrame,
    first_order: Sequence[str],
    second: DataFrame,
    second_order: Sequence[str],
) -> DataFrame:
    """Union two DataFrames, adding the `MERGED_ORDER` columns as a common sort key.

    Each order is a timestamp and up to two integer tie-breakers. At equal timestamps, rows from
    `first` (`_side` 0) sort before rows from `second` (`_side` 1).
    """

    def with_sort_keys(
        df: DataFrame, order_cols: Sequence[str], side: int
    ) -> DataFrame:
        time_col, tie_1, tie_2 = (*order_cols, *["0"] * (3 - len(order_cols)))
        return df.selectExpr(
            "*",
            f"{time_col} as _time",
            f"{side} as _side",
            f"bigint({tie_1}) as _tie_1",
            f"bigint({tie_2}) as _tie_2",
        )

    return with_sort_keys(first, first_order, 0).unionByName(
        with_sort_keys(second, second_order, 1), allowMissingColumns=True
    )


def asof_join(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
    key: str = "device_id",
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    With `forward`, match the first right row at or after the timestamp instead. Unmatched left
    rows get nulls. The two DataFrames must not share column names other than the join key.
    """
    right_cols = [name for name in right.columns if name != key]
    candidates = right.selectExpr(key, f"struct({', '.join(right_cols)}) as _candidate")
    candidate_order = [f"_candidate.{name}" for name in right_order]
    if forward:
        events = interleave(left, left_order, candidates, candidate_order)
        frame = Frame.ONWARD
    else:
        events = interleave(candidates, candidate_order, left, left_order)
        frame = Frame.UP_TO
    return (
        Series.plan(events, [key], MERGED_ORDER)
        .running(events, _match=WindowAggregate("nearest", "_candidate", frame))
        .filter("_candidate is null")
        .select(*left.columns, "_match.*")
    )
