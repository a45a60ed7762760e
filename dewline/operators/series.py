"""Skew-tolerant ordered computations per key.

A window partitioned by device sends all of a gateway's rows to one task. `Series` samples the
input, detects such hot keys and splits each into consecutive slices of roughly equal size. Windows
run within each slice, and one summary row per slice propagates results across slice boundaries.
The sample only affects partitioning; results do not depend on the boundaries. Without a hot key
the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline.operators.slicing import SLICE, SlicePlan, plan_slicing, plan_tasks
from dewline.storage import materialize


class Frame(Enum):
    """A window frame within a key, relative to the current row."""

    UP_TO = "the earlier rows and itself"
    BEFORE = "the earlier rows"
    ONWARD = "itself and the later rows"
    AFTER = "the later rows"
    ALL = "all rows"

    @property
    def looks_ahead(self) -> bool:
        return self in (Frame.ONWARD, Frame.AFTER)

    @property
    def without_own_row(self) -> Frame:
        return {Frame.UP_TO: Frame.BEFORE, Frame.ONWARD: Frame.AFTER}.get(self, self)

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
        """Build the OVER clause. Forward frames sort descending, as only growing frames are cheap."""
        partition_by = (
            f"partition by {', '.join(partition_cols)}" if partition_cols else ""
        )
        if self is Frame.ALL:
            return f"over ({partition_by})"
        ordering = ", ".join(
            f"{name} desc" if self.looks_ahead else name for name in order_cols
        )
        end = "1 preceding" if self is self.without_own_row else "current row"
        return f"over ({partition_by} order by {ordering} rows between unbounded preceding and {end})"


class WindowAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a window frame.

    Nulls are ignored. `nearest` returns the non-null value in the frame closest to the current row.
    If there are no values, `sum` returns 0 and the other functions return null.
    """

    function: Literal["sum", "min", "max", "nearest"]
    value: str
    frame: Frame = Frame.UP_TO

    def windowed(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
        window = self.frame.over(partition_cols, order_cols)
        if self.function == "nearest":
            return f"last({self.value}, true) {window}"
        aggregate = f"{self.function}({self.value}) {window}"
        return f"coalesce({aggregate}, 0)" if self.function == "sum" else aggregate

    def of_whole_slice(self, order_cols: Sequence[str]) -> str:
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        agg_func = "min_by" if self.frame.looks_ahead else "max_by"
        sort_key = (
            order_cols[0]
            if len(order_cols) == 1
            else f"struct({', '.join(order_cols)})"
        )
        return f"{agg_func}({self.value}, {sort_key}) filter (where ({self.value}) is not null)"

    def merged(self, local_col: str, carry_col: str) -> str:
        if self.frame is Frame.ALL:
            return f"coalesce({carry_col}, {local_col})"
        if self.function == "sum":
            return f"{local_col} + coalesce({carry_col}, 0)"
        merge_func = {"min": "least", "max": "greatest", "nearest": "coalesce"}[
            self.function
        ]
        return f"{merge_func}({local_col}, {carry_col})"


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first.

    If any key is sliced, results retain the `SLICE` column so that later operations on the same
    series avoid another shuffle. Drop it before passing the DataFrame to another series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slicing: SlicePlan | None = None
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        profile_df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        total: int | None = None,
    ) -> Series:
        """Build a series, deriving the hot-key slices and task count from `profile_df`.

        `profile_df` is counted and sampled, so pass the cheapest DataFrame with the same
        distribution as the actual input. If its row count is known, pass `total` to skip the count.
        """
        if total is None:
            total = profile_df.count()
        slicing = plan_slicing(profile_df, total, keys, order_cols)
        return cls(
            tuple(keys),
            tuple(order_cols),
            slicing,
            plan_tasks(profile_df.sparkSession, total),
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns: the keys, plus `SLICE` if any key is sliced."""
        return (*self.keys, SLICE) if self.slicing else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window within one slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column if `partition` requires it and it is missing."""
        if not self.slicing or SLICE in df.columns:
            return df
        return self.slicing.assign(df)

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by `partition`. Larger inputs get more tasks rather than larger ones."""
        df = self.sliced(df)
        if not self.partition:
            return df
        if self.tasks:
            return df.repartition(self.tasks, *self.partition)
        return df.repartition(*self.partition)

    def collapse(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key and sort key, partitioned for subsequent windows.

        Without `aggregates`, duplicate rows are dropped. This normally shares the windows'
        shuffle. If the sample shows a heavily repeated sort key, rows are instead partially
        aggregated before a separate shuffle.
        """
        pre_aggregate = self.slicing and self.slicing.heavy_ties
        df = self.sliced(df) if pre_aggregate else self.partitioned(df)
        if aggregates:
            df = df.groupBy(*self.partition, *self.order).agg(*aggregates)
        else:
            df = df.distinct()
        return self.partitioned(df) if pre_aggregate and self.tasks else df

    def running(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, equivalent to a window over the unsliced key."""
        df = self.sliced(df)
        local_df = df.selectExpr(
            "*",
            *(
                f"{a.windowed(self.partition, self.order)} as {name}"
                for name, a in aggregates.items()
            ),
        )
        if not self.slicing:
            return local_df
        return local_df.join(
            F.broadcast(self._carried(df, aggregates)), SLICE, "left"
        ).selectExpr(
            *_quote_identifiers(df.columns),
            *(
                f"{a.merged(name, f'_carried_{name}')} as {name}"
                for name, a in aggregates.items()
            ),
        )

    def attach(
        self, df: DataFrame, per_key_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with one row per key, replicating each hot key's row across its slices."""
        if self.slicing:
            per_key_df = self.slicing.copy_to_slices(per_key_df)
        return self.sliced(df).join(per_key_df, list(self.partition), how)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to hot keys."""
        return self.sliced(df).filter(self.slicing.is_hot())

    def _carried(
        self, df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Return one row per hot slice with the partial aggregates from the key's other slices.

        The result is materialized eagerly; otherwise every downstream step would recompute it.
        """
        summary_df = (
            self.hot_rows(df)
            .groupBy(*self.partition)
            .agg(
                *(
                    F.expr(f"{a.of_whole_slice(self.order)} as {n}")
                    for n, a in aggregates.items()
                )
            )
        )
        cross_slice_aggs = {
            name: WindowAggregate(a.function, name, a.frame.without_own_row)
            for name, a in aggregates.items()
        }
        carry_exprs = (
            f"{a.windowed(self.keys, [SLICE])} as _carried_{n}"
            for n, a in cross_slice_aggs.items()
        )
        return materialize(summary_df.selectExpr(SLICE, *carry_exprs))


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
