"""Stateful scans over an ordered series, where each result depends on the previous one.

Window functions cannot express these recurrences, so sorted Arrow batches are streamed through a
step function.

The slices of a hot key still run in parallel: the first pass starts each from the initial state,
and the second from the previous slice's final state. This converges for recurrences with limited
memory, such as exponential moving averages and sums with resets. Otherwise each further pass runs
only the first unresolved slice of each key. The result is exact, and no slice needs more than
three trial runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dewline.operators.series import Series
from dewline.operators.slicing import SLICE
from dewline.storage import cached

State = tuple[float, ...]
Step = Callable[[State, np.ndarray], tuple[State, np.ndarray]]
"""Takes a state and the next values, and returns the updated state and one result per value."""


def scan(
    df: DataFrame,
    series: Series,
    value: str,
    output_col: str,
    step: Step,
    initial: State,
) -> DataFrame:
    """Add the double column `output_col` by applying `step` to `value` in order within each key."""
    df = series.sliced(df) if series.slicing else df.withColumn(SLICE, F.lit(0))
    ordered_df = df.withColumn("_opens", F.row_number().over(series.window) == 1)
    initial_states = _compute_slice_initial_states(
        ordered_df, series, value, step, initial
    )
    passthrough_fields = [field for field in df.schema if field.name != SLICE]
    passthrough_cols = [field.name for field in passthrough_fields]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, results, _ in _scan_batches(
            batches, value, step, initial, initial_states
        ):
            yield batch.select(passthrough_cols).append_column(
                output_col, pa.array(results)
            )

    return _enforce_sort_order(ordered_df, series).mapInArrow(
        append_results,
        StructType([*passthrough_fields, StructField(output_col, DoubleType())]),
    )


def _enforce_sort_order(df: DataFrame, series: Series) -> DataFrame:
    """Make the window's existing sort order explicit so that Spark must preserve it."""
    return df.sortWithinPartitions(*series.partition, *series.order)


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    value: str,
    step: Step,
    initial: State,
    initial_states: Mapping[int, State],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[int, State]]]:
    """Yield each batch with its results and the latest state of every slice in it."""
    state = initial
    for batch in batches:
        values = batch[value].to_numpy()
        slice_ids = batch[SLICE].to_numpy()
        is_first_row = batch["_opens"].to_numpy(zero_copy_only=False)
        results = np.empty(len(values))
        latest_states = {}
        for start, end in pairwise(
            np.union1d(np.flatnonzero(is_first_row), [0, len(values)])
        ):
            slice_id = int(slice_ids[start])
            if is_first_row[start]:
                state = initial_states.get(slice_id, initial)
            state, results[start:end] = step(state, values[start:end])
            latest_states[slice_id] = state
        yield batch, results, latest_states


def _compute_slice_initial_states(
    ordered_df: DataFrame, series: Series, value: str, step: Step, initial: State
) -> dict[int, State]:
    """Return the initial state of each hot-key slice, keyed by slice ID."""
    if not series.slicing:
        return {}
    slice_ranges = series.slicing.ranges
    transitions: dict[int, dict[State, State]] = {
        i: {} for r in slice_ranges for i in r[:-1]
    }
    required_cols = dict.fromkeys([*series.partition, *series.order, "_opens", value])
    with cached(series.hot_rows(ordered_df).select(*required_cols)) as hot:

        def run_trials(trials: dict[int, State]) -> None:
            if trials := {
                i: state for i, state in trials.items() if state not in transitions[i]
            }:
                trial_df = _enforce_sort_order(
                    hot.filter(f"{SLICE} in ({', '.join(map(str, trials))})"), series
                )
                for slice_id, state in (
                    trials | _exit_states(trial_df, value, step, trials)
                ).items():
                    transitions[slice_id][trials[slice_id]] = state

        run_trials(dict.fromkeys(transitions, initial))
        run_trials(
            {
                i: transitions[i - 1][initial]
                for i in transitions
                if i - 1 in transitions
            }
        )
        initial_states = {slice_range[0]: initial for slice_range in slice_ranges}
        frontier = list(initial_states)
        while frontier := [
            slice_id for slice_id in frontier if slice_id in transitions
        ]:
            run_trials({slice_id: initial_states[slice_id] for slice_id in frontier})
            for index, slice_id in enumerate(frontier):
                while initial_states[slice_id] in transitions.get(slice_id, ()):
                    initial_states[slice_id + 1] = transitions[slice_id][
                        initial_states[slice_id]
                    ]
                    slice_id += 1
                frontier[index] = slice_id
    return initial_states


def _exit_states(
    hot: DataFrame, value: str, step: Step, trials: Mapping[int, State]
) -> dict[int, State]:
    """Scan slices from their `trials` states and return the final states, omitting empty slices."""

    def compute_final_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for _, _, latest_states in _scan_batches(batches, value, step, (), trials):
            states.update(latest_states)
        yield pa.record_batch(
            {
                "number": pa.array(list(states), pa.int64()),
                "state": pa.array(list(states.values()), pa.list_(pa.float64())),
            }
        )

    rows = hot.mapInArrow(
        compute_final_states, "number bigint, state array<double>"
    ).collect()
    return {slice_id: tuple(state) for slice_id, state in rows}
