"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_GROUP_BATCH_BYTES = 2 * 2**20


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Return an iterator of slices, one per run of equal values."""
    starts = find_run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in which every node points to its set's smallest node."""
    while len(left):
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into small batches, keeping each key's rows in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * _GROUP_BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            last_run_start = find_run_starts(chunk[key].to_numpy())[-1]
            if last_run_start or (pending and pending[0][key][0] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk[:last_run_start]])
                pending = []
            pending.append(chunk[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
