"""Binary search in a sorted array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_first_index_above(
    value: Column,
    array: Column,
    max_length: int,
    bounds: tuple[Column, Column] | None = None,
) -> Column:
    """Return the index of the first element greater than `value`, or the end index if none is.

    With `bounds`, only the half-open range [start, end) is searched, and only that range needs to
    be sorted. Takes log2(`max_length`) steps per row.
    """
    start, end = bounds or (F.lit(0), F.lit(max_length))
    steps = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        can_advance = (next_index <= end) & (F.get(array, next_index - 1) <= value)
        return F.when(can_advance, next_index).otherwise(index)

    return F.aggregate(F.lit(steps), start, advance)
