"""Deterministic train/test splits."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_ROWS_TO_RANK = 10_000


def split(
    df: DataFrame, key: str, test_size: float = 0.25, seed: int = 0, exact: bool = True
) -> DataFrame:
    """Add `subset` ('test' or 'train') based on a seeded hash of the unique integer column `key`.

    If `exact`, the ceil(`test_size` * n) rows with the lowest hashes are held out. Otherwise each
    row is held out with probability `test_size`, and its assignment is stable as the table grows.
    The split is independent of row order and file layout, and the input rows are not shuffled.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    # On a single 64-bit input this hash is a permutation, so distinct keys never collide.
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    if exact:
        max_test_hash = _quantile(
            df.select(key_hash.alias("draw")), Fraction(str(test_size))
        )
    else:
        max_test_hash = F.lit(int(test_size * 2**_HASH_BITS) - 2 ** (_HASH_BITS - 1))
    return df.withColumn(
        "subset", F.when(key_hash <= max_test_hash, "test").otherwise("train")
    )


def _quantile(hashes: DataFrame, fraction: Fraction) -> Column:
    """Return the ceil(`fraction` * n)-th smallest hash using radix selection."""
    rank = None
    for shift in range(_HASH_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = F.shiftright("draw", shift)
        histogram = sorted(hashes.groupBy(prefix).count().collect())
        if not histogram:
            return F.lit(None)
        rank = rank or math.ceil(fraction * sum(count for _, count in histogram))
        for bucket, count in histogram:
            if rank <= count:
                hashes = hashes.filter(prefix == bucket)
                break
            rank -= count
        if count <= _MAX_ROWS_TO_RANK:
            break
    return F.lit(hashes.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0])
