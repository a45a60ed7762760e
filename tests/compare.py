"""Helpers for comparing Spark results with expected tables, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the fleet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"create view {name} as from '{files}'")
        return connection.sql(sql).to_arrow_table()


def normalize_nans(values: Iterable) -> list:
    """Replace NaNs with a sentinel so that they compare equal."""
    return [(float, "nan") if value != value else value for value in values]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match.

    Doubles are compared with a tolerance of 1e-9, and null is distinct from NaN.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.schema.names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (a, e) for a, e in row_pairs if a[name] != e[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )
    for name in double_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
