"""Small test corpora and reference implementations for computing expected operator results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dewline.bounded import create_local_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row doc id key words lines gone ranks draw sieve_hash a.b given:text".split()
)

_SYLLABLES = "ba ne ri to lu mas der kin vo sha pel gu ton ia fre zo".split()
_SHORT_WORDS = "the of and to in a is it on as".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate synthetic text with one sentence per line."""
    lines = []
    for _ in range(num_sentences):
        tokens = words(rng, rng.randint(5, 10)) + rng.sample(_SHORT_WORDS, 4)
        rng.shuffle(tokens)
        lines.append(" ".join(tokens).capitalize() + ".")
    return "\n".join(lines)


def create_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(table: pa.Table) -> None:
    assert {
        value for name in COLLIDING_COLUMNS for value in table[name].to_pylist()
    } == {"mine"}


def to_row_counter(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return a Counter of row tuples. List values are also converted to tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*values, strict=True)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        to_row_counter(
            pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns
        ).elements()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.sql(f"create view {name} as from '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_no_python_udf_or_cartesian(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Pandas", "InArrow", "Cartesian")
    )
