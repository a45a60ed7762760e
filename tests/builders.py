"""Helpers for building small test tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.bounded import create_local_dataframe
from dewline.protocol import DEVICE_PROPERTY
from dewline.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from dewline.sources.envelopes import stream_files

START_TIME = datetime(2024, 2, 28, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_envelope(
    offset: int, body: dict | str | bytes | None, seconds: float = 0, device="d"
) -> tuple:
    """Build an envelope row in partition 0 of the log."""
    body = json.dumps(body) if isinstance(body, dict) else body
    body = body.encode() if isinstance(body, str) else body
    return offset, 0, at(seconds), None, body, None, [(DEVICE_PROPERTY, device)]


def make_log_df(spark: SparkSession, *bodies: dict | str | bytes | None) -> DataFrame:
    return create_local_dataframe(
        spark,
        [make_envelope(i, body) for i, body in enumerate(bodies)],
        ENVELOPE_SCHEMA,
    )


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all fleet tables as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str, *sort_columns: str) -> pa.Table:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return (
        table.sort_by([(column, "ascending") for column in sort_columns])
        if sort_columns
        else table
    )


def collect_as_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples. Unlike `collect()`, this keeps timestamps timezone-aware."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def split_table(table: pa.Table, num_chunks: int) -> list[pa.Table]:
    """Split into consecutive chunks by row count, so ties and duplicates may span chunks."""
    chunk_size = -(-table.num_rows // num_chunks)
    return [
        table.slice(start, chunk_size) for start in range(0, table.num_rows, chunk_size)
    ]


class StreamingInputDir:
    """A file source directory that a test adds files to while a job streams from it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: str | StructType = ENVELOPE_SCHEMA,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, table: pa.Table) -> DataFrame:
        """Write `table` to a new file and return a streaming DataFrame over all files."""
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir())):04}.parquet"
        )
        return self.stream()

    def stream(self, **options) -> DataFrame:
        return stream_files(self.spark, str(self.folder), self.schema, **options)


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
