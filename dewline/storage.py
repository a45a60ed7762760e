"""Utilities for directories and small files on the cluster's shared file system."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dewline.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="dewline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a table, view or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


class Files:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def resolve(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if `path` is a directory or does not exist."""
        fs, hadoop_path = self.resolve(path)
        return (
            fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None
        )

    def total_size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        fs, hadoop_path = self.resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self.resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.resolve(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, target: str) -> None:
        fs, hadoop_path = self.resolve(path)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not rename {path} to {target}")

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        fs, hadoop_path = self.resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


class ScratchDirs:
    """Tracks scratch directories created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._files = Files(spark)
        self._parent = parent_dir
        self._made: set[str] = set()

    def make(self, prefix: str) -> str:
        """Create a uniquely named directory and return its path."""
        path = f"{self._parent}/{unique_name(prefix)}"
        self._files.make_folder(path)
        self._made.add(path)
        return path

    def discard(self, keep: Collection[str] = ()) -> None:
        """Delete the directories created so far, except those in `keep`."""
        for path in self._made.difference(keep):
            fs, hadoop_path = self._files.resolve(path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)
