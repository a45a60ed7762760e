"""SparkSession creation and configuration, with defaults tuned for the project's jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, key) to the original value followed by overrides from active `setting` blocks.
_OVERRIDES: dict[tuple[SparkSession, str], list[str]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("dewline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions, accounting for AQE's initial count."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), int(aqe_partitions or 0)
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Streams started in the block keep it until they stop.

    Blocks may overlap across threads; the last one to exit restores the original value.
    """
    with _OVERRIDES_LOCK:
        values = _OVERRIDES.setdefault((spark, key), [spark.conf.get(key)])
        spark.conf.set(key, value)
        values.append(value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values[values.index(value, 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _OVERRIDES[spark, key]
