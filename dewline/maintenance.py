"""Telemetry table maintenance: backfill from the archive and small-file compaction.

Both jobs overwrite whole partitions and assume there are no concurrent writers to them.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import arrival_date
from dewline.operators.decoding import to_telemetry, with_arrival_partition
from dewline.session import get_shuffle_partitions
from dewline.sources.archive import read_archive
from dewline.sources.envelopes import filter_from_position
from dewline.sources.sinks import clustered, require_batch_table
from dewline.sources.telemetry import (
    PARTITION_COLUMNS,
    TelemetryTable,
    mark_backfilled,
    replace_hours,
)
from dewline.storage import Files, ScratchDirs, materialize, write_and_read

# Hashing spreads rows unevenly across files, so leave headroom below the per-file row limit.
_FILL_FACTOR = 0.9


def backfill(
    spark: SparkSession, archive: str, table: TelemetryTable, since: datetime
) -> None:
    """Rebuild hourly partitions from the archive, starting with the hour containing `since`.

    The job is idempotent and leaves earlier partitions untouched. If the table has a `loaded_by`
    column, it is set to 'backfill' on rebuilt rows. The job fails if any rebuilt hour's row count
    differs from its message count in the archive. Stop ingestion while it runs; on resuming,
    ingestion skips the backfilled messages.
    """
    first_hour = since.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
    messages = read_archive(spark, archive, first_hour)
    rebuilt = to_telemetry(messages).withColumn("loaded_by", F.lit("backfill"))
    columns = table.read(spark).columns
    mark_backfilled(messages, table)
    with clustered(rebuilt.select(columns), PARTITION_COLUMNS) as clustered_df:
        replace_hours(clustered_df, table)

    table_df = table.read(spark).filter(
        F.col("date_enqueued") >= arrival_date(F.lit(first_hour))
    )
    count_diffs = (
        filter_from_position(table_df, first_hour)
        .selectExpr(*PARTITION_COLUMNS, "1 as surplus")
        .union(with_arrival_partition(messages).selectExpr(*PARTITION_COLUMNS, "-1"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.expr("sum(surplus) as surplus"))
    )
    if mismatch := count_diffs.filter("surplus != 0").first():
        raise RuntimeError(f"The table does not match the archive: {mismatch.asDict()}")


def compact(
    spark: SparkSession,
    table: TelemetryTable,
    into: TelemetryTable | None = None,
    where: str | None = None,
    max_rows_per_file: int = 10_000_000,
    keep_repeats: bool = False,
) -> DataFrame:
    """Compact and deduplicate partitions, and return before/after statistics for each.

    `where` is a predicate on the partition columns that selects the partitions. Each is rewritten
    into about as few files as `max_rows_per_file` allows.

    With `into`, the output overwrites that table's partitions and `table` is only read. In that
    mode `keep_repeats` skips deduplication, preserving duplicates from redelivered messages.
    In-place compaction first stages the rows in a hidden directory under the table. If the job is
    interrupted while swapping partitions, the staged copy remains and the next run merges it back.
    """
    if keep_repeats and into in (None, table):
        raise ValueError(
            "Repeated rows can be kept only when compacting into another table"
        )
    fs = Files(spark)
    staging_root = f"{table.path}/_compaction"
    unmerged_dirs = [
        path
        for path in fs.glob(f"{staging_root}/*")
        if fs.exists(f"{path}/rows/_SUCCESS") and not fs.exists(f"{path}/merged.json")
    ]
    if unmerged_dirs and (where or into):
        raise RuntimeError(
            "A compaction was interrupted; compact the whole table in place first"
        )

    sources = [table.read(spark).filter(where or "true")]
    sources += [spark.read.parquet(f"{path}/rows") for path in unmerged_dirs]
    input_df = reduce(
        DataFrame.unionByName, (s.select("*", "_metadata.file_path") for s in sources)
    )
    stats_before = materialize(_partition_stats_before(input_df))
    output_df = (
        input_df.drop("file_path")
        if keep_repeats
        else input_df.drop("file_path").distinct()
    )

    if into and into != table:
        row_counts = stats_before.withColumnRenamed("rows_before", "count")
        _rewrite_partitions(output_df, into, row_counts, max_rows_per_file)
    else:
        require_batch_table(spark, table.path)
        scratch = ScratchDirs(spark, staging_root)
        staged_df = write_and_read(output_df, f"{scratch.make('copy')}/rows")
        _rewrite_partitions(
            staged_df,
            table,
            staged_df.groupBy(*PARTITION_COLUMNS).count(),
            max_rows_per_file,
        )
        scratch.discard()
    for path in unmerged_dirs:
        fs.write_json(
            f"{path}/merged.json", {"merged_at": datetime.now(UTC).isoformat()}
        )

    stats_after = _partition_stats_after(
        (into or table).read(spark).filter(where or "true")
    )
    metrics = (
        "rows_before",
        "rows_after",
        "devices",
        "last_time",
        "files_before",
        "files_after",
    )
    report = stats_before.join(stats_after, list(PARTITION_COLUMNS)).select(
        *PARTITION_COLUMNS, *metrics
    )
    return materialize(report)


def _partition_stats_before(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*PARTITION_COLUMNS, "file_path")
        .count()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.expr("sum(count) as rows_before"), F.expr("count(1) as files_before"))
    )


def _partition_stats_after(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*PARTITION_COLUMNS, "device_id", "_metadata.file_name")
        .agg(F.expr("count(1) as count"), F.expr("max(enqueued_time) as last_time"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(count) as rows_after"),
            F.expr("count(distinct device_id) as devices"),
            F.expr("max(last_time) as last_time"),
            F.expr("count(distinct file_name) as files_after"),
        )
    )


def _rewrite_partitions(
    df: DataFrame, table: TelemetryTable, row_counts: DataFrame, max_rows: int
) -> None:
    """Overwrite partitions, hashing rows across files so a skewed hour is written in parallel.

    The `count` column of `row_counts` holds each partition's row count, or an upper bound on it.
    """
    file_count = F.expr(f"ceil(count / {max_rows * _FILL_FACTOR}D)")
    num_tasks = get_shuffle_partitions(df.sparkSession)
    repartitioned_df = (
        df.join(row_counts, list(PARTITION_COLUMNS))
        .repartition(
            num_tasks, *PARTITION_COLUMNS, F.pmod(F.xxhash64(*df.columns), file_count)
        )
        .select(df.columns)
        .sortWithinPartitions(*PARTITION_COLUMNS, "device_id", "enqueued_time")
    )
    replace_hours(repartitioned_df, table, maxRecordsPerFile=max_rows)
