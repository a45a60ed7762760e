"""Tests for ingestion, archiving and telemetry table maintenance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dewline import maintenance
from dewline.bounded import create_local_dataframe
from dewline.maintenance import backfill, compact
from dewline.operators.charts import select_device
from dewline.operators.decoding import (
    TELEMETRY_COLUMNS,
    to_telemetry,
    with_device_id,
    with_arrival_partition,
)
from dewline.plans.ingestion_sql import TELEMETRY_ROWS
from dewline.schemas import ENVELOPE_SCHEMA
from dewline.sources.archive import archive_raw, read_archive
from dewline.sources.envelopes import (
    EARLIEST_OFFSET,
    LogSource,
    from_hub_connector,
    filter_from_position,
    read_envelopes,
)
from dewline.sources.quarantine import write_validated
from dewline.sources.tables import FleetReader
from dewline.sources.telemetry import PARTITION_COLUMNS, TelemetryTable, write_telemetry
from dewline.storage import Files
from dewline.streaming.ingest import (
    Inspection,
    filter_after_log_end,
    ingest,
    run_ingest,
)
from tests.builders import (
    StreamingInputDir,
    make_arrow_table,
    at,
    make_envelope,
    delete_last_commit,
    split_table,
    read_table,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def table(tmp_path):
    return TelemetryTable.inside(str(tmp_path))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputDir(spark, tmp_path / "log")


@pytest.fixture
def log(spark, odd_dir):
    return FleetReader(spark, odd_dir).table("hub_messages")


def list_data_files(table, pattern="date_enqueued=*"):
    return set(Path(table.path).glob(f"{pattern}/hour_enqueued=*/*.parquet"))


def test_ingest_is_exactly_once_across_crashes_and_reruns(
    spark, odd_dir, inbox, table, checkpoint
):
    for batch in split_table(read_table(odd_dir, "hub_messages"), 3):
        run_ingest(inbox.deliver(batch), table, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    for _ in range(2):
        run_ingest(inbox.stream(), table, checkpoint).awaitTermination()
    assert_same_rows(
        table.read(spark).select(*TELEMETRY_COLUMNS), run_sql(TELEMETRY_ROWS, odd_dir)
    )
    assert list_data_files(table) and spark.table("live_telemetry").isStreaming


def test_debug_query_inspects_running_stream_without_persisting(
    spark, inbox, table, checkpoint
):
    debug_query = Inspection(
        "hottest", "select max(temperature) as degrees from live_telemetry"
    )
    query = run_ingest(
        inbox.stream(), table, checkpoint, debug_query, every="100 milliseconds"
    )
    try:
        for offset, degrees in enumerate([21, 35]):
            inbox.deliver(
                make_arrow_table(
                    "hub_messages", [make_envelope(offset, {"temperature": degrees})]
                )
            )
            query.processAllAvailable()
            assert spark.sql("select degrees from hottest").first().degrees == degrees
    finally:
        query.stop()
    assert not (spark.catalog.tableExists(table.name) or Path(checkpoint).exists())


def test_messages_arriving_between_runs_are_not_skipped(
    spark, inbox, table, checkpoint
):
    for offset in (5, 6, 7):
        stream = inbox.deliver(
            make_arrow_table(
                "hub_messages", [make_envelope(offset, {"humidity": offset})]
            )
        )
        new_messages = filter_after_log_end(
            stream, read_envelopes(spark, str(inbox.folder)), checkpoint
        )
        run_ingest(
            new_messages, table, checkpoint, with_message_id=False
        ).awaitTermination()
    assert sorted(row.humidity for row in table.read(spark).collect()) == [6, 7]


def test_filters_messages_by_starting_position(spark):
    rows = [make_envelope(i, None, i, "odd" if i % 2 else "even") for i in range(4)]
    messages = with_device_id(create_local_dataframe(spark, rows, ENVELOPE_SCHEMA))
    for actual, expected in [
        (filter_from_position(messages, EARLIEST_OFFSET), [0, 1, 2, 3]),
        (filter_from_position(messages, 2), [2, 3]),
        (filter_from_position(messages, at(1), inclusive=False), [2, 3]),
        (filter_from_position(messages, {0: 3}), [3]),
        (filter_from_position(messages, {1: 3}), [0, 1, 2, 3]),
        (select_device(messages, "odd", since=at(2)), [3]),
    ]:
        assert [row.log_offset for row in actual.collect()] == expected


def test_converts_connector_rows_to_envelopes(log):
    events = log.withColumns(
        {name: F.col(name).cast("string") for name in log.columns[:2]}
    ).toDF(
        "offset",
        "partition",
        "enqueuedTime",
        "partitionKey",
        "body",
        "properties",
        "systemProperties",
    )
    assert from_hub_connector(events).toArrow().equals(log.toArrow())


def test_archive_round_trip_preserves_messages(
    spark, odd_dir, log, inbox, tmp_path, checkpoint
):
    archive_path = str(tmp_path / "archive")
    for batch in split_table(read_table(odd_dir, "hub_messages"), 2):
        archive_raw(inbox.deliver(batch), archive_path, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    archive_raw(inbox.stream(), archive_path, checkpoint).awaitTermination()
    archived = read_archive(spark, archive_path)
    assert archived.sort("log_offset").collect() == log.sort("log_offset").collect()
    assert {path.read_bytes()[:3] for path in Path(archive_path).glob("*/*.avro")} == {
        b"Obj"
    }


def test_quarantine_preserves_original_bytes(spark, log, tmp_path):
    write_validated(log, f"{tmp_path}/out")
    valid_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/outcome={outcome}")
        for outcome in ("valid", "rejected")
    )
    invalid_df = log.join(valid_df, "log_offset", "anti")
    assert_same_rows(
        rejected_df.select("log_offset", "body"),
        invalid_df.select("log_offset", "body"),
    )


def test_backfill_fills_later_partitions_and_preserves_earlier_files(
    spark, odd_dir, log, table, tmp_path
):
    archive_path = str(tmp_path / "archive")
    archive_raw(log, archive_path)
    write_telemetry(
        to_telemetry(log.filter(F.col("enqueued_time") < at(86400 + 200))), table
    )
    earlier_files = list_data_files(table, "date_enqueued=2024-02-2[78]")
    for _ in range(2):
        backfill(spark, archive_path, table, since=at(86400 + 100))
        actual = table.read(spark).select(*TELEMETRY_COLUMNS)
        assert_same_rows(actual, run_sql(TELEMETRY_ROWS, odd_dir))
    assert earlier_files and earlier_files <= list_data_files(table)


def test_backfill_raises_when_hour_is_missing_from_archive(spark, log, table, tmp_path):
    archive_raw(log.filter(F.col("enqueued_time") < at(172800)), f"{tmp_path}/archive")
    write_telemetry(to_telemetry(log), table)
    with pytest.raises(RuntimeError, match="archive"):
        backfill(spark, f"{tmp_path}/archive", table, since=at(86400))
    assert table.read(spark).count() == log.count()


@pytest.fixture
def history(spark, odd_dir, table):
    """Write the telemetry history to the table twice and return all written rows."""
    df = with_arrival_partition(FleetReader(spark, odd_dir).table("telemetry_history"))
    write_telemetry(df, table)
    write_telemetry(df, table)
    return df.unionAll(df)


def test_compaction_deduplicates_into_one_file_per_partition(spark, table, history):
    def aggregate_by_partition(df, *agg_exprs):
        return df.groupBy(*PARTITION_COLUMNS).agg(*map(F.expr, agg_exprs))

    stats_after = aggregate_by_partition(
        history.distinct(),
        "count(1) as rows_after",
        "count(distinct device_id) as devices",
        "max(enqueued_time) as last_time",
    )
    expected = aggregate_by_partition(history, "count(1) as rows_before").join(
        stats_after, list(PARTITION_COLUMNS)
    )
    report = compact(spark, table)
    assert_same_rows(
        report, expected.selectExpr("*", "2L as files_before", "1L as files_after")
    )
    assert len(list_data_files(table)) == report.count()
    assert compact(spark, table).filter("rows_before != rows_after").isEmpty()
    assert_same_rows(table.read(spark), history.distinct())


def test_compaction_respects_partition_filter_and_max_rows_per_file(
    spark, table, history
):
    untouched_files = list_data_files(table, "date_enqueued=2024-02-2[79]")
    compact(spark, table, where="date_enqueued = '2024-02-28'", max_rows_per_file=60)
    assert untouched_files <= list_data_files(table)
    rewritten_files = list_data_files(table, "date_enqueued=2024-02-28")
    assert max(pq.read_metadata(path).num_rows for path in rewritten_files) <= 60
    assert_same_rows(table.read(spark).distinct(), history.distinct())


def test_compaction_recovers_from_failed_swap_without_data_loss(
    spark, table, history, monkeypatch
):
    def failing_replace_hours(df, target, **options):
        for path in list_data_files(table, "date_enqueued=2024-02-28"):
            path.unlink()
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(maintenance, "replace_hours", failing_replace_hours)
        compact(spark, table)
    appended_df = history.limit(1).withColumn("device_id", F.lit("appended meanwhile"))
    write_telemetry(appended_df, table)

    compact(spark, table)
    assert_same_rows(table.read(spark), history.distinct().unionAll(appended_df))
    assert compact(spark, table).filter("rows_before != rows_after").isEmpty()


def test_compacts_streamed_table_with_or_without_deduplication(
    spark, odd_dir, inbox, table, checkpoint, tmp_path
):
    stream = inbox.deliver(read_table(odd_dir, "hub_messages"))
    run_ingest(stream, table, checkpoint).awaitTermination()
    curated_table = TelemetryTable.inside(f"{tmp_path}/curated")
    compact(spark, table, curated_table, where="hour_enqueued = 0")
    compact(spark, table, curated_table, keep_repeats=True)
    compact(spark, table)
    for output_table, projection in [(curated_table, "*"), (table, "distinct *")]:
        expected = run_sql(f"select {projection} from ({TELEMETRY_ROWS})", odd_dir)
        assert_same_rows(output_table.read(spark).select(*TELEMETRY_COLUMNS), expected)


@pytest.mark.parametrize("repair", [False, True])
def test_stream_resumes_after_failed_rename_with_or_without_backfill(
    spark, odd_dir, inbox, table, checkpoint, tmp_path, monkeypatch, repair
):
    first, second, third, fourth = split_table(read_table(odd_dir, "hub_messages"), 4)
    run_ingest(inbox.deliver(first), table, checkpoint).awaitTermination()
    original_rename = Files.rename

    def failing_rename(fs, path, target):
        if "date_enqueued=2024-02-29" in target:
            raise OSError("made up for the test")
        original_rename(fs, path, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "rename", failing_rename)
        run_ingest(inbox.deliver(second), table, checkpoint).awaitTermination()
    inbox.deliver(third)
    if repair:
        archive_raw(read_envelopes(spark, str(inbox.folder)), f"{tmp_path}/archive")
        backfill(spark, f"{tmp_path}/archive", table, since=at(86400))
    run_ingest(inbox.deliver(fourth), table, checkpoint).awaitTermination()
    assert_same_rows(
        table.read(spark).select(*TELEMETRY_COLUMNS), run_sql(TELEMETRY_ROWS, odd_dir)
    )


def test_reads_backlog_from_offset_in_batches(spark, inbox, table, checkpoint, capsys):
    for offset in range(8, 12):
        inbox.deliver(
            make_arrow_table(
                "hub_messages", [make_envelope(offset, {"humidity": offset + 0.5})]
            )
        )
    source = LogSource(str(inbox.folder), batch_bound=2)
    debug_query = Inspection(echo=True)
    query = ingest(spark, source, table, checkpoint, start=9, debug=debug_query)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1 and "11.5" in capsys.readouterr().out
    debug_rows = spark.table(debug_query.name).collect()
    assert sorted(row.humidity for row in debug_rows) == [9.5, 10.5, 11.5]
