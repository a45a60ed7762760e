"""Stateful jobs match their batch results regardless of batch boundaries, restarts and failures."""

from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from dewline.operators.asof import MERGED_ORDER
from dewline.operators.commands import build_device_events
from dewline.operators.slicing import plan_tasks
from dewline.plans import ingestion_sql, live_sql
from dewline.schemas import ARRIVAL_ORDER, TABLE_SCHEMAS
from dewline.sources.tables import FleetReader
from dewline.storage import cached, materialize
from dewline.streaming import per_device, resends
from dewline.streaming.dashboard import LiveCounts, LiveDeviceCharts, LiveFeed
from dewline.streaming.merges import DeviceState, ReadingHours
from dewline.streaming.per_device import (
    AlertTransitions,
    LateReadings,
    LiveCommandFilter,
)
from dewline.streaming.replay import StreamReplay
from dewline.streaming.resends import DropResends
from dewline.streaming.responses import CommandResponses, union_commands_and_messages
from dewline.streaming.state import Snapshots
from dewline.streaming.windows import DeviceSessions, SiteWindows
from tests.builders import (
    StreamingInputDir,
    make_arrow_table,
    at,
    make_envelope,
    delete_last_commit,
    split_table,
    read_table,
    collect_as_tuples,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def fleet(spark, odd_dir):
    return FleetReader(spark, odd_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputDir(spark, tmp_path / "log")


@pytest.fixture
def in_order(odd_dir):
    return read_table(odd_dir, "hub_messages", *ARRIVAL_ORDER)


@pytest.fixture
def in_any_order(odd_dir):
    return read_table(odd_dir, "hub_messages")


def stream_table_with_replay(job, input_dir, table):
    """Stream the table in three parts, adding an empty batch and a replay of the second part."""
    first, second, third = split_table(table, 3)
    job.catch_up(input_dir.deliver(first))
    job.catch_up(input_dir.deliver(table.slice(0, 0)))
    job.catch_up(input_dir.deliver(second))
    delete_last_commit(job.checkpoint)
    job.catch_up(input_dir.stream())
    return job.catch_up(input_dir.deliver(third))


def process_messages(job, input_dir, *envelopes):
    return job.catch_up(input_dir.deliver(make_arrow_table("hub_messages", envelopes)))


def lose_the_connection(*arguments, **options):
    raise OSError("made up for the test")


def assert_matches_sql(df, sql, fleet):
    expected = run_sql(sql, fleet.folder)
    assert_same_rows(df.select(expected.schema.names), expected)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LiveCounts, live_sql.MESSAGE_TOTALS),
        (LiveFeed, live_sql.LAST_POINTS),
        (LiveDeviceCharts, live_sql.LAST_POINTS_PER_DEVICE),
    ],
    ids=["counts", "feed", "charts"],
)
def test_dashboard_jobs_accept_out_of_order_batches(
    spark, fleet, inbox, in_any_order, kind, sql
):
    assert_matches_sql(
        stream_table_with_replay(kind.in_new_folder(spark), inbox, in_any_order).read(),
        sql,
        fleet,
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (DropResends, live_sql.DEDUPLICATED_MESSAGES),
        (LateReadings, live_sql.LATE_READINGS),
        (AlertTransitions, live_sql.ALERT_TRANSITIONS),
    ],
    ids=["resends", "late", "alerts"],
)
def test_ordered_jobs_keep_state_across_batches(
    spark, fleet, inbox, in_order, either_way, kind, sql
):
    assert_matches_sql(
        stream_table_with_replay(kind.in_new_folder(spark), inbox, in_order).read(),
        sql,
        fleet,
    )


def test_restart_completes_partially_written_batch(
    spark, fleet, inbox, in_order, monkeypatch
):
    job = LateReadings.in_new_folder(spark)
    first, second = split_table(in_order, 2)
    job.catch_up(inbox.deliver(first))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshots, "write", lose_the_connection)
        job.catch_up(inbox.deliver(second))
    written_files = Path(job.target).glob("batch_id=1/*/*.parquet")
    max(written_files, key=lambda path: path.stat().st_size).unlink()

    restarted_job = LateReadings(spark, job.target, job.checkpoint).catch_up(
        inbox.stream()
    )
    assert_matches_sql(restarted_job.read(), live_sql.LATE_READINGS, fleet)


def test_merge_recovers_from_failed_partition_replacement(
    spark, fleet, inbox, in_any_order, monkeypatch
):
    job = ReadingHours.in_new_folder(spark, registry=fleet.table("device_registry"))
    first, second = split_table(in_any_order, 2)
    job.catch_up(inbox.deliver(first))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("dewline.streaming.jobs.replace_partitions", lose_the_connection)
        job.catch_up(inbox.deliver(second))
    next(Path(job.target).glob("day=2024-02-28/hour=0/*.parquet")).unlink()
    assert_matches_sql(
        job.catch_up(inbox.stream()).read(), ingestion_sql.HOURS_BY_READING_TIME, fleet
    )


def test_device_state_bootstrap_and_merge_are_idempotent(
    spark, fleet, inbox, in_any_order
):
    history_df = fleet.table("telemetry_history")
    job = stream_table_with_replay(
        DeviceState.in_new_folder(spark).begin_with(history_df), inbox, in_any_order
    )
    assert_matches_sql(
        job.begin_with(history_df).read(), ingestion_sql.DEVICE_STATE, fleet
    )


def test_late_readings_update_past_hourly_summaries(spark, fleet, inbox, in_any_order):
    job = ReadingHours.in_new_folder(spark, registry=fleet.table("device_registry"))
    assert_matches_sql(
        stream_table_with_replay(job, inbox, in_any_order).read(),
        ingestion_sql.HOURS_BY_READING_TIME,
        fleet,
    )


def test_merge_rewrites_only_affected_partitions(spark, fleet, inbox):
    job = ReadingHours.in_new_folder(spark, registry=fleet.table("device_registry"))
    first_hour_files = set(
        process_messages(job, inbox, make_envelope(0, {"temperature": 20}))
        .read()
        .inputFiles()
    )
    assert first_hour_files < set(
        process_messages(job, inbox, make_envelope(1, {"temperature": 21}, 3600))
        .read()
        .inputFiles()
    )


def test_site_windows(spark, fleet, inbox, in_order):
    job = SiteWindows.in_new_folder(spark, registry=fleet.table("device_registry"))
    stream_table_with_replay(job, inbox, in_order)
    assert 0 < job.still_open().count() < job.read().count()
    assert_matches_sql(
        job.read().unionByName(job.still_open()), live_sql.SITE_WINDOWS, fleet
    )


def test_sessions(spark, fleet, inbox, in_order):
    job = stream_table_with_replay(DeviceSessions.in_new_folder(spark), inbox, in_order)
    assert_matches_sql(
        job.read().unionByName(job.still_open()), live_sql.DEVICE_SESSIONS, fleet
    )


def test_session_gap_boundary_is_inclusive(spark, inbox):
    job = DeviceSessions.in_new_folder(spark)
    process_messages(
        job,
        inbox,
        make_envelope(0, None, 0),
        make_envelope(1, None, 300),
        make_envelope(2, None, 600, "other"),
    )
    process_messages(
        job,
        inbox,
        make_envelope(3, None, 600),
        make_envelope(4, None, 900.000001),
        make_envelope(5, None, 1000),
    )
    assert ("d", at(0), at(600), 3) in collect_as_tuples(job.read())
    assert collect_as_tuples(job.still_open()) == [("d", at(900.000001), at(1000), 2)]


def test_duplicates_refresh_ttl_and_expired_state_is_evicted(spark, inbox):
    job = DropResends.in_new_folder(spark)
    process_messages(
        job, inbox, make_envelope(0, "same", 0), make_envelope(1, "other", 7200)
    )
    process_messages(job, inbox, make_envelope(2, "same", 7200))
    process_messages(
        job,
        inbox,
        make_envelope(3, "same", 14400),
        make_envelope(4, "same", 21600.000001),
    )
    deduplicated_df = job.read().select("log_offset", "body")
    assert sorted(collect_as_tuples(deduplicated_df)) == [
        (0, b"same"),
        (1, b"other"),
        (4, b"same"),
    ]
    assert job.state.latest().rows.count() == 1


def test_deduplication_does_not_cache_message_bodies(spark, inbox, monkeypatch):
    cached_bytes = []

    def spy_cached(df):
        cached_bytes.append(df.toArrow().nbytes)
        return cached(df)

    monkeypatch.setattr(resends, "cached", spy_cached)
    bodies = [b"%04d" % n * 1000 for n in range(50)]
    messages = [make_envelope(n, body, n) for n, body in enumerate(bodies * 2)]
    job = DropResends.in_new_folder(spark)
    process_messages(
        process_messages(job, inbox, *messages[:75]), inbox, *messages[75:]
    )
    assert sorted(collect_as_tuples(job.read().select("log_offset", "body"))) == list(
        enumerate(bodies)
    )
    assert 0 < sum(cached_bytes) < 100 * len(messages)


def test_deduplication_joins_state_only_for_messages_within_ttl(
    spark, inbox, monkeypatch
):
    df_class, lookup_counts = type(spark.range(0)), []

    def spy_join(df, other, *arguments, join=df_class.join):
        lookup_counts.append(other.count())
        return join(df, other, *arguments)

    job = process_messages(
        DropResends.in_new_folder(spark),
        inbox,
        make_envelope(0, "a"),
        make_envelope(1, "b"),
    )
    messages_after_ttl = [make_envelope(n, str(n), 8000 + n) for n in range(4, 50)]
    monkeypatch.setattr(df_class, "join", spy_join)
    process_messages(
        job,
        inbox,
        make_envelope(2, "a", 7200),
        make_envelope(3, "b", 7200.000001),
        *messages_after_ttl,
    )
    assert sorted(job.read().toArrow()["log_offset"].to_pylist()) == [
        0,
        1,
        *range(3, 50),
    ]
    assert lookup_counts == [1]


def test_deduplication_plans_tasks_without_separate_count(spark, inbox):
    df_class = type(spark.range(0))
    messages = [make_envelope(n, "same", n) for n in range(5)]
    with (
        mock.patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as mock_count,
        mock.patch(
            "dewline.operators.series.plan_tasks", wraps=plan_tasks
        ) as mock_plan_tasks,
    ):
        job = process_messages(DropResends.in_new_folder(spark), inbox, *messages)
    mock_count.assert_not_called()
    mock_plan_tasks.assert_called_once_with(mock.ANY, len(messages))
    assert collect_as_tuples(job.read().select("log_offset")) == [(0,)]


def test_deduplication_handles_nulls_repeated_rows_and_empty_batches(spark, inbox):
    def make_null_time_envelope(offset):
        return offset, 0, None, *make_envelope(offset, "same")[3:]

    job = process_messages(DropResends.in_new_folder(spark), inbox)
    process_messages(job, inbox, make_null_time_envelope(0))
    process_messages(
        job, inbox, *[make_envelope(1, None, 0, None), make_envelope(2, "same", 0)] * 2
    )
    process_messages(job, inbox)
    duplicates = [
        make_envelope(2, "same", 0),
        make_null_time_envelope(3),
        make_envelope(4, None, 7200, None),
    ]
    process_messages(
        job,
        inbox,
        *duplicates,
        make_envelope(5, "", 7200, None),
        make_envelope(6, None, 14400, None),
    )
    assert sorted(job.read().toArrow()["log_offset"].to_pylist()) == [0, 1, 2, 3, 5]


def build_alternating_runs(*run_lengths):
    """Build messages for one device with alternating runs of high and normal temperatures."""
    temperatures = [
        31 - run % 2 for run, length in enumerate(run_lengths) for _ in range(length)
    ]
    return [
        make_envelope(n, {"temperature": value}, n)
        for n, value in enumerate(temperatures)
    ]


def test_alerts_for_hot_key_do_not_reread_state_at_every_step(
    spark, inbox, hot_keys, monkeypatch
):
    files_per_step = []

    def spy_materialize(df):
        files_per_step.append(df.inputFiles())
        return materialize(df)

    messages = build_alternating_runs(150, 150)
    job = process_messages(AlertTransitions.in_new_folder(spark), inbox, *messages[:2])
    monkeypatch.setattr("dewline.operators.series.materialize", spy_materialize)
    transitions_df = (
        process_messages(job, inbox, *messages[2:])
        .read()
        .select("log_offset", "transition")
    )
    assert sorted(collect_as_tuples(transitions_df)) == [
        (2, "raised"),
        (152, "cleared"),
    ]
    assert files_per_step and not any(files_per_step)


def test_alerts_cache_only_result_rows_needed_for_output_or_state(
    spark, inbox, monkeypatch
):
    cached_row_counts = []

    def spy_cached(df):
        cached_row_counts.append(df.count())
        return cached(df)

    monkeypatch.setattr(per_device, "cached", spy_cached)
    messages = build_alternating_runs(3, *[2] * 49)
    job = process_messages(AlertTransitions.in_new_folder(spark), inbox, *messages)
    assert collect_as_tuples(job.read().select("log_offset", "transition")) == [
        (2, "raised")
    ]
    assert job.state.latest().rows.first().state == (False, 2, True)
    assert cached_row_counts == [len(messages), 2]


@pytest.mark.parametrize(
    ("confirmations", "offsets"),
    [(1, [0, 200, 202, 203, 206, 210, 215]), (3, [2, 205, 208, 212, 217]), (30, [29])],
)
def test_alerts_track_run_lengths_across_slices_batches_and_malformed_rows(
    spark, inbox, either_way, confirmations, offsets
):
    messages = build_alternating_runs(200, 2, 1, 3, 4, 5, 385)
    # The malformed message bodies are synthetic test data.
    malformed_messages = [
        make_envelope(1000, None, 203.5),
        make_envelope(1001, '{"temperature": NaN}', 206.5),
        make_envelope(1002, '{"temperature": 3', 207.5),
        make_envelope(1003, {"temperature": 40}, 210.5, None),
    ]
    job = AlertTransitions.in_new_folder(spark, confirmations=confirmations)
    process_messages(process_messages(job, inbox, *messages[:2]), inbox)
    process_messages(job, inbox, *messages[1:], *messages[195:220], *malformed_messages)
    assert sorted(job.read().toArrow()["log_offset"].to_pylist()) == offsets
    _, state = max(job.state.latest().rows.select("position", "state").collect())
    assert state == (True, 385, True)


def test_command_filter_deduplicates_rows_across_batch_boundary(
    spark, fleet, tmp_path, either_way
):
    events_df = build_device_events(
        fleet.table("sensor_reads"), fleet.table("device_commands")
    )
    input_dir = StreamingInputDir(spark, tmp_path / "events", events_df.schema)
    job = LiveCommandFilter.in_new_folder(spark)
    first, second = split_table(events_df.orderBy(*MERGED_ORDER).toArrow(), 2)
    last_index_by_device = {
        device: i for i, device in enumerate(first["device_id"].to_pylist())
    }
    job.catch_up(input_dir.deliver(first))
    delete_last_commit(job.checkpoint)
    job.catch_up(input_dir.stream())
    job.catch_up(
        input_dir.deliver(
            pa.concat_tables([second, first.take(list(last_index_by_device.values()))])
        )
    )
    assert_matches_sql(job.read(), live_sql.NUMBERED_READS, fleet)


@pytest.mark.parametrize("pace", ["cccmmm", "mmmccc", "cmmccm"])
def test_responses_are_independent_of_stream_interleaving(
    spark, fleet, inbox, in_order, tmp_path, pace
):
    commands_dir = StreamingInputDir(
        spark, tmp_path / "commands", TABLE_SCHEMAS["device_commands"]
    )
    pending_by_source = {
        "c": (
            commands_dir,
            split_table(
                read_table(fleet.folder, "device_commands", "enqueued_time"), 3
            ),
        ),
        "m": (inbox, split_table(in_order, 3)),
    }
    job = CommandResponses.in_new_folder(spark)
    for source in pace:
        input_dir, batches = pending_by_source[source]
        input_dir.deliver(batches.pop(0))
        job.catch_up(union_commands_and_messages(commands_dir.stream(), inbox.stream()))
    assert_matches_sql(
        job.read().unionByName(job.still_open()), live_sql.COMMAND_RESPONSES, fleet
    )
    assert job.state.latest().rows.count() < 40


def test_changed_since_returns_only_charts_with_new_points(spark, inbox):
    point = {"timestamp": "2024-02-28 00:00:00", "temperature": 1, "humidity": 2}
    job = LiveDeviceCharts.in_new_folder(spark, n=2)
    process_messages(
        job,
        inbox,
        *(make_envelope(i, point, i, device) for i, device in enumerate("aab")),
    )
    process_messages(job, inbox, make_envelope(3, point, 3, "a"))
    changed_df = job.changed_since(0).select("device_id", "slot", "log_offset")
    assert sorted(changed_df.collect()) == [("a", 1, 1), ("a", 2, 3)]


def test_feed_finds_latest_points_among_many_unplottable_messages(spark, inbox):
    point = {"timestamp": "2024-02-28 00:00:00", "temperature": 1, "humidity": 2}
    messages = [
        make_envelope(i, point if i in (0, 1, 2999) else "{}", i) for i in range(3000)
    ]
    job = process_messages(LiveFeed.in_new_folder(spark, n=2), inbox, *messages)
    assert sorted(job.read().select("slot", "log_offset").collect()) == [
        (1, 1),
        (2, 2999),
    ]


def test_feed_counts_unplottable_messages(spark, inbox):
    job = process_messages(
        LiveFeed.in_new_folder(spark),
        inbox,
        make_envelope(0, None),
        make_envelope(1, "{}"),
    )
    assert job.read().isEmpty() and job.received() == 2


def test_merge_into_existing_table_rejects_new_checkpoint(spark, inbox, tmp_path):
    job = DeviceState.in_new_folder(spark)
    process_messages(
        process_messages(job, inbox, make_envelope(0, None)),
        inbox,
        make_envelope(1, None),
    )
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        DeviceState(spark, job.target, f"{tmp_path}/fresh").catch_up(inbox.stream())


def test_replay_delivers_rows_exactly_once_in_time_order(fleet):
    messages_df = fleet.table("hub_messages").select("enqueued_time", "log_offset")
    replay = StreamReplay.evenly(messages_df, min_periods=4)
    expected_rows = sorted(collect_as_tuples(messages_df))
    row_counts = [0]
    for _ in replay:
        delivered_rows = sorted(collect_as_tuples(replay.arrived()))
        assert (
            len(delivered_rows) > row_counts[-1]
            and delivered_rows == expected_rows[: len(delivered_rows)]
        )
        row_counts.append(len(delivered_rows))
    assert len(row_counts) == 5 and row_counts[-1] == len(expected_rows)


POINT = {"timestamp": "2024-02-28 00:00:00", "temperature": 31, "humidity": 2}


def count_rows_per_segment(job):
    segment_paths = (
        f"{job.state.path}/{segment.name}/rows"
        for segment in job.state.latest().segments
    )
    return [job.spark.read.parquet(path).count() for path in segment_paths]


def test_sessions_and_windows_handle_pre_epoch_timestamps(spark, fleet, inbox):
    pre_epoch_offset = (
        datetime(1969, 12, 31, 23, 50, tzinfo=UTC) - at(0)
    ).total_seconds()
    sessions_job = DeviceSessions.in_new_folder(spark)
    process_messages(
        sessions_job,
        inbox,
        make_envelope(0, POINT, pre_epoch_offset),
        make_envelope(1, POINT),
    )
    assert collect_as_tuples(sessions_job.read()) == [
        ("d", at(pre_epoch_offset), at(pre_epoch_offset), 1)
    ]
    windows_job = SiteWindows.in_new_folder(
        spark, registry=fleet.table("device_registry")
    )
    closed_windows_df = (
        windows_job.catch_up(inbox.stream()).read().select("window_start", "readings")
    )
    assert sorted(collect_as_tuples(closed_windows_df)) == [
        (at(pre_epoch_offset - 300), 1),
        (at(pre_epoch_offset), 1),
    ]


@pytest.mark.parametrize("kind", [DeviceSessions, AlertTransitions, DropResends])
def test_out_of_order_batch_fails_before_write(spark, inbox, kind):
    job = process_messages(
        kind.in_new_folder(spark), inbox, make_envelope(0, POINT, 1000)
    )
    paths_before = set(Path(job.target).iterdir())
    with pytest.raises(StreamingQueryException, match="out of order"):
        process_messages(job, inbox, make_envelope(1, POINT, 0))
    assert set(Path(job.target).iterdir()) == paths_before


def test_out_of_order_reading_within_hot_key_run_fails_job(spark, inbox, hot_keys):
    messages = build_alternating_runs(400)
    job = process_messages(AlertTransitions.in_new_folder(spark), inbox, messages[6])
    with pytest.raises(StreamingQueryException, match="out of order"):
        process_messages(job, inbox, *messages[5:])


@pytest.mark.parametrize(
    "kind", [DropResends, LateReadings, LiveCounts, LiveDeviceCharts]
)
def test_small_batch_writes_only_updated_state(spark, inbox, kind):
    job = kind.in_new_folder(spark)
    process_messages(
        job, inbox, *(make_envelope(n, POINT, n, f"device-{n}") for n in range(500))
    )
    process_messages(job, inbox, make_envelope(500, POINT, 500, "device-7"))
    assert count_rows_per_segment(job) == [500, 1]


def test_messages_buffered_for_command_join_are_stored_once(spark, inbox, tmp_path):
    commands_dir = StreamingInputDir(
        spark, tmp_path / "commands", TABLE_SCHEMAS["device_commands"]
    )
    job = CommandResponses.in_new_folder(spark)
    for offsets in (range(500), [500]):
        inbox.deliver(
            make_arrow_table(
                "hub_messages", [make_envelope(n, None, n) for n in offsets]
            )
        )
        job.catch_up(union_commands_and_messages(commands_dir.stream(), inbox.stream()))
    assert count_rows_per_segment(job) == [500, 1]


def test_segments_are_compacted_across_restarts_without_copying_full_state(
    spark, tmp_path
):
    def compact(df):
        return df.distinct().coalesce(1)

    Snapshots(spark, str(tmp_path)).write(spark.range(10_000), 0)
    for batch_id in range(1, 11):
        store = Snapshots(spark, str(tmp_path))
        store.write(
            spark.range(-batch_id, 1 - batch_id, 1, 1),
            batch_id,
            store.latest(),
            compact,
        )
    snapshot = store.latest()
    assert len(snapshot.segments) <= 4 and snapshot.rows.count() == 10_010
    assert spark.read.parquet(*map(str, tmp_path.glob("*/rows"))).count() < 10_100
