"""Tests for expiring old date partitions of the telemetry table."""

from datetime import date
from pathlib import Path

import pytest

from dewline.bounded import create_local_dataframe
from dewline.operators.decoding import with_arrival_partition
from dewline.retention import Retention
from dewline.sources.telemetry import PARTITION_COLUMNS, TelemetryTable, write_telemetry
from dewline.storage import Files, unique_name
from tests.builders import at

NAN, INF = float("nan"), float("inf")
# Device ID, hours since 28 February 2024, temperature and humidity. There is no data for 2 March.
READINGS = [
    *[("a", 0, 10.0, 40.0)] * 2,
    ("a", 5, 40.0, NAN),
    ("a", 23.9, INF, 70.0),
    (None, 1, None, None),
    ("a", 24, 1.0, 2.0),
    ("A", 25, 3.0, 4.0),
    ("a", 48, 5.0, 6.0),
    ("a", 96, 7.0, 8.0),
]
EXPECTED_REPORT = [
    ("a", date(2024, 2, 28), "summary", 4, 10.0, 20.0, 40.0, 50.0),
    (None, date(2024, 2, 28), "summary", 1, None, None, None, None),
    ("a", date(2024, 2, 29), "summary", 1, 1.0, 1.0, 1.0, 2.0),
    ("A", date(2024, 2, 29), "summary", 1, 3.0, 3.0, 3.0, 4.0),
    ("a", date(2024, 3, 1), "raw", 1, 5.0, 5.0, 5.0, 6.0),
    ("a", date(2024, 3, 3), "raw", 1, 7.0, 7.0, 7.0, 8.0),
]


def create_readings_df(spark, rows):
    timestamped_rows = [
        (device, at(3600 * hours), *values) for device, hours, *values in rows
    ]
    schema = (
        "device_id string, enqueued_time timestamp, temperature double, humidity double"
    )
    return with_arrival_partition(
        create_local_dataframe(spark, timestamped_rows, schema)
    )


def report_matches(retention, expected):
    return sorted(map(tuple, retention.report().collect()), key=str) == sorted(
        expected, key=str
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def retention(spark, tmp_path):
    table = TelemetryTable.inside(str(tmp_path))
    write_telemetry(create_readings_df(spark, READINGS), table)
    return Retention(spark, table, f"{tmp_path}/summaries")


def test_expire_drops_old_partitions_without_modifying_files(
    spark, retention, tmp_path
):
    path = retention.table.path
    mtimes_before = get_file_mtimes(tmp_path)
    assert retention.expire() == [
        f"{path}/date_enqueued=2024-02-{day}" for day in (28, 29)
    ]
    assert retention.table.read(spark).count() == 2
    assert (
        report_matches(retention, EXPECTED_REPORT)
        and get_file_mtimes(path) == mtimes_before
    )

    mtimes_after = get_file_mtimes(tmp_path)
    assert retention.expire() == [] and get_file_mtimes(tmp_path) == mtimes_after


def test_new_session_does_not_double_count_days(spark, retention, tmp_path):
    retention.expire()
    new_policy = Retention(
        spark, TelemetryTable.inside(str(tmp_path)), retention.summaries
    )
    assert report_matches(new_policy, EXPECTED_REPORT)
    assert len(new_policy.expire()) == 2 and report_matches(new_policy, EXPECTED_REPORT)


def test_expire_recovers_from_interrupted_run(spark, retention, monkeypatch):
    original_rename = Files.rename

    def failing_rename(fs, path, target):
        if target.endswith("summaries/date_enqueued=2024-02-29"):
            raise OSError("made up for the test")
        original_rename(fs, path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "rename", failing_rename)
        retention.expire()
    assert sum(row.messages for row in retention.report().collect()) == len(READINGS)
    retention.expire()
    assert report_matches(retention, EXPECTED_REPORT)


def test_late_rows_in_expired_partition_are_not_dropped(spark, retention):
    retention.expire()
    write_telemetry(create_readings_df(spark, [("late", 2, 0.0, 0.0)]), retention.table)
    with pytest.raises(RuntimeError, match="2024-02-28 gained files"):
        retention.expire()
    assert retention.table.read(spark).filter("device_id = 'late'").count() == 1


def test_expire_is_noop_on_empty_table(spark, tmp_path):
    retention = Retention(
        spark, TelemetryTable.inside(str(tmp_path)), f"{tmp_path}/summaries"
    )
    write_telemetry(create_readings_df(spark, []), retention.table)
    assert retention.expire() == [] and report_matches(retention, [])


def test_expire_rejects_managed_table(spark, tmp_path):
    table = TelemetryTable(unique_name("managed"), str(tmp_path))
    create_readings_df(spark, READINGS).write.partitionBy(
        *PARTITION_COLUMNS
    ).saveAsTable(table.name)
    with pytest.raises(ValueError, match="not external"):
        Retention(spark, table, f"{tmp_path}/summaries").expire()
