"""Audits and reports on cases worked out by hand. The broken bodies are made up for the test."""

import pytest

from dewline.plans import edge, ingestion, messages, reports
from dewline.protocol import FIRMWARE_PROPERTY, SCORER_INPUT, SCORER_MODULE
from tests.builders import at, make_envelope, collect_as_tuples, write_tables

READING = b'{"timestamp": "x", "temperature": 20, "humidity": 40}'


def build_log_with_clock_skew(**skews_by_device):
    """Build one message per device per minute, with timestamp = arrival time + skew in seconds."""
    events = [
        (device, 60 * n, skew)
        for device, skews in skews_by_device.items()
        for n, skew in enumerate(skews)
    ]
    return [
        make_envelope(
            offset,
            {"timestamp": f"{at(seconds + skew):%Y-%m-%d %H:%M:%S}"},
            seconds,
            device,
        )
        for offset, (device, seconds, skew) in enumerate(events)
    ]


def test_clock_skew_estimate_is_robust_to_outliers_and_backlogs(spark, tmp_path):
    log = build_log_with_clock_skew(
        wild=[0] * 8 + [200_000_000],
        backlog=[-3600] * 38 + [0, -1],
        abroad=[7200] * 3,
        moved=[-19800] * 3,
        fast=[400, 399, 380],
        quiet=[5000],
    )
    data_dir = write_tables(
        tmp_path, hub_messages=log, device_registry=[("abroad", None, None, 120)]
    )
    assert {
        row[0]: row[1:]
        for row in messages.device_clock_errors(spark, data_dir).collect()
    } == {
        "wild": (9, 0, "right"),
        "backlog": (40, 0, "right"),
        "abroad": (3, 0, "right"),
        "moved": (3, -19800, "wrong_zone"),
        "fast": (3, 400, "wrong_time"),
        "quiet": (1, None, "unknown"),
    }


def test_recovers_event_time_of_buffered_readings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hub_messages=build_log_with_clock_skew(d=[500] * 5 + [200, -9000, 600]),
    )
    result_df = messages.correct_reading_times(spark, data_dir).orderBy("log_offset")
    assert collect_as_tuples(
        result_df.select("offset_seconds", "reading_time", "time_source")
    )[4:] == [
        (500, at(240), "clock"),
        (500, at(0), "clock"),
        (500, at(360), "arrival"),
        (500, at(420), "arrival"),
    ]


def test_counts_rejections_per_firmware(spark, tmp_path):
    events = [
        ("1.0", READING),
        ("1.0", READING),
        ("1.0", READING),
        ("1.0", b"{"),
        ("2.0", b"{}"),
    ]
    log = [
        (n, 0, at(0), None, body, [(FIRMWARE_PROPERTY, firmware)], None)
        for n, (firmware, body) in enumerate(events)
    ]
    result_df = messages.firmware_rejections(
        spark, write_tables(tmp_path, hub_messages=log)
    )
    assert sorted(result_df.select("firmware", "status", "messages").collect()) == [
        ("1.0", "malformed", 1),
        ("1.0", "valid", 3),
        ("2.0", "missing", 1),
    ]


def test_scoring_module_counts_only_messages_routed_to_its_input(spark, tmp_path):
    routes = [
        ("heard", "sensor", "out", SCORER_MODULE, SCORER_INPUT),
        ("unheard", "sensor", "*", SCORER_MODULE, "elsewhere"),
    ]
    events = [("out", READING), ("out", READING), ("out", b""), ("other", READING)]
    entries = [
        (n, "d", "sensor", output, at(0), None, None, None, body)
        for n, (output, body) in enumerate(events)
    ]
    data_dir = write_tables(tmp_path, edge_messages=entries, edge_routes=routes)
    result_df = edge.scoring_module_intake(spark, data_dir)
    assert sorted(result_df.collect()) == [("d", "empty", 1), ("d", "valid", 2)]


def test_consumer_lag_with_many_consumer_groups(spark, tmp_path):
    log = [make_envelope(offset, "{}", offset) for offset in range(0, 24_000, 2)]
    checkpoints = [
        (f"group-{start}", 0, start, at(0)) for start in range(12_000, 24_001)
    ]
    data_dir = write_tables(tmp_path, hub_messages=log, consumer_positions=checkpoints)
    result_df = ingestion.consumer_lag(spark, data_dir).select(
        "start_offset", "pending"
    )
    assert dict(collect_as_tuples(result_df)) == {
        start: (24_000 - start) // 2 for _, _, start, _ in checkpoints
    }


def test_survival_includes_right_censored_intervals(spark, tmp_path):
    hourly_temperatures = {
        "a": [20, 35, 35, 20, 20, 20, 35],
        "b": [20, 20, 20],
        "c": [35],
    }
    history = [
        (device, at(3600 * hour), None, float(temperature), None)
        for device, series in hourly_temperatures.items()
        for hour, temperature in enumerate(series)
    ]
    result_df = reports.alert_free_survival(
        spark, write_tables(tmp_path, telemetry_history=history)
    )
    assert sorted(collect_as_tuples(result_df.drop("site"))) == [
        (1, 3, 1, 0, pytest.approx(2 / 3)),
        (2, 2, 0, 1, pytest.approx(2 / 3)),
        (3, 1, 1, 0, 0),
    ]
