"""Tests for message publishing, routing and scoring on edge devices."""

import json

import pytest

from dewline.plans import edge, edge_sql
from dewline.plans.common_sql import DELIVERIES
from dewline.schemas import BODY_SCHEMAS, TABLE_SCHEMAS
from dewline.sources.tables import FleetReader
from dewline.sources.telemetry import TelemetryTable
from dewline.streaming.scoring import ARRIVAL_COLUMNS, EdgeScoring, Uplink
from tests.builders import (
    StreamingInputDir,
    at,
    delete_last_commit,
    split_table,
    read_table,
    write_tables,
)
from tests.compare import assert_same_rows, normalize_nans, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_bodies_match_columns(messages, shape, columns):
    for row in messages.to_pylist():
        body = json.loads(row["body"])
        assert list(body) == list(BODY_SCHEMAS[shape])
        assert normalize_nans(body.values()) == normalize_nans(
            row[name] for name in columns
        )


def assert_unique(ids):
    assert ids.null_count == 0 and len(ids.unique()) == len(ids)


def test_basic_messages(spark, data_dir, either_way):
    actual = edge.publish_basic_messages(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("body"), run_sql(edge_sql.BASIC_MESSAGE_VALUES, data_dir)
    )
    assert_bodies_match_columns(
        actual, "basic", ["message_no", "device_id", "temperature", "humidity"]
    )


def test_timed_messages(spark, data_dir, either_way):
    actual = edge.publish_timed_messages(spark, data_dir).toArrow()
    expected = run_sql(edge_sql.TIMED_MESSAGE_VALUES, data_dir)
    assert_same_rows(actual.drop_columns(["message_id", "body"]), expected)
    assert_bodies_match_columns(
        actual, "timed", ["message_count", "humidity", "temperature", "device_clock"]
    )
    assert_unique(actual["message_id"])


def test_message_number_increments_on_failed_read_but_not_while_stopped(
    spark, tmp_path
):
    reads = [
        (i, "d", "basic", at(10 * i), 20.0, 40.0, "" if i == 1 else None)
        for i in range(4)
    ]
    commands = [(1, "d", at(20), "stop", None), (2, "d", at(30), "start", None)]
    data_dir = write_tables(tmp_path, sensor_reads=reads, device_commands=commands)
    published_df = edge.publish_basic_messages(spark, data_dir).select(
        "read_id", "message_no"
    )
    assert sorted(published_df.collect()) == [(0, 1), (3, 3)]


def test_scored_messages(spark, data_dir):
    actual = edge.score_edge_stream(spark, data_dir).toArrow()
    expected = run_sql(edge_sql.SCORED_MESSAGE_VALUES, data_dir)
    assert_same_rows(actual.drop_columns("out_message_id"), expected)
    assert_unique(actual["out_message_id"])


def test_edge_scoring_accounts_for_every_delivery_across_crashes(
    spark, odd_dir, tmp_path
):
    fleet = FleetReader(spark, odd_dir)
    input_dir = StreamingInputDir(
        spark, tmp_path / "broker", TABLE_SCHEMAS["edge_messages"]
    )
    job = EdgeScoring.in_new_folder(
        spark, rules=fleet.table("edge_routes"), model=fleet.deployed_model()
    )
    observed_count = 0
    for batch in split_table(read_table(odd_dir, "edge_messages"), 2):
        query = job.start(input_dir.deliver(batch))
        query.awaitTermination()
        observed_count += query.lastProgress.observedMetrics["scoring"]["accepted"]
        delete_last_commit(job.checkpoint)
        job.catch_up(input_dir.stream())

    def query_accepted(columns, sql_suffix=""):
        sql = f"with {DELIVERIES} select {columns} from deliveries where accepted {sql_suffix}"
        return run_sql(sql, odd_dir)

    assert observed_count == query_accepted("entry_id").num_rows
    assert_same_rows(
        job.received(),
        query_accepted("device_id, count(*) as messages", "group by all"),
    )
    assert_same_rows(
        job.forwarded().select("entry_id"), query_accepted("entry_id", "and scorable")
    )
    assert_same_rows(
        job.quarantined().filter("reason is not null").select("entry_id", "body"),
        query_accepted("entry_id, body", "and not scorable"),
    )


def test_uplink_ingestion_is_exactly_once_across_crashes(spark, odd_dir, tmp_path):
    fleet = FleetReader(spark, odd_dir)
    input_dir = StreamingInputDir(
        spark, tmp_path / "broker", TABLE_SCHEMAS["edge_messages"]
    )
    table = TelemetryTable.inside(str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    uplink = Uplink.in_new_folder(
        spark, rules=fleet.table("edge_routes"), model=fleet.deployed_model()
    )
    for batch in split_table(read_table(odd_dir, "edge_messages"), 3):
        uplink.catch_up(input_dir.deliver(batch)).ingest(
            table, checkpoint
        ).awaitTermination()
        delete_last_commit(uplink.checkpoint)
        delete_last_commit(checkpoint)
    stored_df = table.read(spark).select(*ARRIVAL_COLUMNS)
    assert_same_rows(stored_df, run_sql(edge_sql.HUB_ARRIVALS, odd_dir))
