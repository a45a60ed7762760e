"""Tests for physical plan and storage properties that matter on a cluster."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from dewline.bounded import collect_bounded
from dewline.operators.charts import chart_points
from dewline.operators.decoding import (
    decode_shapes,
    split_valid,
    to_telemetry,
    with_temperature,
)
from dewline.operators.routing import build_hub_arrivals
from dewline.operators.summaries import compute_site_rollup
from dewline.plans import dashboard, edge, health, ingestion, messages, reports, scoring
from dewline.session import setting
from dewline.sources.archive import archive_raw, read_archive
from dewline.sources.envelopes import filter_from_position
from dewline.sources.tables import FleetReader
from dewline.storage import ScratchDirs, materialize, get_shared_dir
from tests.builders import at


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def valid_messages(log):
    return split_valid(log)[0]


@pytest.mark.parametrize(
    "operator",
    [to_telemetry, decode_shapes, valid_messages, with_temperature, chart_points],
)
def test_decoding_avoids_python_udfs_shuffles_and_reparsing(
    spark, odd_dir, explain, operator
):
    plan = explain(operator(FleetReader(spark, odd_dir).table("hub_messages")))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert not re.search(r"Filter .*from_json", plan)


@pytest.mark.parametrize(
    ("plan", "most"),
    [
        (ingestion.decode_telemetry, 0),
        (messages.decode_message_shapes, 0),
        (dashboard.chart_points, 0),
        (scoring.score_with_model_in_force, 0),
        (edge.drop_expired_messages, 0),
        (edge.gate_reads_by_commands, 1),
        (edge.edge_queue_depth, 1),
        (reports.alert_episodes, 1),
        (reports.daily_heat_exposure, 1),
        (health.stuck_sensor_runs, 1),
        (health.smoothed_temperature, 1),
    ],
)
def test_shuffle_count_is_within_limit(spark, odd_dir, explain, plan, most):
    assert count_shuffles(explain(plan(spark, odd_dir))) <= most


@pytest.mark.parametrize(
    "plan",
    [edge.gate_reads_by_commands, reports.daily_heat_exposure, messages.sequence_gaps],
)
def test_windows_partition_hot_keys_by_slice(spark, odd_dir, hot_keys, explain, plan):
    windows = re.findall(
        r"windowspecdefinition\(([^)]*)", explain(plan(spark, odd_dir))
    )
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "plan", [dashboard.last_readings_per_device, messages.sample_device_messages]
)
def test_top_n_per_device_applies_limit_before_shuffle(spark, odd_dir, explain, plan):
    assert re.search(r"WindowGroupLimit .*Partial", explain(plan(spark, odd_dir)))


@pytest.mark.parametrize(
    "plan",
    [
        reports.site_daily_rollup,
        reports.device_liveness,
        scoring.alert_rule_versus_model,
        scoring.compare_model_versions,
        ingestion.consumer_lag,
        edge.edge_delivery_funnel,
        health.unlabeled_outlier_readings,
    ],
)
def test_joins_on_growing_tables_do_not_force_broadcast(spark, odd_dir, explain, plan):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search("Broadcast|Cartesian", explain(plan(spark, odd_dir)))


def test_site_rollup_uses_skew_join_when_registry_is_not_broadcast(spark, explain):
    readings_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'gateway', string(id % 500)) as device_id",
        # Space readings a minute apart so the gateway is still a hot key after per-minute aggregation.
        "timestamp_seconds(60 * id) as enqueued_time",
        "rand(0) as temperature",
    )
    registry_df = spark.range(500).selectExpr(
        "string(id) as device_id", "'hall' as site", "60 as utc_offset_minutes"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
    ):
        rollup_df = compute_site_rollup(readings_df, registry_df)
        rollup_df.collect()
    assert "skew=true" in explain(rollup_df)


def test_every_routing_step_is_an_equi_join(spark, odd_dir, explain):
    fleet = FleetReader(spark, odd_dir)
    entries_df = fleet.table("edge_messages")
    rules_df = fleet.table("edge_routes")
    assert "NestedLoop" not in explain(
        build_hub_arrivals(entries_df, rules_df, fleet.deployed_model())
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, explain):
    plan = explain(reports.alert_episodes(spark, odd_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*IsNotNull\(device_id\).*LessThan\(temperature", plan
    )
    assert "struct<device_id:string,enqueued_time:timestamp,temperature:double>" in plan


def test_body_column_is_pruned_when_no_body_field_is_selected(spark, odd_dir, explain):
    plan = explain(
        ingestion.decode_telemetry(spark, odd_dir).select("device_id"), "formatted"
    )
    assert "ReadSchema: struct<system_properties:" in plan


def test_per_partition_offset_filters_are_pushed_down(spark, odd_dir, explain):
    plan = explain(
        filter_from_position(FleetReader(spark, odd_dir).messages(), {0: 5, 1: 9}),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(log_offset,9\)", plan)


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(setting(spark, key, "4k"))
        second.enter_context(setting(spark, key, "4k"))
        first.close()
        assert spark.conf.get(key) == "4k"
    assert spark.conf.get(key) == original_value


def test_read_archive_prunes_partitions_before_start_time(
    spark, odd_dir, tmp_path, explain
):
    archive_raw(
        FleetReader(spark, odd_dir).table("hub_messages"), f"{tmp_path}/archive"
    )
    plan = explain(read_archive(spark, f"{tmp_path}/archive", at(86400)), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2024-02-29", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_scratch_cleanup_removes_only_dirs_from_current_run(spark, tmp_path):
    previous_run_dir = ScratchDirs(spark, str(tmp_path)).make("version")
    scratch = ScratchDirs(spark, str(tmp_path))
    *_, latest_dir = (scratch.make("version") for _ in range(3))
    scratch.discard(keep=[latest_dir])
    assert set(tmp_path.iterdir()) == {Path(previous_run_dir), Path(latest_dir)}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
