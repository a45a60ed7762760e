"""End-to-end CLI tests covering ingestion, table maintenance, training and scoring."""

import json
import shlex

import pytest

from dewline.cli import MONITORS, MONITORS_WITH_REGISTRY, PLANS, main
from dewline.operators.decoding import TELEMETRY_COLUMNS
from dewline.plans import edge_sql, ingestion_sql, reports_sql
from tests.builders import make_envelope, write_tables
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def dewline(spark, odd_dir, tmp_path, monkeypatch):
    """Return a CLI runner that replaces DATA and WORK with the input and temp directories."""
    monkeypatch.setattr("dewline.cli.build_session", lambda master: spark)

    def run(command):
        args = shlex.split(command)
        main(
            [
                arg.replace("DATA", odd_dir).replace("WORK", str(tmp_path))
                for arg in args
            ]
        )

    return run


def test_list_prints_every_plan_with_description(dewline, capsys):
    dewline("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_plan_output(spark, dewline, odd_dir, tmp_path):
    dewline("run alert_episodes --data DATA --output WORK/episodes")
    expected = run_sql(reports_sql.ALERT_EPISODES, odd_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/episodes"), expected)


def test_ingest_archive_compact_and_backfill(spark, dewline, odd_dir):
    log_args = "--log DATA/hub_messages.parquet"
    dewline(
        f"ingest {log_args} --table landing --path WORK/landing --checkpoint WORK/one"
    )
    dewline(f"archive {log_args} --archive WORK/archive --checkpoint WORK/two")
    # Use new table names so each command resolves tables by path, as a new session would.
    dewline("compact --table landed --path WORK/landing --into WORK/curated")
    dewline(
        "backfill --archive WORK/archive --table curated --path WORK/curated --since 2024-02-27"
    )
    expected = run_sql(ingestion_sql.TELEMETRY_ROWS, odd_dir)
    assert_same_rows(spark.table("curated").select(*TELEMETRY_COLUMNS), expected)


def test_expire_prints_expired_partition_paths(spark, dewline, tmp_path, capsys):
    write_tables(
        tmp_path, hub_messages=[make_envelope(day, {}, day * 86400) for day in range(3)]
    )
    table_args = "--table aging --path WORK/aging"
    dewline(
        f"ingest --log WORK/hub_messages.parquet {table_args} --checkpoint WORK/position"
    )
    dewline(f"expire {table_args} --summaries WORK/daily --keep-days 2")
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/aging/date_enqueued=2024-02-28"
    ]
    assert spark.table("aging").count() == 2


def test_chart_and_rejects_filter_by_device(spark, dewline, tmp_path):
    body = {"timestamp": "2024-02-28\n00:00:00", "temperature": 20, "humidity": 50}
    envelopes = [
        make_envelope(n, body, seconds=n, device="ab"[n % 2]) for n in range(8)
    ]
    envelopes += [
        make_envelope(8, {"humidity": 50}, device="a"),
        make_envelope(9, None, device="b"),
    ]
    write_tables(tmp_path, hub_messages=envelopes)

    def run_and_collect(command, column):
        output = tmp_path / command.replace(" ", "").replace(":", "")
        dewline(f"{command} --log WORK/hub_messages.parquet --output {output}")
        return sorted(row[column] for row in spark.read.parquet(str(output)).collect())

    assert run_and_collect("chart --device a --points 3", "log_offset") == [2, 4, 6]
    assert run_and_collect(
        "chart --device b --since 2024-02-28T00:00:05", "log_offset"
    ) == [5, 7]
    assert run_and_collect("rejects", "reason") == ["empty", "missing"]
    assert run_and_collect("rejects --device a", "reason") == ["missing"]


def test_debug_mode_prints_rows_without_writing_files(dewline, tmp_path, capsys):
    dewline(
        "ingest --log DATA/hub_messages.parquet --table t --path WORK/t --checkpoint WORK/c --debug"
    )
    assert "2024-02-28" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_ingest_accepts_format_and_start_offset(spark, dewline, tmp_path):
    (tmp_path / "feed").mkdir()
    for offset in (9, 10, 11):
        event = {
            "partition": "0",
            "offset": str(offset),
            "enqueuedTime": f"28.02.2024 {offset}",
        }
        (tmp_path / "feed" / f"{offset}.json").write_text(json.dumps(event))
    dewline(
        "ingest --log WORK/feed --format json --connector-layout --batch-bound 2 --start 10 "
        "--option 'timestampFormat=dd.MM.yyyy H' --option timeZone=UTC "
        "--table fed --path WORK/fed --checkpoint WORK/position"
    )
    assert sorted(row.hour_enqueued for row in spark.table("fed").collect()) == [10, 11]
    assert len(list(tmp_path.glob("position/commits/[0-9]*"))) == 2


@pytest.mark.parametrize("learner", ["linear", "dewline.ml.training:cubic_learner"])
def test_train_export_and_score(spark, dewline, odd_dir, tmp_path, learner):
    dewline(
        "train --samples DATA/labeled_readings.parquet --registry WORK/models "
        f"--export WORK/trained --workspace WORK/runs --learner {learner}"
    )
    dewline("export --registry WORK/models --export WORK/deployed")
    dewline(
        "score --entries DATA/edge_messages.parquet --routes DATA/edge_routes.parquet "
        "--export WORK/deployed --target WORK/scored --checkpoint WORK/position"
    )
    forwarded_df = spark.read.parquet(f"{tmp_path}/scored").filter(
        "output_name = 'upstream_sink'"
    )
    assert (
        forwarded_df.count()
        == run_sql(edge_sql.SCORED_MESSAGE_VALUES, odd_dir).num_rows
    )


@pytest.mark.parametrize("kind", [*MONITORS, *MONITORS_WITH_REGISTRY])
def test_every_monitor_writes_output(dewline, tmp_path, kind):
    dewline(
        f"monitor {kind} --log DATA/hub_messages.parquet --devices DATA/device_registry.parquet "
        "--target WORK/target --checkpoint WORK/position"
    )
    assert list(tmp_path.glob("target/**/*.parquet"))
