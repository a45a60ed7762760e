"""The command line: one subcommand per job that a team schedules or keeps running."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.maintenance import backfill, compact
from dewline.ml.training import cubic_learner, linear_learner, train_and_publish
from dewline.operators.charts import chart_points, get_last_n_rows, select_device
from dewline.operators.decoding import split_valid, with_device_id
from dewline.plans import (
    dashboard,
    edge,
    health,
    ingestion,
    live,
    messages,
    reports,
    scoring,
    training,
)
from dewline.protocol import CHART_LENGTH, MODEL_NAME
from dewline.retention import Retention
from dewline.schemas import ARRIVAL_ORDER, TABLE_SCHEMAS
from dewline.session import build_session
from dewline.sources.archive import archive_raw
from dewline.sources.envelopes import LogSource, stream_files
from dewline.sources.models import (
    export_model,
    load_model,
    get_latest_model,
    read_registry,
)
from dewline.sources.telemetry import TelemetryTable
from dewline.streaming.dashboard import LiveCounts, LiveDeviceCharts, LiveFeed
from dewline.streaming.ingest import SELECT_ALL_SQL, Inspection, ingest
from dewline.streaming.merges import DeviceState, ReadingHours, TopSenders
from dewline.streaming.per_device import AlertTransitions, LateReadings
from dewline.streaming.resends import DropResends
from dewline.streaming.scoring import EdgeScoring
from dewline.streaming.windows import DeviceSessions, SiteWindows

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        messages,
        edge,
        training,
        scoring,
        dashboard,
        live,
        reports,
        health,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}

MONITORS = {
    "feed": LiveFeed,
    "charts": LiveDeviceCharts,
    "counts": LiveCounts,
    "device-state": DeviceState,
    "top-senders": TopSenders,
    "sessions": DeviceSessions,
    "resends": DropResends,
    "late-readings": LateReadings,
    "alerts": AlertTransitions,
}
MONITORS_WITH_REGISTRY = {"site-windows": SiteWindows, "reading-hours": ReadingHours}
LEARNERS = {"linear": linear_learner, "cubic": cubic_learner}

_OPTION_HELP = {
    "archive": "folder of the Avro archive",
    "checkpoint": "folder in which the stream keeps its position",
    "data": "folder with the fleet's tables",
    "device": "id of a device",
    "devices": "Parquet table of the device registry",
    "entries": "folder into which broker entries arrive",
    "every": 'keep running at this interval, such as "30 seconds"; default: catch up and end',
    "export": "folder of the exported model",
    "into": "folder of another table to compact into; default: in place",
    "output": "new folder for the result; default: print its first rows",
    "path": "folder of the telemetry table",
    "registry": "folder of the model registry",
    "routes": "Parquet table of routing rules",
    "samples": "Parquet table of labelled readings",
    "since": "ISO time of arrival from which to start; UTC unless it has an offset",
    "summaries": "folder of the daily summaries that stand in for expired days",
    "table": "name of the telemetry table",
    "target": "folder for the job's output",
    "where": "condition on date_enqueued and hour_enqueued; default: all partitions",
    "workspace": "folder for the staged training set and the reports",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        purposes = {
            name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
        }
        print("\n".join(f"{name:28} {purpose}" for name, purpose in purposes.items()))
    else:
        options.handler(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dewline", description="Telemetry analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; default: as spark-submit says")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans that `run` accepts.")

    def command(
        handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = handler.__name__.removeprefix("_")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required.split():
            subparser.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        for option in optional.split():
            subparser.add_argument(f"--{option}", help=_OPTION_HELP[option])
        return subparser

    def log_command(
        handler: Callable, required: str, optional: str
    ) -> argparse.ArgumentParser:
        subparser = command(handler, required, optional)
        add = subparser.add_argument_group("source").add_argument
        add(
            "--log",
            help="folder into which messages arrive; default: --format is a connector",
        )
        add(
            "--format",
            default="parquet",
            help="format of the files, or name of the connector",
        )
        add(
            "--option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="of the source",
        )
        add(
            "--connector-layout",
            action="store_true",
            help="the files hold the connector's rows",
        )
        add(
            "--batch-bound",
            type=int,
            help="most files, or events of a connector, in one batch",
        )
        return subparser

    command(_run, "data", "output").add_argument("plan", choices=PLANS, metavar="plan")
    add = log_command(_ingest, "table path checkpoint", "every").add_argument
    add(
        "--start",
        default="beginning",
        help="beginning, end, or the first offset to read",
    )
    add("--no-message-id", action="store_true", help="leave out the id column")
    add(
        "--debug",
        nargs="?",
        const=SELECT_ALL_SQL,
        metavar="SQL",
        help="leave the table alone; print the decoded rows or this query of live_telemetry",
    )
    log_command(_archive, "archive checkpoint", "every")
    command(_backfill, "archive table path since")
    command(_compact, "table path", "into where").add_argument(
        "--keep-repeats", action="store_true", help="with --into, keep every row"
    )
    command(_expire, "table path summaries").add_argument(
        "--keep-days",
        type=int,
        default=Retention.keep_days,
        help="calendar days of rows to keep",
    )
    log_command(_chart, "device", "since output").add_argument(
        "--points", type=int, default=CHART_LENGTH, help="length of the chart"
    )
    log_command(_rejects, "", "device output")
    train = command(_train, "samples registry export workspace")
    train.add_argument(
        "--learner", default="linear", help="linear, cubic or module:function"
    )
    export = command(_export, "registry export")
    for subparser in (train, export):
        subparser.add_argument("--name", default=MODEL_NAME, help="name of the model")
    command(_score, "entries routes export target checkpoint", "every")
    monitor = log_command(_monitor, "target checkpoint", "devices every")
    monitor.add_argument("kind", choices=[*MONITORS, *MONITORS_WITH_REGISTRY])
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a plan over a folder of tables."""
    _write_or_show(PLANS[options.plan](spark, options.data), options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the log into the telemetry table."""
    debug = Inspection(sql=options.debug, echo=True) if options.debug else None
    query = ingest(
        spark,
        _build_log_source(options),
        TelemetryTable(options.table, options.path),
        options.checkpoint,
        options.start,
        debug,
        with_message_id=not options.no_message_id,
        every=options.every,
    )
    query.awaitTermination()


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the log into the Avro archive."""
    source = _build_log_source(options).stream(spark)
    archive_raw(
        source, options.archive, options.checkpoint, options.every
    ).awaitTermination()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild hours of the telemetry table from the archive."""
    table = TelemetryTable(options.table, options.path)
    backfill(spark, options.archive, table, _parse_timestamp(options.since))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the telemetry table into few files without repeated rows."""
    into = (
        TelemetryTable(f"{options.table}_compacted", options.into)
        if options.into
        else None
    )
    table = TelemetryTable(options.table, options.path)
    compact(spark, table, into, options.where, keep_repeats=options.keep_repeats).show()


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace old days of the telemetry table by summaries, and print the folders to free."""
    table = TelemetryTable(options.table, options.path)
    for folder in Retention(
        spark, table, options.summaries, options.keep_days
    ).expire():
        print(folder)


def _chart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the last chart points of one device in the log."""
    since = _parse_timestamp(options.since) if options.since else None
    own = select_device(
        with_device_id(_build_log_source(options).table(spark)), options.device, since
    )
    _write_or_show(
        get_last_n_rows(chart_points(own), ARRIVAL_ORDER, options.points), options
    )


def _rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the whole envelopes of the messages without a valid reading, each with its reason."""
    log = with_device_id(_build_log_source(options).table(spark))
    _, rejected = split_valid(
        select_device(log, options.device) if options.device else log
    )
    _write_or_show(rejected, options)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate, register and export a new version of the classifier."""
    learner = LEARNERS.get(options.learner) or pkgutil.resolve_name(options.learner)
    paths = options.samples, options.registry, options.export, options.workspace
    train_and_publish(spark, *paths, options.name, learner=learner).report.show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the newest registered version of a model for scoring."""
    model = get_latest_model(read_registry(spark, options.registry), options.name)
    export_model(spark, model, options.export)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the stream of broker entries with an exported model."""
    rules = spark.read.parquet(options.routes)
    model = load_model(spark, options.export)
    job = EdgeScoring(spark, options.target, options.checkpoint, rules, model)
    entries = stream_files(spark, options.entries, TABLE_SCHEMAS["edge_messages"])
    job.start(entries, options.every).awaitTermination()


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one of the live views of the log up to date."""
    if options.kind in MONITORS:
        job = MONITORS[options.kind](spark, options.target, options.checkpoint)
    elif options.devices:
        kind = MONITORS_WITH_REGISTRY[options.kind]
        job = kind(
            spark,
            options.target,
            options.checkpoint,
            spark.read.parquet(options.devices),
        )
    else:
        raise SystemExit(f"The monitor {options.kind} needs --devices")
    job.start(
        _build_log_source(options).stream(spark), options.every
    ).awaitTermination()


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_timestamp(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=moment.tzinfo or UTC)


def _build_log_source(options: argparse.Namespace) -> LogSource:
    if not options.log and options.format == "parquet":
        raise SystemExit("Name a folder with --log or a connector with --format")
    settings = dict(option.partition("=")[::2] for option in options.option)
    layout = options.connector_layout
    return LogSource(options.log, options.format, settings, layout, options.batch_bound)
