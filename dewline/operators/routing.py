"""On-device message broker: routing between modules, the scoring module and the uplink queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import add_seconds
from dewline.functions.envelope import make_properties, message_id, set_property
from dewline.ml.linear import Model
from dewline.ml.scoring import score
from dewline.operators.decoding import validate
from dewline.operators.encoding import encode
from dewline.operators.series import WindowAggregate, Series
from dewline.operators.summaries import count_messages
from dewline.protocol import (
    ANY_OUTPUT,
    DEVICE_PROPERTY,
    HUB_DESTINATION,
    MEASUREMENTS,
    MESSAGE_ID_PROPERTY,
    MESSAGE_TTL_SECONDS,
    MODULE_PROPERTY,
    SCORER_INPUT,
    SCORER_MODULE,
    SCORER_OUTPUT,
)
from dewline.storage import write_and_read

QUARANTINE_OUTPUT = "quarantine"

# Application properties that trace a message at the hub back to its origin on the device.
ENTRY_PROPERTY = "entryId"
ROUTE_PROPERTY = "routeName"
MODEL_PROPERTY = "modelVersion"


def route(
    messages: DataFrame, rules: DataFrame, keep_unrouted: bool = False
) -> DataFrame:
    """Join each message to every matching rule, adding `route_name`, `destination`, `input_name`.

    A rule matches on module and output name; a wildcard matches any non-null output name. With
    `keep_unrouted`, unmatched messages are retained with null routing columns.
    """
    renamed_rules = rules.withColumnsRenamed(
        {"module_name": "_module", "output_name": "_output"}
    )
    join_condition = F.expr(
        "module_name = _module and output_name is not null "
        f"and _output in (output_name, '{ANY_OUTPUT}')"
    )
    joined = messages.join(
        renamed_rules, join_condition, "left" if keep_unrouted else "inner"
    )
    return joined.drop("_module", "_output")


def write_deliveries(deliveries: DataFrame, path: str) -> DataFrame:
    """Write deliveries partitioned by `inbox=<URL-encoded destination>` and read them back."""
    with_inbox = deliveries.withColumn("inbox", F.url_encode("destination"))
    return write_and_read(with_inbox, path, "inbox").drop("inbox")


def is_accepted(input_name: str = SCORER_INPUT, module: str = SCORER_MODULE) -> Column:
    """Return a predicate matching deliveries to the given module input. It is never null."""
    return F.col("destination").eqNullSafe(module) & F.col("input_name").eqNullSafe(
        input_name
    )


def accept_input(
    deliveries: DataFrame, input_name: str = SCORER_INPUT, module: str = SCORER_MODULE
) -> DataFrame:
    """Keep only the deliveries addressed to the given module input."""
    return deliveries.filter(is_accepted(input_name, module))


def with_running_received_count(
    deliveries: DataFrame,
    partition_by: Sequence[str] = ("device_id",),
    order_by: Sequence[str] = ("sent_time", "entry_id", "route_name"),
    accepted_column: str = "accepted",
) -> DataFrame:
    """Add `received_so_far`, the inclusive running count of accepted deliveries per group."""
    series = Series.plan(deliveries, partition_by, order_by)
    counted = series.running(
        deliveries, received_so_far=WindowAggregate("sum", f"int({accepted_column})")
    )
    return counted.select(*deliveries.columns, "received_so_far")


def is_within_ttl(
    sent_column: str = "sent_time",
    arrival_column: str = "uplink_time",
    ttl_seconds: int = MESSAGE_TTL_SECONDS,
) -> Column:
    """Return a predicate matching messages that arrived within their TTL (inclusive)."""
    return F.isnotnull(arrival_column) & (
        F.col(arrival_column) <= add_seconds(sent_column, ttl_seconds)
    )


def drop_expired(
    messages: DataFrame,
    sent_column: str = "sent_time",
    arrival_column: str = "uplink_time",
    ttl_seconds: int = MESSAGE_TTL_SECONDS,
) -> DataFrame:
    """Drop messages that did not leave their device within the broker's TTL."""
    return messages.filter(is_within_ttl(sent_column, arrival_column, ttl_seconds))


def build_scorer_output(
    entries: DataFrame, rules: DataFrame, model: Model
) -> DataFrame:
    """Build the scoring module's output message for each accepted delivery.

    A valid reading becomes a scored message with a new ID on the module's output. Any other
    delivery keeps its ID and body and goes to the quarantine output with a `reason`.
    """
    validated = _validate_for_scoring(accept_input(route(entries, rules)))
    scored = encode(
        score(validated, model).withColumnRenamed("body", "_received"), "scored"
    )
    return scored.withColumn(
        "_new_id", message_id("entry_id", "route_name")
    ).selectExpr(
        "entry_id",
        "route_name",
        "device_id",
        "sent_time",
        "uplink_time",
        "destination as module_name",
        f"if(status = 'valid', '{SCORER_OUTPUT}', '{QUARANTINE_OUTPUT}') as output_name",
        "if(status = 'valid', _new_id, message_id) as message_id",
        "if(status = 'valid', body, _received) as body",
        "nullif(status, 'valid') as reason",
    )


def count_scorer_inputs(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the `messages` accepted by the scoring module per device and validation `status`."""
    validated = _validate_for_scoring(accept_input(route(entries, rules)))
    return count_messages(validated, ["device_id", "status"])


def build_hub_arrivals(entries: DataFrame, rules: DataFrame, model: Model) -> DataFrame:
    """Build the envelopes that reach the hub, either directly or via the scoring module."""
    entries = drop_expired(entries)
    hub_rules = rules.filter(F.col("destination") == HUB_DESTINATION)
    scored = (
        build_scorer_output(entries, rules, model)
        .filter("reason is null")
        .withColumnRenamed("route_name", "first_route")
    )

    def build_envelopes(deliveries: DataFrame, route_column: str) -> DataFrame:
        app_properties = {
            ENTRY_PROPERTY: F.col("entry_id"),
            ROUTE_PROPERTY: F.col(route_column),
        }
        system_properties = {
            DEVICE_PROPERTY: F.col("device_id"),
            MODULE_PROPERTY: F.col("module_name"),
            MESSAGE_ID_PROPERTY: F.col("message_id"),
        }
        return deliveries.select(
            F.col("uplink_time").alias("enqueued_time"),
            "body",
            make_properties(app_properties).alias("app_properties"),
            make_properties(system_properties).alias("system_properties"),
        )

    versioned_properties = set_property(
        "app_properties", MODEL_PROPERTY, F.lit(model.version)
    )
    forwarded = build_envelopes(route(scored, hub_rules), "first_route")
    direct = build_envelopes(route(entries, hub_rules), "route_name")
    return direct.unionByName(
        forwarded.withColumn("app_properties", versioned_properties)
    )


def compute_delivery_funnel(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Count entries at each funnel stage (routing, delivery, acceptance, scoring) per module output.

    Entries are pre-aggregated per output, so the rules are joined only to the counts.
    """
    output_counts = (
        _validate_for_scoring(entries)
        .groupBy("module_name", "output_name")
        .agg(
            F.expr("count(1) as entries"), F.expr("count_if(status = 'valid') as valid")
        )
    )
    return (
        route(output_counts, rules, keep_unrouted=True)
        .withColumn("taken", is_accepted())
        .groupBy("module_name", "output_name", "entries")
        .agg(
            F.expr("sum(if(route_name is null, entries, 0)) as unrouted"),
            F.expr("sum(if(route_name is null, 0, entries)) as deliveries"),
            F.expr(f"sum(if(destination = '{HUB_DESTINATION}', entries, 0)) as to_hub"),
            F.expr("sum(if(taken, entries, 0)) as accepted"),
            F.expr(
                f"sum(if(destination = '{SCORER_MODULE}' and not taken, entries, 0)) as discarded"
            ),
            F.expr("sum(if(taken, valid, 0)) as scorable"),
        )
    )


def compute_queue_depth(
    entries: DataFrame, ttl_seconds: int = MESSAGE_TTL_SECONDS
) -> DataFrame:
    """Compute each device's total and expired entry counts, peak queue depth and peak time.

    Each entry increments the depth when sent and decrements it when dequeued or expired. Changes
    with the same timestamp are netted, so the depth is a running sum over distinct timestamps.
    """
    dequeue_time = F.greatest(
        "sent_time", F.least("uplink_time", add_seconds("sent_time", ttl_seconds))
    )
    changes = entries.withColumns(
        {"leaves": dequeue_time, "in_time": is_within_ttl(ttl_seconds=ttl_seconds)}
    ).selectExpr(
        "device_id",
        "in_time",
        "stack(2, sent_time, 1, leaves, -1) as (change_time, change)",
    )
    series = Series.plan(changes, ["device_id"], ["change_time"])
    net_changes = series.collapse(
        changes,
        F.expr("sum(change) as net_change"),
        F.expr("count_if(change > 0) as entries"),
        F.expr("count_if(change > 0 and not in_time) as expired"),
    )
    return (
        series.running(net_changes, depth=WindowAggregate("sum", "net_change"))
        .groupBy("device_id")
        .agg(
            F.expr("sum(entries) as entries"),
            F.expr("sum(expired) as expired"),
            F.expr("max(depth) as peak_depth"),
            F.expr(
                "min_by(change_time, struct(-depth, change_time)) filter (where depth > 0) "
                "as peak_time"
            ),
        )
    )


def _validate_for_scoring(messages: DataFrame) -> DataFrame:
    return validate(messages, required=MEASUREMENTS, passed_on=["timestamp"])
