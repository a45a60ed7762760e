"""Decode envelopes into typed rows. All operators support batch and streaming without a shuffle."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.body import (
    JSON_TYPES,
    decode_body,
    json_type,
    may_have_field,
    parse_body,
    parse_plain_body,
    read_field,
)
from dewline.functions.clock import arrival_date, arrival_hour, parse_device_time
from dewline.functions.envelope import get_property
from dewline.functions.numeric import is_finite
from dewline.protocol import DEVICE_PROPERTY, MEASUREMENTS
from dewline.schemas import BODY_SCHEMAS, INGESTED_BODY_SCHEMA, READING_BODY_SCHEMA

TELEMETRY_COLUMNS = (
    "messageId",
    "date_enqueued",
    "hour_enqueued",
    "enqueued_time",
    "device_id",
    "temperature",
    "humidity",
)

# Jobs in a session share temp view names, so creating and resolving a view must be atomic.
_TEMP_VIEW_LOCK = threading.Lock()


def with_device_id(messages: DataFrame) -> DataFrame:
    """Add `device_id` from the hub-authenticated identity, ignoring any ID in the body."""
    return messages.withColumn(
        "device_id", get_property("system_properties", DEVICE_PROPERTY)
    )


def filter_identified_messages(messages: DataFrame) -> DataFrame:
    """Add `device_id` and drop messages where it is null."""
    return with_device_id(messages).filter("device_id is not null")


def decode(
    messages: DataFrame,
    schema: Mapping[str, str],
    presence_of: Sequence[str] = (),
    types_of: Sequence[str] = (),
    for_filtering: bool = True,
) -> DataFrame:
    """Add one column per `schema` field, plus `readable` (true if the body is a JSON object).

    No rows are dropped. A missing or mistyped field becomes null without affecting other fields.
    To distinguish those cases, fields in `presence_of` also get `has_<field>`, and fields in
    `types_of` get `<field>_type`, their JSON type.

    If `for_filtering` is true, each body is parsed once regardless of downstream filters on its
    fields. Otherwise, the body column is pruned unless one of its fields is selected.
    """
    parsed = (
        messages.withColumn("_text", decode_body("body"))
        .withColumn("_plain", parse_plain_body("_text", schema))
        .withColumn(
            "_exact", parse_body(F.expr("if(_plain is null, _text, null)"), schema)
        )
    )
    columns = [F.expr("_plain is not null or _exact is not null as readable")]
    for name, data_type in schema.items():
        plain_field = f"_plain.`{name}`"
        exact_field = f"_exact.`{name}`"
        columns.append(
            F.coalesce(plain_field, read_field(exact_field, data_type)).alias(name)
        )
        if name in presence_of:
            columns.append(
                F.expr(
                    f"{plain_field} is not null or {exact_field} is not null as `has_{name}`"
                )
            )
        if name in types_of:
            plain_type = F.expr(
                f"if({plain_field} is not null, '{JSON_TYPES[data_type]}', null)"
            )
            columns.append(
                F.coalesce(plain_type, json_type(exact_field)).alias(f"{name}_type")
            )
    if not for_filtering:
        return parsed.select(*messages.columns, *columns)
    # The generator blocks predicate pushdown. With a plain projection, each pushed-down filter
    # would duplicate the parse expressions and every body would be parsed several times.
    return parsed.select(*messages.columns, F.inline(F.array(F.struct(*columns))))


def with_arrival_partition(df: DataFrame) -> DataFrame:
    """Add `date_enqueued` and `hour_enqueued`, the UTC date and hour of `enqueued_time`."""
    return df.withColumns(
        {
            "date_enqueued": arrival_date("enqueued_time"),
            "hour_enqueued": arrival_hour("enqueued_time"),
        }
    )


def to_telemetry(
    messages: DataFrame, with_message_id: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one telemetry row per message, even if malformed, plus the `keep` envelope columns."""
    schema = INGESTED_BODY_SCHEMA if with_message_id else READING_BODY_SCHEMA
    columns = TELEMETRY_COLUMNS if with_message_id else TELEMETRY_COLUMNS[1:]
    decoded = decode(with_device_id(messages), schema, for_filtering=False)
    return with_arrival_partition(decoded).select(*columns, *keep)


def query_view(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register a batch or streaming DataFrame as a temp view and run `sql` against it."""
    with _TEMP_VIEW_LOCK:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.sql(sql)


def with_temperature(messages: DataFrame) -> DataFrame:
    """Decode `temperature` and keep only the messages where it is finite."""
    return decode(messages, {"temperature": "double"}).filter(is_finite("temperature"))


def with_device_time(
    messages: DataFrame, also: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the body's timestamp as `device_time` and keep only the messages where it is valid.

    The fields in `also` are decoded in the same pass, each with a `has_<field>` flag.
    """
    candidates = messages.filter(may_have_field("body", "timestamp"))
    decoded = decode(
        candidates, {"timestamp": "string", **(also or {})}, presence_of=[*(also or {})]
    )
    parsed_once = F.explode(F.array(parse_device_time("timestamp")))
    return decoded.withColumn("device_time", parsed_once).filter(
        "device_time is not null"
    )


def decode_shapes(messages: DataFrame) -> DataFrame:
    """Decode the fields of all three body schemas and classify each body in the `shape` column."""
    fields = {
        name: data_type
        for schema in BODY_SCHEMAS.values()
        for name, data_type in schema.items()
    }
    return decode(with_device_id(messages), fields).selectExpr(
        "partition_id",
        "log_offset",
        "device_id",
        """case when not readable then 'unreadable'
                when prediction is not null then 'scored'
                when messageCount is not null then 'timed'
                when messageId is not null then 'basic'
                else 'other' end as shape""",
        "messageId as message_no",
        "messageCount as message_count",
        "deviceId as body_device_id",
        "timestamp as device_clock",
        "temperature",
        "humidity",
        "prediction",
        "probability",
    )


def validate(
    messages: DataFrame,
    required: Sequence[str] = MEASUREMENTS,
    passed_on: Sequence[str] = (),
) -> DataFrame:
    """Decode bodies and add `status`: 'valid', or the first matching rejection reason.

    The `required` fields must be finite numbers. The pass-through fields in `passed_on` only need
    to be present and are read as strings. The rejection reasons are 'empty', 'malformed',
    'missing', 'mistyped' and 'not_finite'.
    """
    schema = dict.fromkeys(required, "double") | dict.fromkeys(passed_on, "string")
    missing_conditions = [
        f"coalesce({name}_type, 'null') = 'null'" for name in required
    ]
    missing_conditions += [f"not has_{name}" for name in passed_on]
    status = (
        F.when(F.expr("coalesce(length(body), 0) = 0"), "empty")
        .when(F.expr("not readable"), "malformed")
        .when(F.expr(" or ".join(missing_conditions)), "missing")
        .when(F.expr(" or ".join(f"{name} is null" for name in required)), "mistyped")
        .when(is_finite(*required), "valid")
        .otherwise("not_finite")
    )
    decoded = decode(messages, schema, presence_of=passed_on, types_of=required)
    return decoded.select(*messages.columns, *schema, status.alias("status"))


def split_valid(
    messages: DataFrame, required: Sequence[str] = MEASUREMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return valid messages with their `required` fields, and rejected ones with a `reason`."""
    validated = validate(messages, required)
    rejected = validated.filter("status != 'valid'").withColumnRenamed(
        "status", "reason"
    )
    return validated.filter("status = 'valid'").drop("status"), rejected.drop(*required)
