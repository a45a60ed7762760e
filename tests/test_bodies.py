"""Tests for message body decoding and encoding. All bodies, even malformed ones, are synthetic."""

import json
from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.operators.decoding import (
    decode,
    split_valid,
    to_telemetry,
    with_device_time,
)
from dewline.operators.encoding import encode
from dewline.schemas import BODY_SCHEMAS, ENVELOPE_SCHEMA
from tests.builders import make_envelope, make_log_df
from tests.compare import assert_same_rows, normalize_nans

SCHEMA = {"i": "int", "l": "bigint", "d": "double", "s": "string", "b": "boolean"}
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    '"text"',
    '[{"d": 1}]',
    '{"d": 1',
    '{"d": 1} x',
    '{"d": 1}}',
    '{"d": 1}{"d": 2}',
    '{"d": 1},{"d": 2}',
    '{"d": 1}]}',
    '{"d": 1}],"x":[1',
    '{"d": 1},"x":{}',
    '{"d": 1}},"frame":{"x":{"d": 2}',
    '{"s": "}',
    '{"d": {"x": tru}, "i": 1}',
    "{'d': 1}",
    b'{"s": "\xff", "d": 1}',
]
EDGE_CASE_BODIES = [
    "{}",
    ' {"d" :\n1 }\r\n',
    '{"d": "NaN", "i": 1}',
    '{"d": "Infinity"}',
    '{"d": ""}',
    '{"d": -Infinity, "s": NaN}',
    '{"d": 1e400, "s": 1e400}',
    '{"d": 123456789012345678901234567890123456789012345}',
    '{"i": 1.0, "l": 1e2, "d": 3}',
    '{"i": 2147483647, "l": 9223372036854775807}',
    '{"i": 2147483648, "l": 9223372036854775808, "d": 1}',
    '{"s": 12}',
    '{"s": "12"}',
    '{"s": "true", "b": "true", "d": true}',
    '{"s": "null }"}',
    '{"s": []}',
    '{"\\u0064": 2, "D": 3, "x": {"d": 4}}',
    '{"damaged": "yes", "complete": false, "values": 1, "d": 2}',
]

json_scalars = (
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=6)
)
values = (
    json_scalars
    | json_scalars.map(json.dumps)
    | st.lists(json_scalars, max_size=2)
    | st.just({"d": 1})
)
json_objects = st.dictionaries(
    st.sampled_from([*SCHEMA, "D", "other"]), values, max_size=3
)


def parse_expected_fields(body):
    fields = json.loads(body)

    def get_typed_field(name, *allowed_types, bits=None):
        value = fields.get(name)
        is_valid = type(value) in allowed_types and (
            not bits or -(2**bits) <= value < 2**bits
        )
        return value if is_valid else None

    number = get_typed_field("d", int, float)
    return (
        True,
        get_typed_field("i", int, bits=31),
        get_typed_field("l", int, bits=63),
        None if number is None else float(number),
        get_typed_field("s", str),
        get_typed_field("b", bool),
        "d" in fields,
    )


def assert_matches_python_parser(spark, bodies):
    decoded_df = decode(make_log_df(spark, *bodies), SCHEMA, presence_of=["d"])
    rows = (
        decoded_df.orderBy("log_offset").select("readable", *SCHEMA, "has_d").collect()
    )
    for body, row in zip(bodies, rows, strict=True):
        assert normalize_nans(row) == normalize_nans(parse_expected_fields(body)), body


def test_decode_matches_python_parser_on_edge_cases(spark):
    assert_matches_python_parser(spark, EDGE_CASE_BODIES)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(json_objects, min_size=40, max_size=60), st.booleans())
def test_decode_matches_python_parser_on_generated_objects(spark, bodies, ensure_ascii):
    assert_matches_python_parser(
        spark, [json.dumps(body, ensure_ascii=ensure_ascii) for body in bodies]
    )


@pytest.mark.parametrize("schema", [SCHEMA, {}])
def test_malformed_bodies_are_unreadable_with_null_fields(spark, schema):
    rows = (
        decode(make_log_df(spark, *MALFORMED_BODIES), schema)
        .select("body", "readable", *schema)
        .collect()
    )
    assert len(rows) == len(MALFORMED_BODIES)
    for body, *fields in rows:
        assert fields == [False] + [None] * len(schema), body


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_decode_rejects_trailing_content(spark, rng):
    fragments = [*"}],:{[1", '"frame"', '"x"', "{}", "null", '},"frame":{"x":{}']
    bodies = [
        '{"d": 1}' + "".join(rng.choices(fragments, k=1 + n % 6)) for n in range(600)
    ]
    assert (
        decode(make_log_df(spark, *bodies), SCHEMA)
        .filter("readable")
        .select("body")
        .collect()
        == []
    )


def test_to_telemetry_uses_envelope_device_id(spark):
    body = {"messageId": 1, "deviceId": "claimed", "temperature": 21, "humidity": "40"}
    messages_df = create_local_dataframe(
        spark,
        [make_envelope(0, body, -1e-6, "real"), make_envelope(1, body)],
        ENVELOPE_SCHEMA,
    )
    before, after = to_telemetry(messages_df).orderBy("enqueued_time").collect()
    assert (before.device_id, before.temperature, before.humidity) == (
        "real",
        21.0,
        None,
    )
    assert (str(before.date_enqueued), before.hour_enqueued) == ("2024-02-27", 23)
    assert (str(after.date_enqueued), after.hour_enqueued) == ("2024-02-28", 0)


def test_with_device_time_handles_unicode_escaped_key(spark):
    messages_df = make_log_df(
        spark, '{"time\\u0073tamp": "2022-5-4 3:5:9"}', '{"note": "timestamp"}'
    )
    assert [row.device_time for row in with_device_time(messages_df).collect()] == [
        datetime(2022, 5, 4, 3, 5, 9)
    ]


def test_split_valid_accounts_for_every_message(spark):
    bodies_by_reason = {
        "empty": b"",
        "malformed": b"\xff",
        "missing": b'{"temperature": "1", "humidity": null}',
        "mistyped": b'{"temperature": NaN, "humidity": "1"}',
        "not_finite": b'{"temperature": 1, "humidity": Infinity}',
    }
    valid_df, rejected_df = split_valid(
        make_log_df(
            spark, {"temperature": -40, "humidity": 255}, *bodies_by_reason.values()
        )
    )
    assert valid_df.select("temperature", "humidity").collect() == [(-40.0, 255.0)]
    assert {row.reason: row.body for row in rejected_df.collect()} == bodies_by_reason


@pytest.mark.parametrize("shape", BODY_SCHEMAS)
def test_encode_decode_round_trip(spark, shape):
    examples = {
        "double": [0.1 + 0.2, 1e-7, 1.7e308, 21.0, nan, inf, -inf, None],
        "int": [1, 2**31 - 1, 0, -1, None, 1, 2, 3],
        "bigint": [0, 2**63 - 1, 5, -1, None, 1, 2, 3],
        "string": ["a\nb", '"humidity":"NaN"', "NaN", "", None, "🌡", "\\", "12"],
    }
    schema = BODY_SCHEMAS[shape]
    df = create_local_dataframe(
        spark,
        zip(
            range(8),
            *(examples[data_type] for data_type in schema.values()),
            strict=True,
        ),
        ", ".join(
            ["id int", *(f"{name} {data_type}" for name, data_type in schema.items())]
        ),
    )
    encoded_df = encode(df, shape)
    assert_same_rows(decode(encoded_df, schema).select(df.columns), df)
    assert decode(encoded_df, schema).select(df.columns).exceptAll(df).isEmpty()
    for (text,) in encoded_df.select(F.col("body").cast("string")).collect():
        assert list(json.loads(text)) == list(schema)
