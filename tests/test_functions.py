from datetime import UTC, date, datetime
from math import inf, log, nan

import pytest
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.functions import clock, envelope, numeric
from tests.builders import collect_as_tuples


def evaluate_expression(spark, expression, data_type, *inputs):
    df = create_local_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return [value for (value,) in collect_as_tuples(df.select(expression))]


def test_parse_device_time_tolerates_only_padding_and_whitespace_variations(spark):
    valid = ["2022-05-04\n03:05:09", "2022-05-04 03:05:09", "2022-5-4\r\n\t3:5:9"]
    # Synthetic malformed timestamps.
    invalid = [
        "2022-02-30\n00:00:00",
        "2023-02-29\n00:00:00",
        "0000-01-01\n00:00:00",
        "2022-05-04\n24:00:00",
        "2022-05-04\n23:59:60",
        "2022-05-04T03:05:09",
        "2022-05-04 03:05:09",
        "2022-05-04\n03:05:09\n",
        "2022-05-04\n03:05:09.5",
        " 2022-05-04\n03:05:09",
        "22-05-04\n03:05:09",
        "２０２２-05-04\n03:05:09",
        "2022-05-04",
        None,
    ]
    parsed = evaluate_expression(
        spark, clock.parse_device_time("x"), "string", *valid, *invalid
    )
    assert parsed == [datetime(2022, 5, 4, 3, 5, 9)] * len(valid) + [None] * len(
        invalid
    )


def test_device_time_uses_fixed_utc_offset_without_dst(spark):
    instant = datetime(2024, 3, 10, 1, 0, 5, 999_999, UTC)
    format_expr = clock.format_device_time("x", F.lit(90))
    assert evaluate_expression(spark, format_expr, "timestamp", instant) == [
        "2024-03-10\n02:30:05"
    ]
    to_utc_expr = clock.device_time_to_utc("x", F.lit(90))
    assert evaluate_expression(
        spark, to_utc_expr, "timestamp_ntz", datetime(2024, 3, 10, 2, 30, 5)
    ) == [instant.replace(microsecond=0)]


def test_time_functions_round_down_before_unix_epoch(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
    epoch = F.timestamp_seconds(F.lit(0))
    for expression, expected in [
        (clock.arrival_date("x"), date(1969, 12, 31)),
        (clock.arrival_hour("x"), 23),
        (clock.floor_time("x", 600), datetime(1969, 12, 31, 23, 50, tzinfo=UTC)),
        (clock.millis_between(epoch, "x"), -1),
    ]:
        assert evaluate_expression(spark, expression, "timestamp", instant) == [
            expected
        ]


def test_is_above_and_is_finite_return_false_for_null_and_nan(spark):
    inputs = (29.9, 30.0, 30.1, inf, -inf, nan, None)
    assert evaluate_expression(spark, numeric.is_above("x", 30), "double", *inputs) == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert evaluate_expression(spark, numeric.is_finite("x"), "double", *inputs) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_log_loss_stays_finite_for_extreme_scores(spark):
    losses = evaluate_expression(
        spark, numeric.log_loss("x", "1"), "double", -2000.0, 0.0, 2000.0
    )
    assert losses == pytest.approx([2000.0, log(2), 0.0])


def test_properties_are_stored_as_strings_and_formatted_in_key_order(spark):
    maps = ([("b", "old"), ("a", None)], [], None)
    data_type = "map<string,string>"
    update_expr = envelope.set_property("x", "b", F.lit(True))
    assert [
        dict(entries)
        for entries in evaluate_expression(spark, update_expr, data_type, *maps)
    ] == [
        {"a": None, "b": "true"},
        {"b": "true"},
        {"b": "true"},
    ]
    assert evaluate_expression(
        spark, envelope.get_property("x", "b"), data_type, *maps
    ) == ["old", None, None]
    assert evaluate_expression(
        spark, envelope.format_properties("x"), data_type, *maps
    ) == ["a;b=old", "", None]


def test_message_id_is_deterministic_and_unique_per_composite_key(spark):
    keys = (["ab", "c"], ["a", "bc"], ["a", None], [None, "a"], ["ab", "c"])
    ids = evaluate_expression(
        spark,
        envelope.message_id(F.expr("x[0]"), F.expr("x[1]")),
        "array<string>",
        *keys,
    )
    assert len(set(ids)) == 4 and ids[0] == ids[-1]
