"""Test ordered operators against plain Python, with a hot key holding a third of the rows."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.operators import scan as scanning
from dewline.operators.asof import asof_join
from dewline.operators.encoding import assign_sequence
from dewline.operators.health import find_stuck_runs
from dewline.operators.runs import find_runs
from dewline.operators.scan import scan
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.operators.slicing import SLICE
from dewline.session import SHUFFLE_PARTITIONS_SETTING, setting
from tests.builders import at, collect_as_tuples

KEYS = ["hot"] * 6 + [None] * 3 + ["", *"abcdefgh"]
SCHEMA = "key string, time timestamp, id bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    values = [None] * 12 + [-3, 1, 2, 9]
    return [
        (rng.choice(KEYS), at(rng.randint(0, 9)), i, rng.choice(values))
        for i in range(600)
    ]


def iter_sorted_series(rows):
    for key in set(KEYS):
        yield sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])


def test_window_aggregates_span_all_slices_of_a_key(spark, rows, either_way):
    df = create_local_dataframe(spark, rows, SCHEMA)
    aggregates = {
        f"{function}_{frame.name}": WindowAggregate(function, "value", frame)
        for function in ("sum", "min", "max", "nearest")
        for frame in Frame
        if (function, frame) != ("nearest", Frame.ALL)
    }
    result = Series.plan(df, ["key"], ["time", "id"]).running(df, **aggregates)
    actual = {row.id: row for row in result.collect()}

    assert len(actual) == len(rows)
    for key_rows in iter_sorted_series(rows):
        values = [row[3] for row in key_rows]
        for i, row in enumerate(key_rows):
            frames = {
                Frame.UP_TO: values[: i + 1],
                Frame.BEFORE: values[:i],
                Frame.ONWARD: values[i:][::-1],
                Frame.AFTER: values[i + 1 :][::-1],
                Frame.ALL: values,
            }
            for name, aggregate in aggregates.items():
                non_null = [
                    value for value in frames[aggregate.frame] if value is not None
                ]
                expected = {
                    "sum": sum(non_null),
                    "min": min(non_null, default=None),
                    "max": max(non_null, default=None),
                    "nearest": non_null[-1] if non_null else None,
                }
                assert actual[row[2]][name] == expected[aggregate.function], (name, row)


def test_runs_continue_across_slice_boundaries(spark, rows, either_way):
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "value <=> 9 as nine"
    )
    runs = find_runs(df, Series.plan(df, ["key"], ["time", "id"]), same=["nine"])
    expected = Counter()
    for key_rows in iter_sorted_series(rows):
        for is_nine, group in groupby(key_rows, lambda row: row[3] == 9):
            run = list(group)
            expected[run[0][0], is_nine, run[0][1], run[-1][1], len(run)] += 1
    assert Counter(collect_as_tuples(runs)) == expected


def test_scan_is_exact_when_state_depends_on_full_history(
    spark, rows, either_way, monkeypatch
):
    attempts = Counter()
    original_exit_states = scanning._exit_states

    def spy_exit_states(*args):
        attempts.update(list(args[-1]))
        return original_exit_states(*args)

    monkeypatch.setattr(scanning, "_exit_states", spy_exit_states)

    def cumulative_sum(state, values):
        sums = state[0] + np.cumsum(values)
        return (float(sums[-1]),), sums

    df = create_local_dataframe(spark, rows, SCHEMA)
    series = Series.plan(df, ["key"], ["time", "id"])
    # Filter out the middle of the time range so that some slices are empty.
    filtered_rows = [row for row in rows if not at(3) <= row[1] <= at(6)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result = scan(
            create_local_dataframe(spark, filtered_rows, SCHEMA),
            series,
            "id",
            "total",
            cumulative_sum,
            (0.0,),
        )
        actual = dict(result.select("id", "total").collect())
    assert len(actual) == len(filtered_rows) and max(attempts.values(), default=0) <= 3
    for key_rows in iter_sorted_series(filtered_rows):
        ids = [row[2] for row in key_rows]
        assert [actual[i] for i in ids] == list(accumulate(ids))


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_including_equal_timestamps(
    spark, rows, either_way, forward
):
    left, right = rows[:540], rows[540:]
    joined = asof_join(
        create_local_dataframe(spark, left, SCHEMA),
        ["time", "id"],
        create_local_dataframe(spark, right, SCHEMA).toDF(
            "key", "since", "partner", "payload"
        ),
        ["since", "partner"],
        key="key",
        forward=forward,
    )
    expected = []
    for key, time, row_id, _ in left:
        candidates = [row[1:3] for row in right if row[0] == key]
        if forward:
            nearest = min((c for c in candidates if c[0] >= time), default=(None, None))
        else:
            nearest = max((c for c in candidates if c[0] <= time), default=(None, None))
        expected.append((row_id, nearest[1]))
    assert sorted(collect_as_tuples(joined.select("id", "partner"))) == expected


def test_assign_sequence_deduplicates_rows(spark, rows, either_way):
    df = create_local_dataframe(spark, rows + [rows[0]] * 300, SCHEMA)
    numbered = assign_sequence(df, ["key"], ["time", "id"], start=0)
    expected = [
        (row[2], i)
        for key_rows in iter_sorted_series(rows)
        for i, row in enumerate(key_rows)
    ]
    assert sorted(collect_as_tuples(numbered.select("id", "sequence"))) == sorted(
        expected
    )


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread_out", "all_at_once"])
def test_only_hot_key_is_split_and_slices_are_balanced(spark, time):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) as key", f"{time} as time", "id"
    )
    series = Series.plan(df, ["key"], ["time", "id"])
    slice_sizes = series.sliced(df).groupBy("key", SLICE).count().collect()
    assert {row.key for row in slice_sizes if row[SLICE]} == {"hot"}
    assert max(row["count"] for row in slice_sizes) < 15_000


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    df = spark.range(90_000).selectExpr(
        "string(id % 3) as key", "if(id % 3 = 0, 0, id) as time"
    )
    series = Series.plan(df, ["key"], ["time"])
    collapsed = series.collapse(df, F.expr("count(1) as copies"))
    assert series.slicing.heavy_ties
    assert collapsed.agg(F.max("copies"), F.count("copies")).first() == (30_000, 60_001)


def test_find_stuck_runs_scales_partition_count_with_input_size(spark):
    readings = spark.range(1_500_000).selectExpr(
        "string(id div 500) as device_id",
        "timestamp_seconds(id) as enqueued_time",
        "double(id div 25) as temperature",
        "50D as humidity",
    )
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"):
        runs = find_stuck_runs(readings).select(
            F.spark_partition_id().alias("task"), "points"
        )
        partition_sizes = (
            runs.groupBy("task", "points").agg(F.sum("points").alias("held")).collect()
        )
    assert {row.points for row in partition_sizes} == {25}
    assert sum(row.held for row in partition_sizes) == 1_500_000
    assert max(row.held for row in partition_sizes) < 600_000


def test_pre_aggregation_scales_partition_count_with_input_size(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) as key",
        "if(id % 3 = 0, 0, id) as time",
    )
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"):
        series = Series.plan(df, ["key"], ["time"])
        partition_sizes = (
            series.collapse(df).groupBy(F.spark_partition_id()).count().collect()
        )
    assert series.slicing.heavy_ties
    assert sum(row["count"] for row in partition_sizes) == 1_000_001
    assert max(row["count"] for row in partition_sizes) < 600_000
