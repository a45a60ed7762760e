"""Tests that sketches and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt
from statistics import fmean

import pytest

from dewline.operators.audits import sample_per_device
from dewline.plans import live, messages, reports
from dewline.plans.common_sql import (
    ARRIVAL_ORDER,
    DECODED_LOG,
    floor_timestamp,
    utc_day,
)
from dewline.sources.tables import FleetReader
from dewline.streaming.merges import TopSenders
from tests.builders import (
    StreamingInputDir,
    make_arrow_table,
    make_envelope,
    split_table,
    collect_as_tuples,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(sql, data_dir):
    """Run a query and return a dict of its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_values = query_exact_values(
        f"""select feature, {utc_day("enqueued_time")}, list(value order by value)
            from (unpivot telemetry_history on temperature, humidity into name feature value value)
            where isfinite(value) group by all""",
        data_dir,
    )
    actual = collect_as_tuples(reports.approx_reading_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == [
        (*key, pct) for key in sorted(exact_values) for pct in (1, 25, 50, 75, 99)
    ]
    for feature, day, pct, reading_count, estimate in actual:
        sorted_values = exact_values[feature, day]
        assert reading_count == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (pct + 0.5) * reading_count / 100
        assert (
            bisect_right(sorted_values, estimate) >= (pct - 0.5) * reading_count / 100
        )


def test_active_device_counts_are_within_five_percent(spark, data_dir):
    expected = query_exact_values(
        f"""with {DECODED_LOG}, heard as (
                select device_id, enqueued_time from log
                union all select device_id, enqueued_time from telemetry_history)
            select grain, period, count(distinct device_id) from (
                select device_id, unnest(['hour', 'day', 'total']) as grain,
                       unnest([{floor_timestamp("enqueued_time", 3600)}, {floor_timestamp("enqueued_time", 86400)},
                               null]) as period
                from heard where device_id is not null)
            group by all""",
        data_dir,
    )
    actual = {
        row[:2]: row[2]
        for row in collect_as_tuples(reports.approx_active_devices(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_top_senders_include_all_heavy_hitters(spark, data_dir):
    exact_counts = query_exact_values(
        f"""with {DECODED_LOG} select {floor_timestamp("enqueued_time", 3600)}, device_id, count(*)
            from log where device_id is not null group by all""",
        data_dir,
    )
    hourly_totals = Counter()
    for (hour, _), count in exact_counts.items():
        hourly_totals[hour] += count
    actual = collect_as_tuples(live.approx_top_senders(spark, data_dir))
    assert {
        key for key, n in exact_counts.items() if n > 0.02 * hourly_totals[key[0]]
    } <= {r[:2] for r in actual}
    for hour, device, hour_messages, estimate in actual:
        assert hour_messages == hourly_totals[hour]
        assert 0.01 * hour_messages <= estimate <= exact_counts[hour, device]
        assert exact_counts[hour, device] - estimate <= 0.01 * hour_messages


def test_top_senders_error_bound_holds_with_more_devices_than_counters(spark, tmp_path):
    senders = [f"rare-{i % 300}" if i % 4 else "steady" for i in range(1200)] + [
        "burst"
    ] * 200
    log = make_arrow_table(
        "hub_messages", [make_envelope(i, None, 0, d) for i, d in enumerate(senders)]
    )
    input_dir = StreamingInputDir(spark, tmp_path / "log")
    job = TopSenders.in_new_folder(spark, counters=9)
    for batch in split_table(log, 3):
        job.catch_up(input_dir.deliver(batch))
    summary = dict(job.read().select("device_id", "messages").collect())
    assert summary.pop(None) == 1400 and len(summary) <= 9
    for device, count in Counter(senders).items():
        assert count - 140 <= summary.get(device, 0) <= count


def test_sample_covers_all_devices_deterministically_without_time_bias(spark, data_dir):
    relative_ranks = query_exact_values(
        f"""with {DECODED_LOG}
            select partition_id, log_offset, device_id, enqueued_time,
                   count(*) over (partition by device_id) as n,
                   (row_number() over (partition by device_id order by {ARRIVAL_ORDER}) - 0.5) / n
            from log where device_id is not null""",
        data_dir,
    )
    sample_df = messages.sample_device_messages(spark, data_dir)
    sampled_rows = collect_as_tuples(sample_df)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row[2] for row in sampled_rows) == {
        key[2]: min(key[4], 5) for key in relative_ranks
    }
    assert fmean(relative_ranks[row] for row in sampled_rows) == pytest.approx(
        0.5, abs=1.5 / sqrt(len(sampled_rows))
    )
    repartitioned_df = FleetReader(spark, data_dir).table("hub_messages").repartition(5)
    assert_same_rows(sample_per_device(repartitioned_df), sample_df)
