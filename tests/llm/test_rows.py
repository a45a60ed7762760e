import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.llm.arrays import union_edges, rebatch_by_key
from dewline.llm.linear import SparseMatrix, fit_logistic, sigmoid
from dewline.llm.linking import find_spanning_edges
from dewline.llm.rows import bloom_left_join, bounded_sample, split_by_bloom_filter
from tests.llm.corpus import to_row_counter, find_connected_components


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    candidates, unmatched = (
        {row.id for row in split.collect()}
        for split in split_by_bloom_filter(df, keys_df, "id")
    )
    assert candidates >= set(range(0, 20_000, 10)) and len(candidates) < 2_010
    assert candidates | unmatched == set(range(20_000)) and not candidates & unmatched


def test_bloom_left_join_matches_regular_left_join(spark):
    left_df = create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "k long")
    right_df = create_local_dataframe(
        spark, [(1, "one"), (3, "three"), (None, "none")], "k long, fact string"
    )
    assert to_row_counter(bloom_left_join(left_df, right_df, "k")) == to_row_counter(
        left_df.join(right_df, "k", "left")
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        to_row_counter(
            bounded_sample(spark.range(0, 5_000, 1, n), F.xxhash64("id"), 40)
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_find(edges):
    roots = np.arange(31)
    union_edges(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == find_connected_components(range(31), edges)


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    keys.sort()
    batches = [
        pa.record_batch({"k": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert sum(rebatched, []) == keys and all(rebatched)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


def test_spanning_edges_preserve_connectivity_across_blocks(spark):
    """Connect nearby 1-D points, covering a dense cluster, long chains and isolated points."""
    rng = random.Random(1)
    positions = [rng.random() for _ in range(150)] + [
        rng.uniform(0, 120) for _ in range(150)
    ]
    points = [(n % 2, n, 1 / 16, position) for n, position in enumerate(positions)]

    def build_edge_predicate(batch):
        coords = batch["place"].to_numpy()
        return lambda left, right: abs(coords[left] - coords[right]) <= 2

    points_df = create_local_dataframe(
        spark, points, "group long, id long, weight double, place double"
    )
    spanning_edges = to_row_counter(
        find_spanning_edges(points_df, build_edge_predicate)
    )
    all_edges = [
        (a, b)
        for g, a, _, x in points
        for h, b, _, y in points
        if g == h and abs(x - y) <= 2
    ]
    assert find_connected_components(
        range(300), spanning_edges
    ) == find_connected_components(range(300), all_edges)


def test_logistic_regression_converges_to_true_coefficients():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(400, 5)) * (rng.random((400, 5)) < 0.6)
    targets = sigmoid(dense @ [2, -1, 0, 0.5, 1] - 1)
    rows, columns = np.nonzero(dense)
    features = SparseMatrix(rows, columns, dense[rows, columns], 400)
    weights, intercept = fit_logistic(features, targets, np.full(5, 1e-3))
    np.testing.assert_allclose([*weights, intercept], [2, -1, 0, 0.5, 1, -1], atol=0.03)
