import heapq
from collections import Counter
from dataclasses import replace

import numpy as np

from dewline.bounded import create_local_dataframe
from dewline.llm import queries
from dewline.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from dewline.llm.multi_index import MultiIndex, normalize_rows
from tests.llm import corpus
from tests.llm.corpus import to_row_counter


def table(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = corpus.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in components.items()
    )


def test_nearest_cells_follow_multi_sequence_traversal_order():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(300, 9)))
    index = replace(MultiIndex.fit(vectors, 12, 0.9, 0.9), visits=40)
    for vector, cells in zip(vectors[:20], index.nearest_cells(vectors), strict=False):
        first_dists = ((index.first - vector[:4]) ** 2).sum(axis=1)
        second_dists = ((index.second - vector[4:]) ** 2).sum(axis=1)
        rows = (
            [
                (first_dists[i] + second_dists[j], i * 12 + j)
                for j in second_dists.argsort()
            ]
            for i in first_dists.argsort()
        )
        assert cells.tolist() == [cell for _, cell in heapq.merge(*rows)][:40]


def test_recall_against_brute_force_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(2_500, 64)))
    neighbors = rotate_vectors(rng, base[:2_000], 0.9001), rotate_vectors(
        rng, base[2_000:], 0.8999
    )
    vectors = np.vstack([base, *neighbors])
    result_df = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    link_counts = dict(to_row_counter(result_df, "vec_id", "n_links").elements())
    expected_link_counts = {row[0]: row[1] for row in brute_force_dedup(vectors)}
    assert all(link_counts[n] <= count for n, count in expected_link_counts.items())
    assert sum(link_counts.values()) >= 0.98 * sum(expected_link_counts.values()) > 0


def test_full_recall_matches_brute_force_when_dense_clusters_are_tiled(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(200, 8)))
    cluster = rotate_vectors(rng, base[[0] * 400], rng.uniform(0.9, 1, (400, 1)))
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[:30], base[[1] * 50], 3 * base[:20]])
    )
    search = CosineSearch(recall=1, tile_rows=12)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), search
    )
    assert to_row_counter(result_df) == brute_force_dedup(vectors)


def test_counts_large_near_duplicate_cluster_without_materializing_pairs(spark):
    noisy_embedding_expr = (
        "transform(sequence(1, 8), n -> 1 + xxhash64(id, n) / 1e20) as embedding"
    )
    result_df = find_near_duplicate_vectors(
        spark.range(100_000).selectExpr("id as vec_id", noisy_embedding_expr)
    )
    assert to_row_counter(result_df, "n_links", "component_id") == {
        (99_999, 0): 100_000
    }


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
    ]
    rows += [
        (24, [5.0]),
        (25, [-1.0]),
        (26, [1.0, -1.0]),
        (26, [1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        corpus.with_colliding_columns(
            table(spark, [*enumerate(invalid_vectors), *rows])
        )
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, 25, None)] + [
        (26, 1, 26, True)
    ] * 2
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert to_row_counter(result_df) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(corpus.read_rows(small_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_dedup(np.array([vector for _, vector in rows]))
    assert to_row_counter(queries.embedding_duplicates(spark, small_dir)) == expected
