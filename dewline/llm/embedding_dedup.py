"""Find near-duplicate vectors with an inverted multi-index and verify them by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import iter_runs, to_matrix, rebatch_by_key
from dewline.llm.multi_index import MultiIndex, normalize_rows
from dewline.llm.rows import bounded_sample
from dewline.llm.vector_tiles import (
    VectorRouter,
    find_dense_cluster_centres,
    assign_dense_clusters,
    assign_tiles,
    verify_tile,
)
from dewline.operators.components import connected_components
from dewline.storage import materialize

_VECTORS_PER_CELL = 8
_MAX_CODEWORDS = 4_096
_SAMPLE_PER_CODEWORD = 64
_QUERIES_PER_INDEXED_VECTOR = 8


@dataclass(frozen=True)
class CosineSearch:
    """Configuration for near-duplicate search by cosine similarity.

    Pairs below `threshold` are never linked. `recall` is the fraction of pairs found at the
    threshold, and is higher for more similar pairs; a recall of 1 probes every cell. The index is
    fitted on at most `max_sample` vectors, but all vectors are indexed. A task compares about
    `tile_rows` indexed vectors with up to eight times as many query vectors.
    """

    threshold: float = 0.9
    recall: float = 0.995
    max_sample: int = 100_000
    tile_rows: int = 2_048
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "The threshold and the recall must be above 0 and at most 1"
            )


def find_near_duplicate_vectors(
    df: DataFrame,
    config: CosineSearch = CosineSearch(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Return each row's ID, `n_links` to other rows, `component_id` (the component's smallest ID) and
    `kept` flag.

    Identical vectors are deduplicated first, and large dense clusters are linked without pairwise
    comparisons. All other comparisons are split into tiles of bounded size; no cell is truncated.

    Null, empty and zero vectors, and vectors with null or non-finite elements, have no links.
    Rows with a null ID also have no links, are kept and have a null component. Vectors of different
    dimensions are never compared. Rows with the same ID share a component.
    """
    is_valid = F.expr(
        "id is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and abs(x) < double('inf'))"
    )
    vectors_df = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    vectors_df = vectors_df.withColumn("digest", digest).withColumn(
        "usable", is_valid.eqNullSafe(True)
    )
    distinct_df = materialize(
        vectors_df.filter("usable")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    exact_links_df = distinct_df.selectExpr(
        "node", "id", "id as root", "copies - 1 as links"
    )
    neighbour_dfs = [
        _search_neighbours(distinct_df.filter(F.size("vector") == dim), count, config)
        for dim, count in distinct_df.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    links_df = materialize(
        reduce(DataFrame.unionByName, neighbour_dfs, exact_links_df.filter("links > 0"))
    )
    node_degrees_df = materialize(
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(distinct_df.selectExpr("node", "digest", "id as first"), "node")
    )
    row_degrees_df = materialize(
        vectors_df.filter("usable")
        .select("id", "digest")
        .join(node_degrees_df, "digest", "left")
        .select("id", "first", "links")
        .unionByName(
            vectors_df.filter("not usable").select("id"), allowMissingColumns=True
        )
    )
    edges_df = links_df.select("id", "root").union(
        row_degrees_df.select("id", "first").dropna()
    )
    components_df = connected_components(edges_df.toDF("a", "b")).toDF(
        "id", "component"
    )
    component_id = F.coalesce("component", "id")
    return row_degrees_df.join(components_df, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _search_neighbours(
    distinct_df: DataFrame, count: int, config: CosineSearch
) -> DataFrame:
    """Return partial `links` counts and connected `root` IDs for vectors of the same dimension."""
    router = _fit_router(distinct_df, count, config)
    vectors_df = distinct_df.select("node", "id", "copies", "vector")

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns(["vector", "home", "cells"])
            for batch in router.stops(batches)
        )

    assignments_df = vectors_df.mapInArrow(
        route_to_shards,
        "node long, id long, copies long, shard long, resides boolean, calls boolean",
    )
    skewed_shards = _find_skewed_shards(assignments_df, config.tile_rows)

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tiled
            for batch in router.stops(batches)
            for tiled in assign_tiles(batch, skewed_shards)
        )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for tile in iter_runs(batch["tile"].to_numpy()):
                yield verify_tile(batch[tile], config.threshold)

    tile_columns = (
        "0L as home",
        "array(0) as cells",
        "0L as tile",
        "true as host",
        "true as guest",
    )
    schema = vectors_df.selectExpr("*", *tile_columns).schema.toNullable()
    tiles_df = (
        vectors_df.mapInArrow(route_to_tiles, schema)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    links_df = tiles_df.mapInArrow(
        verify_tiles, "node long, id long, root long, links long"
    )
    if not len(router.centres):
        return links_df
    return links_df.union(
        _link_dense_clusters(
            assignments_df.filter(f"resides and shard >= {router.first_crowd}")
        )
    )


def _fit_router(
    distinct_df: DataFrame, count: int, config: CosineSearch
) -> VectorRouter:
    """Detect dense clusters in a sample and fit the index on the unclustered vectors."""

    def get_codebook_size(num_vectors: int) -> int:
        return min(math.isqrt(num_vectors // _VECTORS_PER_CELL) + 1, _MAX_CODEWORDS)

    sample_size = min(
        config.max_sample, _SAMPLE_PER_CODEWORD * get_codebook_size(count)
    )
    sample = bounded_sample(distinct_df, F.col("digest.a"), sample_size).toArrow()[
        "vector"
    ]
    sample = normalize_rows(to_matrix(sample.combine_chunks()))
    centres = find_dense_cluster_centres(sample, config.threshold)
    is_unclustered = assign_dense_clusters(sample, centres, config.threshold) < 0
    training_vectors = sample[is_unclustered] if is_unclustered.any() else sample[:1]
    num_indexed = count * len(training_vectors) // len(sample)
    index = MultiIndex.fit(
        training_vectors,
        get_codebook_size(num_indexed),
        config.threshold,
        config.recall,
        config.seed,
    )
    cells_per_shard = max(1, index.cells * config.tile_rows // (2 * num_indexed))
    return VectorRouter(index, cells_per_shard, centres, config.threshold)


def _find_skewed_shards(assignments_df: DataFrame, tile_rows: int) -> pa.Table:
    """Collect the shards that need multiple tiles (at most one per cell or dense cluster)."""
    return (
        assignments_df.groupBy("shard")
        .agg(
            F.expr(f"count_if(resides) div {tile_rows} + 1 as slices"),
            F.expr(
                f"count_if(calls) div {_QUERIES_PER_INDEXED_VECTOR * tile_rows} + 1 as lanes"
            ),
        )
        .filter("slices * lanes > 1")
        .toArrow()
    )


def _link_dense_clusters(members_df: DataFrame) -> DataFrame:
    """Link each vector to the rest of its dense cluster. There are at most 256 clusters."""
    members_df = materialize(members_df)
    clusters_df = members_df.groupBy("shard").agg(
        F.expr("min(id) as root"), F.expr("sum(copies) as total")
    )
    joined_df = members_df.join(F.broadcast(clusters_df), "shard")
    return joined_df.selectExpr("node", "id", "root", "total - copies as links")
