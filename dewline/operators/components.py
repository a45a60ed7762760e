"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, the smallest reachable node.

    Self-loops are ignored. The number of iterations is polylogarithmic even for long chains, and
    the edge count never increases.
    """
    graph = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    roots = graph.selectExpr("low as node", "low as component").distinct()
    return graph.selectExpr("high as node", "low as component").unionByName(roots)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr("greatest(a, b) as high", "least(a, b) as low")
    return oriented_edges.filter("high != low").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    violates_star = F.expr("count(1) > 1 and bool_or(neighbour < node) as unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star)
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    pairs = _with_min_neighbour(edges, "high").selectExpr(
        "explode(array(high, low)) as a", "lowest as b"
    )
    return _canonicalize_edges(pairs)


def _with_min_neighbour(edges: DataFrame, endpoint_column: str) -> DataFrame:
    """Add `lowest`, the minimum of the given endpoint's smaller neighbours, to each edge.

    A null-safe join does not reuse the aggregate's partitioning, so adaptive query execution can
    split the edges of a high-degree node across several tasks.
    """
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.expr("min(low) as lowest")
    )
    return edges.join(min_neighbours, F.expr(f"{endpoint_column} <=> node"), "left")
