"""k-means clustering of all readings to identify the fleet's typical climate regimes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded, nested_literal, create_local_dataframe
from dewline.functions.numeric import is_finite
from dewline.protocol import MEASUREMENTS
from dewline.storage import cached

# The grid has a fixed number of cells. They are narrowest at its centre and widen outwards.
_GRID_RADIUS_CELLS = 200
_MAX_GROUPS = (2 * _GRID_RADIUS_CELLS + 1) ** 2
_CELLS_PER_UNIT = 10
_MIN_OCCUPIED_CELLS = 100
_MAX_ZOOMS = 3

_RESTARTS = 40
_MAX_ITERATIONS = 200
_COST_TOLERANCE = 1e-3


class _ClusterStats(NamedTuple):
    """Mean position, size and sum of squared distances for each group of points."""

    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, grouped: GroupedData, cost: str) -> _ClusterStats:
        # Identical values need an exact mean: rounding error on an outlier can dominate the cost.
        means = ", ".join(f"if(min({v}) < max({v}), avg({v}), min({v}))" for v in "xy")
        summary = grouped.agg(F.expr(f"array({means}, count(1), {cost}) as figures"))
        rows = sorted(collect_bounded(summary, _MAX_GROUPS, "groups of readings"))
        stats = np.array([row.figures for row in rows])
        return cls(stats[:, :2], stats[:, 2], stats[:, 3])


def cluster_readings(
    readings: DataFrame, k: int = 4, tolerance: float = 0.003, seed: int = 0
) -> DataFrame:
    """Return `k` (temperature, humidity) cluster centres with their `readings` count and `cost`.

    Distances are in standard deviations. Spikes and error codes make k-means sensitive to
    initialization, so multiple restarts run on a bounded grid summary of the readings. The best
    result is refined on the full dataset until each centre is within `tolerance` of its cluster
    mean. Raises `ValueError` if there are fewer than `k` distinct pairs.
    """
    pairs = (
        readings.filter(is_finite(*MEASUREMENTS)).select(*MEASUREMENTS).toDF("x", "y")
    )
    count, means, scales = pairs.selectExpr(
        "count(1)",
        "array(avg(x), avg(y))",
        "array(if(min(x) < max(x), stddev_pop(x), 1), if(min(y) < max(y), stddev_pop(y), 1))",
    ).first()
    if not count:
        raise ValueError(f"Clustering needs at least {k} distinct readings")

    with cached(
        pairs.selectExpr(f"x / {scales[0]!r}D as x", f"y / {scales[1]!r}D as y")
    ) as points:
        cells = _aggregate_to_grid(points, np.divide(means, scales))
        initial_centres = _init_centres(cells, k, np.random.default_rng(seed))
        centres, clusters = _refine_centres(points, initial_centres, k, tolerance)

    regimes = sorted(
        np.column_stack([centres * scales, clusters.sizes, clusters.costs]).tolist()
    )
    return create_local_dataframe(
        readings.sparkSession,
        [
            (i, t, h, int(size), cost)
            for i, (t, h, size, cost) in enumerate(regimes, start=1)
        ],
        "regime int, temperature double, humidity double, readings bigint, cost double",
    )


def _aggregate_to_grid(points: DataFrame, grid_centre: np.ndarray) -> _ClusterStats:
    """Bin points into a grid around `grid_centre` and return statistics for the occupied cells.

    If outliers inflate the standard deviation so much that few cells are occupied, the grid is
    rebuilt at a finer resolution around the highest-cost cell.
    """
    scale = 1.0
    for _ in range(1 + _MAX_ZOOMS):
        indices = [
            F.floor(F.asinh((F.col(axis) - origin) / scale) * _CELLS_PER_UNIT)
            for axis, origin in zip("xy", grid_centre.tolist(), strict=True)
        ]
        radius = F.lit(_GRID_RADIUS_CELLS)
        grid = points.groupBy(
            [F.least(F.greatest(index, -radius), radius) for index in indices]
        )
        cells = _ClusterStats.of(
            grid, cost="count(1) * pow(hypot(max(x) - min(x), max(y) - min(y)), 2)"
        )
        max_cost_idx = cells.costs.argmax()
        if len(cells.sizes) >= _MIN_OCCUPIED_CELLS or not cells.costs[max_cost_idx]:
            break
        grid_centre = cells.means[max_cost_idx]
        scale = (
            float(np.sqrt(cells.costs[max_cost_idx] / cells.sizes[max_cost_idx]))
            / _CELLS_PER_UNIT
        )
    return cells


def _init_centres(cells: _ClusterStats, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return up to `k` centres from the lowest-cost weighted k-means++ run on the grid cells."""
    positions, weights = cells.means, cells.sizes
    if len(positions) <= k:
        return positions

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((positions[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, np.ndarray]:
        centres, seed_weights = np.empty((0, 2)), weights
        while len(centres) < k:
            centres = np.vstack(
                [centres, rng.choice(positions, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                np.eye(k)[squared_distances(centres).argmin(axis=1)].T * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centres = np.where(
                sizes > 0, member_weights @ positions / np.maximum(sizes, 1), centres
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return weights @ squared_distances(centres).min(axis=1), centres

    return min((run_kmeans() for _ in range(_RESTARTS)), key=lambda result: result[0])[
        1
    ]


def _refine_centres(
    points: DataFrame, centres: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, _ClusterStats]:
    """Run Lloyd's algorithm on all points, reseeding any missing centre at the farthest point."""
    for _ in range(_MAX_ITERATIONS):
        clusters = _ClusterStats.of(
            _assign_clusters(points, centres).groupBy("centre"), cost="sum(distance)"
        )
        if len(clusters.sizes) < k:
            centres = np.vstack(
                [clusters.means, _farthest_point(points, clusters.means, k)]
            )
        elif _has_converged(centres, clusters, tolerance):
            return centres, clusters
        else:
            centres = clusters.means
    raise ArithmeticError(f"The centres did not settle in {_MAX_ITERATIONS} passes")


def _has_converged(
    centres: np.ndarray, clusters: _ClusterStats, tolerance: float
) -> bool:
    """Return whether the next update's centre shifts and cost reduction are within tolerance."""
    if np.allclose(clusters.means, centres, rtol=1e-12, atol=0):
        return True
    shifts = np.linalg.norm(clusters.means - centres, axis=1)
    cost_reduction = clusters.sizes @ shifts**2
    return (
        shifts.max() <= tolerance
        and cost_reduction <= _COST_TOLERANCE * clusters.costs.sum()
    )


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each point to its nearest `centre` and add the squared `distance` to it."""
    # Break distance ties by centre coordinates, consistent with the final regime numbering.
    centre_ids = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    distance_exprs = [
        f"pow(x - centres[{i}][0], 2) + pow(y - centres[{i}][1], 2) as d{i}"
        for i in centre_ids
    ]
    min_distance = f"least(double('inf'), {', '.join(f'd{i}' for i in centre_ids)})"
    when_clauses = " ".join(f"when d{i} then {i}" for i in centre_ids)
    return (
        points.withColumn(
            "centres", nested_literal(centres.tolist(), "array<array<double>>")
        )
        .selectExpr("x", "y", *distance_exprs)
        .selectExpr("*", f"{min_distance} as distance")
        .selectExpr("x", "y", "distance", f"case distance {when_clauses} end as centre")
    )


def _farthest_point(
    points: DataFrame, centres: np.ndarray, k: int
) -> tuple[float, float]:
    if points.distinct().limit(k).count() < k:
        raise ValueError(f"Clustering needs at least {k} distinct readings")
    return tuple(
        _assign_clusters(points, centres)
        .orderBy(F.desc("distance"))
        .select("x", "y")
        .first()
    )
