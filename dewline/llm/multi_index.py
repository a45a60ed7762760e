"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and each pair of codewords defines a cell.
A vector is assigned to its nearest cell and probes the next nearest cells for neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from dewline.llm.arrays import ranges

_KMEANS_ITERATIONS = 10
_TRIAL_PAIRS = 4_096
_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """An index with two equal-sized codebooks that probes `visits` cells per vector."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> MultiIndex:
        """Train the codebooks and choose the smallest number of probes that achieves `recall`.

        Recall is measured on synthetic worst-case pairs. Each pairs a sample vector with a copy
        rotated towards another sample vector until their cosine similarity is exactly `cosine`.
        """
        rng = np.random.default_rng(seed)
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        index = cls(
            *(_kmeans(half, min(n_codewords, len(sample)), rng) for half in halves)
        )
        base, other = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
        other = other + rng.normal(
            scale=0.1 / np.sqrt(sample.shape[1]), size=other.shape
        )
        orthogonal = normalize_rows(
            other - base * (base * other).sum(axis=1, keepdims=True)
        )
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        assigned_cells = index.nearest_cells(base), index.nearest_cells(rotated)
        queries = np.where(assigned_cells[0] <= assigned_cells[1], base, rotated)
        target_cells = np.maximum(*assigned_cells)
        while True:
            meets_recall = (index.nearest_cells(queries) == target_cells).mean(
                axis=0
            ).cumsum() >= recall
            if meets_recall.any() and recall < 1:
                return replace(index, visits=int(meets_recall.argmax()) + 1)
            if index.visits == index.cells:
                return index
            index = replace(index, visits=min(4 * index.visits, index.cells))

    @property
    def cells(self) -> int:
        return len(self.first) ** 2

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the `visits` nearest cells for each vector, in multi-sequence traversal order.

        The traversal reaches the cell of the i-th and j-th nearest codewords only after all cells
        with smaller ranks, so no earlier than step i * j. Sorting only the cells with
        i * j <= `visits` gives the same result for all vectors at once, without a per-vector
        priority queue.
        """
        n_codewords = len(self.first)
        widths = (self.visits // np.arange(1, min(n_codewords, self.visits) + 1)).clip(
            max=n_codewords
        )
        rows = np.repeat(np.arange(len(widths)), widths)
        columns = ranges(0 * widths, widths)
        cell_ids = []
        for chunk in _split_into_chunks(vectors, len(rows) + n_codewords):
            halves = np.hsplit(chunk, [self.first.shape[1]])
            first_dists = _distances(halves[0], self.first)
            second_dists = _distances(halves[1], self.second)
            cell_dists = (
                np.sort(first_dists)[:, rows] + np.sort(second_dists)[:, columns]
            )
            top_k = cell_dists.argpartition(self.visits - 1)[:, : self.visits]
            top_k = np.take_along_axis(
                top_k, np.take_along_axis(cell_dists, top_k, 1).argsort(), 1
            )
            cell_ids.append(
                np.take_along_axis(first_dists.argsort(), rows[top_k], 1) * n_codewords
                + np.take_along_axis(second_dists.argsort(), columns[top_k], 1)
            )
        return np.concatenate(cell_ids)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows of any magnitude in double precision. Zero rows remain zero."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(0.5)


def _split_into_chunks(vectors: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    chunk_size = max(1, _VALUES_PER_BATCH // values_per_row)
    return [
        vectors[start : start + chunk_size]
        for start in range(0, len(vectors), chunk_size)
    ]


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, minus a per-point constant.

    A small offset proportional to the codeword index breaks ties.
    """
    return (
        (codebook**2).sum(axis=1)
        + 1e-12 * np.arange(len(codebook))
        - 2 * points @ codebook.T
    )


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(chunk, centroids).argmin(1)
                for chunk in _split_into_chunks(points, n_clusters)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts, sums / counts.clip(1), centroids)
    return centroids
