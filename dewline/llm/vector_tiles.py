"""Partitioning of multi-index candidate pairs into bounded-size tiles for a similarity join.

Cells are grouped into shards, and a vector is sent once to each shard in which it probes a cell.
For two vectors in different cells, only the one in the lower-numbered cell probes for the other.
Each edge is therefore found once, and a tile can return counts and a spanning forest, not pairs.

A dense cluster is a large set of vectors within half the threshold angle of one point. By the
triangle inequality it forms a clique. It gets a dedicated cell and shard, numbered above the
regular ones, and its members are compared only with non-members that are close enough to match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import (
    find_run_starts,
    iter_runs,
    to_lists,
    to_matrix,
    union_edges,
)
from dewline.llm.multi_index import MultiIndex, normalize_rows
from dewline.llm.text import mix64

_PROBES_PER_BATCH = 2**18
_COSINES_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-9
# A dense cluster contains roughly 1/256 of the vectors or more.
_CROWD_SAMPLE, _CROWD_WITNESSES = 2_048, 8


def find_dense_cluster_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Find the centres of dense clusters in a random sample of unit vectors, largest first."""
    sample = sample[:_CROWD_SAMPLE]
    is_similar = sample @ sample.T >= threshold
    centres = [sample[:0]]
    while (neighbour_counts := is_similar.sum(axis=1)).max() >= _CROWD_WITNESSES:
        members = is_similar[neighbour_counts.argmax()].copy()
        centres.append(normalize_rows(sample[members].sum(axis=0, keepdims=True)))
        is_similar[:, members] = False
    return np.concatenate(centres)


def assign_dense_clusters(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first dense cluster containing each unit vector, or -1 if none."""
    in_cluster = (
        vectors @ centres.T >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    return np.pad(in_cluster, ((0, 0), (1, 0))).argmax(axis=1) - 1


@dataclass(frozen=True)
class VectorRouter:
    """Routes each vector to its home cell and to the cells it probes for neighbours."""

    index: MultiIndex
    shard_cells: int
    centres: np.ndarray
    threshold: float

    @property
    def first_crowd(self) -> int:
        """First dense-cluster shard id. Each shard from this id onwards holds one cluster."""
        return self.index.cells // self.shard_cells + 1

    def stops(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one routing row per vector and destination `shard`.

        `resides` is true if the vector is indexed in the shard, and `calls` if it probes `cells`.
        """
        batch_size = max(
            1, _PROBES_PER_BATCH // (self.index.visits + len(self.centres))
        )
        for batch in (
            b.slice(i, batch_size)
            for b in batches
            for i in range(0, b.num_rows, batch_size)
        ):
            home_cells, probed_cells = self._cells(
                normalize_rows(to_matrix(batch["vector"]))
            )
            row_idx, probe_idx = np.nonzero(probed_cells >= home_cells[:, None])
            cells = probed_cells[row_idx, probe_idx]
            starts = find_run_starts(row_idx << 32 | cells // self.shard_cells)
            row_idx = row_idx[starts]
            shards = cells[starts] // self.shard_cells
            is_indexed = home_cells[row_idx] // self.shard_cells == shards
            yield _with_columns(
                batch.take(row_idx),
                home=home_cells[row_idx],
                cells=to_lists(
                    cells.astype(np.int32), np.diff(starts, append=len(cells))
                ),
                shard=shards,
                resides=is_indexed,
                calls=~is_indexed | (shards < self.first_crowd),
            )

    def _cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and probed cells (ascending, with -1 in unused slots)."""
        cluster_cells = (
            self.first_crowd + np.arange(len(self.centres))
        ) * self.shard_cells
        cluster_ids = assign_dense_clusters(vectors, self.centres, self.threshold)
        nearest = np.full((len(vectors), self.index.visits), -1)
        if (unclustered := cluster_ids < 0).any():
            nearest[unclustered] = self.index.nearest_cells(vectors[unclustered])
        home_cells = np.where(
            unclustered,
            nearest[:, 0],
            (self.first_crowd + cluster_ids) * self.shard_cells,
        )
        probe_threshold = (
            math.cos(1.5 * math.acos(self.threshold)) - _ROUNDING_TOLERANCE
        )
        cluster_probes = np.where(
            vectors @ self.centres.T >= probe_threshold, cluster_cells, -1
        )
        return home_cells, np.column_stack([np.sort(nearest), cluster_probes])


def assign_tiles(
    routes: pa.RecordBatch, skewed_shards: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Assign a `tile` to routing rows, salting each skewed shard into `slices` x `lanes` tiles.

    An indexed vector (`host`) is replicated to every tile in its slice, and a query vector
    (`guest`) to every tile in its lane, so each pair is compared exactly once.
    """
    skew_idx = pc.index_in(routes["shard"], skewed_shards["shard"])
    slices, lanes = (
        skewed_shards[n].take(skew_idx).fill_null(1).to_numpy()
        for n in ("slices", "lanes")
    )
    is_indexed, is_query = (
        routes[n].to_numpy(zero_copy_only=False) for n in ("resides", "calls")
    )
    salt = mix64(routes["node"].to_numpy().view(np.uint64)).view(np.int64)
    shards = routes["shard"].to_numpy()
    slice_ids = salt % slices
    lane_ids = (salt >> 32) % lanes
    rows = routes.drop_columns(["shard", "resides", "calls"])
    for i in range(slices[is_query].max(initial=0)):
        tile = shards << 38 | i * lanes + lane_ids
        indexed_in_tile = is_indexed & (slice_ids == i)
        yield _with_columns(
            rows, tile=tile, host=indexed_in_tile, guest=is_query
        ).filter(is_query & (i < slices))
    for i in range(lanes[is_indexed].max(initial=0)):
        tile = shards << 38 | slice_ids * lanes + i
        needs_replica = is_indexed & (i < lanes) & ~(is_query & (lane_ids == i))
        yield _with_columns(rows, tile=tile, host=is_indexed, guest=~is_indexed).filter(
            needs_replica
        )


def verify_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Compare each cell's query vectors with its indexed vectors by exact cosine similarity."""
    vectors = normalize_rows(to_matrix(tile["vector"]))
    nodes, ids, copies, home_cells = (
        tile[n].to_numpy() for n in ("node", "id", "copies", "home")
    )
    indexed_rows = np.flatnonzero(tile["host"].to_numpy(zero_copy_only=False))
    indexed_rows = indexed_rows[np.argsort(home_cells[indexed_rows])]
    is_query = tile["guest"].to_numpy(zero_copy_only=False)
    probes = tile["cells"].filter(is_query)
    probed_cells = probes.flatten().to_numpy()
    order = np.argsort(probed_cells)
    query_rows = np.flatnonzero(is_query)[
        pc.list_parent_indices(probes).to_numpy()[order]
    ]
    probed_cells = probed_cells[order].astype(np.int64)
    degrees = np.zeros(len(ids), np.int64)
    components = np.arange(len(ids))
    for run in iter_runs(home_cells[indexed_rows]):
        candidates = indexed_rows[run]
        cell = home_cells[indexed_rows[run.start]]
        start, end = np.searchsorted(probed_cells, [cell, cell + 1])
        batch_size = max(1, _COSINES_PER_BATCH // len(candidates))
        for queries in (
            query_rows[i : min(i + batch_size, end)]
            for i in range(start, end, batch_size)
        ):
            is_match = vectors[queries] @ vectors[candidates].T >= threshold
            is_match &= (home_cells[queries, None] != cell) | (
                nodes[queries, None] < nodes[candidates]
            )
            if is_match.any():
                degrees[queries] += is_match @ copies[candidates]
                degrees[candidates] += copies[queries] @ is_match
                left, right = np.nonzero(is_match)
                union_edges(components, queries[left], candidates[right])
    roots = ids.copy()
    np.minimum.at(roots, components, ids)
    result = pa.record_batch(
        {"node": nodes, "id": ids, "root": roots[components], "links": degrees}
    )
    return result.filter(degrees > 0)


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**dict(zip(batch.schema.names, batch.columns, strict=True)), **columns}
    )
