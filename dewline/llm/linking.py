"""Find connected members within groups of any size without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded weight, and a few pivots are replicated to
every block. Members connected to the same pivot are connected across blocks; the largest such set
is the group's core. Only pairs with a non-core member are then compared across blocks. A group of
near duplicates therefore takes linear time, and no edge that would merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import ranges, find_run_starts, union_edges, rebatch_by_key
from dewline.llm.rows import bloom_inner_join
from dewline.storage import materialize

BLOCK_ROWS = 1024

PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PIVOTS = 12
_PAIRS_PER_BATCH = 2**17


def find_spanning_edges(
    members: DataFrame, make_pair_test: Callable[[pa.RecordBatch], PairTest]
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same components as all matching pairs within groups.

    `members` has one row per `group` and `id`, with a `weight`. Each block has a total weight of
    about 1. `make_pair_test` takes a batch of these rows and returns a symmetric match predicate
    over pairs of row indices.
    """
    members = materialize(members)
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("blocks"), F.count("*").alias("size"))
        .filter("blocks > 1")
    )
    assignments = members.join(large_groups, "group", "left").selectExpr(
        "*",
        f"blocks is not null and pmod(xxhash64(id, 'pivot'), size) < {_PIVOTS} as pivot",
        "pmod(xxhash64(id), coalesce(blocks, 1)) as home",
    )
    blocks = assignments.withColumn(
        "block", F.expr("explode(if(pivot, sequence(0L, blocks - 1), array(home)))")
    ).selectExpr(
        *members.columns, "pivot", "xxhash64(group, block) as tile", "false as passive"
    )
    intra_block_links = materialize(_link_tiles(blocks, make_pair_test))
    links = intra_block_links
    if not large_groups.isEmpty():
        tiles = _build_block_pair_tiles(
            bloom_inner_join(members, large_groups.select("group"), "group"),
            intra_block_links,
        )
        links = links.unionByName(_link_tiles(tiles, make_pair_test))
    return links.filter("id != root").selectExpr("id as a", "root as b")


def _build_block_pair_tiles(
    members: DataFrame, intra_block_links: DataFrame
) -> DataFrame:
    """Pair each block of non-core members with itself and with every later block."""
    anchors = intra_block_links.filter("anchor is not null").select(
        "group", "id", "anchor"
    )
    core_anchors = anchors.groupBy("group").agg(
        F.mode("anchor", deterministic=True).alias("anchor")
    )
    core = (
        anchors.join(core_anchors, ["group", "anchor"]).select("group", "id").distinct()
    )
    marked = materialize(
        members.join(core.withColumn("core", F.lit(True)), ["group", "id"], "left")
        .withColumn("loose", F.col("core").isNull())
        .drop("core")
    )
    block_counts = marked.groupBy("group").agg(
        F.expr("ceil(sum(if(loose, weight, 0))) as loose_blocks"),
        F.expr("ceil(sum(if(loose, 0, weight))) as core_blocks"),
    )
    return (
        marked.join(materialize(block_counts.filter("loose_blocks > 0")), "group")
        .selectExpr(
            "*",
            "if(loose, 0, loose_blocks)"
            " + pmod(xxhash64(id), if(loose, loose_blocks, core_blocks)) as block",
            "explode(sequence(0L, loose_blocks + if(loose, core_blocks, 0) - 1)) as other",
        )
        .selectExpr(
            *members.columns,
            "false as pivot",
            "xxhash64(group, least(block, other), greatest(block, other)) as tile",
            "other < block as passive",
        )
    )


def _link_tiles(
    tiles: DataFrame, make_pair_test: Callable[[pa.RecordBatch], PairTest]
) -> DataFrame:
    """Return the smallest id (`root`) and pivot (`anchor`) in each linked member's component."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["id"].to_numpy()
            pivots = np.flatnonzero(batch["pivot"].to_numpy(zero_copy_only=False))
            is_passive = batch["passive"].to_numpy(zero_copy_only=False)
            components = _find_components(
                batch["tile"].to_numpy(), is_passive, make_pair_test(batch)
            )
            root = ids.copy()
            anchor = np.full(len(ids), len(ids))
            np.minimum.at(root, components, ids)
            np.minimum.at(anchor, components[pivots], pivots)
            has_no_pivot = anchor[components] == len(ids)
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "id": ids,
                    "root": root[components],
                    "anchor": pa.array(
                        ids.take(anchor[components], mode="clip"), mask=has_no_pivot
                    ),
                }
            ).filter((root[components] != ids) | ~has_no_pivot)

    return (
        tiles.drop("weight")
        .repartition("tile")
        .sortWithinPartitions("tile", "passive", "id")
        .mapInArrow(link_partition, "group long, id long, root long, anchor long")
    )


def _find_components(
    tiles: np.ndarray, is_passive: np.ndarray, pair_test: PairTest
) -> np.ndarray:
    """Return the connected component label of each row.

    Active rows are compared with the passive rows of their tile, or with each other if it has none.
    Rows are processed round-robin across tiles, and pairs that are already connected are skipped.
    """
    positions = np.arange(len(tiles))
    starts = find_run_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    ends = np.repeat(starts + sizes, sizes)
    passive_counts = np.repeat(np.add.reduceat(is_passive.astype(int), starts), sizes)
    pair_counts = np.where(
        is_passive, 0, np.where(passive_counts, passive_counts, ends - positions - 1)
    )
    queue = np.argsort(positions - np.repeat(starts, sizes), kind="stable")
    components = positions.copy()
    pair_budget = len(tiles)
    while len(queue):
        batch_size = max(
            1, np.searchsorted(np.cumsum(pair_counts[queue]), pair_budget, "right")
        )
        batch_rows = queue[:batch_size]
        queue = queue[batch_size:]
        left = np.repeat(batch_rows, pair_counts[batch_rows])
        right = ranges(
            ends[batch_rows] - pair_counts[batch_rows], pair_counts[batch_rows]
        )
        is_disconnected = components[left] != components[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = pair_test(left, right)
        union_edges(components, left[is_match], right[is_match])
        pair_budget = min(2 * pair_budget, _PAIRS_PER_BATCH)
    return components
