"""Streaming job state, persisted across micro-batches as directories of Parquet files."""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewline.storage import Files, ScratchDirs

INITIAL_BATCH_ID = -1

_RETAINED_VERSIONS = 3


class Segment(NamedTuple):
    """The data written by one batch, with its min and max timestamps if its rows expire."""

    name: str
    size: int
    span: list[int] | None


class Snapshot(NamedTuple):
    """The state at the end of a batch: the rows of all segments, plus metadata in `facts`."""

    batch_id: int
    rows: DataFrame
    facts: dict[str, Any]
    segments: list[Segment]


class Snapshots:
    """A log-structured table to which each batch appends only its changes, as a segment.

    A segment is compacted once the combined size of the newer segments reaches its own. This keeps
    the segment count low and write amplification logarithmic. A version is committed by its
    manifest, which is written last. A run deletes its own segments once none of the last three
    versions references them; segments from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self._folders = ScratchDirs(spark, path)
        self._in_use: deque[list[Segment]] = deque(maxlen=_RETAINED_VERSIONS)

    def write(
        self,
        changes_df: DataFrame,
        batch_id: int,
        base_snapshot: Snapshot | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        span: tuple[int, int] | None = None,
        expiry: int | None = None,
        **facts: Any,
    ) -> None:
        """Commit a new version that appends `changes_df` to `base_snapshot`.

        `compact_fn` must losslessly compact any subset of the rows.

        If rows older than `expiry` are no longer needed, pass the changes' time range as `span`.
        A segment is then dropped once fully expired, and compacted once half its range has expired.
        """
        retained, to_compact = _plan_compaction(
            base_snapshot.segments if base_snapshot else [], expiry
        )
        if to_compact:
            changes_df = compact_fn(
                changes_df.unionByName(
                    self._read(to_compact, base_snapshot.rows.schema)
                )
            )
        timestamps = [
            *(span or ()),
            *(ts for segment in to_compact for ts in segment.span or ()),
        ]
        version_dir = self._folders.make(f"version_{batch_id - INITIAL_BATCH_ID:012d}")
        changes_df.write.parquet(f"{version_dir}/rows")
        name = posixpath.basename(version_dir)
        size = self._files.total_size(version_dir)
        segments = [
            *retained,
            Segment(
                name, size, [min(timestamps), max(timestamps)] if timestamps else None
            ),
        ]
        manifest = {"batch_id": batch_id, "facts": facts, "segments": segments}
        schema = changes_df.schema.jsonValue()
        self._files.write_json(
            f"{version_dir}/manifest.json", manifest | {"schema": schema}
        )
        self._in_use.append(segments)
        referenced_names = {
            segment.name for version in self._in_use for segment in version
        }
        self._folders.discard(keep={f"{self.path}/{name}" for name in referenced_names})

    def latest(self) -> Snapshot | None:
        for version_dir in reversed(self._files.glob(f"{self.path}/version_*")):
            if self._files.exists(f"{version_dir}/manifest.json"):
                manifest = self._files.read_json(f"{version_dir}/manifest.json")
                segments = [Segment(*fields) for fields in manifest["segments"]]
                state_df = self._read(segments, StructType.fromJson(manifest["schema"]))
                return Snapshot(
                    manifest["batch_id"], state_df, manifest["facts"], segments
                )
        return None

    def at_start_of(self, batch_id: int) -> Snapshot | None:
        """Return the latest snapshot: the previous batch's, or this batch's own on a replay."""
        latest = self.latest()
        if (latest.batch_id if latest else INITIAL_BATCH_ID) not in (
            batch_id - 1,
            batch_id,
        ):
            raise RuntimeError(
                f"{self.path} and the stream's checkpoint do not belong together"
            )
        return latest

    def _read(self, segments: list[Segment], schema: StructType) -> DataFrame:
        segment_paths = (f"{self.path}/{segment.name}/rows" for segment in segments)
        return self.spark.read.schema(schema).parquet(*segment_paths)


def _plan_compaction(
    segments: list[Segment], expiry: int | None
) -> tuple[list[Segment], list[Segment]]:
    """Return the segments to retain unchanged and those to compact, omitting expired ones."""
    stale = []
    if expiry is not None:
        segments = [
            segment
            for segment in segments
            if segment.span and segment.span[1] >= expiry
        ]
        stale = [segment for segment in segments if sum(segment.span) < 2 * expiry]
    fresh = [segment for segment in segments if segment not in stale]
    sizes = [segment.size for segment in fresh]
    compactable_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    split_index = next(compactable_indices, len(fresh))
    return fresh[:split_index], stale + fresh[split_index:]
