"""Near-duplicate document detection using MinHash with tensored banding (Andoni and Indyk, 2006).

Standard LSH banding needs separate minhashes for every hash table. Tensored banding uses two small
collections of half-keys, and each (left, right) pair forms the key of one table. At a similarity of
0.8, 320 minhashes yield 1,024 tables with ten hashes per key, where standard banding needs 10,240.

This also reduces shuffle size: each document is shuffled once per left half-key, and the receiving
task completes the table keys with all right half-keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    from_matrix,
    ranges,
    find_run_starts,
    iter_runs,
    to_matrix,
)
from dewline.llm.linking import BLOCK_ROWS, PairTest, find_spanning_edges
from dewline.llm.rows import (
    bloom_inner_join,
    passthrough_column,
    pack_columns,
    split_by_bloom_filter,
    unpack_columns,
)
from dewline.llm.text import (
    WORD_PATTERN,
    TokenizedTexts,
    iter_chunk_slices,
    mix64,
    split_batches,
)
from dewline.operators.components import connected_components
from dewline.storage import materialize

_BLOCK_TEXT_BYTES = 2 * 2**20
_SHINGLES_PER_BATCH = 256
_SKETCH_DEVIATIONS = 5.5


@dataclass(frozen=True)
class TensoredMinHash:
    """Near-duplicate criteria and the MinHash scheme derived from them.

    Documents are compared as sets of shingles of `shingle_words` consecutive words, after ASCII
    lowercasing; a shorter document is a single shingle. Two documents match if their Jaccard
    similarity is at least `threshold`. A pair exactly at the threshold collides in no table with
    probability `miss_rate`; more similar pairs are missed less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, 0 < threshold <= 1 and 0 < miss_rate < 1"
            )

    @property
    def half_key_hashes(self) -> int:
        """Minhashes per half-key, chosen for a collision probability near 1/3 at the threshold."""
        return max(1, round(math.log(1 / 3) / math.log(min(self.threshold, 0.9))))

    @property
    def half_keys(self) -> int:
        """Number of half-keys per side; its square is the number of hash tables."""
        mismatch_prob = 1 - min(self.threshold, 0.9) ** self.half_key_hashes
        return 4 * math.ceil(math.log(self.miss_rate / 2) / math.log(mismatch_prob) / 4)

    @property
    def minhashes(self) -> int:
        return 2 * self.half_keys * self.half_key_hashes

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        shingles = padded[: len(padded) - padding]
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[offset : offset + len(shingles)]
        starts = words.starts + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's shingle count, shingle set digest, half-keys and 1-bit minhashes."""
        sets = self.shingle_sets(texts)
        salts = (
            mix64(np.arange(self.minhashes, dtype=np.uint64) + (self.seed + 1 << 20))
            | 1
        )
        multipliers = salts.astype(np.uint32)
        signatures = np.full((len(sets), self.minhashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = values[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        mixed = mix64(signatures * salts)
        half_keys = mixed.reshape(
            len(sets), 2, self.half_keys, self.half_key_hashes
        ).sum(axis=3)
        bits = np.pad((mixed & 1).astype(bool), ((0, 0), (0, -self.minhashes % 64)))
        return {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
            "left_keys": from_matrix(half_keys[:, 0].astype(np.int64)),
            "right_keys": from_matrix(half_keys[:, 1].astype(np.int16)),
            "bits": from_matrix(np.packbits(bits, axis=1).view(np.int64)),
        }

    def candidate_test(self, batch: pa.RecordBatch) -> PairTest:
        """Build a candidate predicate for pairs of rows that share a left half-key.

        A pair passes if it also shares a right half-key and the Hamming distance between its 1-bit
        minhashes is small enough that it could reach the threshold.
        """
        right_keys = to_matrix(batch["right_keys"])
        bits = to_matrix(batch["bits"]).view(np.uint64)
        mismatch_prob = (1 - self.threshold) / 2
        stddev = math.sqrt(self.minhashes * mismatch_prob * (1 - mismatch_prob))
        max_distance = self.minhashes * mismatch_prob + _SKETCH_DEVIATIONS * stddev

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = (
                np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1) <= max_distance
            )
            mask[mask] = (right_keys[left[mask]] == right_keys[right[mask]]).any(axis=1)
            return mask

        return is_candidate

    def exact_test(self, batch: pa.RecordBatch) -> PairTest:
        """Build a predicate that checks a pair's exact Jaccard similarity against the threshold."""
        texts = batch["text"]
        sets = [
            shingles
            for chunk in iter_chunk_slices(texts)
            for shingles in self.shingle_sets(texts[chunk])
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        starts = np.cumsum(sizes) - sizes
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        present = np.zeros(len(encoded.dictionary), np.int32)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def count_shared_shingles(row: int, others: np.ndarray) -> np.ndarray:
            row_codes = codes[starts[row] : starts[row] + sizes[row]]
            present[row_codes] = 1
            matches = present[codes[ranges(starts[others], sizes[others])]]
            present[row_codes] = 0
            return np.add.reduceat(matches, np.cumsum(sizes[others]) - sizes[others])

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_shared = np.zeros(len(left), np.int64)
            for run in iter_runs(left):
                n_shared[run] = count_shared_shingles(left[run.start], right[run])
            return denominator * n_shared >= numerator * (
                sizes[left] + sizes[right] - n_shared
            )

        return meets_threshold


def find_near_duplicates(
    docs: DataFrame,
    scheme: TensoredMinHash = TensoredMinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Identical shingle sets are deduplicated first. Documents that share LSH buckets form candidate
    components, within which every edge is verified on the full shingle sets. Both steps run in
    blocks of `block_rows` documents, so large buckets are neither truncated nor sent to one task.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also
    match nothing; they are kept and have a null component. Rows with the same id share a component.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, scheme))
    is_linkable = F.expr("id is not null and n_shingles > 0")
    distinct_sketches = materialize(
        sketches.filter(is_linkable)
        .groupBy("digest", "left_keys", "right_keys", "bits")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    duplicate_digests = distinct_sketches.filter("copies > 1").selectExpr(
        "digest", "id as b"
    )
    exact_edges = bloom_inner_join(
        sketches.selectExpr("digest", "id as a"), duplicate_digests, "digest"
    ).select("a", "b")
    candidate_components = connected_components(
        _find_candidate_edges(distinct_sketches, scheme, block_rows)
    )
    verified_edges = _find_verified_edges(
        texts, materialize(candidate_components), scheme, block_rows
    )
    components = connected_components(verified_edges.unionByName(exact_edges)).toDF(
        "id", "component"
    )
    component = F.coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: TensoredMinHash = TensoredMinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate group.

    Rows with the same id belong to one group, and the longest text breaks the tie. All rows with a
    null id are kept.
    """
    groups = find_near_duplicates(
        docs, scheme, id_column=id_column, text_column=text_column
    )
    duplicate_ids = materialize(
        groups.groupBy(F.col(id_column).alias("id"), "kept")
        .count()
        .filter("id is not null and (not kept or count > 1)")
    )
    packed = pack_columns(docs, id=F.col(id_column).cast("long"))
    candidates, unique = split_by_bloom_filter(packed, duplicate_ids, "id")
    text = passthrough_column(text_column)
    longest_first = Window.partitionBy("id").orderBy(
        F.length(text).desc(), F.xxhash64(text)
    )
    deduplicated = (
        candidates.withColumn("rank", F.row_number().over(longest_first))
        .filter("rank = 1")
        .join(duplicate_ids.filter("not kept"), "id", "left_anti")
    )
    return unpack_columns(unique).unionByName(unpack_columns(deduplicated))


def _compute_sketches(texts: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch({"id": batch["id"], **scheme.sketch(batch["text"])})

    return texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, digest binary,"
        " left_keys array<long>, right_keys array<short>, bits array<long>",
    )


def _find_candidate_edges(
    distinct_sketches: DataFrame, scheme: TensoredMinHash, block_rows: int
) -> DataFrame:
    entries = distinct_sketches.selectExpr(
        "explode(left_keys) as group", "id", "right_keys", "bits"
    )
    shared_keys = materialize(
        entries.groupBy("group").count().filter("count > 1").select("group")
    )
    members = bloom_inner_join(entries, shared_keys, "group").withColumn(
        "weight", F.lit(1 / block_rows)
    )
    return find_spanning_edges(members, scheme.candidate_test)


def _find_verified_edges(
    texts: DataFrame,
    candidate_components: DataFrame,
    scheme: TensoredMinHash,
    block_rows: int,
) -> DataFrame:
    members = bloom_inner_join(texts, candidate_components.toDF("id", "group"), "id")
    weight = F.greatest(
        F.lit(1 / block_rows), F.octet_length("text") / _BLOCK_TEXT_BYTES
    )
    non_blank = members.filter(F.col("text").rlike(WORD_PATTERN))
    return find_spanning_edges(
        non_blank.withColumn("weight", weight), scheme.exact_test
    )
