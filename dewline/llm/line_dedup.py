"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a deletion-neighbourhood join (FastSS; Bocek, Hunt and Stiller, 2007).
Each variant of a line marks its deletion positions with gaps. A gap may be zero-width, to match an
insertion in the other line. Lines within the edit distance limit then share a variant, and all
lines that share one are within the limit. Each line is therefore verified only against the earliest
line for each of its variants, which avoids an all-pairs comparison for frequent variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import count_values, to_lists
from dewline.llm.rows import (
    bloom_left_join,
    document_key,
    bloom_inner_join,
    passthrough_column,
    pack_columns,
    split_by_bloom_filter,
    unpack_columns,
)
from dewline.llm.text import WORD_PATTERN, decode_texts, mix64, split_batches
from dewline.storage import materialize

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_GAP_SYMBOL = np.uint64(0xD6E8FEB86659FD93)


def remove_duplicate_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_near_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from `docs`, adding `n_lines` (the original count) and `n_removed`.

    Texts are split on line feeds. A line is removed if an earlier line, ordered by id and then
    position, is identical, or is within `max_edits` character edits and both have at least
    `min_near_chars` characters. A line of n characters has about (2n)**max_edits variants, so
    values of `max_edits` above 1 are best suited to short lines.

    Blank lines are always kept. Null and empty texts have no lines and are unchanged. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document and get the same result.
    """
    packed = pack_columns(docs, doc=document_key(id_column, text_column))
    text = passthrough_column(text_column)
    duplicates = _find_duplicate_lines(
        packed.select("doc", text.alias("text")), max_edits, min_near_chars
    )
    lines_to_remove = materialize(
        duplicates.groupBy("doc").agg(F.collect_set("line_no").alias("gone"))
    )
    marked = bloom_left_join(packed, lines_to_remove, "doc").withColumn(
        "lines", F.split(text, "\n")
    )
    remaining_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), gone), at -> lines[at])"
    )
    return unpack_columns(
        marked,
        **{
            text_column: F.when(F.isnull("gone"), text).otherwise(
                F.array_join(F.expr(remaining_sql), "\n")
            ),
            "n_lines": F.when(text != "", F.size("lines")).otherwise(0).cast("long"),
            "n_removed": F.coalesce(F.array_size("gone"), F.lit(0)).cast("long"),
        },
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("Need 0 <= max_edits < min_near_chars")
    lines = _explode_lines(texts)
    segments = F.when(F.col("chars") >= min_near_chars, _segment_keys(max_edits))
    distinct_lines = materialize(
        lines.withColumn("chars", F.length("line"))
        .groupBy("digest", segments.alias("segments"))
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, distinct_lines), max_edits
    )
    duplicate_digests = materialize(
        distinct_lines.filter("copies > 1")
        .select("digest", "first")
        .join(near_duplicates.withColumn("edited", F.lit(True)), "digest", "full")
    )
    occurrences = bloom_inner_join(
        lines.select("digest", "place"), duplicate_digests, "digest"
    )
    return occurrences.filter("edited or place != first").select("place.*")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its digest and its position in the corpus."""
    return (
        texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .selectExpr(
            "struct(doc, line_no) as place", "unhex(md5(line)) as digest", "line"
        )
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that lines within `max_edits` share at least one (Li et al., 2011).

    If the shorter line is split into `max_edits + 1` segments, at least one appears unchanged in the
    longer line, shifted only by the preceding edits. Each line emits keys as both the shorter and
    the longer line of a pair.
    """
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        shorter_length = f"(chars - {length_diff})"
        for index in range(n_segments):
            start, end = (
                f"int({shorter_length} * {boundary}L div {n_segments})"
                for boundary in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = f"substring(line, {start} + {shift + 1}, {end} - {start})"
                keys.append(F.expr(f"xxhash64({shorter_length}, {index}, {segment})"))
    return F.array(*keys)


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line with a shared segment key.

    Only these lines can share a variant.
    """
    segments = distinct_lines.selectExpr(
        "explode(segments) as segment", "first as place"
    )
    shared_keys = (
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    positions = materialize(
        bloom_inner_join(segments, materialize(shared_keys), "segment")
        .select("place")
        .distinct()
    )
    candidate_docs = split_by_bloom_filter(texts, positions.select("place.doc"), "doc")[
        0
    ]
    return materialize(
        bloom_inner_join(_explode_lines(candidate_docs), positions, "place").distinct()
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the digests of lines within `max_edits` edits of a different, earlier line."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = [
                variant_keys(line, max_edits) for line in decode_texts(batch["text"])
            ]
            key_lists = to_lists(
                np.concatenate(keys), np.array([len(line_keys) for line_keys in keys])
            )
            yield pa.record_batch({"place": batch["place"], "variants": key_lists})

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, originals: pa.Array) -> pa.Array:
        pairs = zip(decode_texts(lines), decode_texts(originals), strict=True)
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    schema = candidates.selectExpr(
        "place", "array(cast(null as long)) as variants"
    ).schema
    variants = (
        candidates.selectExpr("place", "line as text")
        .mapInArrow(generate_variants, schema)
        .selectExpr("explode(variants) as variant", "place")
    )
    shared_keys = (
        variants.groupBy("variant").count().filter("count > 1").select("variant")
    )
    matches = materialize(
        bloom_inner_join(variants, materialize(shared_keys), "variant")
    )
    earliest = matches.groupBy("variant").agg(F.min("place").alias("earlier"))
    return (
        matches.join(earliest, "variant")
        .filter("earlier != place")
        .select("place", "earlier")
        .distinct()
        .join(candidates, "place")
        .join(candidates.selectExpr("place as earlier", "line as original"), "earlier")
        .filter(is_near_duplicate("line", "original"))
        .select("digest")
        .distinct()
    )


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`.

    Unlike Spark's `levenshtein`, this takes time linear in the string length.
    """
    if first == second or not max_edits or abs(len(first) - len(second)) > max_edits:
        return first == second
    prefix_len = len(commonprefix([first, second]))
    edit_offsets = ((1, 0), (0, 1), (1, 1))
    return any(
        is_within_edit_distance(
            first[prefix_len + a :], second[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def variant_keys(line: str, max_edits: int) -> np.ndarray:
    """Hash every variant formed by deleting zero or one character at up to `max_edits` positions."""
    symbols = mix64(np.frombuffer(line.encode("utf-32-le"), np.uint32) + _HASH_BASE)
    return _hash_gapped_variants(symbols, max_edits).view(np.int64)


def _hash_gapped_variants(symbols: np.ndarray, n_gaps: int) -> np.ndarray:
    """Hash every variant formed by placing `n_gaps` gaps in `symbols`.

    Prefix sums of a polynomial hash cover all positions of the last gap in linear time.
    """
    if n_gaps > 1:
        spans = [
            (pos, pos + width)
            for width in (0, 1)
            for pos in range(len(symbols) + 1 - width)
        ]
        variants = (
            np.concatenate([symbols[:start], [_GAP_SYMBOL], symbols[end:]])
            for start, end in spans
        )
        return count_values(
            np.concatenate(
                [_hash_gapped_variants(variant, n_gaps - 1) for variant in variants]
            )
        )[0]
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    prefix_sums = np.append(np.uint64(0), np.cumsum(symbols * powers[:-1]))
    if not n_gaps:
        return prefix_sums[-1:]
    head = prefix_sums + _GAP_SYMBOL * powers
    tail = prefix_sums[-1] - prefix_sums
    return np.concatenate([head[:-1] + tail[1:], head + tail * _HASH_BASE])
