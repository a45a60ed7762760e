"""Detect and remove evaluation benchmark contamination in training text.

The hashes of all benchmark windows (word n-grams) are broadcast, and document windows are matched
with a map-side join. Only candidate matches are shuffled for exact verification. All steps run in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.rows import (
    bloom_left_join,
    document_key,
    passthrough_column,
    pack_columns,
    split_by_bloom_filter,
    unpack_columns,
)
from dewline.llm.text import ascii_lower
from dewline.storage import materialize

MAX_BROADCAST_WINDOWS = 4_000_000

_PREFIX_WORDS = 3
_PREFIX_BUCKETS = 2**20

# Non-alphanumeric ASCII characters separate words. Java matches these named character classes
# several times faster than the equivalent ranges.
_WORD_CHARS = r"\p{Alnum}\P{ASCII}"
_WORD_PATTERN = f"[{_WORD_CHARS}]+"
_SEPARATOR_PATTERN = f"[^{_WORD_CHARS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add `n_words`, `hit_words` (zero-based positions) and the matched `item_ids` to `docs`.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item,
    or the whole item if shorter. Matching ignores ASCII case and punctuation. Every word in a
    matched window is a hit. Above `max_broadcast_windows`, a Bloom filter replaces the hash set.

    Null and empty texts have no words in either input. An item with a null ID produces hits but is
    omitted from `item_ids`. Duplicate items count once, and duplicate documents each get a result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    windows_df = materialize(_build_benchmark_windows(benchmark, window_words))
    packed_df = pack_columns(docs, doc=document_key(id_column, text_column))
    text = passthrough_column(text_column)
    candidates_df = _find_candidate_windows(
        packed_df.select("doc", text.alias("text")), windows_df, max_broadcast_windows
    )
    matches_df = (
        candidates_df.groupBy("doc", "window")
        .agg(F.collect_set("start").alias("starts"))
        .join(windows_df.select("window", "item_id"), "window")
    )
    positions_sql = (
        "flatten(transform(starts, start -> sequence(start, start + size(window) - 1)))"
    )
    hits_df = matches_df.groupBy("doc").agg(
        F.expr(
            f"sort_array(array_distinct(flatten(collect_set({positions_sql})))) as hit_words"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return unpack_columns(
        bloom_left_join(packed_df, materialize(hits_df), "doc"),
        n_words=F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        hit_words=F.coalesce("hit_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(df: DataFrame, max_hit_share: float = 0.0) -> DataFrame:
    """Keep `find_contamination` rows whose fraction of matched words is at most `max_hit_share`."""
    hit_count = F.size("hit_words")
    return df.filter((hit_count == 0) | (hit_count <= max_hit_share * F.col("n_words")))


def remove_contaminated_spans(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove the words matched by `find_contamination`, along with their trailing separators."""
    text = F.col(text_column)
    prefix = F.regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0)
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    clean_indices = F.expr("array_except(sequence(0, int(n_words) - 1), hit_words)")
    clean_words = F.transform(
        F.array(words), lambda arr: F.transform(clean_indices, lambda i: arr[i])
    )[0]
    clean_text = F.concat(prefix, F.array_join(clean_words, ""))
    return df.withColumn(
        text_column, F.when(F.size("hit_words") > 0, clean_text).otherwise(text)
    )


def _words(text: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.col(text)), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) as start"
    return (
        benchmark.select("item_id", _words("text"))
        .filter("size(words) > 0")
        .selectExpr("*", starts)
        .selectExpr("item_id", f"slice(words, start + 1, {window_words}) as window")
        .distinct()
    )


def _find_candidate_windows(
    texts_df: DataFrame, windows_df: DataFrame, max_broadcast_windows: int
) -> DataFrame:
    """Return document windows that may match a benchmark window by hash, with their `start`."""
    count, min_length = windows_df.agg(
        F.count("*"), F.expr("ifnull(min(size(window)), 1)")
    ).first()
    window = F.expr("slice(words, start + 1, length)")
    prefix_matches_df = _find_prefix_matches(
        texts_df, windows_df, min_length
    ).withColumn("hash", F.xxhash64(window))
    hashes_df = windows_df.select(F.xxhash64("window").alias("hash")).distinct()
    if count <= max_broadcast_windows:
        candidates_df = prefix_matches_df.join(F.broadcast(hashes_df), "hash")
    else:
        candidates_df = split_by_bloom_filter(prefix_matches_df, hashes_df, "hash")[0]
    return candidates_df.select("doc", "start", window.alias("window"))


def _find_prefix_matches(
    texts_df: DataFrame, windows_df: DataFrame, min_length: int
) -> DataFrame:
    """Find the `start` and `length` of candidate windows in each text's `words` by prefix hash.

    Short items produce many window lengths, and this avoids hashing each length at every position.
    Prefixes hash into a fixed number of buckets, so the lookup table can always be broadcast.
    """

    def hash_prefix(words: str, start: Column) -> Column:
        prefix = (
            F.get(words, start + offset)
            for offset in range(min(min_length, _PREFIX_WORDS))
        )
        return F.xxhash64(*prefix).bitwiseAND(_PREFIX_BUCKETS - 1)

    lengths_df = windows_df.groupBy(hash_prefix("window", F.lit(0)).alias("slot")).agg(
        F.collect_set(F.size("window")).alias("lengths")
    )
    starts = F.expr(f"explode(sequence(0, greatest(size(words) - {min_length}, 0)))")
    return (
        texts_df.select("doc", _words("text"))
        .withColumn("start", starts)
        .withColumn("slot", hash_prefix("words", F.col("start")))
        .join(F.broadcast(lengths_df), "slot")
        .select("doc", "words", "start", F.explode("lengths").alias("length"))
    )
