"""DataFrame helpers for passthrough columns, Bloom filter joins on wide rows, and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PASSTHROUGH_PREFIX = "given:"
_MAX_BLOOM_FILTER_WORDS = 2**20
_MAX_ID = 2**63 - 1


def pack_columns(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Select `working_columns` plus every input column, prefixed to avoid name collisions."""
    passthrough = (
        _quoted_column(name).alias(_PASSTHROUGH_PREFIX + name)
        for name in input_df.columns
    )
    return input_df.select(*_alias_columns(working_columns), *passthrough)


def passthrough_column(name: str) -> Column:
    """Return the input column `name` of a packed DataFrame."""
    return _quoted_column(_PASSTHROUGH_PREFIX + name)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns. Each result replaces the column of the same name or is appended."""
    extended = packed_df.withColumns(
        {_PASSTHROUGH_PREFIX + name: column for name, column in results.items()}
    )
    names = [name for name in extended.columns if name.startswith(_PASSTHROUGH_PREFIX)]
    return extended.select(*map(_quoted_column, names)).toDF(
        *(n.removeprefix(_PASSTHROUGH_PREFIX) for n in names)
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that tolerates null or duplicate ids. Sorts by id, nulls last."""
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_column).alias("version"))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and the rest.

    Uses a blocked Bloom filter of at most 2**20 words, so it can be broadcast regardless of the
    number of keys. Beyond about ten million keys, the only cost is more false positives.
    """
    key_hash = F.xxhash64(key)
    slot = key_hash.bitwiseAND(_MAX_BLOOM_FILTER_WORDS - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((sieve_hash >> {n}) & 63))" for n in (32, 40, 48)
        )
    )
    bloom_filter = (
        keys_df.select(key_hash.alias("sieve_hash"), slot.alias("sieve_slot"))
        .groupBy("sieve_slot")
        .agg(F.bit_or(bitmask).alias("sieve_word"))
    )
    probed_df = df.withColumn("sieve_hash", key_hash).join(
        F.broadcast(bloom_filter),
        F.col("sieve_hash").bitwiseAND(_MAX_BLOOM_FILTER_WORDS - 1)
        == F.col("sieve_slot"),
        "left",
    )
    might_match = F.isnotnull(key) & F.col("sieve_word").bitwiseAND(bitmask).eqNullSafe(
        bitmask
    )
    columns = [_quoted_column(name) for name in df.columns]
    return probed_df.filter(might_match).select(columns), probed_df.filter(
        ~might_match
    ).select(columns)


def bloom_inner_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join with a Bloom pre-filter, so that few unmatched rows of `df` are shuffled."""
    return split_by_bloom_filter(df, lookup_df, join_key)[0].join(lookup_df, join_key)


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join with a Bloom pre-filter. Scans `df` twice to avoid shuffling unmatched rows."""
    candidate_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_key)
    return candidate_df.join(lookup_df, join_key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def bounded_sample(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest values of the 64-bit `sample_hash`.

    A hash threshold first filters to about twice that many rows, so that no task collects more.
    """
    fraction = 2 * (max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
