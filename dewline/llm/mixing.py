"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, a random offset plus the cumulative sum of expected copy counts assigns each
document an interval. The document is emitted once per integer in that interval. Documents are
ordered by size, so the sampled word count differs from the target by less than the size of the
source's longest document. All steps run in the JVM, and no source is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.llm.rows import pack_columns, unpack_columns
from dewline.llm.text import WORD_PATTERN
from dewline.session import get_shuffle_partitions
from dewline.storage import materialize

# Sums of decimals are exact, so they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(22, 15)"
_TOTAL_COPIES_TYPE = "decimal(32, 15)"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return `docs` with `size` (word count), per-source `source_size` and `target`, and `copies`.

    A total of `budget` times the corpus word count is allocated to sources according to `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed to the other sources by weight. The same rows and seed give the same mix on any
    cluster.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null texts have size 0. Duplicate rows are sampled
    separately.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("Need budget >= 0 and max_epochs > 0")
    # Documents of equal size are ordered by a seeded hash. Cells only range-partition that order.
    sort_hash = F.xxhash64(F.lit(seed), id_column, text_column)
    packed = pack_columns(
        docs,
        source=_source_key(source_column),
        size=F.coalesce(
            F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long"),
        cell=F.shiftright(
            sort_hash, 64 - get_shuffle_partitions(docs.sparkSession).bit_length()
        ),
        draw=sort_hash,
    )
    cell_counts = materialize(packed.groupBy("source", "size", "cell").count())
    source_sizes = cell_counts.groupBy("source").agg(
        F.expr("sum(size * count) as source_size")
    )
    targets = _allocate_targets(source_sizes, weights, budget, max_epochs)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
    rates = targets.withColumns(
        {
            "expected": F.expr("coalesce(try_divide(target, source_size), 0)").cast(
                _COPIES_TYPE
            ),
            "offset": offset.cast(_COPIES_TYPE),
        }
    )
    cell_offsets = materialize(_compute_cell_offsets(cell_counts, rates))
    interval_start = F.col("start") + _exclusive_prefix_sum(
        "expected", ["source", "size", "cell"], "draw"
    )
    with_offsets = packed.join(cell_offsets, ["source", "size", "cell"])
    return unpack_columns(
        with_offsets.withColumn("begin", interval_start),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.expr("int(floor(begin + expected) - floor(begin))"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from `mix_sources` `copies` times, adding a 1-based `copy` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select(F.col(source_column).alias("source")).distinct())
    sorted_sources = materialize(
        sources.orderBy(F.asc_nulls_last("source")).select(
            "source", F.spark_partition_id().alias("part")
        )
    )
    partition_offsets, total = {}, 0
    for partition_id, count in sorted(sorted_sources.groupBy("part").count().collect()):
        partition_offsets[partition_id], total = total, total + count
    local_rank = F.row_number().over(
        Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
    )
    rank = (
        nested_literal(partition_offsets, "map<string, long>")[
            F.col("part").cast("string")
        ]
        + local_rank
        - 1
    )
    weight = F.lit([float(value) for value in cycle])[(rank % len(cycle)).cast("int")]
    return sorted_sources.select("source", weight.alias("weight"))


def _source_key(column: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return F.struct(F.col(column).alias("name"))


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate a target word count to each source by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    weights = weights.filter("weight > 0 and weight < double('inf')")
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )
    limit = F.col("source_size") * float(max_epochs)
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight > limit
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_size"
            ),
            F.sum(F.when(~is_capped, F.col("weight").cast(_TOTAL_COPIES_TYPE))).alias(
                "open_weight"
            ),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        remaining_words = budget * totals.size - max_epochs * totals.full_size
        words_per_weight = max(
            words_per_weight, remaining_words / float(totals.open_weight)
        )
        n_capped = totals.n_full
    target = F.least(F.col("weight") * words_per_weight, limit)
    return sources.select("source", "source_size", target.alias("target"))


def _compute_cell_offsets(cell_counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each cell's start as its source's offset plus the expected copies of earlier cells.

    Window partitions stay small: one row per size within a source, or per cell within a size.
    """
    expected_copies = F.col("count").cast("decimal(15, 0)") * F.col("expected")
    size_offsets = (
        cell_counts.groupBy("source", "size")
        .agg(F.sum("count").alias("count"))
        .join(rates, "source")
        .withColumn(
            "offset",
            F.col("offset")
            + _exclusive_prefix_sum(expected_copies, ["source"], "size"),
        )
    )
    return (
        cell_counts.join(size_offsets.drop("count"), ["source", "size"])
        .withColumn(
            "start",
            F.col("offset")
            + _exclusive_prefix_sum(expected_copies, ["source", "size"], "cell"),
        )
        .drop("count", "offset")
    )


def _exclusive_prefix_sum(
    value: Column | str, partition_by: list[str], order_by: str
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0)).cast(
        _TOTAL_COPIES_TYPE
    )
