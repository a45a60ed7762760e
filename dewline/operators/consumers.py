"""Consumer group offsets, pending messages and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.search import find_first_index_above
from dewline.operators.decoding import decode, with_device_id
from dewline.schemas import READING_BODY_SCHEMA
from dewline.storage import materialize


def get_current_offsets(checkpoints: DataFrame) -> DataFrame:
    """Return the last checkpointed `start_offset` per group and partition, even if it rewinds."""
    return checkpoints.groupBy("consumer_group", "partition_id").agg(
        F.expr("max(struct(saved_time, start_offset)).start_offset as start_offset")
    )


def get_pending_messages(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the decoded messages that each consumer group has not yet read.

    Each body is parsed once regardless of how many groups need it, and skipped if none do.
    """
    partition_offsets = (
        get_current_offsets(checkpoints)
        .groupBy("partition_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list((consumer_group, start_offset))) as positions"
            ),
            F.expr("min(start_offset) as lowest"),
        )
    )
    groups = checkpoints.agg(F.collect_set("consumer_group")).scalar()
    has_missing_checkpoint = F.coalesce(F.size("positions"), F.lit(0)) < F.size(groups)
    pending = (
        with_device_id(messages)
        .join(partition_offsets, "partition_id", "left")
        .filter(has_missing_checkpoint | F.expr("log_offset >= lowest"))
    )
    return (
        _join_consumer_offsets(decode(pending, READING_BODY_SCHEMA), checkpoints)
        .filter("(log_offset < try_element_at(positions, consumer_group)) is not true")
        .select(
            "consumer_group",
            "partition_id",
            "log_offset",
            "enqueued_time",
            "device_id",
            *READING_BODY_SCHEMA,
        )
    )


def compute_consumer_lag(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the count, size and oldest arrival time of unread messages per group and partition.

    The checkpointed offsets split a partition into segments. Each message is counted once, in its
    segment, and a group's lag is the sum over the segments from its offset onward.
    """
    offsets = get_current_offsets(checkpoints)
    boundaries = offsets.groupBy("partition_id").agg(
        F.expr("sort_array(collect_set(start_offset)) as cuts")
    )
    max_boundaries = boundaries.agg(F.max(F.size("cuts"))).first()[0] or 0
    segment_index = find_first_index_above(
        F.col("log_offset"), F.col("cuts"), max_boundaries
    ).alias("stretch")
    segment_stats = materialize(
        messages.withColumn("bytes", F.expr("coalesce(length(body), 0)"))
        .join(boundaries, "partition_id", "left")
        .groupBy("partition_id", segment_index)
        .agg(
            F.expr("max(log_offset) as offset"),
            F.expr("count(1) as messages"),
            F.expr("sum(bytes) as bytes"),
            F.expr("min(enqueued_time) as oldest"),
        )
    )
    consumer_offsets = (
        _join_consumer_offsets(
            segment_stats.select("partition_id").distinct(), checkpoints
        )
        .join(offsets, ["consumer_group", "partition_id"], "left")
        .withColumnRenamed("start_offset", "offset")
    )
    pending_window = "over (partition by partition_id order by offset desc nulls last)"
    return (
        segment_stats.unionByName(consumer_offsets, allowMissingColumns=True)
        .selectExpr(
            "consumer_group",
            "partition_id",
            "offset as start_offset",
            "max(if(messages > 0, offset, null)) over (partition by partition_id) as end_offset",
            f"coalesce(sum(messages) {pending_window}, 0) as pending",
            f"coalesce(sum(bytes) {pending_window}, 0) as pending_bytes",
            f"min(oldest) {pending_window} as oldest_pending",
        )
        .filter("consumer_group is not null")
    )


def _join_consumer_offsets(df: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Replicate each row once per `consumer_group`.

    Every group reads every partition, starting from the beginning if it has no checkpoint there.
    """
    groups = checkpoints.agg(F.collect_set("consumer_group")).scalar()
    return df.withColumn("groups", groups).select(
        *df.columns, F.explode("groups").alias("consumer_group")
    )
