"""Data preparation for the dashboard charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.clock import floor_time
from dewline.operators.asof import MERGED_ORDER, interleave
from dewline.operators.decoding import (
    filter_identified_messages,
    with_device_id,
    with_device_time,
)
from dewline.operators.readings import build_temperature_series
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import CHART_LENGTH, MEASUREMENTS
from dewline.schemas import ARRIVAL_ORDER, READING_BODY_SCHEMA
from dewline.storage import materialize

POINT_VALUES = ("device_time", *MEASUREMENTS)

_MAX_TIMESTAMP = "timestamp'9999-12-31 23:59:59.999999Z'"


def chart_points(messages: DataFrame) -> DataFrame:
    """Return a chart point for each message with a valid device time and both measurement fields.

    The measurement fields only need to be present; non-numeric values become null.
    """
    timestamped = with_device_time(with_device_id(messages), also=READING_BODY_SCHEMA)
    points = timestamped.filter("has_temperature and has_humidity")
    return points.select("device_id", *ARRIVAL_ORDER, *POINT_VALUES)


def select_device(
    df: DataFrame, device_id: str, since: datetime | None = None
) -> DataFrame:
    """Return one device's rows, optionally starting from the chart reset time `since`."""
    device_df = df.filter(F.col("device_id") == device_id)
    return (
        device_df
        if since is None
        else device_df.filter(F.col("enqueued_time") >= since)
    )


def get_last_n_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    n: int = CHART_LENGTH,
    by: str | None = None,
) -> DataFrame:
    """Return the last `n` rows ordered by `order_cols`, overall or per `by` group.

    `slot` numbers the rows from 1, oldest first. Each task keeps only its last `n` rows (per
    group) before the shuffle.
    """
    newest_first = [F.desc(name) for name in order_cols]
    if by is None:
        other_cols = [name for name in df.columns if name not in order_cols]
        sorted_rows = F.sort_array(F.collect_list(F.struct(*order_cols, *other_cols)))
        return (
            df.orderBy(*newest_first)
            .limit(n)
            .select(F.posexplode(sorted_rows))
            .selectExpr("pos + 1 as slot", *(f"col.`{name}`" for name in df.columns))
        )
    window = Window.partitionBy(by)
    ranked = df.withColumn("_age", F.row_number().over(window.orderBy(*newest_first)))
    slot = F.row_number().over(window.orderBy(F.desc("_age")))
    other_cols = [name for name in df.columns if name != by]
    return ranked.filter(f"_age <= {n}").select(by, slot.alias("slot"), *other_cols)


def build_selection_charts(
    selections: DataFrame, messages: DataFrame, n: int = CHART_LENGTH
) -> DataFrame:
    """Return the last `n` points received between each device selection and the viewer's next one.

    Points are numbered per device, and each selection gets the last point number at its end time.
    Joining on point number fetches at most `n` points, however many arrived during the selection.
    """
    viewer_series = Series.plan(
        selections, ["viewer_id"], ["selected_time", "selection_id"]
    )
    intervals = viewer_series.running(
        viewer_series.collapse(selections),
        until=WindowAggregate("nearest", "selected_time", Frame.AFTER),
    ).selectExpr(*selections.columns, f"coalesce(until, {_MAX_TIMESTAMP}) as until")

    planning_events = interleave(
        selections,
        ("selected_time", "selection_id"),
        filter_identified_messages(messages),
        ARRIVAL_ORDER,
    )
    points = chart_points(messages).filter("device_id is not null")
    events = materialize(
        Series.plan(planning_events, ["device_id"], MERGED_ORDER)
        .running(
            interleave(intervals, ("until", "selection_id"), points, ARRIVAL_ORDER),
            point_no=WindowAggregate("sum", "_side"),
        )
        .select(*selections.columns, "point_no", "enqueued_time", *POINT_VALUES)
    )
    lookup_keys = events.filter("selection_id is not null and point_no > 0").selectExpr(
        *selections.columns,
        f"explode(sequence(greatest(point_no - {n - 1}, 1), point_no)) as point_no",
    )
    numbered_points = events.filter("selection_id is null").select(
        "device_id", "point_no", "enqueued_time", *POINT_VALUES
    )
    return (
        lookup_keys.join(numbered_points, ["device_id", "point_no"])
        .filter("enqueued_time >= selected_time")
        .selectExpr(
            "selection_id",
            "row_number() over (partition by selection_id order by point_no) as slot",
            "viewer_id",
            "device_id",
            *POINT_VALUES,
        )
    )


def downsample(readings: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Keep the first, last, minimum and maximum temperature points per device and time bucket.

    A line chart of these points looks like the full series at that resolution (the M4 aggregation
    of Jugel et al., 2014).
    """
    point_sql = "struct(enqueued_time, temperature)"
    sort_keys = (
        "enqueued_time",
        "-unix_micros(enqueued_time)",
        "temperature",
        "-temperature",
    )
    extrema_sql = ", ".join(
        f"min_by({point_sql}, struct({key} as role, enqueued_time))"
        for key in sort_keys
    )
    points, _ = build_temperature_series(readings)
    return (
        points.groupBy(
            "device_id",
            floor_time("enqueued_time", bucket_seconds).alias("bucket_start"),
        )
        .agg(F.expr(f"array({extrema_sql}) as picks"))
        .selectExpr("device_id", "bucket_start", "inline(array_distinct(picks))")
        .select("device_id", "enqueued_time", "bucket_start", "temperature")
    )
