"""Grouping of devices by co-occurring heat alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import MINUTE, floor_time
from dewline.operators.components import connected_components
from dewline.operators.readings import select_valid_readings
from dewline.operators.registry import filter_known_sites
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import ALERT_THRESHOLD
from dewline.storage import materialize

_DEVICES_PER_TILE = 4096


def find_co_alert_groups(
    readings: DataFrame, registry: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each linked device's degree (`links`) and connected component in the co-alert graph.

    Two devices at the same site are linked if they share at least two alert minutes. The
    `group_id` is the smallest device ID in the component.

    To avoid enumerating device pairs, devices are indexed and sets of them are stored as bitmaps
    of 64-bit words. Devices with identical alert minutes have the same degree and component, so
    only one representative is processed. Very large sites are partitioned into tiles of devices.
    """
    alerts = materialize(
        select_valid_readings(readings, "temperature")
        .filter(F.col("temperature") > threshold)
        .select("device_id", floor_time("enqueued_time", MINUTE).alias("minute"))
        .distinct()
    )
    devices = _index_repeat_alert_devices(alerts, registry)
    representatives = devices.groupBy("pattern").agg(F.expr("min(node) as node"))
    neighbours = materialize(
        _build_neighbour_bitmaps(alerts.join(devices, "device_id"), representatives)
    )
    degrees = neighbours.groupBy("pattern").agg(
        F.expr("sum(bit_count(partners)) as links")
    )
    components = connected_components(_build_spanning_edges(neighbours))
    members = materialize(devices.join(degrees, "pattern").join(components, "node"))
    groups = members.groupBy("component").agg(
        F.expr("min(device_id) as group_id"), F.expr("count(1) as group_size")
    )
    return members.join(groups, "component").select(
        "device_id", "site", "links", "group_id", "group_size"
    )


def _index_repeat_alert_devices(alerts: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign a `node` index to each device that alerts in at least two minutes.

    `pattern` is a hash of the device's site and alert minutes.
    """
    alert_minutes = alerts.groupBy("device_id").agg(
        F.expr("sort_array(collect_list(minute)) as minutes")
    )
    devices = materialize(
        filter_known_sites(
            alert_minutes.filter("size(minutes) >= 2"), registry
        ).selectExpr(
            "device_id",
            "site",
            "unhex(sha2(to_json(struct(site, minutes)), 256)) as pattern",
        )
    )
    series = Series.plan(devices, [], ["site", "device_id"])
    indexed = series.running(devices, node=WindowAggregate("sum", "1"))
    return materialize(indexed.select("node", *devices.columns))


def _build_neighbour_bitmaps(
    alerts: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Build bitmaps of the other devices that share at least two alert minutes with a device.

    Returns one row per representative and non-zero 64-bit word.
    """
    node_mask_sql = "shiftleft(1L, int(node % 64))"
    minute_bitmaps = alerts.groupBy(
        "site", "minute", F.expr("node div 64 as word")
    ).agg(F.expr(f"bit_or({node_mask_sql}) as present"))
    tiled_alerts = alerts.join(representatives, "node", "semi").selectExpr(
        "*", f"node div {_DEVICES_PER_TILE} as tile"
    )
    tile_bitmaps = (
        tiled_alerts.select("site", "minute", "tile")
        .distinct()
        .join(minute_bitmaps, ["site", "minute"])
    )
    preceding_window = Frame.BEFORE.over(["node", "word"], ["minute"])
    return (
        tiled_alerts.join(tile_bitmaps, ["site", "minute", "tile"])
        .selectExpr(
            "*", f"present & ~if(word = node div 64, {node_mask_sql}, 0) as met"
        )
        .filter("met != 0")
        .selectExpr("*", f"met & bit_or(met) {preceding_window} as met_again")
        .groupBy("node", "pattern", "word")
        .agg(F.expr("bit_or(met_again) as partners"))
        .filter("partners != 0")
    )


def _build_spanning_edges(neighbours: DataFrame) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full graph.

    A device's neighbours within one word all belong to its component, so it is enough to connect
    the device and each neighbour to the lowest-indexed neighbour in that word.
    """
    with_min_neighbour = neighbours.selectExpr(
        "*",
        "word * 64 + length(bin(partners)) - length(rtrim('0', bin(partners))) as b",
    )
    intra_word_edges = (
        with_min_neighbour.select("word", "partners", "b")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 63)) as bit")
        .filter("getbit(partners, bit) = 1")
        .selectExpr("word * 64 + bit as a", "b")
    )
    return with_min_neighbour.selectExpr("node as a", "b").unionByName(intra_word_edges)
