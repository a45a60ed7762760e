"""Device registry lookups.

The registry grows with the fleet, so these joins have no broadcast hint. Spark broadcasts it
while its measured size is below `spark.sql.autoBroadcastJoinThreshold`. Above that, Spark uses a
shuffle join and adaptive query execution splits partitions skewed by high-volume devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_SITE = "unknown"


def with_site(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `site` and `utc_offset_minutes`; 'unknown' and 0 where the registry has none."""
    device_sites = registry.select("device_id", "site", "utc_offset_minutes")
    return _join_registry(df, device_sites, "left").fillna(
        {"site": UNKNOWN_SITE, "utc_offset_minutes": 0}
    )


def filter_known_sites(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep only rows whose device is registered at a site, and add that `site`."""
    return _join_registry(
        df, registry.filter("site is not null").select("device_id", "site"), "inner"
    )


def _join_registry(df: DataFrame, devices: DataFrame, how: str) -> DataFrame:
    # Spark skips skew join optimization if a downstream groupBy on device reuses the join's
    # partitioning. A null-safe join partitions by a derived key, which prevents that reuse.
    device_lookup = devices.filter("device_id is not null").withColumnRenamed(
        "device_id", "_listed"
    )
    return df.join(device_lookup, F.expr("device_id <=> _listed"), how).drop("_listed")
