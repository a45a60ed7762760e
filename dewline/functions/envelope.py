"""Column expressions for envelope properties and message IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_property(properties: Column | str, key: str) -> Column:
    """Return a property value, or null if the key is missing or the map is null."""
    return F.try_element_at(properties, F.lit(key))


def make_properties(values: dict[str, Column]) -> Column:
    """Build a property map. All values are serialized as strings, regardless of type."""
    entries = [
        part
        for key, value in values.items()
        for part in (F.lit(key), value.cast("string"))
    ]
    return F.create_map(*entries).cast("map<string,string>")


def set_property(properties: Column | str, key: str, value: Column) -> Column:
    """Return the property map with `key` added or replaced."""
    existing = F.coalesce(properties, make_properties({}))
    other_properties = F.map_filter(existing, lambda name, _: name != key)
    return F.map_concat(other_properties, make_properties({key: value}))


def format_properties(properties: str) -> Column:
    """Format a property map as semicolon-separated `key=value` pairs, sorted by key."""
    return F.expr(
        f"array_join(transform(sort_array(map_entries({properties})), "
        "entry -> concat_ws('=', entry.key, entry.value)), ';')"
    )


def message_id(*keys: Column | str) -> Column:
    """Generate a deterministic message ID from the key columns.

    Using a hash rather than a random value keeps the ID stable across task retries and batch
    replays.
    """
    return F.md5(F.to_json(F.struct(*keys)))
