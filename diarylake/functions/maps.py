"""Map helpers: key order, duplicate keys and renamed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(m: Column) -> Column:
    """Entries of a map as an array of ``struct(key, value)`` sorted by key.

    Strings compare by UTF-8 bytes, which is code-point order.  An absent map
    gives an empty array.
    """
    entries = F.coalesce(F.map_entries(m), F.array())
    return F.array_sort(
        entries,
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0),
    )


def keep_last_entries(entries: Column) -> Column:
    """Drop every entry whose key occurs again later in the array.

    Maps parsed from JSON may repeat a key; the last value counts.
    """
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )


def dedup_map(m: Column) -> Column:
    """The map with repeated keys reduced to their last value."""
    return F.when(m.isNotNull(), F.map_from_entries(keep_last_entries(F.map_entries(m))))


def normalize_metric_keys(m: Column) -> Column:
    """Replace spaces with underscores in metric names; the later value wins a clash.

    'calories burned' and 'calories_burned' in one map meet as one key whose
    value is the one that comes later in the map.
    """
    renamed = F.transform(
        F.map_entries(m),
        lambda e: F.struct(F.replace(e["key"], F.lit(" "), F.lit("_")).alias("key"), e["value"].alias("value")),
    )
    return F.when(m.isNotNull(), F.map_from_entries(keep_last_entries(renamed)))


def normalized_metric(m: Column, name: str) -> Column:
    """Value of metric ``name`` (underscored) where any spelling with spaces counts.

    Equivalent to ``normalize_metric_keys(m)[name]`` without building the map.
    """
    spelled = F.filter(
        F.coalesce(F.map_entries(m), F.array()),
        lambda e: F.replace(e["key"], F.lit(" "), F.lit("_")) == F.lit(name),
    )
    return F.try_element_at(spelled, F.lit(-1))["value"]


def last_value(m: Column, key: str) -> Column:
    """``m[key]``, where a repeated key gives its last value (NULL when absent)."""
    hits = F.filter(F.coalesce(F.map_entries(m), F.array()), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]
