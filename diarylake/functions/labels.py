"""Food label rules: which label field counts and how it splits into brand and name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the service's labels: the food name ends at the first comma
# and the brand ends at the first dash.
NAME_END = ", "
BRAND_END = " - "


def food_label(short_name: Column, name: Column) -> Column:
    """``short_name`` unless NULL or empty, else ``name`` up to its first ', '."""
    return F.when(
        short_name.isNull() | (short_name == F.lit("")),
        F.substring_index(name, NAME_END, 1),
    ).otherwise(short_name)


def split_label(label: Column) -> Column:
    """Split a label at its first ' - ' into ``struct(brand, name)``.

    Without a separator the brand is NULL and the name is the whole label.
    Nothing is trimmed or case-changed.
    """
    parts = F.split(label, BRAND_END, 2)
    has_brand = F.size(parts) == 2
    return F.struct(
        F.when(has_brand, F.get(parts, 0)).alias("brand"),
        F.when(has_brand, F.get(parts, 1)).otherwise(label).alias("name"),
    )


def joined_label(brand: Column, name: Column) -> Column:
    """Inverse of :func:`split_label`: ``brand - name``, or ``name`` alone.

    Beside a brand, a NULL name counts as empty, so the brand is kept.
    """
    return F.when(brand.isNull(), name).otherwise(F.concat(brand, F.lit(BRAND_END), F.coalesce(name, F.lit(""))))
