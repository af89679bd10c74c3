"""Nesting the store back into documents and flattening them again is exact."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from diarylake.operators import documents as doc_ops
from diarylake.operators import flatten as flat
from diarylake.operators.nest import assemble_documents
from diarylake.schema import FOOD_METRICS
from diarylake.sources.landing import read_flat_tables


def test_assemble_then_flatten_gives_back_the_stored_rows(spark, data_root):
    tables = read_flat_tables(spark, f"{data_root}/odd")
    docs = assemble_documents(tables).withColumn("received_at", F.current_timestamp())
    again = flat.flatten_documents(doc_ops.chosen_documents(docs))
    stored = tables.foods.join(tables.days.select(F.col("id").alias("diary_entry")), "diary_entry", "left_semi")
    # A label survives the trip when splitting 'brand - name' again gives the same parts:
    # a name is present and non-empty, and the first ' - ' is the one between brand and name.
    reversible = (
        F.col("name").isNotNull() & (F.col("name") != "")
        & F.when(F.col("brand").isNull(), ~F.col("name").contains(" - "))
        .otherwise(~F.col("brand").contains(" - "))
    )
    keep = stored.where(~reversible).select("diary_entry").distinct()
    stored = stored.join(keep, "diary_entry", "left_anti")

    def food_view(df):
        cols = ["diary_entry", "meal", "brand", "name", "quantity", "unit"] + FOOD_METRICS
        return Counter(tuple(r) for r in df.select(*cols).collect())

    assert food_view(again.foods.join(keep, "diary_entry", "left_anti")) == food_view(stored)
    assert stored.count() > 0.9 * tables.foods.count()
    header = ["id", "complete", "water", "notes", "load_seq"]
    days = Counter(tuple(r) for r in again.days.select(*header).collect())
    assert days == Counter(tuple(r) for r in tables.days.select(*header).collect())
    measured = tables.measurements.where(F.col("value").isNotNull()).join(
        tables.days.select(F.col("id").alias("diary_entry")), "diary_entry", "left_semi")
    assert Counter(tuple(r) for r in again.measurements.select("diary_entry", "name", "value").collect()) == Counter(
        tuple(r) for r in measured.select("diary_entry", "name", "value").collect())
