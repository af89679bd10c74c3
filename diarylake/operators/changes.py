"""Comparing versions of a day: load against load, totals against foods, store against documents.

Foods are compared as multisets: each is paired with its copy number within the
day, which turns the lists into plain sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.functions.labels import food_label, split_label
from diarylake.functions.maps import keep_last_entries
from diarylake.operators.documents import chosen_documents, valid_documents
from diarylake.operators.flatten import all_items
from diarylake.operators.summary import null_sum

HEADER = ["complete", "water", "notes"]


def numbered_copies(items: Column) -> Column:
    """A sorted array's items, each with its number among those equal to it."""
    return F.transform(items, lambda item, i: F.struct(item.alias("item"), (i + 1 - F.array_position(items, item)).alias("copy")))


def _count_only_in(one: str, other: str) -> Column:
    """How many numbered copies ``one`` has that ``other`` lacks."""
    return F.size(F.array_except(one, other))


def logged_foods(fields: list[str]) -> Column:
    """All foods of a document as ``(meal, *fields)``; every list under a meal name counts."""
    lists = F.filter(F.coalesce(F.map_entries("meals"), F.array()), lambda e: e["value"].isNotNull())
    return F.flatten(F.transform(
        lists, lambda e: F.transform(e["value"], lambda f: F.struct(e["key"].alias("meal"), *[f[x].alias(x) for x in fields]))
    ))


def day_changes(docs: DataFrame) -> DataFrame:
    """What each further load of a day changed against the one before it.

    Each distinct ``load_seq`` of a day is one version: the document received last.
    The window sorts the versions of a single day.
    """
    foods = F.array_sort(logged_foods(["short_name", "name", "quantity", "unit"]))
    loads = valid_documents(docs).select("user_id", "date", "load_seq", "received_at", *HEADER, foods.alias("foods"))
    version = F.max_by(F.struct(F.struct(*HEADER).alias("header"), "foods"), "received_at").alias("v")
    versions = loads.groupBy("user_id", "date", "load_seq").agg(version)
    versions = versions.select("user_id", "date", "load_seq", "v.header", numbered_copies(F.col("v.foods")).alias("foods"))
    order = Window.partitionBy("user_id", "date").orderBy("load_seq")
    before = {name: F.lag(name).over(order).alias(f"previous_{name}") for name in ("load_seq", "header", "foods")}
    return versions.select("*", *before.values()).where("previous_load_seq is not null").select(
        "user_id", "date", "load_seq", "previous_load_seq",
        _count_only_in("foods", "previous_foods").alias("n_added"),
        _count_only_in("previous_foods", "foods").alias("n_removed"),
        (~F.col("header").eqNullSafe(F.col("previous_header"))).alias("header_changed"),
    )


def audit_totals(docs: DataFrame) -> DataFrame:
    """Each metric of a day's reported totals beside the sum over the foods logged.

    Sums run inside each document, and only they move to choose the latest load.
    """
    nutrition = F.transform(F.coalesce(all_items("meals"), F.array()), lambda f: F.map_entries(f["nutrition_information"]))

    def beside_sum(total: Column, foods: Column) -> Column:
        values = F.transform(
            foods, lambda food: F.try_element_at(F.filter(food, lambda e: e["key"] == total["key"]), F.lit(-1))["value"]
        )
        return F.struct(total["key"].alias("metric"), total["value"].alias("reported"), null_sum(values).alias("summed"))

    totals = keep_last_entries(F.map_entries("totals"))
    # Inside a list of one, the foods are gathered once and not for every metric.
    audited = F.transform(F.array(nutrition), lambda foods: F.transform(totals, lambda total: beside_sum(total, foods)))[0]
    return chosen_documents(docs, [], audited=audited).select("user_id", "date", F.inline("audited"))


def verify_store(docs: DataFrame, days: DataFrame, foods: DataFrame) -> DataFrame:
    """Every day that is stored or has a valid document, and how the two compare.

    ``status`` is ``missing`` (not stored), ``unsourced`` (no document), or says whether the
    stored load is older than the latest document (``outdated``), the same
    (``current``) or newer (``ahead``).  For these three, ``header_differs`` compares the headers, and
    ``n_missing`` and ``n_extra`` count foods that only the document or only the store has.
    """
    def split(food: Column) -> Column:
        label = split_label(food_label(food["short_name"], food["name"]))
        return F.struct(food["meal"].alias("meal"), label["brand"].alias("brand"), label["name"].alias("name"))

    landed_foods = F.array_sort(F.transform(logged_foods(["short_name", "name"]), split))
    landed = chosen_documents(docs, ["load_seq", *HEADER], landed_foods=landed_foods).select(
        "user_id", "date", F.col("load_seq").alias("landed_seq"), F.struct(*HEADER).alias("landed"), "landed_foods"
    )
    lists = foods.groupBy("diary_entry").agg(F.array_sort(F.collect_list(F.struct("meal", "brand", "name"))).alias("stored_foods"))
    none = F.array().cast("array<struct<meal:string,brand:string,name:string>>")
    stored = days.join(lists.withColumnRenamed("diary_entry", "id"), "id", "left").select(
        "user_id", "date", F.col("load_seq").alias("stored_seq"), F.struct(*HEADER).alias("stored"),
        F.coalesce("stored_foods", none).alias("stored_foods"),
    )
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("landed").isNull(), "unsourced")
        .when(F.col("stored_seq") < F.col("landed_seq"), "outdated").when(F.col("stored_seq") > F.col("landed_seq"), "ahead")
        .otherwise("current")
    )
    both = F.col("stored").isNotNull() & F.col("landed").isNotNull()
    joined = stored.join(landed, ["user_id", "date"], "full")
    for side in ("landed_foods", "stored_foods"):
        joined = joined.withColumn(side, numbered_copies(F.col(side)))
    return joined.select(
        "user_id", "date", status.alias("status"),
        F.when(both, ~F.col("stored").eqNullSafe(F.col("landed"))).alias("header_differs"),
        F.when(both, _count_only_in("landed_foods", "stored_foods")).alias("n_missing"),
        F.when(both, _count_only_in("stored_foods", "landed_foods")).alias("n_extra"),
    )
