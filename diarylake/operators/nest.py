"""Rebuilding nested diary documents from the flat tables (the inverse of flattening).

Rows are collected per (day, meal) or (day, type) - groups bounded by what
one person logs in one meal - and then per day; no group ever spans more
than one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.functions.dates import day_text
from diarylake.functions.labels import joined_label
from diarylake.schema import EXERCISE_FIXED, FOOD_FIXED, GOAL_FIXED, OTHER_METRICS, Tables


def _by_pos(items: Column) -> Column:
    return F.array_sort(items, lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))


def nest_meals(foods: DataFrame) -> DataFrame:
    """One row per (diary_entry, meal): the meal's foods in ``pos`` order."""
    item = F.struct(
        F.col("pos"),
        joined_label(F.col("brand"), F.col("name")).alias("short_name"),
        F.col("calories"),
    )
    return foods.groupBy("diary_entry", "meal").agg(_by_pos(F.collect_list(item)).alias("items"))


def nest_exercises(exercises: DataFrame) -> DataFrame:
    """One row per (diary_entry, type): the entries in ``pos`` order, NULLs kept."""
    item = F.struct("pos", "name", "minutes", "calories_burned")
    return exercises.groupBy("diary_entry", "type").agg(_by_pos(F.collect_list(item)).alias("items"))


def _metric_map(df: DataFrame, fixed: list[str]) -> Column:
    """A map of the row's non-NULL metrics: every column not in ``fixed``, and those in ``other_metrics``."""
    metrics = [c for c in df.columns if c not in fixed and c not in ("period", OTHER_METRICS)]
    pairs = []
    for m in metrics:
        pairs += [F.lit(m), F.col(m).cast("double")]
    named = F.create_map(*pairs).cast("map<string,double>")
    if OTHER_METRICS in df.columns:
        others = F.coalesce(OTHER_METRICS, F.create_map().cast("map<string,double>"))
        named = F.map_zip_with(named, others, lambda k, own, other: F.coalesce(own, other))
    return F.map_filter(named, lambda k, v: v.isNotNull())


def assemble_documents(tables: Tables, keep_null_measurements: bool = False) -> DataFrame:
    """One nested document per stored day, in the landing document shape.

    Children join their day by ``diary_entry``; orphans are left out.  Food
    labels are re-joined as ``brand - name`` in ``short_name``; quantities
    become text; only non-NULL metrics enter the maps; missing parts become
    empty maps.  A repeated measurement name keeps the row with the greatest
    ``pos``; with ``keep_null_measurements`` a name whose value is NULL stays
    in the map (as when documents are exported).  Flattening the result gives
    back the same labels and values.
    """
    days = tables.days
    ids = days.select(F.col("id").alias("diary_entry"))
    foods = tables.foods.join(ids, "diary_entry", "left_semi")
    food = F.struct(
        F.col("pos"),
        F.struct(
            joined_label(F.col("brand"), F.col("name")).alias("short_name"),
            F.lit(None).cast("string").alias("name"),
            _metric_map(tables.foods, FOOD_FIXED).alias("nutrition_information"),
            F.col("quantity").cast("string").alias("quantity"),
            F.col("unit"),
        ).alias("f"),
    )
    meals = (
        foods.groupBy("diary_entry", "meal")
        .agg(F.transform(_by_pos(F.collect_list(food)), lambda x: x["f"]).alias("items"))
        .groupBy("diary_entry")
        .agg(F.map_from_entries(F.collect_list(F.struct("meal", "items"))).alias("meals"))
    )
    exercises_t = tables.exercises.join(ids, "diary_entry", "left_semi")
    ex = F.struct(
        F.col("pos"),
        F.struct(F.col("name"), _metric_map(tables.exercises, EXERCISE_FIXED).alias("nutrition_information")).alias("x"),
    )
    exercises = (
        exercises_t.groupBy("diary_entry", "type")
        .agg(F.transform(_by_pos(F.collect_list(ex)), lambda x: x["x"]).alias("items"))
        .groupBy("diary_entry")
        .agg(F.map_from_entries(F.collect_list(F.struct("type", "items"))).alias("exercises"))
    )
    goals = tables.goals.groupBy("diary_entry").agg(F.min_by(_metric_map(tables.goals, GOAL_FIXED), "pos").alias("goals"))
    rows = tables.measurements if keep_null_measurements else tables.measurements.where(F.col("value").isNotNull())
    measurements = (
        rows.groupBy("diary_entry", "name")
        .agg(F.max_by("value", "pos").alias("value"))
        .groupBy("diary_entry")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("measurements"))
    )
    empty = F.create_map()
    out = (
        days.withColumnRenamed("id", "diary_entry")
        .join(goals, "diary_entry", "left")
        .join(meals, "diary_entry", "left")
        .join(exercises, "diary_entry", "left")
        .join(measurements, "diary_entry", "left")
    )
    return out.select(
        "user_id",
        "load_seq",
        day_text(F.col("date")).alias("date"),
        "complete",
        "water",
        "notes",
        F.coalesce("goals", empty.cast("map<string,double>")).alias("goals"),
        F.coalesce("meals", empty.cast(meals.schema["meals"].dataType)).alias("meals"),
        F.coalesce("exercises", empty.cast(exercises.schema["exercises"].dataType)).alias("exercises"),
        F.coalesce("measurements", empty.cast("map<string,double>")).alias("measurements"),
    )


NEST_MEALS_SQL = (
    "select diary_entry, meal, list(struct_pack(pos := pos, short_name := case when brand is null then name "
    "else brand || ' - ' || coalesce(name, '') end, calories := calories) order by pos) as items "
    "from stored_foods group by diary_entry, meal"
)

NEST_EXERCISES_SQL = (
    "select diary_entry, type, list(struct_pack(pos := pos, name := name, minutes := minutes, "
    "calories_burned := calories_burned) order by pos) as items from stored_exercises group by diary_entry, type"
)

EXPORT_DOCUMENTS_SQL = (
    "select d.user_id, strftime(d.date, '%Y-%m-%d') as date, d.load_seq, "
    "coalesce(f.meal_keys, []) as meal_keys, cast(coalesce(f.n, 0) as integer) as n_foods, "
    "cast(coalesce(x.n, 0) as integer) as n_exercises, cast(coalesce(m.n, 0) as integer) as n_measurements, "
    "g.calories as goal_calories from stored_days d "
    "left join (select diary_entry, list_sort(list_distinct(list(meal))) as meal_keys, count(*) as n "
    "from stored_foods group by 1) f on f.diary_entry = d.id "
    "left join (select diary_entry, count(*) as n from stored_exercises group by 1) x on x.diary_entry = d.id "
    "left join (select diary_entry, count(distinct name) as n from stored_measurements group by 1) m "
    "on m.diary_entry = d.id "
    "left join (select * from (select diary_entry, calories, row_number() over (partition by diary_entry "
    "order by pos) as rn from stored_goals) where rn = 1) g on g.diary_entry = d.id"
)
