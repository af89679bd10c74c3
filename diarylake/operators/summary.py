"""The daily summary and its parts.

Children are aggregated by their foreign key ``diary_entry`` *before* they
meet the day headers: each child table is reduced to at most one row per day
by a partial (map-side) aggregation, and only those rows are joined.  All
joins use the same key (``days.id = diary_entry``), so one hash partitioning
of the headers serves every join.  A child's own ``user_id``/``date`` are never
used; orphans drop out at the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.functions.maps import last_value, normalized_metric
from diarylake.operators.flatten import all_items
from diarylake.schema import MEALS, NUTRIENTS, WEIGHT_NAME, Tables

MEAL_COLUMNS = [f"{m}_{n}" for m in MEALS for n in NUTRIENTS]
TOTAL_COLUMNS = [f"total_{n}" for n in NUTRIENTS]
GOAL_COLUMNS = [f"goal_{n}" for n in NUTRIENTS]
DAILY_COLUMNS = (
    ["user_id", "date", "complete", "water", "notes"]
    + MEAL_COLUMNS
    + TOTAL_COLUMNS
    + GOAL_COLUMNS
    + ["weight", "total_exercise_minutes", "total_calories_burned"]
)


def day_keys(days: DataFrame) -> DataFrame:
    """``diary_entry, user_id, date`` of each stored day, for joining children."""
    return days.select(F.col("id").alias("diary_entry"), "user_id", "date")


def attach_day(items: DataFrame, days: DataFrame) -> DataFrame:
    """Each child row with ``user_id`` and ``date`` looked up through ``diary_entry``.

    The row's own ``user_id``/``date`` are replaced; an orphan gets NULLs.
    """
    rest = [c for c in items.columns if c not in ("user_id", "date")]
    return items.select(*rest).join(day_keys(days), "diary_entry", "left")


def food_sums(foods: DataFrame) -> DataFrame:
    """Per ``diary_entry``: the 24 meal sums and 6 totals in one aggregation.

    Meals match exactly (case and spaces count); custom meals only reach the
    totals.  NULLs are skipped and a sum over nothing is NULL.
    """
    meal_sums = [
        F.sum(F.when(F.col("meal") == F.lit(m), F.col(n))).alias(f"{m}_{n}")
        for m in MEALS
        for n in NUTRIENTS
    ]
    totals = [F.sum(n).alias(f"total_{n}") for n in NUTRIENTS]
    return foods.groupBy("diary_entry").agg(*meal_sums, *totals)


def weight_by_day(measurements: DataFrame) -> DataFrame:
    """Per ``diary_entry`` with any measurement: mean of values named exactly 'Weight'."""
    return measurements.groupBy("diary_entry").agg(
        F.avg(F.when(F.col("name") == F.lit(WEIGHT_NAME), F.col("value"))).alias("weight")
    )


def exercise_sums(exercises: DataFrame) -> DataFrame:
    """Per ``diary_entry``: total minutes and calories burned over every type."""
    return exercises.groupBy("diary_entry").agg(
        F.sum("minutes").alias("total_exercise_minutes"),
        F.sum("calories_burned").alias("total_calories_burned"),
    )


def first_goals(goals: DataFrame) -> DataFrame:
    """Per ``diary_entry``: the six targets of the goals row with the smallest ``pos``."""
    return goals.groupBy("diary_entry").agg(*[F.min_by(n, "pos").alias(f"goal_{n}") for n in NUTRIENTS])


def _on_days(part: DataFrame, days: DataFrame, columns: list[str], how: str) -> DataFrame:
    joined = day_keys(days).join(part, "diary_entry", how)
    return joined.select("user_id", "date", *columns)


def meal_nutrients(foods: DataFrame, days: DataFrame) -> DataFrame:
    """4 meals x 6 nutrients per stored day that has food rows."""
    return _on_days(food_sums(foods), days, MEAL_COLUMNS, "inner")


def total_nutrients(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Six nutrient totals per stored day that has food rows, custom meals included."""
    sums = foods.groupBy("diary_entry").agg(*[F.sum(n).alias(f"total_{n}") for n in NUTRIENTS])
    return _on_days(sums, days, TOTAL_COLUMNS, "inner")


def daily_weight(measurements: DataFrame, days: DataFrame) -> DataFrame:
    """Mean 'Weight' per stored day that has measurement rows of any name."""
    return _on_days(weight_by_day(measurements), days, ["weight"], "inner")


def exercise_totals(exercises: DataFrame, days: DataFrame) -> DataFrame:
    """Minutes and calories burned per stored day that has exercise rows."""
    return _on_days(
        exercise_sums(exercises), days, ["total_exercise_minutes", "total_calories_burned"], "inner"
    )


def daily_goals(days: DataFrame, goals: DataFrame) -> DataFrame:
    """Every stored day with its six targets (NULL without a goals row)."""
    return _on_days(first_goals(goals), days, GOAL_COLUMNS, "left")


def daily(tables: Tables) -> DataFrame:
    """One summary row per stored day, in the column order of the ``daily`` view.

    Three aggregations and four left joins on the day key; food is scanned
    once for both meal and total sums.
    """
    days = tables.days.select(F.col("id").alias("diary_entry"), "user_id", "date", "complete", "water", "notes")
    out = (
        days.join(food_sums(tables.foods), "diary_entry", "left")
        .join(first_goals(tables.goals), "diary_entry", "left")
        .join(weight_by_day(tables.measurements), "diary_entry", "left")
        .join(exercise_sums(tables.exercises), "diary_entry", "left")
    )
    return out.select(*DAILY_COLUMNS)


def fill_day_gaps(tables: Tables) -> DataFrame:
    """The daily summary for every date from a user's first to last stored day, NULL on days without a diary."""
    spans = tables.days.groupBy("user_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select("user_id", F.explode(F.sequence("first", "last")).alias("date"))
    return calendar.join(daily(tables), ["user_id", "date"], "left").select(*DAILY_COLUMNS)


def net_calories(tables: Tables) -> DataFrame:
    """Calories eaten minus burned per stored day; a NULL side counts as 0."""
    eaten = tables.foods.groupBy("diary_entry").agg(F.sum("calories").alias("total_calories"))
    burned = tables.exercises.groupBy("diary_entry").agg(
        F.sum("calories_burned").alias("total_calories_burned")
    )
    out = day_keys(tables.days).join(eaten, "diary_entry", "left").join(burned, "diary_entry", "left")
    net = F.when(
        F.col("total_calories").isNotNull() | F.col("total_calories_burned").isNotNull(),
        F.coalesce(F.col("total_calories"), F.lit(0.0)) - F.coalesce(F.col("total_calories_burned"), F.lit(0.0)),
    )
    return out.select("user_id", "date", "total_calories", "total_calories_burned", net.alias("net_calories"))


def null_sum(values: Column) -> Column:
    """Sum of an array of doubles skipping NULLs; NULL when no value is present."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, v: F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + v),
    )


def daily_from_documents(chosen: DataFrame, *keep: str) -> DataFrame:
    """The daily summary computed straight from chosen documents, and the columns in ``keep``.

    Sums run inside each document with higher-order functions, so there is no
    shuffle beyond choosing the latest load.  Each document's foods and
    exercises are first reduced to small arrays of the needed values, which
    every sum then reads.  ``goal_*`` come from the goals map, ``weight`` from
    ``measurements['Weight']`` and calories burned from whichever spelling
    ('calories burned' or 'calories_burned') comes last.
    """
    per_meal = F.transform(
        F.filter(F.coalesce(F.map_entries("meals"), F.array()), lambda e: e["value"].isNotNull()),
        lambda e: F.transform(
            e["value"],
            lambda f: F.struct(
                e["key"].alias("meal"),
                *[last_value(f["nutrition_information"], n).alias(n) for n in NUTRIENTS],
            ),
        ),
    )
    moves = F.transform(
        F.coalesce(all_items("exercises"), F.array()),
        lambda x: F.struct(
            normalized_metric(x["nutrition_information"], "minutes").alias("minutes"),
            normalized_metric(x["nutrition_information"], "calories_burned").alias("burned"),
        ),
    )
    reduced = chosen.select(
        "user_id", "date", "complete", "water", "notes",
        F.flatten(per_meal).alias("fi"),
        moves.alias("xi"),
        *[last_value(F.col("goals"), n).alias(f"goal_{n}") for n in NUTRIENTS],
        last_value(F.col("measurements"), WEIGHT_NAME).alias("weight"),
        *keep,
    )
    fi = F.col("fi")
    cols = [F.col(c) for c in ["user_id", "date", "complete", "water", "notes"]]
    cols += [
        null_sum(F.transform(F.filter(fi, lambda x: x["meal"] == F.lit(m)), lambda x: x[n])).alias(f"{m}_{n}")
        for m in MEALS
        for n in NUTRIENTS
    ]
    cols += [null_sum(F.transform(fi, lambda x: x[n])).alias(f"total_{n}") for n in NUTRIENTS]
    cols += [F.col(f"goal_{n}") for n in NUTRIENTS]
    cols += [
        F.col("weight"),
        null_sum(F.transform(F.col("xi"), lambda x: x["minutes"])).alias("total_exercise_minutes"),
        null_sum(F.transform(F.col("xi"), lambda x: x["burned"])).alias("total_calories_burned"),
    ]
    return reduced.select(*cols, *keep)


# Reference SQL (DuckDB) over the flat store tables for the summary queries.

MEAL_NUTRIENTS_SQL = (
    "select d.user_id, d.date, "
    + ", ".join(
        f"sum(case when f.meal = '{m}' then f.{n} end) as {m}_{n}" for m in MEALS for n in NUTRIENTS
    )
    + " from stored_foods f join stored_days d on d.id = f.diary_entry group by d.user_id, d.date"
)

TOTAL_NUTRIENTS_SQL = (
    "select d.user_id, d.date, "
    + ", ".join(f"sum(f.{n}) as total_{n}" for n in NUTRIENTS)
    + " from stored_foods f join stored_days d on d.id = f.diary_entry group by d.user_id, d.date"
)

DAILY_WEIGHT_SQL = (
    "select d.user_id, d.date, avg(case when m.name = 'Weight' then m.value end) as weight "
    "from stored_measurements m join stored_days d on d.id = m.diary_entry group by d.user_id, d.date"
)

EXERCISE_TOTALS_SQL = (
    "select d.user_id, d.date, sum(e.minutes) as total_exercise_minutes, "
    "sum(e.calories_burned) as total_calories_burned "
    "from stored_exercises e join stored_days d on d.id = e.diary_entry group by d.user_id, d.date"
)

def daily_summary_sql(days: str = "stored_days", foods: str = "stored_foods", exercises: str = "stored_exercises",
                      goals: str = "stored_goals", measurements: str = "stored_measurements") -> str:
    """Reference SQL of the daily summary over the named tables."""
    first_goals = (
        "select * from (select g.*, row_number() over (partition by diary_entry order by pos) as rn "
        f"from {goals} g) where rn = 1"
    )
    return (
        "select d.user_id, d.date, d.complete, d.water, d.notes, "
        + ", ".join(f"fm.{c}" for c in MEAL_COLUMNS)
        + ", "
        + ", ".join(f"ft.{c}" for c in TOTAL_COLUMNS)
        + ", "
        + ", ".join(f"g.{n} as goal_{n}" for n in NUTRIENTS)
        + f", w.weight, x.total_exercise_minutes, x.total_calories_burned from {days} d "
        + "left join (select f.diary_entry, "
        + ", ".join(f"sum(case when f.meal = '{m}' then f.{n} end) as {m}_{n}" for m in MEALS for n in NUTRIENTS)
        + f" from {foods} f group by f.diary_entry) fm on fm.diary_entry = d.id "
        + "left join (select f.diary_entry, "
        + ", ".join(f"sum(f.{n}) as total_{n}" for n in NUTRIENTS)
        + f" from {foods} f group by f.diary_entry) ft on ft.diary_entry = d.id "
        + f"left join ({first_goals}) g on g.diary_entry = d.id "
        + "left join (select diary_entry, avg(case when name = 'Weight' then value end) as weight "
        + f"from {measurements} group by diary_entry) w on w.diary_entry = d.id "
        + "left join (select diary_entry, sum(minutes) as total_exercise_minutes, "
        + f"sum(calories_burned) as total_calories_burned from {exercises} group by diary_entry) x "
        + "on x.diary_entry = d.id"
    )


_FIRST_GOALS_SQL = (
    "select * from (select g.*, row_number() over (partition by diary_entry order by pos) as rn "
    "from stored_goals g) where rn = 1"
)

DAILY_GOALS_SQL = (
    "select d.user_id, d.date, "
    + ", ".join(f"g.{n} as goal_{n}" for n in NUTRIENTS)
    + f" from stored_days d left join ({_FIRST_GOALS_SQL}) g on g.diary_entry = d.id"
)

DAILY_SUMMARY_SQL = daily_summary_sql()

NET_CALORIES_SQL = (
    "select d.user_id, d.date, f.total_calories, x.total_calories_burned, "
    "case when f.total_calories is null and x.total_calories_burned is null then null "
    "else coalesce(f.total_calories, 0) - coalesce(x.total_calories_burned, 0) end as net_calories "
    "from stored_days d "
    "left join (select diary_entry, sum(calories) as total_calories from stored_foods group by 1) f "
    "on f.diary_entry = d.id "
    "left join (select diary_entry, sum(calories_burned) as total_calories_burned "
    "from stored_exercises group by 1) x on x.diary_entry = d.id"
)

ATTACH_DAY_SQL = (
    "select f.id, f.diary_entry, d.user_id, d.date from stored_foods f "
    "left join stored_days d on d.id = f.diary_entry"
)
