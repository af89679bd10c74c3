"""Schemas, names and constants shared by every part of the library."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The day key: a diary day belongs to one user on one calendar date.
DAY_KEY = ["user_id", "date"]

# Meal names and nutrients of the daily summary, in column order.
MEALS = ["breakfast", "lunch", "dinner", "snacks"]
NUTRIENTS = ["calories", "carbohydrates", "fat", "protein", "sodium", "sugar"]

# The measurement averaged into the daily weight (matched exactly).
WEIGHT_NAME = "Weight"

_METRICS = T.MapType(T.StringType(), T.DoubleType())

FOOD_ITEM = T.StructType(
    [
        T.StructField("short_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nutrition_information", _METRICS),
        T.StructField("quantity", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

EXERCISE_ITEM = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("nutrition_information", _METRICS),
    ]
)

# One nested diary document: the header of a day plus its open-ended maps.
DOC_FIELDS = [
    T.StructField("user_id", T.StringType()),
    T.StructField("load_seq", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("water", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("goals", _METRICS),
    T.StructField("totals", _METRICS),
    T.StructField("meals", T.MapType(T.StringType(), T.ArrayType(FOOD_ITEM))),
    T.StructField("exercises", T.MapType(T.StringType(), T.ArrayType(EXERCISE_ITEM))),
    T.StructField("measurements", _METRICS),
]
DOC_SCHEMA = T.StructType(DOC_FIELDS)

# Documents as they arrive on the landing table or stream: with arrival time.
ARRIVED_DOC_SCHEMA = T.StructType(
    DOC_FIELDS[:2] + [T.StructField("received_at", T.TimestampType())] + DOC_FIELDS[2:]
)

# Metric columns that always exist in each table, sorted by name.
FOOD_METRICS = ["calories", "carbohydrates", "fat", "fiber", "protein", "sodium", "sugar"]
EXERCISE_METRICS = ["calories_burned", "minutes", "reps", "sets", "weight_per_set"]
GOAL_METRICS = FOOD_METRICS

_CHILD_KEY_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("diary_entry", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("pos", T.IntegerType()),
]
CHILD_KEYS = [f.name for f in _CHILD_KEY_FIELDS]


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


DAYS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("water", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)
FOODS_SCHEMA = T.StructType(
    _CHILD_KEY_FIELDS
    + [
        T.StructField("meal", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
    + _doubles(FOOD_METRICS)
)
EXERCISES_SCHEMA = T.StructType(
    _CHILD_KEY_FIELDS
    + [T.StructField("type", T.StringType()), T.StructField("name", T.StringType())]
    + _doubles(EXERCISE_METRICS)
)
GOALS_SCHEMA = T.StructType(_CHILD_KEY_FIELDS + _doubles(GOAL_METRICS))
MEASUREMENTS_SCHEMA = T.StructType(
    _CHILD_KEY_FIELDS
    + [T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())]
)

# Fixed (non-metric) columns of each table; metric columns follow them.
FOOD_FIXED = CHILD_KEYS + ["meal", "brand", "name", "quantity", "unit"]
EXERCISE_FIXED = CHILD_KEYS + ["type", "name"]
GOAL_FIXED = list(CHILD_KEYS)

# The map of metrics that have no column of their own, in tables that need one.
OTHER_METRICS = "other_metrics"


@dataclass
class Tables:
    """The five related diary tables.

    ``days`` is the parent (one row per stored day); the four children point
    at it with ``diary_entry = days.id``.
    """

    days: DataFrame
    foods: DataFrame
    exercises: DataFrame
    goals: DataFrame
    measurements: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)


# Member name -> base schema of each table.
BASE_SCHEMAS = {
    "days": DAYS_SCHEMA,
    "foods": FOODS_SCHEMA,
    "exercises": EXERCISES_SCHEMA,
    "goals": GOALS_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
}

# Member name -> SQL view name under which the tables are published.
VIEW_NAMES = {
    "days": "diary_entries",
    "foods": "food_entry_items",
    "exercises": "exercise_entry_items",
    "goals": "goals",
    "measurements": "measurement_entry_items",
}

# Member name -> file name of the tables in a landing folder of flat tables.
STORE_FILE_NAMES = {
    "days": "stored_days",
    "foods": "stored_foods",
    "exercises": "stored_exercises",
    "goals": "stored_goals",
    "measurements": "stored_measurements",
}

CHILD_MEMBERS = ["foods", "exercises", "goals", "measurements"]

# Text columns that take part in full-text search: (member, column).
TEXT_COLUMNS = [
    ("days", "notes"),
    ("foods", "brand"),
    ("foods", "name"),
    ("exercises", "name"),
    ("measurements", "name"),
]

# Reasons a document is rejected, in the order the checks run.
REJECT_REASONS = ["missing_user", "missing_load_seq", "bad_date"]
