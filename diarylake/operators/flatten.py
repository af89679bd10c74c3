"""Flattening chosen diary documents into the five related tables.

Input is one row per chosen document (the latest valid load of a day, see
:func:`diarylake.operators.documents.chosen_documents`), with ``date`` as a
``DateType``.  Every function here is a narrow transformation (select,
explode), so all five tables derive from one persisted frame without any
further shuffle.

Keys are derived, not allocated: a day's id is ``yyyy-MM-dd/user_id`` and a
child's id is ``diary_entry#pos``, where ``pos`` counts the day's entries from
0 by map key ascending (code-point order), then list order.  Keys are thus
stable across reloads and partitionings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.functions.dates import day_text
from diarylake.functions.labels import food_label, split_label
from diarylake.functions.maps import dedup_map, normalize_metric_keys, sorted_entries
from diarylake.functions.quantities import parse_decimal
from diarylake.schema import (
    EXERCISE_FIXED,
    EXERCISE_METRICS,
    FOOD_FIXED,
    FOOD_METRICS,
    GOAL_FIXED,
    GOAL_METRICS,
    OTHER_METRICS,
    Tables,
)

# Prefix given to a metric whose name collides with a fixed column.
METRIC_PREFIX = "metric_"

# Most metrics of one table that get a column each; rarer ones share a map.
MOST_METRIC_COLUMNS = 200


class Metrics(NamedTuple):
    """The metrics of a table that get a column each, and whether a map holds the others."""

    columns: Iterable[str]
    others: bool = False


BASE_METRICS = {"foods": FOOD_METRICS, "exercises": EXERCISE_METRICS, "goals": GOAL_METRICS}
_FIXED = {"foods": FOOD_FIXED, "exercises": EXERCISE_FIXED, "goals": GOAL_FIXED}


def day_id(date: Column, user_id: Column) -> Column:
    """The key of a stored day: ``yyyy-MM-dd/user_id``."""
    return F.concat(day_text(date), F.lit("/"), user_id)


def child_id(diary_entry: Column, pos: Column) -> Column:
    return F.concat(diary_entry, F.lit("#"), pos.cast("string"))


def _child_key_columns() -> list[Column]:
    entry = day_id(F.col("date"), F.col("user_id"))
    return [
        child_id(entry, F.col("pos")).alias("id"),
        entry.alias("diary_entry"),
        F.col("user_id"),
        F.col("date"),
        F.col("pos").cast("int").alias("pos"),
    ]


def metric_columns(metrics: Iterable[str], fixed: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Column plan for open-ended metric names: ``[(column, [keys...]), ...]``.

    Columns are sorted by name.  A metric named like a fixed column gets the
    ``metric_`` prefix; names that differ only in case share one column, since
    Spark resolves column names case-insensitively (the later spelling in
    sort order wins when one entry holds several).
    """
    taken = {c.lower() for c in (*fixed, OTHER_METRICS)}
    plan: dict[str, tuple[str, list[str]]] = {}
    for m in sorted(set(metrics)):
        column = METRIC_PREFIX + m if m.lower() in taken else m
        key = column.lower()
        if key in plan:
            plan[key][1].append(m)
        else:
            plan[key] = (column, [m])
    return sorted(plan.values(), key=lambda p: p[0])


def _metric_select(m: Column, plan: list[tuple[str, list[str]]], others: bool) -> list[Column]:
    out = []
    for column, keys in plan:
        lookups = [F.try_element_at(m, F.lit(k)) for k in reversed(keys)]
        value = lookups[0] if len(lookups) == 1 else F.coalesce(*lookups)
        out.append(value.cast("double").alias(column))
    if others:
        own = [k for _, keys in plan for k in keys]
        out.append(F.map_filter(m, lambda k, v: ~k.isin(own)).cast("map<string,double>").alias(OTHER_METRICS))
    return out


def all_items(map_column: str) -> Column:
    """Every entry of every list of a ``name -> list`` map; NULL lists add none."""
    return F.flatten(F.filter(F.map_values(F.col(map_column)), lambda a: a.isNotNull()))


def diary_entries(chosen: DataFrame) -> DataFrame:
    """The day headers: one row per chosen document; ``totals`` and maps dropped."""
    return chosen.select(
        day_id(F.col("date"), F.col("user_id")).alias("id"),
        "user_id",
        "date",
        "complete",
        "water",
        "notes",
        "load_seq",
    )


def food_rows(chosen: DataFrame) -> DataFrame:
    """One raw row per food entry: day key, ``pos``, ``meal`` and the nested ``item``.

    NULL lists add nothing and do not hide the day's other meals.
    """
    per_meal = F.transform(
        F.filter(sorted_entries(F.col("meals")), lambda e: e["value"].isNotNull()),
        lambda e: F.transform(e["value"], lambda f: F.struct(e["key"].alias("meal"), f.alias("item"))),
    )
    return chosen.select(
        "user_id", "date", F.posexplode(F.flatten(per_meal)).alias("pos", "entry")
    ).select("user_id", "date", "pos", "entry.meal", "entry.item")


def exercise_rows(chosen: DataFrame) -> DataFrame:
    """One raw row per exercise entry: day key, ``pos``, ``type`` and ``item``."""
    per_type = F.transform(
        F.filter(sorted_entries(F.col("exercises")), lambda e: e["value"].isNotNull()),
        lambda e: F.transform(e["value"], lambda x: F.struct(e["key"].alias("type"), x.alias("item"))),
    )
    return chosen.select(
        "user_id", "date", F.posexplode(F.flatten(per_type)).alias("pos", "entry")
    ).select("user_id", "date", "pos", "entry.type", "entry.item")


def food_entry_items(chosen: DataFrame, metrics: Iterable[str] | None = None, others: bool = False) -> DataFrame:
    """One row per food logged, tagged with its meal; identical foods stay separate.

    The label is split into ``brand`` and ``name``; ``quantity`` text is read
    as a number (NULL when it is not a plain decimal); each metric becomes a
    column after the fixed ones.  With ``others``, the map ``other_metrics``
    holds every metric that isn't among ``metrics``.
    """
    plan = metric_columns(FOOD_METRICS if metrics is None else metrics, FOOD_FIXED)
    label = split_label(food_label(F.col("item.short_name"), F.col("item.name")))
    return (
        food_rows(chosen)
        .withColumn("label", label)
        .withColumn("nutrition", dedup_map(F.col("item.nutrition_information")))
        .select(
            *_child_key_columns(),
            "meal",
            F.col("label.brand").alias("brand"),
            F.col("label.name").alias("name"),
            parse_decimal(F.col("item.quantity")).alias("quantity"),
            F.col("item.unit").alias("unit"),
            *_metric_select(F.col("nutrition"), plan, others),
        )
    )


def exercise_entry_items(chosen: DataFrame, metrics: Iterable[str] | None = None, others: bool = False) -> DataFrame:
    """One row per exercise logged, tagged with its type.

    Names are never split.  Metric names have spaces replaced by underscores
    and the later of two colliding spellings wins.
    """
    plan = metric_columns(EXERCISE_METRICS if metrics is None else metrics, EXERCISE_FIXED)
    return (
        exercise_rows(chosen)
        .withColumn("nutrition", normalize_metric_keys(F.col("item.nutrition_information")))
        .select(
            *_child_key_columns(),
            "type",
            F.col("item.name").alias("name"),
            *_metric_select(F.col("nutrition"), plan, others),
        )
    )


def goals(chosen: DataFrame, metrics: Iterable[str] | None = None, others: bool = False) -> DataFrame:
    """Exactly one wide row of targets per chosen day, even from an empty map."""
    plan = metric_columns(GOAL_METRICS if metrics is None else metrics, GOAL_FIXED)
    return chosen.select(
        "user_id", "date", F.lit(0).alias("pos"), dedup_map(F.col("goals")).alias("g")
    ).select(*_child_key_columns(), *_metric_select(F.col("g"), plan, others))


def measurement_entry_items(chosen: DataFrame) -> DataFrame:
    """The measurement map unpivoted to ``(name, value)`` rows, by name ascending."""
    return chosen.select(
        "user_id",
        "date",
        F.posexplode(sorted_entries(dedup_map(F.col("measurements")))).alias("pos", "m"),
    ).select(*_child_key_columns(), F.col("m.key").alias("name"), F.col("m.value").alias("value"))


def stored_metrics(columns: Mapping[str, Iterable[str]]) -> dict[str, list[str]]:
    """The metrics behind the columns that ``foods``, ``exercises`` and ``goals`` of a store have."""
    out = {}
    for table, names in columns.items():
        own = [c for c in names if c not in _FIXED[table] and c not in (OTHER_METRICS, "period")]
        plain = {c: c.removeprefix(METRIC_PREFIX) for c in own}
        clashing = {f.lower() for f in (*_FIXED[table], OTHER_METRICS)}
        out[table] = [plain[c] if plain[c].lower() in clashing else c for c in own]
    return out


def discover_metrics(
    chosen: DataFrame, known: Mapping[str, Iterable[str]] | None = None, most: int = MOST_METRIC_COLUMNS
) -> dict[str, Metrics]:
    """Which metrics of a batch get a column, per table, in one Spark action.

    Those that ``known`` names for a table always do, and the fixed ones.  Of the
    others, those on most days follow until the table has ``most``; a map holds
    the rest.  So however many names a batch uses, few reach the driver.
    """
    columns = {t: sorted({*base, *(known or {}).get(t, ())}) for t, base in BASE_METRICS.items()}
    used = {
        "foods": F.flatten(F.transform(all_items("meals"), lambda f: F.map_keys(f["nutrition_information"]))),
        "exercises": F.flatten(F.transform(
            all_items("exercises"),
            lambda x: F.transform(F.map_keys(x["nutrition_information"]), lambda k: F.replace(k, F.lit(" "), F.lit("_"))),
        )),
        "goals": F.map_keys("goals"),
    }

    def tagged(table: str) -> Column:  # most documents use known names alone, so nothing is left of them
        new = F.filter(F.coalesce(used[table], F.array().cast("array<string>")), lambda k: ~k.isin(columns[table]))
        return F.transform(F.array_distinct(new), lambda k: F.struct(F.lit(table).alias("t"), k.alias("k")))

    names = chosen.select(F.explode(F.concat(*map(tagged, used))).alias("m")).select("m.t", "m.k")
    by_days = Window.partitionBy("t").orderBy(F.desc("n"), "k")
    ranked = names.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n")).withColumn("rank", F.row_number().over(by_days))
    found: dict[str, list[str]] = {t: [] for t in columns}
    for t, k in ranked.where(F.col("rank") <= most + 1).sort("t", "rank").select("t", "k").collect():
        found[t].append(k)
    room = {t: max(0, most - len(own)) for t, own in columns.items()}
    return {t: Metrics(sorted(own + found[t][: room[t]]), len(found[t]) > room[t]) for t, own in columns.items()}


def flatten_documents(chosen: DataFrame, metrics: Mapping[str, Metrics] | None = None) -> Tables:
    """All five tables of a batch of chosen documents.

    ``metrics`` are those of ``foods``, ``exercises`` and ``goals``; by default
    as :func:`discover_metrics` finds them in the batch.
    """
    metrics = metrics or discover_metrics(chosen)
    return Tables(
        days=diary_entries(chosen),
        foods=food_entry_items(chosen, *metrics["foods"]),
        exercises=exercise_entry_items(chosen, *metrics["exercises"]),
        goals=goals(chosen, *metrics["goals"]),
        measurements=measurement_entry_items(chosen),
    )


def split_food_labels(docs: DataFrame) -> DataFrame:
    """Brand and food name for every distinct ``(short_name, name)`` label pair."""
    items = docs.select(F.explode(all_items("meals")).alias("f"))
    pairs = items.select("f.short_name", "f.name").distinct()
    label = split_label(food_label(F.col("short_name"), F.col("name")))
    return pairs.select(
        "short_name", "name", label["brand"].alias("brand"), label["name"].alias("food_name")
    )


def exercise_metric_rows(chosen: DataFrame) -> DataFrame:
    """One row per exercise entry and normalised metric name: ``id, metric, value``."""
    rows = exercise_rows(chosen)
    return rows.select(
        child_id(day_id(F.col("date"), F.col("user_id")), F.col("pos")).alias("id"),
        F.explode(normalize_metric_keys(F.col("item.nutrition_information"))).alias("metric", "value"),
    )


def metric_catalog(docs: DataFrame) -> DataFrame:
    """Every raw metric name per kind of map, with how often it occurs."""
    food = F.flatten(F.transform(all_items("meals"),
                                 lambda f: F.coalesce(F.map_entries(f["nutrition_information"]), F.array())))
    exercise = F.flatten(F.transform(all_items("exercises"),
                                     lambda f: F.coalesce(F.map_entries(f["nutrition_information"]), F.array())))
    kinds = [
        ("food", food),
        ("exercise", exercise),
        ("goal", F.map_entries("goals")),
        ("total", F.map_entries("totals")),
        ("measurement", F.map_entries("measurements")),
    ]
    parts = [
        docs.select(F.lit(kind).alias("kind"), F.explode(entries).alias("e"))
        for kind, entries in kinds
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("kind", F.col("e.key").alias("metric")).agg(
        F.count(F.lit(1)).alias("n_present"), F.count("e.value").alias("n_values")
    )


def quantity_parse_report(docs: DataFrame) -> DataFrame:
    """How each distinct raw quantity text reads as a number, with its frequency."""
    items = docs.select(F.explode(all_items("meals")).alias("f"))
    return (
        items.groupBy(F.col("f.quantity").alias("quantity"))
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .select("quantity", parse_decimal(F.col("quantity")).alias("parsed"), "n_entries")
    )
