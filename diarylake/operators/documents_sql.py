"""Reference SQL (DuckDB) for the document-level queries, over ``diary_docs``.

These state what the Spark jobs must return and are used by the tests; they
are written for clarity, not for speed.
"""

from __future__ import annotations

from diarylake.schema import MEALS, NUTRIENTS

# Documents with their parsed day and first failing check.
DOCS_SQL = (
    "select *, case when regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "then cast(try_strptime(substr(date, 1, 10), '%Y-%m-%d') as date) end as day from diary_docs"
)
CHECKED_SQL = (
    "select *, case when user_id is null or user_id = '' then 'missing_user' "
    "when load_seq is null then 'missing_load_seq' when day is null then 'bad_date' end as reason "
    f"from ({DOCS_SQL})"
)
VALID_SQL = f"(select * from ({CHECKED_SQL}) where reason is null)"
CHOSEN_SQL = (
    "(select * from (select *, row_number() over (partition by user_id, day "
    "order by load_seq desc, received_at desc) as rn, count(*) over (partition by user_id, day) as n_loads "
    f"from {VALID_SQL}) where rn = 1)"
)


def _lastkey(m: str, key: str) -> str:
    """Value of ``key`` in map ``m``; a repeated key gives its last value."""
    return f"list_filter(map_entries({m}), lambda e: e.key = '{key}')[-1].value"


def _id(day: str = "day", user: str = "user_id") -> str:
    return f"strftime({day}, '%Y-%m-%d') || '/' || {user}"


VALIDATE_DOCUMENTS_SQL = (
    f"select user_id, load_seq, received_at, date, reason from ({CHECKED_SQL}) where reason is not null"
)

SELECT_DAYS_SQL = (
    f"select user_id, load_seq, received_at, day as date from {VALID_SQL} "
    "where day between date '2020-01-01' and date '2020-12-31'"
)

SELECT_MEASUREMENTS_SQL = (
    "select user_id, load_seq, date, name, value from (select user_id, load_seq, date, e.key as name, "
    "e.value as value, row_number() over (partition by r, e.key order by i desc) as k from (select user_id, "
    "load_seq, day as date, r, unnest(map_entries(measurements)) as e, "
    "generate_subscripts(map_entries(measurements), 1) as i from "
    f"(select *, row_number() over () as r from {VALID_SQL}))) where k = 1 and name in ('Weight', 'Waist')"
)

LATEST_LOAD_PER_DAY_SQL = f"select user_id, day as date, load_seq, received_at, n_loads from {CHOSEN_SQL}"

RELOAD_HISTORY_SQL = (
    f"with v as {VALID_SQL}, p as (select a.*, (select max(b.load_seq) from v b where b.user_id = a.user_id "
    "and b.day = a.day and b.received_at < a.received_at) as prior_max from v a) "
    "select user_id, day as date, count(*) as n_loads, count(distinct load_seq) as n_versions, "
    "min(received_at) as first_received, max(received_at) as last_received, max(load_seq) as winning_load_seq, "
    "count(*) filter (where load_seq < prior_max) as n_stale from p group by user_id, day"
)

FLATTEN_ENTRIES_SQL = (
    f"select {_id()} as id, user_id, day as date, complete, water, notes, load_seq from {CHOSEN_SQL}"
)

_GOAL_METRICS = ["calories", "carbohydrates", "fat", "fiber", "protein", "sodium", "sugar"]
FLATTEN_GOALS_SQL = (
    f"select {_id()} || '#0' as id, {_id()} as diary_entry, user_id, day as date, 0 as pos, "
    + ", ".join(f"{_lastkey('goals', m)} as {m}" for m in _GOAL_METRICS)
    + f" from {CHOSEN_SQL}"
)

# Distinct measurement names of each chosen document with their last value.
_MEASUREMENTS = (
    "(select user_id, day, name, value from (select user_id, day, e.key as name, e.value as value, "
    "row_number() over (partition by user_id, day, e.key order by i desc) as k from (select user_id, day, "
    "unnest(map_entries(measurements)) as e, generate_subscripts(map_entries(measurements), 1) as i "
    f"from {CHOSEN_SQL})) where k = 1)"
)

FLATTEN_MEASUREMENTS_SQL = (
    f"select {_id()} || '#' || cast(pos as varchar) as id, {_id()} as diary_entry, user_id, day as date, "
    "cast(pos as integer) as pos, name, value from (select user_id, day, name, value, "
    f"row_number() over (partition by user_id, day order by name) - 1 as pos from {_MEASUREMENTS})"
)


def _last(m: str, name: str) -> str:
    """Value of the last key of map ``m`` that reads ``name`` once spaces become underscores."""
    return f"list_filter(map_entries({m}), lambda e: replace(e.key, ' ', '_') = '{name}')[-1].value"


_EXERCISE_ENTRIES = (
    "(select user_id, day, type, item, cast(row_number() over (partition by user_id, day order by type, ti, idx) "
    "- 1 as integer) as pos from (select user_id, day, type, ti, unnest(lst) as item, "
    "generate_subscripts(lst, 1) as idx from (select user_id, day, t.key as type, t.value as lst, ti from "
    "(select user_id, day, unnest(map_entries(exercises)) as t, generate_subscripts(map_entries(exercises), 1) "
    f"as ti from {CHOSEN_SQL})) where lst is not null))"
)

FLATTEN_EXERCISES_SQL = (
    f"select {_id()} || '#' || cast(pos as varchar) as id, {_id()} as diary_entry, user_id, day as date, pos, "
    "type, item.name as name, "
    + ", ".join(
        f"{_last('item.nutrition_information', m)} as {m}"
        for m in ["calories_burned", "minutes", "reps", "sets", "weight_per_set"]
    )
    + f" from {_EXERCISE_ENTRIES}"
)

NORMALIZE_EXERCISE_METRIC_KEYS_SQL = (
    "select id, metric, value from (select id, metric, value, row_number() over (partition by id, metric "
    "order by mi desc) as rn from (select id, replace(m.key, ' ', '_') as metric, m.value as value, mi from ("
    f"select {_id()} || '#' || cast(pos as varchar) as id, unnest(map_entries(item.nutrition_information)) as m, "
    f"generate_subscripts(map_entries(item.nutrition_information), 1) as mi from {_EXERCISE_ENTRIES}))) "
    "where rn = 1"
)

_ALL_FOODS = "(select unnest(flatten(map_values(meals))) as f from diary_docs)"
_ALL_EXERCISES = "(select unnest(flatten(map_values(exercises))) as f from diary_docs)"

METRIC_CATALOG_SQL = (
    "select kind, metric, count(*) as n_present, count(v) as n_values from ("
    "select 'food' as kind, e.key as metric, e.value as v from "
    f"(select unnest(map_entries(f.nutrition_information)) as e from {_ALL_FOODS}) "
    "union all select 'exercise', e.key, e.value from "
    f"(select unnest(map_entries(f.nutrition_information)) as e from {_ALL_EXERCISES}) "
    "union all select 'goal', e.key, e.value from (select unnest(map_entries(goals)) as e from diary_docs) "
    "union all select 'total', e.key, e.value from (select unnest(map_entries(totals)) as e from diary_docs) "
    "union all select 'measurement', e.key, e.value from "
    "(select unnest(map_entries(measurements)) as e from diary_docs)) group by kind, metric"
)

QUANTITY_PARSE_REPORT_SQL = (
    "select quantity, case when regexp_matches(quantity, "
    "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
    "then cast(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') as double) end as parsed, "
    f"count(*) as n_entries from (select f.quantity as quantity from {_ALL_FOODS}) group by quantity"
)

_LABEL = (
    "case when short_name is null or short_name = '' then (case when strpos(name, ', ') > 0 "
    "then substr(name, 1, strpos(name, ', ') - 1) else name end) else short_name end"
)
SPLIT_FOOD_LABELS_SQL = (
    "select short_name, name, case when strpos(label, ' - ') > 0 then substr(label, 1, strpos(label, ' - ') - 1) "
    "end as brand, case when strpos(label, ' - ') > 0 then substr(label, strpos(label, ' - ') + 3) else label end "
    f"as food_name from (select distinct short_name, name, {_LABEL} as label from "
    f"(select f.short_name as short_name, f.name as name from {_ALL_FOODS}))"
)

STREAM_LATE_LOADS_SQL = (
    "select user_id, day as date, load_seq, received_at, days_late from (select *, "
    "cast(date_diff('day', day, cast(epoch_ms(cast(floor(epoch_ms(received_at) / 86400000) * 86400000 as bigint)) "
    f"as date)) as integer) as days_late from {VALID_SQL}) where days_late > 30"
)

STREAM_USER_ACTIVITY_SQL = (
    "select user_id, count(*) as n_loads, count(distinct day) as n_days, max(received_at) as last_received "
    f"from {VALID_SQL} group by user_id"
)

STREAM_REJECT_COUNTS_SQL = (
    "select to_timestamp(floor(epoch(received_at) / 3600) * 3600) as hour, reason, count(*) as n_rejected "
    f"from ({CHECKED_SQL}) where reason is not null group by 1, 2"
)

_FOOD_ITEMS = "flatten(map_values(meals))"
_EX_ITEMS = "flatten(map_values(exercises))"
_BURNED = f"list_sum(list_transform({_EX_ITEMS}, lambda x: {_last('x.nutrition_information', 'calories_burned')}))"
_MINUTES = f"list_sum(list_transform({_EX_ITEMS}, lambda x: {_last('x.nutrition_information', 'minutes')}))"

STREAM_DAILY_TOTALS_SQL = (
    "select user_id, day as date, load_seq, "
    f"list_sum(list_transform({_FOOD_ITEMS}, lambda f: {_lastkey('f.nutrition_information', 'calories')})) as total_calories, "
    f"{_BURNED} as total_calories_burned from {CHOSEN_SQL}"
)


def _meal_items(meal: str) -> str:
    return f"flatten(list_transform(list_filter(map_entries(meals), lambda e: e.key = '{meal}'), lambda e: e.value))"


DAILY_FROM_DOCUMENTS_SQL = (
    "select user_id, day as date, complete, water, notes, "
    + ", ".join(
        f"list_sum(list_transform({_meal_items(m)}, lambda f: {_lastkey('f.nutrition_information', n)})) as {m}_{n}"
        for m in MEALS for n in NUTRIENTS
    )
    + ", "
    + ", ".join(
        f"list_sum(list_transform({_FOOD_ITEMS}, lambda f: {_lastkey('f.nutrition_information', n)})) as total_{n}" for n in NUTRIENTS
    )
    + ", "
    + ", ".join(f"{_lastkey('goals', n)} as goal_{n}" for n in NUTRIENTS)
    + f", {_lastkey('measurements', 'Weight')} as weight, {_MINUTES} as total_exercise_minutes, "
    f"{_BURNED} as total_calories_burned from {CHOSEN_SQL}"
)

# Winning days of a batch against the store: new days, or a load_seq at least the stored one.
_WINNERS = (
    f"(select c.* from {CHOSEN_SQL} c left join stored_days s on s.user_id = c.user_id and s.date = c.day "
    "where s.id is null or c.load_seq >= s.load_seq)"
)

INGEST_DOCUMENTS_SQL = (
    "select s.id, s.user_id, s.date, s.complete, s.water, s.notes, s.load_seq from stored_days s "
    f"where not exists (select 1 from {_WINNERS} w where w.user_id = s.user_id and w.day = s.date) "
    f"union all select {_id()} as id, user_id, day as date, complete, water, notes, load_seq from {_WINNERS}"
)

REBUILD_STORE_SQL = (
    f"select {_id()} as id, user_id, day as date, load_seq, "
    "cast(coalesce(len(flatten(map_values(meals))), 0) as integer) as n_foods, "
    "cast(coalesce(len(flatten(map_values(exercises))), 0) as integer) as n_exercises, "
    "cast(coalesce(len(list_distinct(list_transform(map_entries(measurements), lambda e: e.key))), 0) as integer) "
    "as n_measurements, true as has_goals "
    f"from {CHOSEN_SQL}"
)


# --- the store after loading the batch --------------------------------------
# CTEs after_days, after_foods, after_exercises, after_goals and
# after_measurements: every stored row not of a winning day, plus the winning
# documents flattened.

_FOOD_METRICS = ["calories", "carbohydrates", "fat", "fiber", "protein", "sodium", "sugar"]
_QUANTITY = (
    "case when regexp_matches(f.quantity, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
    "then cast(regexp_replace(f.quantity, '^\\s+|\\s+$', '', 'g') as double) end"
)
_FOOD_LABEL = (
    "case when f.short_name is null or f.short_name = '' then (case when strpos(f.name, ', ') > 0 "
    "then substr(f.name, 1, strpos(f.name, ', ') - 1) else f.name end) else f.short_name end"
)

AFTER_LOAD_CTES = (
    f"with w as (select *, {_id()} as wid from {_WINNERS}), "
    "after_days as (select id, user_id, date, complete, water, notes, load_seq from stored_days s "
    "where not exists (select 1 from w where w.user_id = s.user_id and w.day = s.date) "
    "union all select wid, user_id, day, complete, water, notes, load_seq from w), "
    "wf as (select wid, user_id, day, meal, f, cast(row_number() over (partition by wid order by meal, mi, fi) - 1 "
    "as integer) as pos from (select wid, user_id, day, meal, mi, unnest(lst) as f, generate_subscripts(lst, 1) as fi "
    "from (select wid, user_id, day, e.key as meal, e.value as lst, mi from (select wid, user_id, day, "
    "unnest(map_entries(meals)) as e, generate_subscripts(map_entries(meals), 1) as mi from w)) "
    "where lst is not null)), "
    "wl as (select *, " + _FOOD_LABEL + " as label from wf), "
    "after_foods as (select id, diary_entry, user_id, date, pos, meal, brand, name, quantity, unit, "
    + ", ".join(_FOOD_METRICS)
    + " from stored_foods where diary_entry not in (select wid from w) union all "
    "select wid || '#' || cast(pos as varchar), wid, user_id, day, pos, meal, "
    "case when strpos(label, ' - ') > 0 then substr(label, 1, strpos(label, ' - ') - 1) end, "
    "case when strpos(label, ' - ') > 0 then substr(label, strpos(label, ' - ') + 3) else label end, "
    f"{_QUANTITY}, f.unit, "
    + ", ".join(_lastkey("f.nutrition_information", m) for m in _FOOD_METRICS)
    + " from wl), "
    "wx as (select * from " + _EXERCISE_ENTRIES.replace(CHOSEN_SQL, "w") + "), "
    "after_exercises as (select id, diary_entry, user_id, date, pos, type, name, calories_burned, minutes "
    "from stored_exercises where diary_entry not in (select wid from w) union all "
    f"select {_id()} || '#' || cast(pos as varchar), {_id()}, user_id, day, pos, type, item.name, "
    f"{_last('item.nutrition_information', 'calories_burned')}, {_last('item.nutrition_information', 'minutes')} "
    "from wx), "
    "after_goals as (select id, diary_entry, user_id, date, pos, " + ", ".join(_FOOD_METRICS)
    + " from stored_goals where diary_entry not in (select wid from w) union all "
    "select wid || '#0', wid, user_id, day, 0, " + ", ".join(_lastkey("goals", m) for m in _FOOD_METRICS)
    + " from w), "
    "wm as (select * from " + _MEASUREMENTS.replace(CHOSEN_SQL, "w") + "), "
    "after_measurements as (select id, diary_entry, user_id, date, pos, name, value from stored_measurements "
    "where diary_entry not in (select wid from w) union all "
    f"select {_id()} || '#' || cast(pos as varchar), {_id()}, user_id, day, cast(pos as integer), name, value "
    "from (select *, row_number() over (partition by user_id, day order by name) - 1 as pos from wm)) "
)

REPLACE_DAYS_SQL = AFTER_LOAD_CTES + "select * from after_foods"


def _after_daily_sql() -> str:
    from diarylake.operators.summary import daily_summary_sql

    return AFTER_LOAD_CTES + daily_summary_sql(
        "after_days", "after_foods", "after_exercises", "after_goals", "after_measurements"
    )


def _after_postings_sql() -> str:
    from diarylake.operators.search import build_text_index_sql

    return AFTER_LOAD_CTES + build_text_index_sql({
        "stored_days": "after_days", "stored_foods": "after_foods", "stored_exercises": "after_exercises",
        "stored_measurements": "after_measurements",
    })


DAILY_INCREMENTAL_SQL = _after_daily_sql()
UPDATE_TEXT_INDEX_SQL = _after_postings_sql()
