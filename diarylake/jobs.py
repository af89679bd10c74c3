"""Ready-to-run jobs: each takes a SparkSession and a data folder.

The data folder holds the landing tables (``diary_docs.parquet``,
``doc_lines.parquet``) and a flat snapshot of the store
(``stored_days.parquet`` ... ``stored_measurements.parquet``).  Each job reads
what it needs, runs the library's operators over the whole tables and returns
a DataFrame; jobs that write (store, index, streams) write below the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diarylake.functions.dates import parse_day, period_of
from diarylake.operators import documents as docs_ops
from diarylake.operators import flatten as flat
from diarylake.operators import summary
from diarylake.sources.landing import read_doc_lines, read_documents_table, read_flat_tables
from diarylake.operators import approx as approx_ops
from diarylake.operators import changes, habits, meals, merge, nest, patterns, search, weights
from diarylake.plans import accounts
from diarylake.plans import ingest as ingest_plan
from diarylake.plans import landing
from diarylake.plans.views import register_views as _register
from diarylake.schema import (
    ARRIVED_DOC_SCHEMA, CHILD_MEMBERS, FOOD_FIXED, FOOD_METRICS, NUTRIENTS, STORE_FILE_NAMES, VIEW_NAMES,
)
from diarylake.session import work_folder
from diarylake.sources.lines import checked_lines, documents_from_lines, parse_lines, parse_report, route_lines
from diarylake.sources.store import Store
from diarylake.streaming import jobs as streams
from diarylake.streaming.sinks import BatchLog

# Parameters of the standard runs of the selection jobs.
SELECT_START = "2020-01-01"
SELECT_END = "2020-12-31"
SELECT_MEASUREMENTS = ["Weight", "Waist"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents_table(spark, os.path.join(data_dir, "diary_docs.parquet"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_doc_lines(spark, os.path.join(data_dir, "doc_lines.parquet"))


def _store(spark: SparkSession, data_dir: str):
    return read_flat_tables(spark, data_dir)


def _chosen(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest valid load of each day, with the given document columns or all."""
    return docs_ops.chosen_documents(_docs(spark, data_dir), columns or None)


# --- documents -------------------------------------------------------------

def validate_documents(spark, data_dir):
    """Rejected documents with the first failing check."""
    return docs_ops.validate_documents(_docs(spark, data_dir))


def select_days(spark, data_dir):
    """Valid documents of every user dated in 2020."""
    out = docs_ops.select_days(_docs(spark, data_dir), None, SELECT_START, SELECT_END)
    return out.select("user_id", "load_seq", "received_at", "date")


def select_measurements(spark, data_dir):
    """Weight and Waist measurements of every valid document."""
    return docs_ops.measurement_rows(_docs(spark, data_dir), SELECT_MEASUREMENTS)


def latest_load_per_day(spark, data_dir):
    """The winning load of each day and how often the day was loaded."""
    return docs_ops.latest_load_keys(docs_ops.valid_documents(_docs(spark, data_dir)))


def reload_history(spark, data_dir):
    """Per day: loads, versions, arrival span, winner and stale arrivals."""
    return docs_ops.reload_history(_docs(spark, data_dir))


def metric_catalog(spark, data_dir):
    """Every raw metric name per kind of map, with its frequency."""
    return flat.metric_catalog(_docs(spark, data_dir))


def quantity_parse_report(spark, data_dir):
    """How each raw quantity text reads as a number."""
    return flat.quantity_parse_report(_docs(spark, data_dir))


def split_food_labels(spark, data_dir):
    """Brand and food name of every distinct label pair."""
    return flat.split_food_labels(_docs(spark, data_dir))


# --- flattening ------------------------------------------------------------

def flatten_entries(spark, data_dir):
    """Day headers of the chosen documents."""
    return flat.diary_entries(_chosen(spark, data_dir, "complete", "water", "notes", "load_seq"))


def flatten_exercises(spark, data_dir):
    """Exercise rows of the chosen documents with normalised metric columns."""
    return flat.exercise_entry_items(_chosen(spark, data_dir, "exercises"))


def flatten_goals(spark, data_dir):
    """One goals row per chosen document."""
    return flat.goals(_chosen(spark, data_dir, "goals"))


def flatten_measurements(spark, data_dir):
    """Measurement rows of the chosen documents."""
    return flat.measurement_entry_items(_chosen(spark, data_dir, "measurements"))


def normalize_exercise_metric_keys(spark, data_dir):
    """Normalised exercise metric names and values per entry."""
    return flat.exercise_metric_rows(_chosen(spark, data_dir, "exercises"))


def widen_food_metrics(spark, data_dir):
    """Food rows with one column per metric name found in the batch, rare names in a map if there are very many."""
    folder = work_folder(spark, "chosen-meals")  # read twice: for the names, then for the rows
    none = {c: F.lit(None).cast(ARRIVED_DOC_SCHEMA[c].dataType) for c in ("exercises", "goals")}
    _chosen(spark, data_dir, "meals").drop("n_loads").write.parquet(folder)
    chosen = spark.read.parquet(folder)
    found = flat.discover_metrics(chosen.withColumns(none))
    return flat.food_entry_items(chosen, *found["foods"])


# --- summaries over the store ---------------------------------------------

def daily_summary(spark, data_dir):
    """The daily summary over the store, published as the SQL view ``daily``."""
    _register(spark, _store(spark, data_dir))
    return spark.table("daily")


def day_gap_fill(spark, data_dir):
    """The daily summary without gaps in the calendar."""
    return summary.fill_day_gaps(_store(spark, data_dir))


def meal_nutrients(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.meal_nutrients(t.foods, t.days)


def total_nutrients(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.total_nutrients(t.foods, t.days)


def daily_weight(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.daily_weight(t.measurements, t.days)


def exercise_totals(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.exercise_totals(t.exercises, t.days)


def daily_goals(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.daily_goals(t.days, t.goals)


def net_calories(spark, data_dir):
    return summary.net_calories(_store(spark, data_dir))


def attach_day(spark, data_dir):
    t = _store(spark, data_dir)
    return summary.attach_day(t.foods, t.days).select("id", "diary_entry", "user_id", "date")


def daily_from_documents(spark, data_dir):
    """The daily summary computed straight from the latest valid documents.

    Every load is summarised before each day's latest is chosen, so that only summaries move.
    """
    valid = docs_ops.valid_documents(_docs(spark, data_dir))
    loads = summary.daily_from_documents(valid.withColumn("load", docs_ops.load_order(valid.columns)), "load")
    values = F.struct(*[c for c in summary.DAILY_COLUMNS if c not in ("user_id", "date")])
    return loads.groupBy("user_id", "date").agg(F.max_by(values, "load").alias("day")).select("user_id", "date", "day.*")


# --- store maintenance -------------------------------------------------------

STORED_FOOD_COLUMNS = FOOD_FIXED + FOOD_METRICS


def _incoming(spark, data_dir):
    return merge.incoming_days(docs_ops.latest_load_keys(docs_ops.valid_documents(_docs(spark, data_dir))))


def find_existing_days(spark, data_dir):
    """Stored days that the incoming batch loads again."""
    return merge.find_existing_days(_store(spark, data_dir).days, _incoming(spark, data_dir))


def delete_days(spark, data_dir):
    """The store without the days the batch loads again; returns the measurements."""
    t = _store(spark, data_dir)
    ids = merge.find_existing_days(t.days, _incoming(spark, data_dir)).select("id")
    store = Store.open(spark, work_folder(spark, "delete-days"))
    ingest_plan.write_tables(store, merge.delete_days(t, ids), index=False, summary=False)
    return store.read("measurements").select(*t.measurements.columns)


def affected_periods(spark, data_dir):
    """Months the batch rewrites and how many of their days are stored."""
    return merge.affected_periods(_store(spark, data_dir).days, _incoming(spark, data_dir))


def audit_foreign_keys(spark, data_dir):
    """Child rows whose day does not exist."""
    return merge.audit_foreign_keys(_store(spark, data_dir), {m: STORE_FILE_NAMES[m] for m in STORE_FILE_NAMES})


def _snapshot_store(spark, data_dir, name, index=False, summary=False) -> Store:
    """A new store whose base version is the folder's flat snapshot (not copied)."""
    store = Store.open(spark, work_folder(spark, name))
    paths = {m: os.path.join(data_dir, f"{f}.parquet") for m, f in STORE_FILE_NAMES.items()}
    ingest_plan.adopt_tables(store, paths, index=index, summary=summary)
    return store


def write_store_tables(spark, data_dir):
    """Write the five tables by month and read them back; returns the food table."""
    store = Store.open(spark, work_folder(spark, "write-store"))
    tables = _store(spark, data_dir)
    for member in CHILD_MEMBERS:  # by each row's own date, where it has one
        own = F.coalesce(period_of(F.col("date")), F.substring("diary_entry", 1, 7))
        tables = tables.replace(**{member: getattr(tables, member).withColumn("period", own)})
    ingest_plan.write_tables(store, tables, index=False, summary=False)
    for member in ingest_plan.MEMBERS:
        store.read(member).write.format("noop").mode("overwrite").save()
    return store.read("foods", keep_period=True)


def purge_orphans(spark, data_dir):
    """Rewrite the child tables without orphans; row counts before and after."""
    snapshot = _store(spark, data_dir)
    store = Store.open(spark, work_folder(spark, "purge"))
    ingest_plan.write_tables(store, snapshot, index=False, summary=False)
    cleaned = merge.purge_orphans(ingest_plan.store_tables(store))
    store.write({m: getattr(cleaned, m) for m in merge.CHILD_MEMBERS}, None, ingest_plan.FIXED_COLUMNS)
    parts = []
    for member in merge.CHILD_MEMBERS:
        before = getattr(snapshot, member).agg(F.count(F.lit(1)).alias("rows_before"))
        after = store.read(member).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.crossJoin(after).select(F.lit(STORE_FILE_NAMES[member]).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_documents(spark, data_dir):
    """Load the document batch into a copy of the store; returns the headers."""
    store = _snapshot_store(spark, data_dir, "ingest", index=True, summary=True)
    ingest_plan.load(store, _docs(spark, data_dir))
    return store.read("days")


def replace_days(spark, data_dir):
    """Upsert the batch's days into a copy of the store; returns the food table."""
    store = _snapshot_store(spark, data_dir, "replace", index=True, summary=True)
    ingest_plan.load(store, _docs(spark, data_dir))
    foods = store.read("foods")
    return foods.select(*[c for c in STORED_FOOD_COLUMNS])


def rebuild_store(spark, data_dir):
    """Build a new store from every document; per day, what it holds."""
    store = Store.open(spark, work_folder(spark, "rebuild"))
    ingest_plan.load(store, _docs(spark, data_dir), publish=False)
    t = ingest_plan.store_tables(store)

    def counted(df, name):
        return df.groupBy("diary_entry").agg(F.count(F.lit(1)).cast("int").alias(name))

    out = (
        t.days.withColumnRenamed("id", "diary_entry")
        .join(counted(t.foods, "n_foods"), "diary_entry", "left")
        .join(counted(t.exercises, "n_exercises"), "diary_entry", "left")
        .join(counted(t.measurements, "n_measurements"), "diary_entry", "left")
        .join(counted(t.goals, "n_goals"), "diary_entry", "left")
    )
    return out.select(
        F.col("diary_entry").alias("id"), "user_id", "date", "load_seq",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["n_foods", "n_exercises", "n_measurements"]],
        (F.coalesce(F.col("n_goals"), F.lit(0)) > 0).alias("has_goals"),
    )


def build_text_index(spark, data_dir):
    """Postings over the five text columns, stored by month and read back."""
    store = _snapshot_store(spark, data_dir, "index", index=True)
    return store.read("postings").select(*search.POSTING_COLUMNS)


def update_text_index(spark, data_dir):
    """Postings kept in step through a batch load."""
    store = _snapshot_store(spark, data_dir, "index-update", index=True, summary=False)
    ingest_plan.load(store, _docs(spark, data_dir), summary=False, publish=False)
    return store.read("postings").select(*search.POSTING_COLUMNS)


def daily_incremental(spark, data_dir):
    """The stored daily summary refreshed for the days a batch changed."""
    store = _snapshot_store(spark, data_dir, "daily", index=False, summary=True)
    ingest_plan.load(store, _docs(spark, data_dir), index=False, publish=False)
    return store.read("daily").select(*summary.DAILY_COLUMNS)


# Measurement names the one-day command keeps.
ONE_DAY_MEASUREMENTS = ["Weight"]


def load_one_day(spark, data_dir):
    """Load one user's newest valid day (keeping Weight only) and return its summary."""
    docs = _docs(spark, data_dir)
    newest = docs_ops.valid_documents(docs).agg(
        F.max_by(F.struct("user_id", "date"), F.col("load_seq")).alias("d")
    ).first()["d"]
    if newest is None:
        return summary.daily(_store(spark, data_dir)).limit(0)
    user, day = newest["user_id"], newest["date"]
    store = _snapshot_store(spark, data_dir, "one-day")
    return ingest_plan.load_day(store, docs, user, day, ONE_DAY_MEASUREMENTS, index=False, summary=False)


REGISTER_VIEWS_SQL = " union all ".join(
    f"select '{view}' as view_name, count(*) as row_count from {STORE_FILE_NAMES[member]}"
    for member, view in VIEW_NAMES.items()
) + " union all select 'daily' as view_name, count(*) as row_count from stored_days"

WRITE_STORE_TABLES_SQL = (
    "select *, coalesce(strftime(date, '%Y-%m'), substr(diary_entry, 1, 7)) as period from stored_foods"
)


def register_views(spark, data_dir):
    """Publish the tables and daily to SQL; rows a count over each returns."""
    names = _register(spark, _store(spark, data_dir))
    parts = [spark.sql(f"select '{n}' as view_name, count(*) as row_count from {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_documents(spark, data_dir):
    """Write one JSON document per stored day and read the folder back."""
    folder = work_folder(spark, "export")
    nest.assemble_documents(_store(spark, data_dir), keep_null_measurements=True).write.mode(
        "errorifexists"
    ).json(folder)
    lines = spark.read.text(folder).select(
        F.lit(folder).alias("source_file"), F.lit(0).cast("long").alias("line_no"),
        F.current_timestamp().alias("received_at"), F.col("value").alias("body"),
    )
    back = documents_from_lines(parse_lines(lines))
    return back.select(
        "user_id",
        "date",
        "load_seq",
        F.array_sort(F.map_keys("meals")).alias("meal_keys"),
        F.coalesce(F.size(flat.all_items("meals")), F.lit(0)).cast("int").alias("n_foods"),
        F.coalesce(F.size(flat.all_items("exercises")), F.lit(0)).cast("int").alias("n_exercises"),
        F.coalesce(F.size(F.map_keys("measurements")), F.lit(0)).cast("int").alias("n_measurements"),
        F.try_element_at("goals", F.lit("calories")).alias("goal_calories"),
    )


def parse_doc_lines(spark, data_dir):
    """Landing lines parsed with the document schema; malformed lines quarantined.

    Malformed lines go to a quarantine folder and well-formed ones are handed
    on as documents; the result reports every line.
    """
    folder = work_folder(spark, "checked-lines")
    checked_lines(_lines(spark, data_dir)).write.parquet(folder)
    lines = spark.read.parquet(folder)
    documents = route_lines(lines, work_folder(spark, "quarantine"))
    documents.write.mode("errorifexists").parquet(work_folder(spark, "landing"))
    return parse_report(lines)


def load_landing_files(spark, data_dir):
    """Load all landing lines into a copy of the store; per line, what became of it."""
    store = _snapshot_store(spark, data_dir, "landing-files", index=True, summary=True)
    return landing.load_landing_files(store, _lines(spark, data_dir))


def nest_meals(spark, data_dir):
    return nest.nest_meals(_store(spark, data_dir).foods)


def nest_exercises(spark, data_dir):
    return nest.nest_exercises(_store(spark, data_dir).exercises)


def assemble_documents(spark, data_dir):
    return nest.assemble_documents(_store(spark, data_dir))


# --- search ------------------------------------------------------------------

SEARCH_ALL_TERMS = ["oat", "milk"]
SEARCH_ANY_TERMS = ["rowing", "swimming", "jump"]
SEARCH_PHRASE = "peanut butter"
SEARCH_PREFIX = "mar"
SEARCH_DIARY_TERMS = ["Spinach", "walking"]


def search_all_terms(spark, data_dir):
    foods = _store(spark, data_dir).foods
    return search.with_all_terms(foods, ["brand", "name"], SEARCH_ALL_TERMS).select("id", "brand", "name")


def search_any_term(spark, data_dir):
    ex = _store(spark, data_dir).exercises
    return search.with_any_term(ex, ["name"], SEARCH_ANY_TERMS).select("id", "type", "name", "n_matched")


def search_phrase(spark, data_dir):
    foods = _store(spark, data_dir).foods
    return search.with_phrase(foods, "name", SEARCH_PHRASE).select("id", "brand", "name")


def search_prefix(spark, data_dir):
    days = _store(spark, data_dir).days
    return search.with_prefix(days, ["notes"], SEARCH_PREFIX).select("id", "user_id", "date", "n_tokens")


def search_diary(spark, data_dir):
    """Days on which spinach and walking both occur, answered from the stored postings."""
    store = _snapshot_store(spark, data_dir, "diary-search", index=True)
    return search.search_diary(store.read("postings"), SEARCH_DIARY_TERMS)


def token_frequencies(spark, data_dir):
    return search.token_frequencies(search.table_tokens(_store(spark, data_dir)))


def food_name_canonical(spark, data_dir):
    return habits.food_name_canonical(_store(spark, data_dir).foods)


# --- meals and versions ------------------------------------------------------

def foods_eaten_together(spark, data_dir):
    """Pairs of foods that share a meal, and how much more often than chance."""
    t = _store(spark, data_dir)
    return meals.foods_eaten_together(t.foods, t.days)


def usual_meals(spark, data_dir):
    """Sets of foods that a user has eaten together more than once."""
    t = _store(spark, data_dir)
    return meals.usual_meals(t.foods, t.days)


def food_facts(spark, data_dir):
    """Typical nutrients of one unit of every food."""
    return meals.food_facts(_store(spark, data_dir).foods, NUTRIENTS)


def day_changes(spark, data_dir):
    """What each further load of a day added, removed and edited."""
    return changes.day_changes(_docs(spark, data_dir))


def audit_totals(spark, data_dir):
    """The service's totals of each day beside the sums of its foods."""
    return changes.audit_totals(_docs(spark, data_dir))


def verify_store(spark, data_dir):
    """How every stored day compares with the latest document of that day."""
    t = _store(spark, data_dir)
    return changes.verify_store(_docs(spark, data_dir), t.days, t.foods)


def erase_account(spark, data_dir):
    """Erase the account with most stored days from a copy of all tables; per table, what went and what stayed."""
    tables, docs, lines = _store(spark, data_dir), _docs(spark, data_dir), _lines(spark, data_dir)
    user_id = tables.days.groupBy("user_id").count().sort(F.desc("count"), "user_id").first()
    user_id = user_id["user_id"] if user_id else ""
    store = Store.open(spark, work_folder(spark, "erase-account"))
    ingest_plan.write_tables(store, tables)
    names = F.create_map(*[F.lit(x) for pair in STORE_FILE_NAMES.items() for x in pair])
    erased = accounts.erase_from_store(store, user_id).withColumn("table_name", F.try_element_at(names, F.col("table_name")))
    out = erased.where("table_name is not null").select("table_name", "n_removed", "n_left")
    for name, rows, kept in (
        ("diary_docs", docs, accounts.without_account(docs, user_id)), ("doc_lines", lines, accounts.lines_without_account(lines, user_id))
    ):
        folder = work_folder(spark, name)
        kept.write.parquet(folder)
        left = spark.read.parquet(folder).count()
        out = out.unionByName(spark.createDataFrame([(name, rows.count() - left, left)], out.schema))
    return out


# --- analytics ---------------------------------------------------------------

def top_foods_per_user(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.top_foods_per_user(t.foods, t.days)


def weight_trend_7d(spark, data_dir):
    t = _store(spark, data_dir)
    return weights.weight_trend_7d(t.measurements, t.days)


def weight_asof(spark, data_dir):
    t = _store(spark, data_dir)
    return weights.weight_asof(t.measurements, t.days)


def intake_between_weighings(spark, data_dir):
    """Changes in weight beside the calories eaten and burned in between."""
    return weights.intake_between_weighings(_store(spark, data_dir))


def weight_change(spark, data_dir):
    t = _store(spark, data_dir)
    return weights.weight_change(t.measurements, t.days)


def weight_trend_fit(spark, data_dir):
    t = _store(spark, data_dir)
    return weights.weight_trend_fit(t.measurements, t.days)


def logging_streaks(spark, data_dir):
    return habits.logging_streaks(_store(spark, data_dir).days)


def missing_days(spark, data_dir):
    return habits.missing_days(_store(spark, data_dir).days)


def exercise_type_summary(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.exercise_type_summary(t.exercises, t.days)


def latest_measurements(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.latest_measurements(t.measurements, t.days)


def goal_adherence(spark, data_dir):
    return habits.goal_adherence(_store(spark, data_dir))


def weekly_nutrients(spark, data_dir):
    return habits.weekly_nutrients(_store(spark, data_dir))


def monthly_water(spark, data_dir):
    return habits.monthly_water(_store(spark, data_dir).days)


def meal_calorie_share(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.meal_calorie_share(t.foods, t.days)


def user_nutrient_profile(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.user_nutrient_profile(t.foods, t.days)


def calorie_outliers(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.calorie_outliers(t.foods, t.days)


def top_brands(spark, data_dir):
    t = _store(spark, data_dir)
    return habits.top_brands(t.foods, t.days)


def approx_calorie_quantiles(spark, data_dir):
    t = _store(spark, data_dir)
    return approx_ops.approx_calorie_quantiles(t.foods, t.days)


def approx_distinct_foods(spark, data_dir):
    t = _store(spark, data_dir)
    return approx_ops.approx_distinct_foods(t.foods, t.days)


def approx_top_foods(spark, data_dir):
    return approx_ops.approx_top_foods(_store(spark, data_dir).foods)


# --- streams -----------------------------------------------------------------
# The landing folder is read as a stream; each Parquet file that lands is
# new input.  Each job runs until the available input is consumed and
# returns the result read back from its output log.

def _doc_stream(spark, data_dir):
    return streams.document_stream(spark, data_dir, glob="diary_docs.parquet")


def stream_daily_totals(spark, data_dir):
    """Per-day calorie totals of each day's latest load, kept by a stream."""
    work = work_folder(spark, "stream-daily")
    out = BatchLog(spark, f"{work}/out")
    streams.stream_daily_totals(_doc_stream(spark, data_dir), out, f"{work}/checkpoint")
    latest = out.latest(["user_id", "date"])
    if latest is None:
        return spark.createDataFrame(
            [], "user_id string, date date, load_seq bigint, total_calories double, total_calories_burned double"
        )
    return latest.select("user_id", "date", "load_seq", "total_calories", "total_calories_burned")


def stream_reject_counts(spark, data_dir):
    """Rejected documents per UTC arrival hour and reason, counted by a stream."""
    work = work_folder(spark, "stream-rejects")
    out = BatchLog(spark, f"{work}/out")
    streams.stream_reject_counts(_doc_stream(spark, data_dir), out, f"{work}/checkpoint")
    latest = out.latest(["hour", "reason"])
    if latest is None:
        return spark.createDataFrame([], "hour timestamp, reason string, n_rejected bigint")
    return latest.select("hour", "reason", "n_rejected")


def stream_late_loads(spark, data_dir):
    """Documents arriving more than thirty days after their day, from a stream."""
    work = work_folder(spark, "stream-late")
    out = BatchLog(spark, f"{work}/out")
    streams.stream_late_loads(_doc_stream(spark, data_dir), out, f"{work}/checkpoint")
    rows = out.read()
    if rows is None:
        return spark.createDataFrame([], "user_id string, date date, load_seq bigint, received_at timestamp, days_late int")
    return rows.select("user_id", "date", "load_seq", "received_at", "days_late")


def stream_user_activity(spark, data_dir):
    """Loads, distinct days and last arrival per user, from a stream."""
    work = work_folder(spark, "stream-users")
    out = BatchLog(spark, f"{work}/out")
    streams.stream_user_days(_doc_stream(spark, data_dir), out, f"{work}/checkpoint")
    per_day = out.latest(["user_id", "date"])
    if per_day is None:
        return spark.createDataFrame([], "user_id string, n_loads bigint, n_days bigint, last_received timestamp")
    return streams.user_activity(per_day)


def stream_parse_lines(spark, data_dir):
    """Landing lines parsed by a stream; malformed lines quarantined."""
    work = work_folder(spark, "stream-lines")
    out = BatchLog(spark, f"{work}/out")
    quarantine = BatchLog(spark, f"{work}/quarantine")
    stream = streams.line_stream(spark, data_dir, glob="doc_lines.parquet")
    streams.stream_parse_lines(stream, out, quarantine, f"{work}/checkpoint")
    rows = out.read()
    if rows is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, malformed boolean, user_id string, "
                                         "load_seq bigint, date string, n_foods int")
    return rows.select("source_file", "line_no", "malformed", "user_id", "load_seq", "date", "n_foods")


def ingest_stream(spark, data_dir):
    """Documents streamed into a copy of the store; returns the headers."""
    store = _snapshot_store(spark, data_dir, "stream-ingest", index=True, summary=True)
    work = work_folder(spark, "stream-ingest-checkpoint")
    streams.ingest_stream(_doc_stream(spark, data_dir), store.root, work)
    return Store.open(spark, store.root).read("days")


# --- learned patterns ----------------------------------------------------------

def cluster_eating_patterns(spark, data_dir):
    """Users grouped by how their calories spread over meals and macronutrients."""
    return patterns.cluster_eating_patterns(_store(spark, data_dir))


def predict_day_completion(spark, data_dir):
    """Every day scored for being marked complete, with a hash-based hold-out."""
    return patterns.predict_day_completion(_store(spark, data_dir))


# Reference SQL of the search jobs with their standard parameters.
SEARCH_ALL_TERMS_SQL = search.search_all_terms_sql(SEARCH_ALL_TERMS)
SEARCH_ANY_TERM_SQL = search.search_any_term_sql(SEARCH_ANY_TERMS)
SEARCH_PHRASE_SQL = search.search_phrase_sql(SEARCH_PHRASE)
SEARCH_PREFIX_SQL = search.search_prefix_sql(SEARCH_PREFIX)
