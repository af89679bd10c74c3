"""Loading batches of diary documents into the store.

One load: validate, write rejects, keep each day's latest valid load, choose
the days that replace or add a stored day, flatten them, and rewrite only the
months they fall into - for all five tables, the text postings and the stored
daily summary - then commit the new store version and publish the views.

Scale notes: whole documents move once, laid out by date, which brings the loads
of a day together and leaves each month in few files.  The chosen documents and
the tables flattened from them are written as Parquet in the session's
checkpoint folder, and the stored tables and postings follow from these without
moving again.  Only the months touched are read back from the store (the
manifest lists their folders) and only their rows shuffle in the anti-joins.
The driver sees metric names and month names only.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.functions.dates import parse_day, period_of
from diarylake.operators import documents as doc_ops
from diarylake.operators import merge
from diarylake.operators.flatten import BASE_METRICS, discover_metrics, flatten_documents, stored_metrics
from diarylake.operators.search import build_text_index, without_day_postings
from diarylake.operators.summary import daily, daily_from_documents
from diarylake.plans.views import register_views
from diarylake.schema import (
    BASE_SCHEMAS,
    CHILD_MEMBERS,
    EXERCISE_FIXED,
    FOOD_FIXED,
    GOAL_FIXED,
    Tables,
)
from diarylake.session import small_tasks, work_folder
from diarylake.sources.store import Store
from diarylake.streaming.sinks import BatchLog

MEMBERS = ["days"] + CHILD_MEMBERS

# Documents that a task sorts on average.  Their compressed size says little about the memory that they take.
TASK_DOCUMENTS = 20_000

FIXED_COLUMNS = {
    "days": [f.name for f in BASE_SCHEMAS["days"].fields],
    "foods": FOOD_FIXED,
    "exercises": EXERCISE_FIXED,
    "goals": GOAL_FIXED,
    "measurements": [f.name for f in BASE_SCHEMAS["measurements"].fields],
    "postings": ["table_name", "column_name", "row_id", "user_id", "date", "token", "token_pos", "day_id"],
    "daily": ["user_id", "date"],
}


@dataclass
class LoadResult:
    """What a load changed: the winning days and the months rewritten."""

    winners: DataFrame
    periods: list[str]
    rejects_path: str | None


def store_tables(store: Store) -> Tables:
    """The five committed tables of a store."""
    return Tables(**{m: store.read(m) for m in MEMBERS})


def _ordered(df: DataFrame, member: str) -> DataFrame:
    fixed = FIXED_COLUMNS[member]
    return df.select(*[c for c in fixed if c in df.columns], *sorted(c for c in df.columns if c not in fixed))


def write_tables(store: Store, tables: Tables, index: bool = True, summary: bool = True) -> None:
    """Write five tables whole (plus postings and daily summary) as a new store version."""
    updates = {m: _ordered(getattr(tables, m), m) for m in MEMBERS}
    if index:
        updates["postings"] = build_text_index(tables)
    if summary:
        updates["daily"] = daily(tables)
    store.write(updates, None, FIXED_COLUMNS)


def adopt_tables(store: Store, paths: dict[str, str], index: bool = True, summary: bool = True) -> None:
    """Start ``store`` from flat table files (member name -> path) without copying them.

    Postings and the daily summary, which are derived, are computed and
    written by month.
    """
    store.adopt({m: paths[m] for m in MEMBERS}, FIXED_COLUMNS)
    tables = store_tables(store)
    updates = {}
    if index:
        updates["postings"] = build_text_index(tables)
    if summary:
        updates["daily"] = daily(tables)
    if updates:
        with small_tasks(store.spark):
            store.write(updates, None, FIXED_COLUMNS)


def prepare(docs: DataFrame, measurements: Iterable[str] | None = None,
            stored_days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (rejects, chosen documents).

    Chosen documents are the latest valid load of each day with only the
    requested measurements kept, laid out by date, and without those that are
    older than their day in ``stored_days``.
    """
    validated = doc_ops.with_validation(docs)
    rejects = validated.where(F.col(doc_ops.REASON_COL).isNotNull()).select(
        "user_id", "load_seq", "received_at", "date", F.col(doc_ops.REASON_COL).alias("reason")
    )
    valid = doc_ops.valid_documents(docs)
    # Totals only take part in the choice between equal loads, so their hash moves in their place.
    kept = [c for c in valid.columns if c != "totals"]
    loads = valid.select(*kept, doc_ops.content_hash(valid.columns).alias("content"), F.lit(None).cast("long").alias("stored_seq"))
    if stored_days is not None:  # as rows beside the loads of their day, so that no join moves the documents again
        loads = loads.unionByName(merge.stored_versions(stored_days), allowMissingColumns=True)
    tasks = 1 + docs.count() // TASK_DOCUMENTS
    latest = doc_ops.latest_load_per_day(
        loads.repartitionByRange(tasks, "date", "user_id"), kept, F.struct("load_seq", "received_at", "content"),
        stored_seq=F.min("stored_seq"),
    )
    is_new = F.col("load_seq") >= F.coalesce("stored_seq", "load_seq")
    return rejects, doc_ops.select_measurements(latest.where(is_new).drop("stored_seq"), measurements)


def load(store: Store, docs: DataFrame, measurements: Iterable[str] | None = None,
         index: bool = True, summary: bool = True, publish: bool = True,
         batch_id: int | None = None, source: str = "loads") -> LoadResult:
    """Load one batch of documents into ``store`` (see the module documentation).

    ``batch_id`` names the batch in the rejects log of ``source``, such as a
    stream; a batch loaded again with the same id does not write its rejects
    twice.  Postings and the daily summary that the store holds are kept in
    step whatever ``index`` and ``summary`` say; these switch them on, for all
    stored days.
    """
    store.recover()
    rejects, chosen = prepare(docs, measurements, store.read("days") if store.has("days") else None)
    if batch_id is None:
        batch_id = time.time_ns() // 1000
    rejects_log = BatchLog(store.spark, f"{store.root}/_rejects/{source}")
    rejects_log.append(rejects, batch_id)
    folder = work_folder(store.spark, "chosen")
    chosen = written(chosen, folder)
    flatten = lambda _, known: flatten_documents(chosen, discover_metrics(chosen, known))
    winners, periods = put_days(store, merge.incoming_days(chosen), flatten, index, summary, publish, by_month=True,
                                summaries=daily_from_documents(chosen))
    store.files.delete_own(folder)
    return LoadResult(winners, periods, rejects_log.path)


def written(df: DataFrame, folder: str) -> DataFrame:
    """The same rows from Parquet files, so that later steps neither repeat nor lose the work behind them."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def put_days(store: Store, incoming: DataFrame, flatten: Callable[[DataFrame, dict[str, list[str]]], Tables],
             index: bool = True, summary: bool = True, publish: bool = True,
             by_month: bool = False, summaries: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Put new days into the store, each replacing a stored day that isn't newer.

    ``incoming`` has ``id, user_id, date, load_seq`` of each day once.  ``flatten``
    gives the five tables of the days that win and no others, from those days and the
    metrics that have a column in the store; child rows carry their day's user and date.
    ``by_month`` says that the rows of a month lie together in these tables.  ``summaries`` are
    the daily summaries of these days, laid out alike, where they need not be added up from the
    tables.  Returns the days that win and the months written.
    """
    current_days = store.read("days") if store.has("days") else None
    if current_days is None:
        winners = incoming
    else:
        winners = merge.winning_days(current_days, incoming)
    winners = winners.checkpoint()
    periods = sorted(r[0] for r in winners.select(period_of(F.col("date"))).distinct().collect())
    stored = store.has("days")
    if periods or not stored:
        known = stored_metrics({m: store.schema(m).names for m in BASE_METRICS if store.has(m)})
        folder = work_folder(store.spark, "flattened")
        fresh = flatten(winners, known)
        with small_tasks(store.spark):  # so that each keeps to the days of one file, and so to few months
            with ThreadPoolExecutor(max_workers=len(MEMBERS)) as pool:
                jobs = {m: pool.submit(written, getattr(fresh, m), f"{folder}/{m}") for m in MEMBERS}
            fresh = Tables(**{m: job.result() for m, job in jobs.items()})
            _replace(store, fresh, winners, periods, index, summary, by_month, summaries)
        store.files.delete_own(folder)
    missing = {}
    if index and not store.has("postings"):
        missing["postings"] = build_text_index(store_tables(store))
    if summary and not store.has("daily"):
        missing["daily"] = daily(store_tables(store))
    if missing:
        store.write(missing, None, FIXED_COLUMNS)
    if publish:
        register_views(store.spark, store_tables(store))
    return winners, periods


def load_day(store: Store, docs: DataFrame, user_id: str, day: date, measurements: Iterable[str] | None = None,
             **options) -> DataFrame:
    """Load one user's diary of one date and return its summary.

    Of the day's measurements only the named ones are kept, or all without
    names.  A load older than the stored day changes nothing; a day that is
    neither stored nor in ``docs`` gives no row.  ``options`` are those of
    :func:`load`.
    """
    picked = docs.where((F.col("user_id") == F.lit(user_id)) & (parse_day(F.col("date")) == F.lit(day)))
    load(store, picked, measurements, **options)
    tables = store_tables(store)
    return daily(tables).where((F.col("user_id") == F.lit(user_id)) & (F.col("date") == F.lit(day)))


def _replace(store: Store, fresh: Tables, winners: DataFrame, periods: list[str], index: bool, summary: bool,
             by_month: bool, summaries: DataFrame | None) -> None:
    """Write the months of the winning days anew; into an empty store, five tables even without any day."""
    kept, added = {}, {m: getattr(fresh, m) for m in MEMBERS}
    if store.has("days"):
        old = merge.delete_days(Tables(**{m: store.read(m, periods) for m in MEMBERS}), winners)
        kept = {m: getattr(old, m) for m in MEMBERS}
    if store.has("postings"):
        kept["postings"] = without_day_postings(store.read("postings", periods), winners)
    if store.has("postings") or (index and not store.has("days")):
        added["postings"] = build_text_index(fresh, dated=True)
    if store.has("daily"):
        kept["daily"] = store.read("daily", periods).join(
            winners.select("user_id", "date"), ["user_id", "date"], "left_anti"
        )
    new_days = None
    if store.has("daily") or (summary and not store.has("days")):
        if summaries is None:
            new_days = daily(fresh)
        else:
            added["daily"] = summaries
    if not by_month:
        kept = {m: kept[m].unionByName(df, allowMissingColumns=True) if m in kept else df for m, df in added.items()} | {
            m: df for m, df in kept.items() if m not in added}
        added = {}
    if new_days is not None:
        kept["daily"] = kept["daily"].unionByName(new_days, allowMissingColumns=True) if "daily" in kept else new_days
    store.write(kept, periods, FIXED_COLUMNS, added)
