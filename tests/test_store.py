"""The month-partitioned store: round trips, day replacement, index and summary upkeep."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from diarylake.operators import documents as doc_ops
from diarylake.operators import flatten as flat
from diarylake.operators.search import POSTING_COLUMNS, build_text_index
from diarylake.operators.summary import DAILY_COLUMNS, daily
from diarylake.plans import ingest
from diarylake.sources.store import Store
from tests.fixtures import ARRIVAL, doc, documents, food


def _root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/store-{tempfile.mktemp(dir='').strip('/')}"


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _day(user, day, seq, foods=(), weight=None, notes="", extra=None, received=ARRIVAL):
    items = [food(short_name=f, nutrition={"calories": 10.0, **(extra or {})}) for f in foods]
    return doc(user_id=user, date=day, load_seq=seq, notes=notes, received_at=received,
               meals={"lunch": items} if items else {}, measurements={"Weight": weight} if weight else {},
               goals={"calories": 2000.0})


def test_round_trip_keeps_rows_types_and_empty_tables(spark):
    docs = documents(spark, [_day("u1", "2021-07-08", 1, ["Acme - Oats"], 80.0),
                             _day("u2", "2021-08-01", 1, ["Milk"])])
    tables = flat.flatten_documents(doc_ops.chosen_documents(docs))
    tables = tables.replace(exercises=tables.exercises.limit(0))
    store = Store.open(spark, _root(spark))
    ingest.write_tables(store, tables)
    back = ingest.store_tables(Store.open(spark, store.root))
    assert back.exercises.count() == 0
    assert back.exercises.schema == ingest._ordered(tables.exercises, "exercises").schema
    assert _rows(back.foods, "id") == _rows(ingest._ordered(tables.foods, "foods"), "id")
    assert sorted(store.periods("foods")) == ["2021-07", "2021-08"]
    folder = store.read("foods", ["2021-07"], keep_period=True)
    assert [r.period for r in folder.collect()] == ["2021-07"]


def _load(spark, store, rows, **kw):
    return ingest.load(store, documents(spark, rows), publish=False, **kw)


def test_reload_replaces_whole_day_and_is_idempotent(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["A", "B", "C"], 80.0),
                         _day("u2", "2021-07-08", 1, ["D"], 60.0)])
    second = [_day("u1", "2021-07-08", 2, [], 78.0)]
    _load(spark, store, second)
    once = {m: _rows(store.read(m), "id") for m in ingest.MEMBERS}
    _load(spark, store, second)
    twice = {m: _rows(Store.open(spark, store.root).read(m), "id") for m in ingest.MEMBERS}
    assert once == twice
    foods = store.read("foods")
    assert [r.diary_entry for r in foods.collect()] == ["2021-07-08/u2"]
    weights = {r.user_id: r.weight for r in store.read("daily").collect()}
    assert weights == {"u1": 78.0, "u2": 60.0}


def test_stale_load_loses_and_equal_load_wins(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 5, ["A"], notes="first")])
    _load(spark, store, [_day("u1", "2021-07-08", 3, ["B"], notes="stale")])
    assert [r.notes for r in store.read("days").collect()] == ["first"]
    _load(spark, store, [_day("u1", "2021-07-08", 5, ["C"], notes="replay")])
    assert [r.notes for r in store.read("days").collect()] == ["replay"]


def test_new_metric_adds_a_column_with_nulls_in_old_rows(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["A"])])
    _load(spark, store, [_day("u1", "2021-07-09", 1, ["B"], extra={"potassium": 3.0})])
    foods = store.read("foods")
    assert foods.columns.index("potassium") > foods.columns.index("fiber")
    assert {r.name: r.potassium for r in foods.collect()} == {"A": None, "B": 3.0}


def test_postings_and_summary_equal_a_rebuild(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["Acme - Peanut butter"], notes="Café crème"),
                         _day("u1", "2021-08-08", 1, ["Oats"], notes="march")])
    _load(spark, store, [_day("u1", "2021-07-08", 2, ["Milk"], notes="new"),
                         _day("u2", "2021-07-09", 1, ["Tea"], notes="tea")])
    tables = ingest.store_tables(store)
    rebuilt = build_text_index(tables).select(*POSTING_COLUMNS)
    kept = store.read("postings").select(*POSTING_COLUMNS)
    assert _rows(kept, *POSTING_COLUMNS) == _rows(rebuilt, *POSTING_COLUMNS)
    assert _rows(store.read("daily").select(*DAILY_COLUMNS), "user_id", "date") == _rows(daily(tables), "user_id", "date")


def test_interrupted_write_is_finished_by_the_next_writer(spark, monkeypatch):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["A"])])

    def fail(tables):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(store, "_commit", fail)
    with pytest.raises(RuntimeError):
        _load(spark, store, [_day("u1", "2021-07-09", 1, ["B"])])
    reopened = Store.open(spark, store.root)
    assert [r.name for r in reopened.read("foods").collect()] == ["A"]
    reopened.recover()
    assert sorted(r.name for r in reopened.read("foods").collect()) == ["A", "B"]


def test_rejects_are_written_once_per_batch(spark):
    store = Store.open(spark, _root(spark))
    rows = [_day("u1", "2021-02-30", 1), _day(None, "2021-07-08", 1)]
    _load(spark, store, rows, batch_id=7)
    _load(spark, store, rows, batch_id=7)
    rejects = spark.read.parquet(f"{store.root}/_rejects/loads/batch=*")
    assert sorted(r.reason for r in rejects.collect()) == ["bad_date", "missing_user"]


def test_adopted_snapshot_is_shadowed_by_rewritten_months(spark):
    first = documents(spark, [_day("u1", "2021-07-08", 1, ["A", "B"], 80.0), _day("u2", "2021-08-01", 1, ["C"])])
    tables = flat.flatten_documents(doc_ops.chosen_documents(first))
    snap = _root(spark)
    paths = {}
    for member, df in tables.items():
        paths[member] = f"{snap}/{member}.parquet"
        df.write.parquet(paths[member])
    store = Store.open(spark, _root(spark))
    ingest.adopt_tables(store, paths)
    assert sorted(r.name for r in store.read("foods").collect()) == ["A", "B", "C"]
    # Reloading the July day with no food leaves July without food rows; August stays adopted.
    _load(spark, store, [_day("u1", "2021-07-08", 2, [], 78.0)])
    reopened = Store.open(spark, store.root)
    assert sorted(r.name for r in reopened.read("foods").collect()) == ["C"]
    assert reopened.read("foods", ["2021-07"]).count() == 0
    assert {r.user_id: r.weight for r in reopened.read("daily").collect()} == {"u1": 78.0, "u2": None}
