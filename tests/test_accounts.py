"""Whole accounts: their folders, their search, their end."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from diarylake.operators.search import build_text_index, search_diary
from diarylake.plans import ingest
from diarylake.sources.store import Store
from tests.fixtures import stored, stored_day
from tests.test_store import _day, _load, _root


def test_search_finds_terms_spread_over_a_day(spark):
    day = "2021-07-08/u1"
    tables = stored(
        spark, days=[stored_day("u1", "2021-07-08", notes="Évening walk"), stored_day("u2", "2021-07-08", notes="spinach")],
        foods=[{"id": f"{day}#0", "diary_entry": day, "name": "SPINACH pie", "brand": "Walk"}, {"id": "x", "diary_entry": "gone", "name": "spinach walk"}],
        exercises=[{"id": f"{day}#0", "diary_entry": day, "name": "rowing"}],  # shares its id with a food
    )
    index = build_text_index(tables)
    search = lambda *terms: [(r.user_id, r.found_in) for r in search_diary(index, terms).collect()]
    assert search("Spinach", "wälk") == [("u1", ["stored_days.notes", "stored_foods.brand", "stored_foods.name"])]
    assert search("rowing evening") == [("u1", ["stored_days.notes", "stored_exercises.name"])]
    assert search("spin") == search("spinach", "rowing", "pear") == search() == []


def test_foods_dated_in_another_month_go_with_their_day(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["Old"])])
    moved = store.read("foods").withColumn("date", F.lit("2020-01-31").cast("date"))
    store.write({"foods": moved}, None, ingest.FIXED_COLUMNS)
    _load(spark, store, [_day("u1", "2021-07-08", 2, ["New"])])
    assert [r.name for r in store.read("foods").collect()] == ["New"]
    assert [r.total_calories for r in store.read("daily").collect()] == [10.0]
    assert {r.token for r in store.read("postings").collect()} >= {"new"} and store.read("postings").where("token = 'old'").count() == 0
