"""Loads into a store: what is published, kept in step, logged and searched."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from diarylake.functions.text import fold_term, tokens
from diarylake.operators.documents import chosen_documents
from diarylake.operators.flatten import discover_metrics, flatten_documents
from diarylake.operators.search import build_text_index, postings_of, search_all_terms
from diarylake.operators.summary import DAILY_COLUMNS, daily
from diarylake.plans import ingest
from diarylake.schema import FOOD_METRICS
from diarylake.session import small_tasks
from diarylake.sources.landing import read_documents_json
from diarylake.sources.store import Store
from tests.fixtures import doc, documents, food, stored, stored_day
from tests.test_store import _day, _load, _root

DAY = datetime.date(2021, 7, 8)


def test_first_batch_without_valid_documents_makes_five_empty_tables_and_views(spark):
    store = Store.open(spark, _root(spark))
    ingest.load(store, documents(spark, [_day(None, "2021-07-08", 1)]))
    assert [getattr(ingest.store_tables(store), m).count() for m in ingest.MEMBERS] == [0] * 5
    assert spark.table("daily").count() == 0


def test_stale_load_still_publishes_views(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 5, ["Oats"])])
    spark.catalog.dropTempView("daily")
    ingest.load(store, documents(spark, [_day("u1", "2021-07-08", 4, ["Milk"])]))
    assert [r.total_calories for r in spark.table("daily").collect()] == [10.0]


def test_index_and_summary_cover_days_stored_before_they_were_switched_on(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["Oats"])], index=False, summary=False)
    _load(spark, store, [_day("u1", "2021-08-08", 1, ["Milk"])])
    assert store.read("daily").count() == 2
    assert {"oats", "milk"} <= {r.token for r in store.read("postings").collect()}


def test_existing_index_follows_a_load_that_does_not_ask_for_it(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day("u1", "2021-07-08", 1, ["First"])])
    _load(spark, store, [_day("u1", "2021-07-08", 2, ["Second"])], index=False, summary=False)
    found = {r.token for r in store.read("postings").collect()}
    assert "second" in found and "first" not in found


def test_streams_with_equal_batch_numbers_keep_their_own_rejects(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [_day(None, "2021-07-08", 1)], batch_id=0, source="one")
    _load(spark, store, [_day("u1", "2021-02-30", 1)], batch_id=0, source="two")
    reasons = [r.reason for s in ("one", "two") for r in spark.read.parquet(f"{store.root}/_rejects/{s}/batch=*").collect()]
    assert reasons == ["missing_user", "bad_date"]


def test_stored_index_searches_one_table_though_ids_clash(spark):
    store = Store.open(spark, _root(spark))
    row = doc(notes="climbing again", meals={"snacks": [food(short_name="Chocolate")]},
              exercises={"cardio": [{"name": "Rock climbing", "nutrition_information": {"minutes": 5.0}}]})
    _load(spark, store, [row])
    index, t = store.read("postings"), ingest.store_tables(store)
    find = lambda rows, table, column: search_all_terms(rows, postings_of(index, table, [column]), ["climbing"]).count()
    assert find(t.foods, "stored_foods", "name") == 0
    assert find(t.exercises, "stored_exercises", "name") == 1
    assert find(t.days, "stored_days", "notes") == 1


def test_one_day_load(spark):
    store = Store.open(spark, _root(spark))
    docs = documents(spark, [_day("u1", "2021-07-08", 5, ["Oats"], 80.0), _day("u2", "2021-07-08", 1, ["Milk"])])
    assert [r.weight for r in ingest.load_day(store, docs, "u1", DAY, []).collect()] == [80.0]  # no names: all kept
    stale = documents(spark, [_day("u1", "2021-07-08", 4, ["Tea", "Tea"], 70.0)])
    assert [r.total_calories for r in ingest.load_day(store, stale, "u1", DAY, ["Weight"]).collect()] == [10.0]
    assert ingest.load_day(store, docs, "u1", datetime.date(2020, 1, 1)).count() == 0


def test_json_documents_can_be_read_twice_and_given_a_user(spark, tmp_path):
    (tmp_path / "day.json").write_text(json.dumps({"date": "2021-07-08", "notes": "x"}))
    for _ in range(2):
        assert [r.user_id for r in read_documents_json(spark, str(tmp_path), user_id="u9").collect()] == ["u9"]


def test_korean_text_is_searched_by_its_letters(spark):
    word = "한글"
    (found,) = spark.createDataFrame([(word + " Café",)], "t string").select(tokens(F.col("t"))).first()
    assert found == fold_term(word) + ["cafe"] and len(found[0]) == 6


def test_documents_move_once_to_be_chosen(spark):
    rows = [doc(user_id=u, load_seq=5) for u in ("older", "same", "newer", "new")] + [doc(user_id="new", load_seq=4)]
    days = stored(spark, days=[stored_day(u, "2021-07-08", load_seq=s) for u, s in (("older", 4), ("same", 5), ("newer", 6), ("other", 1))]).days
    _, chosen = ingest.prepare(documents(spark, rows), None, days)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted((r.user_id, r.load_seq) for r in chosen.collect()) == [("new", 5), ("older", 5), ("same", 5)]


def test_postings_of_new_rows_need_no_join(spark):
    tables = flatten_documents(chosen_documents(documents(spark, [doc(notes="Été", meals={"lunch": [food("Oat milk")]})])))
    direct = build_text_index(tables, dated=True)
    assert "Join" not in direct._jdf.queryExecution().executedPlan().toString()
    assert sorted(direct.collect()) == sorted(build_text_index(tables).collect()) and direct.count() == 3


def test_documents_are_sorted_by_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_DOCUMENTS", 5)
    rows = [_day("u1", f"2021-07-{day:02}", seq) for day in range(1, 21) for seq in (1, 2)]
    _, chosen = ingest.prepare(documents(spark, rows))
    assert chosen.rdd.getNumPartitions() == 9
    assert sorted((r.date.day, r.load_seq) for r in chosen.collect()) == [(day, 2) for day in range(1, 21)]


def test_totals_decide_between_equal_loads_without_moving(spark):
    rows = [doc(totals={"calories": float(n)}, notes=str(n)) for n in range(4)]
    _, chosen = ingest.prepare(documents(spark, rows))
    assert "totals" not in chosen._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert [r.notes for r in chosen.collect()] == [r.notes for r in chosen_documents(documents(spark, rows)).collect()]


def test_small_tasks_read_one_file_each_and_leave_the_session_as_it_was(spark, tmp_path):
    spark.range(0, 40, 1, 40).write.parquet(str(tmp_path / "files"))
    tasks = lambda: spark.read.parquet(str(tmp_path / "files")).rdd.getNumPartitions()
    before = tasks()
    with small_tasks(spark):
        with small_tasks(spark):
            assert tasks() == 40
        assert tasks() == 40
    assert tasks() == before < 40


def test_summaries_of_loaded_days_come_from_their_documents(spark, tmp_path, monkeypatch):
    store = Store.open(spark, str(tmp_path / "store"))
    monkeypatch.setattr(ingest, "daily", None)  # which adds up rows of the tables
    for seq, calories in ((1, 100.0), (2, 250.5)):
        meals = {"lunch": [food("Oat milk", nutrition={"calories": calories}), food("Rice", nutrition={"calories": 50.0})]}
        ingest.load(store, documents(spark, [doc(load_seq=seq, meals=meals, measurements={"Weight": 70.0})]), publish=False)
        assert store.read("daily").select(*DAILY_COLUMNS).collect() == daily(ingest.store_tables(store)).collect()
    assert [r.lunch_calories for r in store.read("daily").collect()] == [300.5]


def test_metrics_are_found_by_the_days_that_use_them(spark):
    exercise = {"cardio": [{"name": "Run", "nutrition_information": {"calories burned": 1.0, "top speed": 2.0, "top_speed": 3.0}}]}
    rows = [doc(user_id=u, meals={"lunch": [food("Rice", nutrition={"zinc": 1.0, "iron": 1.0}), food("Oats", nutrition={"zinc": 2.0})]}, exercises=exercise) for u in "ab"]
    rows.append(doc(user_id="c", meals={"lunch": [food("Rice", nutrition={"iron": 1.0})]}, goals={"iron": 1.0}))
    found = discover_metrics(chosen_documents(documents(spark, rows)), {"foods": ["zinc"]}, most=9)
    assert set(found["foods"].columns) == {*FOOD_METRICS, "iron", "zinc"} and not found["foods"].others
    assert "top_speed" in found["exercises"].columns and "top speed" not in found["exercises"].columns
    assert "iron" in found["goals"].columns
