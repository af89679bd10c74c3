"""Merged accounts and landing files loaded from end to end, on rows made up for the test."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from diarylake.operators.search import POSTING_COLUMNS, build_text_index
from diarylake.operators.summary import DAILY_COLUMNS, daily
from diarylake.plans import ingest
from diarylake.plans.moves import merge_accounts
from diarylake.sources.store import Store
from tests.test_store import _day, _load, _root, _rows


def _in_step(store):
    """Postings and summary equal those computed anew."""
    tables = ingest.store_tables(store)
    for stored, fresh, columns in (("postings", build_text_index(tables), POSTING_COLUMNS), ("daily", daily(tables), DAILY_COLUMNS)):
        assert _rows(store.read(stored).select(*columns), *columns) == _rows(fresh.select(*columns), *columns)


def test_merged_accounts_keep_whole_days(spark):
    store = Store.open(spark, _root(spark))
    _load(spark, store, [
        _day("a", "2021-07-08", 1, ["Old"], 80.0), _day("b", "2021-07-08", 2, ["New", "New"]),  # the moving day is newer
        _day("a", "2021-07-09", 3, ["Stays"]), _day("b", "2021-07-09", 3, ["Goes"], 70.0),  # equal: the first account's
        _day("b", "2021-08-01", 1, [], 71.0), _day("c", "2021-09-01", 1, ["Alone"]),
    ])
    foods = store.read("foods")
    orphan = foods.where("name = 'Alone'").withColumn("diary_entry", F.lit("2021-08-01/a")).withColumn("id", F.lit("2021-08-01/a#0"))
    nameless = foods.withColumn("user_id", F.when(F.col("name") != "New", F.col("user_id")))
    store.write({"foods": nameless.unionByName(orphan)}, None, ingest.FIXED_COLUMNS)
    moves = spark.createDataFrame([("b", "a"), ("nobody", "c")], "old_user_id string, new_user_id string")

    merged = _rows(merge_accounts(store, moves), "id")
    day = lambda text: datetime.date.fromisoformat(text)
    assert merged == [
        ("2021-07-08/a", "a", day("2021-07-08"), 2, "b"), ("2021-07-09/a", "a", day("2021-07-09"), 3, "a"),
        ("2021-08-01/a", "a", day("2021-08-01"), 1, "b"), ("2021-09-01/c", "c", day("2021-09-01"), 1, "c"),
    ]
    assert _rows(store.read("foods").select("id", "diary_entry", "user_id", "name"), "id") == [
        ("2021-07-08/a#0", "2021-07-08/a", "a", "New"), ("2021-07-08/a#1", "2021-07-08/a", "a", "New"),
        ("2021-07-09/a#0", "2021-07-09/a", "a", "Stays"), ("2021-09-01/c#0", "2021-09-01/c", "c", "Alone"),
    ]
    assert _rows(store.read("measurements").select("diary_entry", "value"), "id") == [("2021-08-01/a", 71.0)]
    _in_step(store)
    version = store.version
    again = _rows(merge_accounts(store, moves), "id")
    assert [r[:4] for r in again] == [r[:4] for r in merged] and store.version == version
