"""Jobs over the store's rows, against results written by hand: ties, NULLs and orphans included."""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest

from diarylake import jobs
from diarylake.operators import documents as doc_ops
from diarylake.operators import nest
from diarylake.operators.summary import attach_day
from diarylake.schema import STORE_FILE_NAMES
from tests.fixtures import doc, documents, stored, stored_day

DAY = "2021-07-08/u1"
GONE = "2021-07-09/u1"  # no stored day has this id


def child(entry, pos, **more):
    return {"id": f"{entry}#{pos}", "diary_entry": entry, "pos": pos, **more}


@pytest.fixture(scope="module")
def tables(spark):
    return stored(
        spark,
        days=[stored_day("u1", "2021-07-08", load_seq=3), stored_day("u2", "2021-07-08", load_seq=None, notes="é")],
        foods=[
            child(DAY, 1, meal="lunch", brand="Acme", name="Oats - Honey", calories=10.0, user_id="someone else"),
            child(DAY, 0, meal="lunch", brand="Acme", name=None),
            child(DAY, 2, meal="Lunch", brand=None, name="Apple", calories=5.0),
            child(DAY, 3, meal="Lunch", brand=None, name="Apple", calories=5.0),
            child(GONE, 0, meal="lunch", brand="", name="Tea"),
            {"id": "loose", "pos": 0, "meal": "snacks"},
        ],
        exercises=[
            child(DAY, 1, type="strength", name=None, calories_burned=7.0),
            child(DAY, 0, type="strength", name="Press", minutes=3.0),
            child(GONE, 0, type="cardiovascular", name="Run"),
        ],
        goals=[child(DAY, 1, calories=2.0), child(DAY, 0, calories=1.0)],
        measurements=[
            child(DAY, 0, name="Weight", value=80.0), child(DAY, 1, name="Weight", value=None),
            child(DAY, 2, name="weight", value=1.0), child(GONE, 0, name="Waist", value=90.0),
        ],
    )


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for member, name in STORE_FILE_NAMES.items():
        pq.write_table(getattr(tables, member).toArrow(), path / f"{name}.parquet")
    return str(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chosen_users_and_days(spark):
    dates = ["2021-07-07T23:59:00-11:00", "2021-07-08", "2021-07-08", "2021-07-09x", "2021-07-10", " 2021-07-08", None]
    docs = documents(spark, [doc(date=d, load_seq=i) for i, d in enumerate(dates)] + [doc(user_id="U1", load_seq=9)])
    picked = doc_ops.select_days(docs, ["u1"], "2021-07-08", "2021-07-09")
    assert rows(picked.select("load_seq")) == [(1,), (2,), (3,)]
    assert doc_ops.select_days(docs).count() == 6


def test_meals_as_lists(tables):
    items = {(r.diary_entry, r.meal): [tuple(i) for i in r["items"]] for r in nest.nest_meals(tables.foods).collect()}
    assert items == {
        (DAY, "lunch"): [(0, "Acme - ", None), (1, "Acme - Oats - Honey", 10.0)],
        (DAY, "Lunch"): [(2, "Apple", 5.0), (3, "Apple", 5.0)],
        (GONE, "lunch"): [(0, " - Tea", None)],
        (None, "snacks"): [(0, None, None)],
    }


def test_exercises_as_lists(tables):
    items = {(r.diary_entry, r.type): [tuple(i) for i in r["items"]] for r in nest.nest_exercises(tables.exercises).collect()}
    assert items == {
        (DAY, "strength"): [(0, "Press", 3.0, None), (1, None, None, 7.0)],
        (GONE, "cardiovascular"): [(0, "Run", None, None)],
    }


def test_days_come_from_the_stored_day_alone(tables):
    found = attach_day(tables.foods, tables.days).select("id", "user_id", "date")
    day = datetime.date(2021, 7, 8)
    assert rows(found) == [
        *[(f"{DAY}#{i}", "u1", day) for i in range(4)], (f"{GONE}#0", None, None), ("loose", None, None),
    ]


def test_exported_documents(spark, folder):
    assert rows(jobs.export_documents(spark, folder)) == [
        ("u1", "2021-07-08", 3, ["Lunch", "lunch"], 4, 2, 2, 1.0),
        ("u2", "2021-07-08", None, [], 0, 0, 0, None),
    ]


def test_streamed_lines(spark, tmp_path):
    # Made-up landing lines, most of them deliberately broken.
    bodies = [
        '{"user_id": "u1", "load_seq": 1, "date": "2021-07-08", "meals": {"lunch": [{"name": "a"}, {"name": "b"}]}}',
        '{"user_id": "u1", "load_seq": 1', '{"a": 1}]', "[]", "", "<html>", '{"date": "x"}',
    ]
    at = datetime.datetime(2021, 7, 9)
    lines = spark.createDataFrame(
        [("f", i, at, b) for i, b in enumerate(bodies)], "source_file string, line_no long, received_at timestamp, body string"
    )
    pq.write_table(lines.toArrow(), tmp_path / "doc_lines.parquet")
    found = {r.line_no: tuple(r)[2:] for r in jobs.stream_parse_lines(spark, str(tmp_path)).collect()}
    assert found.pop(0) == (False, "u1", 1, "2021-07-08", 2)
    assert found.pop(6)[:4] == (False, None, None, "x")
    assert sorted(found) == [1, 2, 3, 4, 5] and all(r[0] and r[1:4] == (None, None, None) for r in found.values())
