"""The one-day diary loaded through flattening and the daily summary."""

from __future__ import annotations

import datetime

from diarylake.operators import documents as doc_ops
from diarylake.operators import flatten as flat
from diarylake.operators.summary import DAILY_COLUMNS, daily, daily_from_documents
from tests.fixtures import documents, golden_day

DAY = datetime.date(2021, 7, 8)


def _tables(spark):
    chosen = doc_ops.chosen_documents(documents(spark, [golden_day()]))
    return chosen, flat.flatten_documents(chosen)


def test_header(spark):
    _, t = _tables(spark)
    rows = [r.asDict() for r in t.days.collect()]
    assert rows == [{"id": "2021-07-08/u1", "user_id": "u1", "date": DAY, "complete": True,
                     "water": 750.0, "notes": "", "load_seq": 1}]


def test_food_rows_split_labels_and_keep_duplicates(spark):
    _, t = _tables(spark)
    rows = t.foods.orderBy("pos").collect()
    assert [(r.id, r.meal, r.brand, r.name) for r in rows] == [
        ("2021-07-08/u1#0", "snacks", "Cadbury's", "Chocolate"),
        ("2021-07-08/u1#1", "snacks", "Cadbury's", "Chocolate"),
        ("2021-07-08/u1#2", "snacks", "Cadbury's", "Chocolate - Coconut"),
    ]
    assert all(r.quantity == 1.0 and r.unit == "square" and r.calories == 120.0 for r in rows)


def test_exercise_goal_and_measurement_rows(spark):
    _, t = _tables(spark)
    ex = t.exercises.collect()
    assert [(r.type, r.name, r.minutes, r.calories_burned) for r in ex] == [
        ("cardiovascular", "Rock climbing, ascending rock", 30.0, 424.0)
    ]
    g = t.goals.collect()
    assert [(r.pos, r.calories, r.sugar, r.fiber) for r in g] == [(0, 2014.0, 76.0, None)]
    m = t.measurements.collect()
    assert [(r.name, r.value) for r in m] == [("Weight", 77.3)]


def _expected_daily():
    row = {c: None for c in DAILY_COLUMNS}
    row.update(user_id="u1", date=DAY, complete=True, water=750.0, notes="")
    for prefix in ["snacks", "total"]:
        for n, v in zip(["calories", "carbohydrates", "fat", "protein", "sodium", "sugar"], [360, 39, 21, 3, 81, 39]):
            row[f"{prefix}_{n}"] = float(v)
    for n, v in zip(["calories", "carbohydrates", "fat", "protein", "sodium", "sugar"], [2014, 252, 67, 101, 2300, 76]):
        row[f"goal_{n}"] = float(v)
    row.update(weight=77.3, total_exercise_minutes=30.0, total_calories_burned=424.0)
    return row


def test_daily_row_from_tables(spark):
    _, t = _tables(spark)
    out = daily(t)
    assert out.columns == DAILY_COLUMNS
    assert [r.asDict() for r in out.collect()] == [_expected_daily()]


def test_daily_row_from_documents(spark):
    chosen, _ = _tables(spark)
    assert [r.asDict() for r in daily_from_documents(chosen).collect()] == [_expected_daily()]
