"""Weighing intervals and the calendar without gaps, counted by hand."""

from __future__ import annotations

import datetime

from diarylake.operators.summary import fill_day_gaps
from diarylake.operators.weights import intake_between_weighings
from tests.fixtures import stored, stored_day


def _on(day, **values):
    return {"diary_entry": f"2021-07-{day:02d}/u1", **values}


def test_each_day_counts_between_its_weighings(spark):
    weigh = lambda day, value, name="Weight": _on(day, name=name, value=value)
    tables = stored(
        spark,
        days=[stored_day("u1", f"2021-07-{d:02d}") for d in (1, 2, 3, 5, 9, 10)] + [stored_day("u2", "2021-07-01")],
        measurements=[weigh(2, 80.0), weigh(2, 82.0), weigh(3, None), weigh(5, 70.0, "weight"), weigh(9, 79.0), weigh(10, 78.0), weigh(11, 1.0)],
        foods=[_on(1, calories=1.0), _on(2, calories=10.0), _on(2, calories=10.0), _on(5, calories=5.0), _on(5), _on(3), _on(10, calories=99.0)],
        exercises=[_on(3, calories_burned=7.0), _on(9)],
    )
    date = lambda day: datetime.date(2021, 7, day)
    found = sorted(tuple(r) for r in intake_between_weighings(tables).collect())
    assert found == [("u1", date(2), date(9), 81.0, 79.0, 2, 25.0, 7.0), ("u1", date(9), date(10), 79.0, 78.0, 0, None, None)]


def test_gaps_are_filled_with_nulls(spark):
    tables = stored(
        spark, days=[stored_day("u1", "2021-07-01", notes="a", water=1.0), stored_day("u1", "2021-07-04"), stored_day("u2", "2021-01-01")],
        foods=[_on(1, meal="lunch", calories=3.0)],
    )
    rows = sorted(fill_day_gaps(tables).collect(), key=lambda r: (r.user_id, r.date))
    assert [(r.user_id, r.date.day, r.notes, r.total_calories) for r in rows] == [
        ("u1", 1, "a", 3.0), ("u1", 2, None, None), ("u1", 3, None, None), ("u1", 4, None, None), ("u2", 1, None, None),
    ]
    assert all(value is None for value in list(rows[1])[2:])
