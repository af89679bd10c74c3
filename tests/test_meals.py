"""Foods eaten together, repeated meals and food facts on rows counted by hand."""

from __future__ import annotations

import datetime

from diarylake.operators.meals import food_facts, foods_eaten_together, usual_meals
from tests.fixtures import stored, stored_day

MONDAY, TUESDAY = "2021-07-05/u1", "2021-07-06/u1"


def _food(day, meal, name, brand=None, calories=None, **more):
    return {"diary_entry": day, "meal": meal, "name": name, "brand": brand, "calories": calories, **more}


def _tables(spark):
    return stored(spark, days=[stored_day("u1", "2021-07-05"), stored_day("u1", "2021-07-06")], foods=[
        _food(MONDAY, "lunch", "Rice", calories=100.0), _food(MONDAY, "lunch", "Beans", "Acme", calories=50.0),
        _food(MONDAY, "lunch", "Beans", "Acme", calories=50.0),
        _food(MONDAY, "Lunch", "Rice"),  # another meal: case counts
        _food(TUESDAY, "dinner", "Beans", "Acme"), _food(TUESDAY, "dinner", "Rice"),
        _food(TUESDAY, "snacks", "Rice", calories=1.0), _food(TUESDAY, "snacks", None, calories=1.0), _food(TUESDAY, "snacks", "Beans", "Acme"),
        _food("2021-07-07/u1", "lunch", "Rice"), _food("2021-07-07/u1", "lunch", "Beans", "Acme"),  # no such day
    ])


def test_pairs_form_within_a_meal_only(spark):
    tables = _tables(spark)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in foods_eaten_together(tables.foods, tables.days).collect()}
    assert found == {
        (None, "Rice", "Acme", "Beans"): (3, 4, 3, 3 * 4 / (4 * 3)),
        (None, None, None, "Rice"): (1, 1, 4, 1 * 4 / (1 * 4)),
        (None, None, "Acme", "Beans"): (1, 1, 3, 1 * 4 / (1 * 3)),
    }


def test_usual_meals_are_whole_sets_seen_twice(spark):
    tables = _tables(spark)
    (row,) = usual_meals(tables.foods, tables.days).collect()
    assert [tuple(food) for food in row.foods] == [(None, "Rice"), ("Acme", "Beans")]
    # Monday's lunch sums to 200; Tuesday's dinner notes no calories and is left out of the mean.
    assert (row.user_id, row.n_sittings, row.last_date, row.mean_calories) == ("u1", 2, datetime.date(2021, 7, 6), 200.0)


def test_facts_are_medians_for_one_unit(spark):
    rows = [(100.0, 1.0), (300.0, 2.0), (50.0, 0.0), (50.0, None), (90.0, 1.0), (200.0, 1.0), (None, 4.0)]
    tables = stored(spark, foods=[_food("x", "lunch", "Rice", calories=c, quantity=q, unit="cup") for c, q in rows])
    (row,) = food_facts(tables.foods, ["calories", "fat"]).collect()
    assert tuple(row) == (None, "Rice", "cup", 5, 125.0, None)
