"""Edge cases of labels, dates, metric names, measurements and load choice."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from diarylake.functions.labels import food_label, split_label
from diarylake.operators import documents as doc_ops
from diarylake.operators import flatten as flat
from diarylake.operators.summary import daily, daily_from_documents
from tests.fixtures import ARRIVAL, doc, documents, food

LABELS = [
    ("Acme - Oats", "ignored", "Acme", "Oats"),
    ("Acme - Oats - Honey", None, "Acme", "Oats - Honey"),
    ("Apple", None, None, "Apple"),
    ("Beans, baked", None, None, "Beans, baked"),
    (None, "Beans, baked, 1 cup", None, "Beans"),
    ("", "Acme - Oats, 1 cup", "Acme", "Oats"),
    (None, "Acme, Inc - Oats, 1 cup", None, "Acme"),
    (None, "Milk 1,5%", None, "Milk 1,5%"),
    ("Low-fat milk", None, None, "Low-fat milk"),
    (" - Oats", None, "", "Oats"),
    ("Acme - ", None, "Acme", ""),
    (" ", "Apple", None, " "),
]


def test_food_labels(spark):
    df = spark.createDataFrame([(s, n) for s, n, _, _ in LABELS], "short_name string, name string")
    out = df.select(split_label(food_label(F.col("short_name"), F.col("name"))).alias("l")).collect()
    assert [(r.l.brand, r.l.name) for r in out] == [(b, n) for _, _, b, n in LABELS]


DATES = [
    ("2021-07-08", datetime.date(2021, 7, 8)),
    ("2021-07-08T23:30:00-05:00", datetime.date(2021, 7, 8)),
    ("2021-07-08 01:00:00", datetime.date(2021, 7, 8)),
    (" 2021-07-08", None),
    ("08/07/2021", None),
    ("20210708", None),
    ("2021-02-30", None),
    ("2021-13-01", None),
    ("", None),
    (None, None),
]


def test_validation_and_reasons(spark):
    rows = [doc(date=d, load_seq=i) for i, (d, _) in enumerate(DATES)]
    rows += [doc(user_id=None), doc(user_id=""), doc(load_seq=None), doc(user_id=None, load_seq=None, date="x")]
    docs = documents(spark, rows)
    valid = doc_ops.valid_documents(docs).select("load_seq", "date").orderBy("load_seq").collect()
    assert [(r.load_seq, r.date) for r in valid] == [(i, d) for i, (_, d) in enumerate(DATES) if d is not None]
    reasons = [r.reason for r in doc_ops.validate_documents(docs).collect()]
    assert sorted(reasons) == sorted(["bad_date"] * 7 + ["missing_user", "missing_user", "missing_load_seq", "missing_user"])


def test_latest_load_wins_regardless_of_arrival(spark):
    later = ARRIVAL + datetime.timedelta(days=1)
    rows = [
        doc(load_seq=2, water=2.0, received_at=ARRIVAL),
        doc(load_seq=1, water=1.0, received_at=later),
        doc(load_seq=1, water=1.0, received_at=later),
        doc(load_seq=3, date="2021-02-30", water=9.0),
    ]
    out = doc_ops.chosen_documents(documents(spark, rows)).collect()
    assert [(r.load_seq, r.water, r.n_loads) for r in out] == [(2, 2.0, 3)]


def test_equal_load_seq_goes_to_later_arrival(spark):
    rows = [doc(load_seq=5, water=1.0, received_at=ARRIVAL),
            doc(load_seq=5, water=2.0, received_at=ARRIVAL + datetime.timedelta(hours=1))]
    out = doc_ops.chosen_documents(documents(spark, rows)).collect()
    assert [r.water for r in out] == [2.0]


def test_choice_does_not_depend_on_partitioning(spark):
    # Two different documents equal in load_seq and arrival: the tie-break is by content.
    rows = [doc(load_seq=5, water=float(w)) for w in range(10)]
    one = doc_ops.chosen_documents(documents(spark, rows).coalesce(1)).collect()
    many = doc_ops.chosen_documents(documents(spark, rows).repartition(7)).collect()
    assert [r.water for r in one] == [r.water for r in many]


def test_select_measurements_exact_names(spark):
    rows = [doc(date="2021-07-08", measurements={"Weight": 80.0, "Waist": 90.0, "weight": 1.0}),
            doc(date="2021-07-09", measurements={"Waist": 91.0, "Neck": None}),
            doc(date="2021-07-10", measurements=None)]
    out = doc_ops.measurement_rows(documents(spark, rows), ["Weight", "Waist", "Neck"]).collect()
    got = sorted((r.date.day, r.name, r.value) for r in out)
    assert got == [(8, "Waist", 90.0), (8, "Weight", 80.0), (9, "Neck", None), (9, "Waist", 91.0)]
    everything = doc_ops.measurement_rows(documents(spark, rows), None).count()
    assert everything == 5


def test_sums_skip_nulls_and_match_meals_exactly(spark):
    meals = {
        "lunch": [food(nutrition={"calories": 100.0, "sugar": 5.0}), food(nutrition={"calories": 100.0})],
        "Lunch": [food(nutrition={"calories": 50.0})],
        "pre-workout": [food(nutrition={"calories": 25.0})],
        "dinner": [food(nutrition={"calories": 10.0})],
        "snacks": None,
    }
    rows = [doc(meals=meals, measurements={"weight": 70.0}, totals={"calories": 999.0})]
    chosen = doc_ops.chosen_documents(documents(spark, rows))
    for out in [daily(flat.flatten_documents(chosen)), daily_from_documents(chosen)]:
        r = out.collect()[0]
        assert (r.lunch_calories, r.total_calories, r.weight) == (200.0, 285.0, None)
        assert (r.lunch_sugar, r.dinner_sugar, r.total_sugar) == (5.0, None, 5.0)
        assert r.breakfast_calories is None and r.snacks_calories is None


def test_exercise_metric_spellings_and_food_metric_names(spark):
    # Python dicts do not keep their key order in a Spark map, so the entry
    # order that decides the clash is written in SQL.
    ex = F.expr(
        "map('cardiovascular', array(named_struct('name', 'Run', 'nutrition_information', "
        "map('calories burned', 1.0D, 'calories_burned', 2.0D, 'weight per set', 3.0D))))"
    )
    meals = {"lunch": [food(nutrition={"calories": 1.0, "trans fat": 0.5, "unit": 7.0})]}
    docs = documents(spark, [doc(meals=meals)]).withColumn("exercises", ex)
    chosen = doc_ops.chosen_documents(docs)
    t = flat.flatten_documents(chosen)
    e = t.exercises.collect()[0]
    assert (e.calories_burned, e.weight_per_set) == (2.0, 3.0)
    f = t.foods.collect()[0]
    assert f["trans fat"] == 0.5 and f["metric_unit"] == 7.0 and f["unit"] == "square"
    assert t.foods.columns.index("fiber") < t.foods.columns.index("protein")


def test_empty_day_gets_one_goal_row_and_no_children(spark):
    chosen = doc_ops.chosen_documents(documents(spark, [doc(goals={}, meals={}, exercises={}, measurements={})]))
    t = flat.flatten_documents(chosen)
    counts = [t.days.count(), t.foods.count(), t.exercises.count(), t.goals.count(), t.measurements.count()]
    assert counts == [1, 0, 0, 1, 0]
    r = daily(t).collect()[0]
    assert sum(v is not None for v in r[5:]) == 0


@pytest.mark.parametrize("partitions", [1, 8])
def test_keys_are_stable(spark, partitions):
    rows = [doc(user_id=f"u{i % 3}", date=f"2021-07-{i % 5 + 1:02d}", load_seq=i,
                meals={"b": [food(short_name="x")], "a": [food(short_name="y"), food(short_name="z")]})
            for i in range(15)]
    chosen = doc_ops.chosen_documents(documents(spark, rows).repartition(partitions))
    got = sorted((r.id, r.meal, r.name) for r in flat.food_entry_items(chosen).collect())
    assert got[:3] == [("2021-07-01/u0#0", "a", "y"), ("2021-07-01/u0#1", "a", "z"), ("2021-07-01/u0#2", "b", "x")]
