"""Comparing versions of days on documents written by hand."""

from __future__ import annotations

import datetime

from diarylake.operators.changes import audit_totals, day_changes, verify_store
from tests.fixtures import ARRIVAL, doc, documents, food, stored, stored_day

DAY = datetime.date(2021, 7, 8)
LATER = ARRIVAL + datetime.timedelta(hours=1)


def test_changes_count_copies_and_missing_values(spark):
    a, b = food("A"), food("B", unit=None)
    rows = [
        doc(load_seq=1, meals={"lunch": [a, b]}),
        doc(load_seq=3, meals={"lunch": [b, a, a]}),  # order doesn't matter, copies do
        doc(load_seq=3, meals={"lunch": []}, received_at=ARRIVAL - datetime.timedelta(hours=1)),  # received earlier
        doc(load_seq=4, meals={"Lunch": [a, a], "lunch": None}, notes=None),
        doc(load_seq=5, meals=None, notes=None, water=None),
        doc(load_seq=6, meals={}, notes=None, water=None, date="2021-07-08T10:00"),
        doc(load_seq=7, date="8.7.2021"), doc(load_seq=8, user_id=""), doc(user_id="u2", load_seq=1),
    ]
    found = sorted(tuple(r) for r in day_changes(documents(spark, rows)).collect())
    assert found == [
        ("u1", DAY, 3, 1, 1, 0, False), ("u1", DAY, 4, 3, 2, 3, True), ("u1", DAY, 5, 4, 0, 2, True), ("u1", DAY, 6, 5, 0, 0, False),
    ]


def test_totals_beside_sums_of_the_latest_load(spark):
    rows = [
        doc(load_seq=1, totals={"calories": 1.0}),
        doc(load_seq=2, totals={"calories": 35.0, "fat": None, "Calories": 5.0}, meals={
            "lunch": [food("A", nutrition={"calories": 10.0}, quantity="3"), food("A", nutrition={"calories": 10.0})],
            "mine": [food("B", nutrition={"calories": None, "fat": 2.0}), food("C", nutrition=None)], "none": None,
        }),
        doc(user_id="u2", totals={}), doc(user_id="u3", totals=None), doc(user_id="u4", totals={"fat": 1.0}),
    ]
    found = sorted(tuple(r) for r in audit_totals(documents(spark, rows)).collect())
    assert found == [
        ("u1", DAY, "Calories", 5.0, None), ("u1", DAY, "calories", 35.0, 20.0), ("u1", DAY, "fat", None, 2.0), ("u4", DAY, "fat", 1.0, None),
    ]


def test_store_against_documents(spark):
    rows = [doc(user_id=u, load_seq=5, meals={"lunch": [food("Acme - Oats"), food(name="Milk, 1 cup"), food("Milk")]})
            for u in ("missing", "older", "same", "newer")]
    header = {"complete": True, "water": 750.0, "notes": ""}
    days = [stored_day(u, "2021-07-08", load_seq=seq, **header) for u, seq in (("older", 4), ("same", 5), ("newer", 6))]
    days += [stored_day("alone", "2021-07-08", load_seq=1)]
    days[0]["notes"] = None
    oats, milk = {"meal": "lunch", "brand": "Acme", "name": "Oats"}, {"meal": "lunch", "name": "Milk"}
    foods = [{"diary_entry": "2021-07-08/older", **x} for x in (milk, oats, oats)] + [{"diary_entry": "2021-07-08/same", **x} for x in (milk, milk, oats)]
    tables = stored(spark, days=days, foods=foods)
    found = {r.user_id: tuple(r)[2:] for r in verify_store(documents(spark, rows), tables.days, tables.foods).collect()}
    assert found == {
        "missing": ("missing", None, None, None), "alone": ("unsourced", None, None, None),
        "older": ("outdated", True, 1, 1), "same": ("current", False, 0, 0), "newer": ("ahead", False, 3, 0),
    }
