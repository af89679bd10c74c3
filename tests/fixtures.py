"""Small diary documents built by the tests themselves."""

from __future__ import annotations

import datetime

from diarylake.schema import ARRIVED_DOC_SCHEMA, BASE_SCHEMAS, Tables

ARRIVAL = datetime.datetime(2021, 7, 9, 8, 0, 0)

_SNACK_NUTRITION = {"calories": 120.0, "carbohydrates": 13.0, "fat": 7.0, "protein": 1.0, "sodium": 27.0, "sugar": 13.0}


def doc(user_id="u1", load_seq=1, date="2021-07-08", received_at=ARRIVAL, complete=True, water=750.0,
        notes="", goals=None, totals=None, meals=None, exercises=None, measurements=None):
    return {
        "user_id": user_id, "load_seq": load_seq, "received_at": received_at, "date": date,
        "complete": complete, "water": water, "notes": notes, "goals": goals, "totals": totals,
        "meals": meals, "exercises": exercises, "measurements": measurements,
    }


def food(short_name=None, name=None, nutrition=None, quantity="1.0", unit="square"):
    return {"short_name": short_name, "name": name, "nutrition_information": nutrition,
            "quantity": quantity, "unit": unit}


def golden_day():
    """A one-day diary: three branded snacks, one climb, six goals and a weight."""
    return doc(
        meals={
            "snacks": [
                food(short_name="Cadbury's - Chocolate", nutrition=dict(_SNACK_NUTRITION)),
                food(name="Cadbury's - Chocolate, 1 square", nutrition=dict(_SNACK_NUTRITION)),
                food(short_name="Cadbury's - Chocolate - Coconut", nutrition=dict(_SNACK_NUTRITION)),
            ]
        },
        exercises={
            "cardiovascular": [
                {"name": "Rock climbing, ascending rock",
                 "nutrition_information": {"minutes": 30.0, "calories_burned": 424.0}}
            ]
        },
        goals={"calories": 2014.0, "carbohydrates": 252.0, "fat": 67.0, "protein": 101.0, "sodium": 2300.0, "sugar": 76.0},
        measurements={"Weight": 77.3},
    )


def documents(spark, rows):
    return spark.createDataFrame(rows, ARRIVED_DOC_SCHEMA)


def stored(spark, **rows):
    """The five tables from dicts; what a row doesn't name is NULL."""
    return Tables(**{
        name: spark.createDataFrame([{**dict.fromkeys(schema.names), **row} for row in rows.get(name, [])], schema)
        for name, schema in BASE_SCHEMAS.items()
    })


def stored_day(user, day, **more):
    return {"id": f"{day}/{user}", "user_id": user, "date": datetime.date.fromisoformat(day), **more}
