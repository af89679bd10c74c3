"""Importing databases of one user each into a shared store.

Such a database numbers its rows from 1 in every table, and its rows name no
user.  Many are imported at once: their tables are read as one, with a column
``database`` that says which one a row is from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diarylake.functions.dates import parse_day
from diarylake.operators import merge
from diarylake.operators.flatten import child_id, day_id
from diarylake.plans import ingest
from diarylake.schema import BASE_SCHEMAS, CHILD_KEYS, CHILD_MEMBERS, DAYS_SCHEMA, Tables
from diarylake.sources.store import Store
from diarylake.streaming.sinks import BatchLog

#: Imported days come before any load of the service, which may replace them.
IMPORTED_SEQ = 0


def place_databases(databases: Tables, users: DataFrame) -> tuple[Tables, DataFrame]:
    """The five tables of all databases in the store's form, and the rows that have no place there.

    ``users(database, user_id)`` names each database's user.  If a user has a
    date twice, the day with the highest number counts.  Child rows follow their
    own database's day and keep their order.  Rows set aside are ``user_id,
    database, table_name, row`` (as JSON): days without a user or a date, days
    that don't count, and child rows without a day, such as measurements left
    over from reloads.
    """
    latest = Window.partitionBy("user_id", "day").orderBy(F.desc("id"), "database")
    days = databases.days.join(users, "database", "left").withColumn("day", parse_day(F.col("date")))
    valid = F.col("user_id").isNotNull() & F.col("day").isNotNull()
    days = days.withColumn("counts", valid & (F.row_number().over(latest) == 1)).checkpoint()
    aside = [_set_aside(days.where("not counts"), "days", databases.days.columns)]
    kept = days.where("counts").select(
        "database", F.col("id").alias("number"), day_id(F.col("day"), F.col("user_id")).alias("entry"), "user_id", "day"
    )
    values = {
        "id": day_id(F.col("day"), F.col("user_id")), "date": F.col("day"),
        "complete": F.col("complete").cast("boolean"), "load_seq": F.lit(IMPORTED_SEQ),
    }
    out = {"days": days.where("counts").select(
        *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in DAYS_SCHEMA.fields]
    )}
    in_order = Window.partitionBy("entry").orderBy("number")
    for member in CHILD_MEMBERS:
        rows = getattr(databases, member)
        metrics = [c for c in rows.columns if c not in ("database", *CHILD_KEYS)]
        found = rows.select(F.col("id").alias("number"), "database", "diary_entry", *metrics).join(
            kept.withColumnRenamed("number", "diary_entry"), ["database", "diary_entry"]
        ).withColumn("pos", F.row_number().over(in_order) - 1)
        absent = [f for f in BASE_SCHEMAS[member].fields if f.name not in (*CHILD_KEYS, *metrics)]  # never logged
        out[member] = found.select(
            child_id(F.col("entry"), F.col("pos")).alias("id"), F.col("entry").alias("diary_entry"),
            "user_id", F.col("day").alias("date"), "pos", *metrics, *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent],
        )
        lost = rows.join(kept.select("database", F.col("number").alias("diary_entry")), ["database", "diary_entry"], "left_anti")
        aside.append(_set_aside(lost.join(users, "database", "left"), member, rows.columns))
    lost = aside[0]
    for more in aside[1:]:
        lost = lost.unionByName(more)
    return Tables(**out), lost


def _set_aside(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    own = F.to_json(F.struct(*[c for c in columns if c != "database"]))
    return rows.select("user_id", "database", F.lit(table).alias("table_name"), own.alias("row"))


def import_databases(store: Store, databases: Tables, users: DataFrame, batch_id: int = 0) -> DataFrame:
    """Import many databases into ``store`` and return the days written: ``id, user_id, date, load_seq``.

    See :func:`place_databases` for the input.  A day that the service has loaded
    stays.  Rows without a place are logged below ``_rejects/databases``, once per
    ``batch_id``.  Importing the same databases again changes nothing.
    """
    store.recover()
    placed, aside = place_databases(databases, users)
    BatchLog(store.spark, f"{store.root}/_rejects/databases").append(aside, batch_id)
    incoming = placed.days.select("id", "user_id", "date", "load_seq")
    winners, _ = ingest.put_days(store, incoming, lambda won, _: merge.only_days(placed, won), publish=False)
    return winners


def day_contents(store: Store) -> DataFrame:
    """Every stored day's header with how many rows each child table has for it, and its calories."""
    tables = ingest.store_tables(store)
    out = tables.days.drop("load_seq")
    for member in CHILD_MEMBERS:
        figures = [F.count(F.lit(1)).cast("int").alias(f"n_{member}")]
        if member == "foods":
            figures.append(F.sum("calories").alias("total_calories"))
        counted = getattr(tables, member).groupBy(F.col("diary_entry").alias("id")).agg(*figures)
        out = out.join(counted, "id", "left")
    counts = [f"n_{m}" for m in CHILD_MEMBERS]
    return out.fillna(0, counts).select("id", "user_id", "date", "complete", "water", "notes", *counts, "total_calories")
