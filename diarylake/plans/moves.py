"""Merging accounts: one account's days move into another, throughout the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.functions.dates import period_of
from diarylake.operators.flatten import day_id
from diarylake.operators.search import build_text_index
from diarylake.operators.summary import daily
from diarylake.plans import ingest
from diarylake.schema import CHILD_MEMBERS, Tables
from diarylake.sources.store import PERIOD, Store


def placed_days(days: DataFrame, moves: DataFrame) -> DataFrame:
    """Where each stored day goes: ``old_id, id, user_id, old_user_id, date, load_seq, kept``.

    ``moves(old_user_id, new_user_id)`` names every moving account once.  Where
    several accounts stored a date, the day with the highest ``load_seq`` is kept
    whole; if equal, that of the account that stays, then of the smallest ``user_id``.
    """
    new_user = F.coalesce("new_user_id", "old_user_id")
    placed = days.select(F.col("id").alias("old_id"), F.col("user_id").alias("old_user_id"), "date", "load_seq").join(
        moves.select("old_user_id", "new_user_id"), "old_user_id", "left"
    )
    placed = placed.select("old_id", day_id(F.col("date"), new_user).alias("id"), new_user.alias("user_id"), "old_user_id", "date", "load_seq")
    best = Window.partitionBy("id").orderBy(F.desc_nulls_last("load_seq"), F.col("user_id") != F.col("old_user_id"), "old_user_id")
    return placed.withColumn("kept", F.row_number().over(best) == 1)


def moved_tables(tables: Tables, placed: DataFrame) -> Tables:
    """The five tables after the moves of :func:`placed_days`.

    Child rows follow the day that ``diary_entry`` names, whatever their own user;
    orphans go, as they could end up in a moved day.
    """
    kept = placed.where("kept").select("old_id", F.col("id").alias("new_id"), F.col("user_id").alias("new_user"), F.col("date").alias("day"))
    out = {"days": _rekeyed(tables.days.join(kept, F.col("id") == F.col("old_id")), tables.days.columns, {"id": F.col("new_id")})}
    for member in CHILD_MEMBERS:
        rows = getattr(tables, member)
        rest = F.substring("id", F.length("old_id") + 1, F.length("id"))
        keys = {
            "id": F.when(F.col("id").startswith(F.col("old_id")), F.concat("new_id", rest)).otherwise(F.col("id")),
            "diary_entry": F.col("new_id"), "date": F.col("day"),
        }
        out[member] = _rekeyed(rows.join(kept, F.col("diary_entry") == F.col("old_id")), rows.columns, keys)
    return Tables(**out)


def _rekeyed(rows: DataFrame, columns: list[str], keys: dict[str, Column]) -> DataFrame:
    """``columns`` of the rows, with new keys and user where their day moves."""
    keys = {**keys, "user_id": F.col("new_user")}
    moves = F.col("new_id") != F.col("old_id")
    return rows.select(*[F.when(moves, keys[c]).otherwise(F.col(c)).alias(c) if c in keys else F.col(c) for c in columns])


def merge_accounts(store: Store, moves: DataFrame) -> DataFrame:
    """Move all days of some accounts into others, in every table of ``store``.

    See :func:`placed_days` for ``moves`` and for dates that both accounts stored.
    An account that others move into must not move itself.  Only months in which a
    day moves or goes, or an orphan lies, are written anew, with their postings and
    summary.  Returns the days kept: ``id, user_id, date, load_seq, old_user_id``.
    Making the same moves again changes nothing and writes nothing.
    """
    placed = placed_days(store.read("days"), moves).checkpoint()
    months = placed.where("not kept or id <> old_id").select(period_of(F.col("date")).alias(PERIOD))
    parents = placed.select(F.col("old_id").alias("diary_entry"))
    for member in CHILD_MEMBERS:
        orphans = store.read(member, keep_period=True).join(parents, "diary_entry", "left_anti")
        months = months.unionByName(orphans.select(PERIOD))
    periods = [row[PERIOD] for row in months.distinct().collect()]
    if periods:
        tables = moved_tables(Tables(**{m: store.read(m, periods) for m in ingest.MEMBERS}), placed)
        updates = dict(tables.items())
        if store.has("postings"):
            updates["postings"] = build_text_index(tables)
        if store.has("daily"):
            updates["daily"] = daily(tables)
        store.write(updates, periods, ingest.FIXED_COLUMNS)
    return placed.where("kept").select("id", "user_id", "date", "load_seq", "old_user_id")
