"""Validating, selecting and de-duplicating incoming diary documents.

Incoming documents carry ``user_id``, ``load_seq``, a raw ``date`` text and
usually ``received_at``.  A document is valid when it names a user, has a
``load_seq`` and its date starts with a real calendar day.  Every function
here is a narrow transformation except :func:`latest_load_per_day`, which
groups once by the day key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.functions.dates import parse_day
from diarylake.functions.maps import dedup_map

DAY_COL = "day"
REASON_COL = "reject_reason"


def reject_reason(user_id: Column, load_seq: Column, day: Column) -> Column:
    """First failing check, or NULL for a valid document."""
    return (
        F.when(user_id.isNull() | (user_id == F.lit("")), F.lit("missing_user"))
        .when(load_seq.isNull(), F.lit("missing_load_seq"))
        .when(day.isNull(), F.lit("bad_date"))
    )


def with_validation(docs: DataFrame) -> DataFrame:
    """Add the parsed ``day`` and the ``reject_reason`` (NULL when valid)."""
    day = parse_day(F.col("date"))
    return docs.withColumn(DAY_COL, day).withColumn(
        REASON_COL, reject_reason(F.col("user_id"), F.col("load_seq"), F.col(DAY_COL))
    )


def valid_documents(docs: DataFrame) -> DataFrame:
    """Valid documents with their raw date text replaced by the parsed day."""
    return (
        with_validation(docs)
        .where(F.col(REASON_COL).isNull())
        .drop(REASON_COL, "date")
        .withColumnRenamed(DAY_COL, "date")
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """Every document that must not be loaded, with its reason.

    Repeated rows stay repeated; valid documents give no row.
    """
    return (
        with_validation(docs)
        .where(F.col(REASON_COL).isNotNull())
        .select("user_id", "load_seq", "received_at", "date", F.col(REASON_COL).alias("reason"))
    )


def select_days(
    docs: DataFrame,
    users: Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Valid documents of the chosen users whose day lies in ``[start, end]``.

    ``users=None`` keeps every user; a missing bound leaves that side open.
    The filter on the parsed day is a plain predicate, so Catalyst keeps it
    next to the scan.
    """
    out = valid_documents(docs)
    if users is not None:
        out = out.where(F.col("user_id").isin(list(users)))
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def select_measurements(docs: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Keep only the requested measurement names of each document.

    Names match exactly; without names every measurement is kept.
    Nothing is carried from another day.
    """
    names = list(names or [])
    if not names:
        return docs.withColumn("measurements", dedup_map(F.col("measurements")))
    wanted = F.array(*[F.lit(n) for n in names])
    return docs.withColumn(
        "measurements", F.map_filter(dedup_map(F.col("measurements")), lambda k, v: F.array_contains(wanted, k))
    )


def measurement_rows(docs: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """One row per valid document and measurement kept by :func:`select_measurements`."""
    picked = select_measurements(valid_documents(docs), names)
    return picked.select(
        "user_id", "load_seq", "date", F.explode("measurements").alias("name", "value")
    )


def load_order(columns: list[str], *, tiebreak: bool = True) -> Column:
    """Ordering key of loads of one day: the higher ``load_seq`` wins, then the
    later ``received_at``; among documents equal in both, the greater hash of
    the whole content, so the choice never depends on partitioning."""
    parts = [F.col("load_seq"), F.col("received_at")]
    if tiebreak:
        parts.append(content_hash(columns))
    return F.struct(*parts)


def content_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a document's whole content, nested maps included.

    Maps are hashed as their entry arrays (in map order), so no JSON text is
    built.  Only the document fields among ``columns`` take part.
    """
    def entries(m: Column) -> Column:
        return F.map_entries(m)

    def items(m: str, fields: list[str]) -> Column:
        return F.transform(
            F.map_entries(F.col(m)),
            lambda e: F.struct(
                e["key"],
                F.transform(
                    e["value"],
                    lambda f: F.struct(
                        *[f[x] for x in fields], entries(f["nutrition_information"]).alias("ni")
                    ),
                ),
            ),
        )

    parts = {
        "user_id": F.col("user_id"), "load_seq": F.col("load_seq"), "date": F.col("date"),
        "complete": F.col("complete"), "water": F.col("water"), "notes": F.col("notes"),
        "goals": entries(F.col("goals")), "totals": entries(F.col("totals")),
        "meals": items("meals", ["short_name", "name", "quantity", "unit"]),
        "exercises": items("exercises", ["name"]),
        "measurements": entries(F.col("measurements")),
    }
    return F.xxhash64(*[expr for name, expr in parts.items() if name in columns])


def latest_load_per_day(valid: DataFrame, columns: Iterable[str] | None = None, order: Column | None = None,
                        **figures: Column) -> DataFrame:
    """The one load of each day that counts, and how often the day was loaded.

    Input: valid documents (see :func:`valid_documents`).  Output: one row
    per ``(user_id, date)`` with the document ``columns`` (by default all) of
    the winning load plus ``n_loads``.  Only these columns are sorted and
    shuffled; the choice is the same whichever are asked for.  It is one
    aggregation with ``max_by``, so partial aggregation runs before the shuffle
    and a day reloaded many times costs one buffered row per task, not a
    sorted window partition.  ``order`` is :func:`load_order`, if ``valid`` lacks some of the
    documents' content by now.  ``figures`` are further aggregates over all loads of a day.
    """
    kept = [c for c in (valid.columns if columns is None else columns) if c not in ("user_id", "date")]
    ordered = valid.withColumns({"doc": F.struct(*kept), "order": load_order(valid.columns) if order is None else order})
    return (
        ordered.groupBy("user_id", "date")
        .agg(F.max_by("doc", "order").alias("w"), F.count(F.lit(1)).alias("n_loads"),
             *[figure.alias(name) for name, figure in figures.items()])
        .select("user_id", "date", "w.*", "n_loads", *figures)
    )


def latest_load_keys(valid: DataFrame) -> DataFrame:
    """Like :func:`latest_load_per_day` but only the winner's ``load_seq`` and ``received_at``.

    Documents equal in both need no tie-break here, so their content is not read.
    """
    versions = valid.groupBy("user_id", "date", "load_seq").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n")
    )
    return versions.groupBy("user_id", "date").agg(
        F.max("load_seq").alias("load_seq"),
        F.max_by("received_at", "load_seq").alias("received_at"),
        F.sum("n").alias("n_loads"),
    )


def chosen_documents(docs: DataFrame, columns: Iterable[str] | None = None, **derived: Column) -> DataFrame:
    """Validate, then keep the latest valid load of each day, with the given document columns.

    ``derived`` are further columns, computed from each document before the choice, so
    that what they are computed from need not be moved.
    """
    valid = valid_documents(docs)
    kept = [*(valid.columns if columns is None else columns), *derived]
    return latest_load_per_day(valid.withColumns(derived) if derived else valid, kept)


def reload_history(docs: DataFrame) -> DataFrame:
    """Per day: loads, versions, arrival span, the winning load and stale arrivals.

    A load is stale when some load of the same day received strictly earlier
    had a higher ``load_seq``.  Arrivals of a day are bounded by its reloads,
    so the window below sorts one small group per day.
    """
    from pyspark.sql import Window

    valid = valid_documents(docs).select("user_id", "date", "load_seq", "received_at")
    # Max load_seq over rows received strictly earlier: the running max over the
    # rows up to this arrival time, excluding rows that arrived at the same time.
    arrivals = valid.groupBy("user_id", "date", "received_at").agg(
        F.max("load_seq").alias("max_at"), F.count(F.lit(1)).alias("n_at")
    )
    prior = arrivals.withColumn(
        "max_before",
        F.max("max_at").over(
            Window.partitionBy("user_id", "date")
            .orderBy("received_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("user_id", "date", "received_at", "max_before")
    flagged = valid.join(prior, ["user_id", "date", "received_at"], "left")
    return flagged.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct("load_seq").alias("n_versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("load_seq").alias("winning_load_seq"),
        F.count(F.when(F.col("load_seq") < F.col("max_before"), 1)).alias("n_stale"),
    )
