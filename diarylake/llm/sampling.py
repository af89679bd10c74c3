"""Samples of bounded size for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.llm.storage import written

#: Rows that a group needs before some of them are held back.
LEAST_HELD = 50


def bounded_sample(rows: DataFrame, group: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows of each ``group`` at most, drawn row by row; all where there are fewer.

    A tenth of them, drawn likewise, is marked in the new column ``held``; none of a
    group with fewer than ``LEAST_HELD`` rows, which all are needed.  Ids
    and texts play no part, so rows that lack or share them are drawn like any
    others.  The sample is written down, as another run may draw other rows.
    """
    drawn = rows.withColumn("_draw", F.rand(seed)).withColumn("_tenth", F.rand(seed + 1) < 0.1)
    counts = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = written(counts, "group-sizes")  # so that Spark knows it is small and leaves the rows where they are
    chosen = drawn.join(counts, F.col(group) == F.col("_group")).where(F.col("_draw") * F.col("_rows") < most)
    chosen = chosen.withColumn("held", F.col("_tenth") & (F.col("_rows") >= LEAST_HELD))
    return written(chosen.drop("_draw", "_tenth", "_group", "_rows"), "sample")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row by the checksum of its key as text; -1 for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")
