"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.llm.storage import written
from diarylake.llm.words import WORD_PATTERN

#: Documents whose expected copies are summed in one window partition.
ROWS_PER_RUN = 50_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take of each source, from ``sizes(source, source_size)``, one row per source.

    The mix takes ``share`` times all words.  Sources in code-point order, NULL
    last, weigh ``weights`` in turn.  No source gives more than ``most`` times
    its size; what that leaves is shared by weight among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # these windows see one row per source
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    table = table.withColumn("fill", F.col("cap") / F.col("weight"))
    # Sources reach their cap in order of cap per weight; the level is where the words run out.
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * float(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(later))
    table = table.withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everywhere))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document a mix of ``docs(doc_id, text, source)`` takes.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    row of ``docs``; ``size`` is the document's number of words.  Every document
    of a source expects ``target / source_size`` copies.  These are summed
    along the source, shortest documents first, from one random offset per
    source, and a document is taken once for each whole number that the sum
    passes.  So copies differ from the expectation by less than one, and long
    and short documents are taken alike.

    The sum runs over stretches of a source of similar size, split further by
    a hash of the id where one holds many rows, so no source goes to one task.
    NULL or empty texts have size 0 and are sampled like any others.  Rows may
    share an id or have none.  A source without words has target 0.
    """
    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"),
    )
    # The steps of size are a sixteenth of an octave: some 500 at most.
    slim = slim.withColumn("step", F.floor(F.log2(F.col("size") + 1) * 16).cast("int"))
    slim = written(slim, "mix-sizes")
    steps = slim.groupBy("source", "step").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    steps = steps.withColumn("splits", F.ceil(F.col("rows") / ROWS_PER_RUN).cast("int"))
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    placed = slim.alias("d").join(
        steps.select(F.col("source").alias("s"), F.col("step").alias("t"), "splits"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t")),
    )
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", "size"), F.col("splits")).cast("int"))
    placed = placed.select("doc_id", "source", "size", "step", "run")
    runs = placed.groupBy("source", "step", "run").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("source").orderBy("step", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    runs = runs.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("step").alias("t"), F.col("run").alias("r"), "before", "source_size", "target"
    )
    rank = F.row_number().over(Window.partitionBy("source", "step", "run").orderBy("size", "doc_id"))
    ranked = placed.withColumn("rank", rank).join(
        runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t")) & (F.col("run") == F.col("r"))
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    passed = lambda documents: F.floor(documents * expected + offset)
    place = F.col("before") + F.col("rank")
    return ranked.select(
        "doc_id", "source", "size", "source_size", "target", (passed(place) - passed(place - 1)).cast("int").alias("copies")
    )
