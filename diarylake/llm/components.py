"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.llm.storage import discard, written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach, as ``(node, component)``.

    Each turn hangs every node's greater neighbours, and then its smaller ones,
    onto the smallest node among them (the large-star and small-star steps), until the
    edges form stars.  That takes a number of turns that grows with the
    logarithm of the longest path, and each turn is written to the checkpoint
    folder.  Edges may repeat, run either way or join a node to itself.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    digest = F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))
    before = edges.agg(*digest).first()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(down.select("a", F.col("least").alias("b"))).distinct()
        former, edges = edges, written(small, "edges")
        discard(former)
        before, after = edges.agg(*digest).first(), before
        if before == after:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
