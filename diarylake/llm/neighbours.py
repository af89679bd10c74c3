"""Approximate nearest neighbours through a permutation index.

A vector is represented by its nearest pivots in order and lies in the inverted
file of the first.  Files of similar pivots are stored in blocks, and a query is
sent once to every block that holds files of its own nearest pivots.  In these files, vectors are ranked by the footrule distance of their lists to the
query's (the sum of how far each pivot moves), and those near enough are ranked
by the true measure.  How many files to read and what is near enough is fitted
on a bounded sample of queries, whose true neighbours are found first.

The measure is the inner product, which long vectors win.  So vectors get one
more coordinate that makes them all equally long; queries have 0 there, which
leaves their products as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.llm.storage import written

#: Pivots grow with the square root of the table up to here, which bounds what every task holds.
MOST_PIVOTS = 16_384
#: The pivots that lists are made of, and how many of them a list holds.
LANDMARKS = 64
LISTED = 32
#: Queries whose true neighbours the index is fitted on.
SAMPLE = 256
#: Vectors and queries that meet in one task; larger files span several blocks.
BLOCK = 16_384
#: Numbers in one intermediate matrix.
CELLS = 1 << 22


@dataclass
class PermutationIndex:
    """The pivots, and how far a query has to look for its neighbours."""

    pivots: np.ndarray
    longest: float
    #: Files that a query reads, and how much of its list a vector has to share.
    read: int = 1
    shared: int = 0

    def _missing(self, vectors: np.ndarray) -> np.ndarray:
        """The coordinate that makes vectors as long as the longest."""
        return np.sqrt(np.maximum(self.longest - (vectors * vectors).sum(axis=1), 0))

    def closeness(self, vectors: np.ndarray, pivots: int | None = None) -> np.ndarray:
        """How close each vector is to the first ``pivots`` pivots, or to all."""
        some = self.pivots[:pivots]
        return vectors @ some.T + np.outer(self._missing(vectors), self._missing(some))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The file that each vector lies in."""
        parts = [self.closeness(vectors[s]).argmax(axis=1) for s in _slices(len(vectors), len(self.pivots))]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def nearest_files(self, queries: np.ndarray) -> np.ndarray:
        """The files that each query reads."""
        parts = [
            np.argsort(-(queries[s] @ self.pivots.T), axis=1, kind="stable")[:, : self.read].astype(np.int32)
            for s in _slices(len(queries), len(self.pivots))
        ]
        return np.concatenate([np.zeros((0, min(self.read, len(self.pivots))), np.int32), *parts])

    def vector_lists(self, vectors: np.ndarray) -> np.ndarray:
        return places(self.closeness(vectors, LANDMARKS))

    def query_lists(self, queries: np.ndarray) -> np.ndarray:
        return places(queries @ self.pivots[:LANDMARKS].T)

    def fit(self, queries: np.ndarray, neighbours: np.ndarray, recall: float) -> None:
        """Look just far enough to find the share ``recall`` of the true pairs given row by row."""
        if not len(queries):
            return
        each = (1 + recall) / 2  # as either bound may lose a pair
        near = queries @ self.pivots.T
        home = near[np.arange(len(near)), self.home(neighbours)]
        self.read = int(np.quantile((near >= home[:, None]).sum(axis=1), each, method="higher"))
        overlap = np.minimum(self.query_lists(queries), self.vector_lists(neighbours)).sum(axis=1, dtype=np.int64)
        self.shared = int(np.quantile(overlap, 1 - each, method="lower"))


def places(closeness: np.ndarray) -> np.ndarray:
    """For each row and pivot, ``LISTED`` down to 1 for the nearest pivots, else 0.

    The footrule distance of two such lists falls by twice the smaller place for
    every pivot that both hold.
    """
    nearest = np.argsort(-closeness, axis=1, kind="stable")[:, :LISTED]
    out = np.zeros(closeness.shape, np.uint8)
    np.put_along_axis(out, nearest, np.arange(LISTED, 0, -1, dtype=np.uint8)[None, : nearest.shape[1]], axis=1)
    return out


def search_block(
    index: PermutationIndex, ids: np.ndarray, files: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors that each query finds in one block: query positions, ids and scores."""
    lists, asked = np.ascontiguousarray(index.vector_lists(vectors).T), index.query_lists(queries)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for part in _slices(len(queries), max(len(index.pivots), len(ids) * max(1, vectors.shape[1] // 4))):
        reads = np.zeros((len(asked[part]), len(index.pivots)), bool)
        np.put_along_axis(reads, index.nearest_files(queries[part]), True, axis=1)
        overlap = np.zeros((len(asked[part]), len(ids)), np.uint16)
        for pivot, listed in enumerate(lists):
            overlap += np.minimum(asked[part, pivot, None], listed)
        query, near = np.nonzero((overlap >= index.shared) & reads[:, files])
        scores = (vectors[near] * queries[part][query]).sum(axis=1)
        order = np.lexsort((ids[near], -scores, query))
        query, near, scores = query[order], near[order], scores[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[best] + part.start, ids[near[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _slices(rows: int, width: int) -> Iterator[slice]:
    """Row ranges of a matrix ``width`` wide that hold a bounded number of cells."""
    step = max(1, CELLS // max(1, width))
    return (slice(at, min(at + step, rows)) for at in range(0, rows, step))


def _usable(vector: Column, size: int) -> Column:
    """Neither NULL nor zero, every component a finite number, and of the given length."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _true_neighbours(candidates: DataFrame, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of all vectors for a few queries, as pairs row by row."""
    size = queries.shape[1]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, kept = np.zeros((len(queries), 0)), np.zeros((len(queries), 0, size))
        for batch in batches:
            vectors = _matrix(batch["embedding"], size)
            new = queries @ vectors.T
            top = np.argsort(-new, axis=1)[:, :k]
            scores = np.concatenate([scores, np.take_along_axis(new, top, axis=1)], axis=1)
            kept = np.concatenate([kept, vectors[top]], axis=1)
            top = np.argsort(-scores, axis=1)[:, :k]
            scores, kept = np.take_along_axis(scores, top, axis=1), np.take_along_axis(kept, top[:, :, None], axis=1)
        query = np.repeat(np.arange(len(queries)), scores.shape[1])
        yield pa.record_batch({"query": query, "score": scores.ravel(), "embedding": _lists(kept.reshape(-1, size))})

    found = candidates.select("embedding").mapInArrow(best, "query long, score double, embedding array<double>")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    pairs = found.withColumn("place", place).where(F.col("place") <= k).select("query", "embedding").toArrow()
    return queries[pairs["query"].to_numpy()], _matrix(pairs["embedding"], size)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query vector.

    ``vectors(vec_id, embedding)``; ``is_query`` tells which of its rows are
    queries.  Returns ``query_id, rank, vec_id, score``, nearest first, ties to
    the smaller ``vec_id``; a row is no neighbour of its own id.

    Every vector is indexed.  The index looks as far as it takes to find the share
    ``recall`` of the true neighbours of ``SAMPLE`` queries, so vectors without any
    structure cost more, not recall.  Queries for which it finds fewer than ``k`` are
    compared with every vector.  Files and what a query reads of them grow
    with the square root of the table.  Equal vectors are searched once, and
    only the ``k + 1`` smallest ids of each can be anyone's neighbours.

    Rows whose vector is NULL, empty, all zero, holds NULL or a non-finite
    number, or is not as long as most take no part, nor do rows without an id.
    Repeated rows count once; ids are taken to name one vector each.  Other
    columns are ignored.  An empty table gives no rows.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where("vec_id is not null and size(embedding) > 0")
    common = rows.groupBy(F.size("embedding").alias("n")).count().sort(F.desc("count"), "n").first()
    size = common["n"] if common else 1
    rows = rows.where(_usable(F.col("embedding"), size))
    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = rows.select("vec_id", "embedding", copy.alias("copy")).where(F.col("copy") <= k + 1)
    candidates = written(candidates.dropDuplicates(["embedding", "vec_id"]), "vectors")
    queries = rows.where("is_query").select("embedding").distinct()
    queries = written(queries.withColumn("query", F.monotonically_increasing_id()), "queries")

    index = _fitted_index(candidates, queries, size, k + 1, recall)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("file", pa.array(index.home(_matrix(batch["embedding"], size)), pa.int32()))

    held = candidates.select("vec_id", "embedding").mapInArrow(post, "vec_id long, embedding array<double>, file int")
    held = written(held, "files")
    best = written(_search(index, held, queries, size, k + 1), "best")
    enough = F.size("best") >= min(k + 1, held.count())
    short = written(queries.join(best.where(enough), "query", "left_anti"), "short")
    if not short.isEmpty():
        everything = replace(index, read=len(index.pivots), shared=0)
        best = best.where(enough).unionByName(_search(everything, held, short, size, k + 1))
    asking = rows.where("is_query").join(queries, "embedding").select(F.col("vec_id").alias("query_id"), "query").distinct()
    others = F.slice(F.filter("best", lambda near: near["vec_id"] != F.col("query_id")), 1, k)
    ranked = asking.join(best, "query").select("query_id", F.posexplode(others).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")


def _search(index: PermutationIndex, held: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """Per ``query`` the ``k`` best vectors that the index finds, in order."""
    starts, sizes, spans = _layout(index, held)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = index.nearest_files(_matrix(batch["embedding"], size))
            blocks = [np.unique(np.concatenate([spans[file] for file in read])) for read in files]
            yield pa.record_batch(
                {"query": batch["query"], "embedding": batch["embedding"], "blocks": pa.array(blocks, pa.list_(pa.int64()))}
            )

    def search(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        matrix, wanted = _matrix(held["embedding"], size), _matrix(asked["embedding"], size)
        query, ids, scores = search_block(index, held["vec_id"].to_numpy(), held["file"].to_numpy(), matrix, wanted, k)
        return pa.table({"query": asked["query"].to_numpy()[query], "vec_id": ids, "score": scores})

    layout = held.sparkSession.createDataFrame(
        [(file, int(starts[file]), int(sizes[file])) for file in np.flatnonzero(sizes).tolist()], "file int, start long, size long"
    )
    at = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    held = held.join(F.broadcast(layout), "file").withColumn("block", F.floor(at / BLOCK))
    asked = queries.mapInArrow(ask, "query long, embedding array<double>, blocks array<long>")
    asked = written(asked, "asked").withColumn("block", F.explode("blocks"))
    parts = written(asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "parts")
    held = held.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asked = asked.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
    keys = ["block", "part"]
    held, asked = held.select("vec_id", "file", "embedding", *keys), asked.select("query", "embedding", *keys)
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("place", place).where(F.col("place") <= k)
    return best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))


def _layout(index: PermutationIndex, held: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where each pivot's file starts in the row of all files, its size, and the blocks that it lies in.

    Files whose pivots list the same landmarks first lie beside each other.
    """
    sizes = np.zeros(len(index.pivots), np.int64)
    for row in held.groupBy("file").count().collect():  # one row per pivot at most
        sizes[row["file"]] = row["count"]
    nearest = np.argsort(-index.closeness(index.pivots, LANDMARKS), axis=1, kind="stable")[:, :4]
    order = np.lexsort(nearest.T[::-1]) if len(nearest) else np.zeros(0, np.int64)
    starts = np.zeros_like(sizes)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return starts, sizes, [np.arange(at // BLOCK, -(-(at + n) // BLOCK)) for at, n in zip(starts, sizes)]


def _fitted_index(candidates: DataFrame, queries: DataFrame, size: int, k: int, recall: float) -> PermutationIndex:
    """Choose pivots by a hash of the vectors, and fit how far queries look."""
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    facts = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).first()
    some = lambda df, n: _matrix(df.select("embedding").sort(F.xxhash64("embedding"), "embedding").limit(n).toArrow()["embedding"], size)
    pivots = some(candidates.where("copy = 1"), min(MOST_PIVOTS, LANDMARKS + math.isqrt(facts["n"])))
    index = PermutationIndex(pivots, facts["longest"] or 0.0)
    sample = some(queries, SAMPLE)
    if len(sample):
        index.fit(*_true_neighbours(candidates, sample, k), recall)
    return index


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]
    return np.concatenate([np.zeros(0), *flat]).reshape(-1, size)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())
