"""The permutation index against comparing everything, where it has something to leave out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from diarylake.llm import neighbours
from diarylake.llm.neighbours import nearest_neighbours


def _clusters(random):
    centres = random.normal(size=(60, 16)) * 4
    return np.repeat(centres, 100, axis=0) + random.normal(size=(6_000, 16)) * 0.5


def _mixed_lengths(random):
    return random.normal(size=(6_000, 16)) * random.uniform(0.3, 3, size=(6_000, 1))


@pytest.mark.parametrize("made, most_compared", [(_clusters, 0.25), (_mixed_lengths, 1.0)])
def test_recall_where_the_index_filters(spark, monkeypatch, made, most_compared):
    monkeypatch.setattr(neighbours, "BLOCK", 1_000)  # so that there are several blocks
    vectors = made(np.random.default_rng(5))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect()
    assert len(rows) == len({(r.query_id, r["rank"]) for r in rows}) == 3_000
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    found = {(r.query_id, r.vec_id) for r in rows}
    assert np.mean([(q * 20, int(v)) in found for q, near in enumerate(best) for v in near]) >= 0.9
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9 for r in rows)

    longest = float((vectors * vectors).sum(axis=1).max())
    index = neighbours.PermutationIndex(vectors[np.random.default_rng(6).permutation(6_000)[:140]], longest)
    index.fit(np.repeat(vectors[::20], 10, axis=0), vectors[best.ravel()], 0.97)
    reads = [np.isin(index.home(vectors), files).mean() for files in index.nearest_files(vectors[::20])]
    assert np.mean(reads) <= most_compared


def test_many_equal_vectors_and_repeated_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(200)] + [(i, [0.5, float(i)]) for i in range(200, 210)] + [(0, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=3, recall=1).sort("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 201, 20))
    assert got[0] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)] and got[20] == [(1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)]
    assert [v for _, v, _ in got[200]] == [209, 208, 207]


def test_empty_tables_and_no_queries(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(1, [1.0])], schema), F.lit(False)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0
