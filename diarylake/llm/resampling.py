"""Importance resampling towards a target distribution.

Texts are described by how often runs of one and two words fall into hashed
buckets.  A bucket gains weight the more common it is in the target texts than in
the documents.  Documents are drawn without replacement, with odds that
follow their mean weight: random noise is added to it, and the highest sums win.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diarylake.llm.storage import written
from diarylake.llm.words import slices

#: Words are runs of letters, digits and all characters beyond ASCII, A-Z taken as a-z.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Text bytes searched for words at a time.
SLICE_BYTES = 1 << 20


def batch_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text that each feature of a batch belongs to, and the feature's bucket.

    The texts are joined, with a character between them that is in no word, and searched at
    once.  Runs of two words that reach over the end of a text are left out.
    """
    raw = [(text or "").encode().lower() for text in texts.to_pylist()]
    starts = np.cumsum([0, *(len(text) + 1 for text in raw[:-1])])
    found = list(_WORD.finditer(b"\0".join(raw)))
    words = [match.group() for match in found]
    places = np.fromiter((match.start() for match in found), np.int64, len(found))
    owners = np.searchsorted(starts, places, "right") - 1
    single = list(map(crc32, words))
    # A checksum goes on where that of the word and the space before it stopped.
    double = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, max(0, len(words) - 1))
    within = owners[1:] == owners[:-1]
    hashes = np.concatenate((np.array(single, np.int64), double[within]))
    return np.concatenate((owners, owners[1:][within])), hashes % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, size=SLICE_BYTES):
            total += np.bincount(batch_features(batch.column("text"), buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one row a bucket at most
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target and in the source, both smoothed by one."""
    above, below = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * above / ((s + 1.0) * below))) for s, t in zip(source.tolist(), target.tolist())])


def _weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``weight``, the floored mean gain of a document's features."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            owners, features = batch_features(batch.column("text"), len(gains))
            n_features = np.bincount(owners, minlength=batch.num_rows)
            sums = np.bincount(owners, gains[features], batch.num_rows).astype(np.int64)
            columns = [batch.column("doc_id"), pa.array((n_features + 1) // 2), pa.array(n_features), pa.array(sums // np.maximum(n_features, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise that depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = 10_000, least_words: int = 20
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the ``target(text)`` rows.

    Returns for every row of ``docs(doc_id, text)`` its ``doc_id, n_features, weight, score`` and
    ``rank``, which counts the drawn documents from 1, the highest score first, ties to the
    smaller id; others have none.  ``percent`` is of the documents with
    ``least_words`` words or more, which alone can be drawn.

    NULL and empty texts have no features and weight 0.  Rows without an id have
    no score and aren't drawn.  Rows that share an id share its noise and are
    drawn one by one.  Texts of any length are read whole.  Other columns are
    ignored; an empty table gives no rows.  Without target texts, rare words weigh most.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = _weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = written(scored, "resampling-scores")

    in_question = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    eligible = scored.where(in_question)
    drawn = eligible.count() * percent // 100
    # Scores are whole numbers in a narrow range, so there are few distinct ones, and the
    # noise keeps any of them from holding many documents.  Ranks count within each.
    levels = eligible.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select("score", F.coalesce(above, F.lit(0)).alias("above")).where(F.col("above") < drawn)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = eligible.join(levels, "score").withColumn("rank", F.when(place <= drawn, place))
    others = eligible.join(levels, "score", "left_anti").unionByName(scored.where(~in_question))
    return ranked.unionByName(others, allowMissingColumns=True).select("doc_id", "n_features", "weight", "score", "rank")
