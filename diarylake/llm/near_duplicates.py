"""Near-duplicate documents: MinHash signatures, banding, and exact Jaccard checks.

Signatures use circulant MinHash.  One permutation scatters a document's
shingles; a second one, shifted by one more place for every coordinate, ranks
them, and each coordinate keeps the smallest rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.llm.components import connected_components
from diarylake.llm.storage import discard, written
from diarylake.llm.words import binaries, mix64, slices, split_words

#: Two documents that share 80% of their shingles miss each other in every
#: band with a probability of (1 - 0.8**8)**64, less than one in 100,000.
BANDS, ROWS = 64, 8

#: Turns in which a band's documents are compared with one of them, which
#: settles dense groups, before all that are still apart are compared in pairs.
STAR_TURNS = 2

#: Bits kept of every coordinate to estimate likeness before sets are compared.
CODE_BITS = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, and their bounds."""
    words = split_words(texts)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.vocabulary), np.uint64, len(words.vocabulary))[words.codes]
    chained = hashes
    for i in range(1, width):
        chained = mix64(chained[: len(hashes) - i]) + hashes[i:]
    chained = mix64(chained)
    sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start >= width:
            sets.append(np.unique(chained[start : stop - width + 1]))
        elif stop > start:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes(), seed=stop - start)], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def _scatter(x: np.ndarray) -> np.ndarray:
    """The first permutation: from hashes to places on a ring of 2**32."""
    return (mix64(x, 17) >> np.uint64(32)).astype(np.uint32)


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of each place on the ring; changes its argument."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x85EBCA6B)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    return places


def signatures(shingles: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures of sets that are not empty, one row each."""
    out = np.empty((len(bounds) - 1, coordinates), np.uint32)
    ring = _scatter(shingles)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(_rank(ring + np.uint32(k)), bounds[:-1])
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of each signature; keys of different bands differ."""
    keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(signature), 1), np.uint64)
    for row in signature.reshape(len(signature), bands, rows).transpose(2, 0, 1):
        keys = mix64(keys) + row
    return mix64(keys)


def codes(signature: np.ndarray) -> np.ndarray:
    """Some bits of every coordinate, packed bit by bit into 64-bit words."""
    planes = [np.packbits((signature >> np.uint32(4 + bit)) & np.uint32(1), axis=1) for bit in range(CODE_BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether two documents' codes agree as often as those of linked ones do.

    The share of equal coordinates is the likeness, give or take chance; the
    limit lies four and a half standard deviations below what links need.
    """
    words = BANDS * ROWS // 64
    differ = F.lit(0)
    for word in range(words):
        planes = [F.get(one, F.lit(p * words + word)).bitwiseXOR(F.get(other, F.lit(p * words + word))) for p in range(CODE_BITS)]
        differ = differ + F.bit_count(reduce(Column.bitwiseOR, planes))
    unlike = (1 - percent / 100) * (1 - 0.5**CODE_BITS)
    spread = math.sqrt(unlike * (1 - unlike) / (BANDS * ROWS))
    return differ <= BANDS * ROWS * (unlike + 4.5 * spread)


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of shingles, a digest of its set, its band keys and codes.

    ``set`` numbers the rows; once written, the numbers stay.
    """

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            shingles, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature = np.zeros((0, BANDS * ROWS), np.uint32)
            if len(full):
                signature = signatures(shingles, np.append(bounds[full], bounds[-1]), BANDS * ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    _digests(shingles, bounds),
                    _lists(band_keys(signature, BANDS, ROWS).view(np.int64), full, len(sizes)),
                    _lists(codes(signature), full, len(sizes)),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "codes"],
            )

    sketches = docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>, codes array<long>")
    return sketches.withColumn("set", F.monotonically_increasing_id())


def _short_key(band: Column) -> Column:
    """Half of a band's key, enough to tell a document's bands apart."""
    return F.shiftright(band, 32).cast("int")


def _short(bands: str) -> Column:
    return F.transform(bands, _short_key)


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A digest of each set; NULL for an empty one."""
    return pa.array([xxhash.xxh3_128_digest(shingles[a:b].tobytes()) if b > a else None for a, b in zip(bounds, bounds[1:])], pa.binary())


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """A list column of ``count`` rows: each row of ``values`` at its place in ``rows``, else empty."""
    lengths = np.zeros(count + 1, np.int32)
    lengths[rows + 1] = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(values.ravel()))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Each text's set of shingles and its digest."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            shingles, bounds = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([_digests(shingles, bounds), binaries(shingles, bounds)], names=["digest", "shingles"])

    return docs.mapInArrow(sets, "digest binary, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs(a, b)`` whose sets share ``percent`` of their union or more."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b")):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                shared = len(one) + len(other) - len(np.union1d(one, other))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b")), "b")
    # Sets whose sizes alone rule the link out are not compared.
    size_a, size_b = F.length("of_a"), F.length("of_b")
    both = both.where(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` that are linked by near-equal text.

    A document's set holds its distinct runs of ``width`` words, A-Z taken as
    a-z; with fewer words, all of them as one run.  Two documents are linked if
    they share ``percent`` of their sets' union or more.  Returns ``doc_id,
    n_shingles, component_id`` (the smallest id that links lead to, its own
    included) and ``kept``, which is true for one document of each group.

    Documents with equal sets are joined first, and the set, under a number of
    its own, is compared for all of them.
    Those that fall together in a band are compared with one of them at a time,
    so no group is ever expanded into all its pairs; only documents that are
    still apart after some turns are compared with each other.

    A NULL or empty text has no shingles and is linked with nothing.  Rows that
    share a ``doc_id`` are a node of the graph each row adds its links to; rows
    without one are linked with nothing and kept.  Other columns are ignored.
    An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(_sketch(docs, width), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    # Of rows with equal sets, one stands for all.  Tables that are small as a rule are
    # written before they are joined, so that Spark knows their size when it plans the join.
    first = F.min(F.struct("doc_id", "set")).alias("first")
    repeated = known.groupBy("digest").agg(first, F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = written(repeated.select("digest", "first"), "repeated-sets")
    copies = known.select("digest", "doc_id", "set").join(repeated, "digest").where("set <> first.set")
    copies = written(copies.select("set", F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")), "copies")
    own = known.join(copies.select("set"), "set", "left_anti")

    banded = own.select("set", F.explode("bands").alias("band"))
    shared = written(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band"), "shared-bands")
    members = written(banded.join(shared, "band"), "bands")
    close = written(members.select("set").distinct(), "sets-in-bands")
    close = written(own.join(close, "set").select("set", "doc_id", "digest", "codes", _short("bands").alias("bands")), "close-sets")
    sets = _sets(docs.join(close.select("doc_id").distinct(), "doc_id", "left_semi"), width).dropDuplicates(["digest"])
    sets = written(sets.join(close.select("digest", "set"), "digest").select("set", "shingles"), "sets")

    labelled = members.withColumn("component", F.col("set"))
    tried = None
    links = None
    for turn in count():
        lead = F.min_by(F.struct("set", "component"), F.xxhash64("set", F.lit(turn)))
        apart = labelled.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), lead.alias("lead")
        )
        apart = apart.where("low < high").select("band", "lead")
        former, labelled = members, written(labelled.join(apart, "band"), "apart")
        discard(former)
        members = labelled
        if turn < STAR_TURNS:
            pairs = labelled.where("component <> lead.component").select("set", F.col("lead.set").alias("other"))
        else:
            coded = labelled.join(close.select("set", "codes", "bands"), "set")
            # Two sets meet once, in the least of the bands that they share.
            least = F.array_min(F.array_intersect("x.bands", "y.bands"))
            pairs = coded.alias("x").join(
                coded.alias("y"),
                (F.col("x.band") == F.col("y.band"))
                & (F.col("x.component") < F.col("y.component"))
                & may_link(F.col("x.codes"), F.col("y.codes"), percent)
                & (least == _short_key(F.col("x.band"))),
            )
            pairs = pairs.select(F.col("x.set").alias("set"), F.col("y.set").alias("other"))
        pairs = pairs.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = written(pairs, "pairs")
        found = written(_linked(pairs, sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        if turn == STAR_TURNS or labelled.isEmpty():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        if not found.isEmpty():
            groups = connected_components(links)
            labelled = labelled.select("band", "set").join(groups.withColumnRenamed("node", "set"), "set", "left")
            labelled = labelled.withColumn("component", F.coalesce("component", "set"))
        else:
            labelled = labelled.select("band", "set", "component")

    for end in ("a", "b"):  # from sets to the documents that have them
        links = links.join(close.select(F.col("set").alias(end), F.col("doc_id").alias(f"doc_{end}")), end)
    links = links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    groups = connected_components(copies.where("a <> b").select("a", "b").unionByName(links))
    out = sketches.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id")).drop("component")
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
