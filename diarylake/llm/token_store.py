"""A binary store of token ids with constant-time access by document key.

The store is a folder of shards in ascending key order.  A shard holds the raw
ids of its documents one after the other, their sizes and keys, and a minimal
perfect hash index: it maps each key to a slot of its own without storing the
key, and the slot holds a fingerprint, which tells foreign keys apart, and the
document's place in the shard.  ``parts`` beside the shards lists how many ids
lie before each group of shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diarylake.llm.encoding import WordEncoder, with_end
from diarylake.llm.words import binaries, gather, mix64, slices

#: Text bytes that one shard takes; a longer document has a shard of its own.
SHARD_BYTES = 1 << 20

SHARD_SCHEMA = (
    "part int, start long, first_key long, last_key long, keyless int, id_bytes int, "
    "keys binary, sizes binary, levels binary, bits binary, slots binary, ids binary"
)

_SLOT = np.dtype([("fingerprint", "<u4"), ("place", "<u4")])


class PerfectHash:
    """A minimal perfect hash function over 64-bit keys.

    Each level is a bit array in which a key sets the bit that it alone hashes
    to; keys that collide go on to the next level.  A key's slot is the number
    of bits set before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self._ranks = np.cumsum(bits, dtype=np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, bits = [], []
        while len(keys):
            size = max(8, 2 * len(keys))
            at = mix64(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(levels, "<u8"), np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = (mix64(keys[left], level) % np.uint64(size)).astype(np.int64) + base
            hit = self.bits[at]
            found[left[hit]] = self._ranks[at[hit]] - 1
            left, base = left[~hit], base + size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys, 1000) >> np.uint64(32)).astype("<u4")


def _shard(part: int, start: int, keys: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> dict:
    keyless = keys.null_count  # sorted first
    known = keys.drop_null().to_numpy().astype("<i8")
    distinct, places = np.unique(known, return_index=True)
    index = PerfectHash.build(distinct)
    slots = np.zeros(len(distinct), _SLOT)
    at = index.slots(distinct)
    slots["fingerprint"][at] = _fingerprints(distinct)
    slots["place"][at] = places + keyless
    return {
        "part": part,
        "start": start,
        "first_key": int(known[0]) if len(known) else None,
        "last_key": int(known[-1]) if len(known) else None,
        "keyless": keyless,
        "id_bytes": ids.dtype.itemsize,
        "keys": known.tobytes(),
        "sizes": np.diff(bounds).astype("<i8").tobytes(),
        "levels": index.levels.tobytes(),
        "bits": np.packbits(index.bits).tobytes(),
        "slots": slots.tobytes(),
        "ids": ids.tobytes(),
    }


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenise ``docs(doc_id, text)`` into a new store at ``folder``, in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a NULL or empty text is that id alone.
    Rows with a NULL ``doc_id`` come first and can only be read in sequence.
    Rows that share a ``doc_id`` are all kept, next to each other.  Other
    columns are ignored.  An empty table gives a store without documents.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        schema = None
        for batch in slices(batches):  # of several shards, as each distinct word of a slice is looked up once
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            ids, first = ids.astype(encoder.id_type), 0
            for docs in slices([batch], size=SHARD_BYTES):
                own = bounds[first : first + docs.num_rows + 1]
                row = _shard(part, start, docs.column("doc_id"), ids[own[0] : own[-1]], own)
                start += int(own[-1] - own[0])
                first += docs.num_rows
                schema = schema or pa.schema(
                    [(n, pa.int32() if n in ("part", "keyless", "id_bytes") else pa.binary() if isinstance(row[n], bytes) else pa.int64()) for n in row]
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encode, SHARD_SCHEMA).write.parquet(f"{folder}/shards")
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    ids = F.length("ids") / F.col("id_bytes")
    parts = shards.groupBy("part").agg(F.sum(ids).cast("long").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    parts.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts")


def _documents(shard: dict, keys: np.ndarray | None) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, starts in the part, sizes and ids of a shard's documents; of ``keys`` alone, if given."""
    held = np.frombuffer(shard["keys"], "<i8")
    sizes = np.frombuffer(shard["sizes"], "<i8")
    levels = np.frombuffer(shard["levels"], "<u8")
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=int(levels.sum())).astype(bool)
    slots = np.frombuffer(shard["slots"], _SLOT)
    keyless, wanted = shard["keyless"], held if keys is None else np.unique(keys)
    distinct = np.unique(wanted)
    at = PerfectHash(levels, bits).slots(distinct)
    ours = at >= 0
    ours[ours] = slots["fingerprint"][at[ours]] == _fingerprints(distinct[ours])
    first = slots["place"][at[ours]].astype(np.int64)
    ours[ours], first = (same := held[first - keyless] == distinct[ours]), first[same]
    copies = np.searchsorted(held, distinct[ours], "right") - (first - keyless)
    places = gather(first, copies)
    if keys is None:
        places = np.concatenate((np.arange(keyless), places))
    doc_ids = pa.array(np.concatenate((np.zeros(keyless, np.int64), held))[places], mask=places < keyless)
    starts = (np.cumsum(sizes) - sizes)[places]
    ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")
    return doc_ids, starts, sizes[places], ids[gather(starts, sizes[places])].astype("<u4")


def read_token_store(spark: SparkSession, folder: str, keys: Sequence[int] | None = None) -> DataFrame:
    """The store's documents: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    With ``keys``, a list that fits a task, only their shards are read, and
    each document is found through its shard's index; keys that the store
    lacks give no row.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                doc_ids, starts, sizes, ids = _documents(shard, wanted)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), shard["part"], np.int32)),
                        doc_ids,
                        pa.array(starts + shard["start"]),
                        pa.array(sizes),
                        binaries(ids, np.concatenate(([0], np.cumsum(sizes)))),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", "ids"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    if wanted is not None:
        low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (1, 0)
        shards = shards.where((F.col("last_key") >= low) & (F.col("first_key") <= high))
    found = shards.mapInArrow(fetch, "part int, doc_id long, start long, n_tokens long, ids binary")
    parts = spark.read.parquet(f"{folder}/parts").select("part", "before")
    return found.join(F.broadcast(parts), "part").select(  # parts: one row per writing task
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
