"""Packing documents into training sequences of several lengths.

Documents are routed to context-size tiers (powers of two up to the longest
context).  Each tier's windows are opened by its own documents, and what they
leave free is filled from the shorter tiers, so hardly any position is padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.llm.encoding import WordEncoder, with_end
from diarylake.llm.words import binaries, slices

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "window int, step_id long, ids binary"
)


def pack_block(sizes: list[int], context: int) -> list[list[tuple[int, int, int]]]:
    """Pack documents of the given sizes (at least 1) into windows.

    Returns windows of pieces ``(document, start, length)``.  A window holds
    exactly a power of two of ids, ``context`` at most.  A document is cut
    where it is longer than the context, and where nothing shorter fits a gap.
    """
    windows: list[list[tuple[int, int, int]]] = []
    pool: list[tuple[int, int, int]] = []
    for doc, size in enumerate(sizes):
        whole = size - size % context
        windows += [[(doc, at, context)] for at in range(0, whole, context)]
        if size > whole:
            pool.append((size - whole, doc, whole))
    pool.sort()
    while pool:
        size, doc, start = pool.pop()
        window, room = [(doc, start, size)], (1 << (size - 1).bit_length()) - size
        while room and pool:
            fits = bisect_right(pool, room, key=lambda piece: piece[0])
            size, doc, start = pool.pop(max(0, fits - 1))
            taken = min(size, room)
            window.append((doc, start, taken))
            if size > taken:
                insort(pool, (size - taken, doc, start + taken))
            room -= taken
        windows += [window] if not room else _split_to_powers(window)
    return windows


def _split_to_powers(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a window that could not be filled into full windows of smaller tiers."""
    total, parts = sum(length for _, _, length in window), []
    pieces = window[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            doc, start, length = pieces.pop()
            taken = min(length, room)
            part.append((doc, start, taken))
            if length > taken:
                pieces.append((doc, start + taken, length - taken))
            room -= taken
        parts.append(part)
    return parts


def deal_steps(lengths: list[int], step_tokens: int) -> list[int]:
    """Deal windows to training steps so that each step gets nearly the same ids of every tier."""
    steps = max(1, round(sum(lengths) / step_tokens))
    dealt = [0] * len(lengths)
    for turn, window in enumerate(sorted(range(len(lengths)), key=lambda w: -lengths[w])):
        lap, place = divmod(turn, steps)
        dealt[window] = place if lap % 2 == 0 else steps - 1 - place
    return dealt


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    context: int = 2048,
    step_tokens: int = 1 << 17,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack all ids; one row per piece of a document.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    ``start`` is its place in the document, ``offset`` its place in the
    sequence, ``window`` the sequence's length, and ``step_id`` the training
    step it is dealt to.  A task packs blocks of about ``block_tokens`` ids as
    it reads them, so nothing is shuffled and memory stays bounded.

    A NULL or empty text is the end id alone.  Repeated rows, also with equal
    or NULL ids, are packed as documents of their own.  Columns other than
    ``doc_id`` and ``text`` are ignored.  An empty table gives no rows.
    """
    if context & (context - 1):
        raise ValueError("the context must be a power of two")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        count = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            sizes = np.concatenate([np.diff(b) for _, _, b in held])
            begins = np.cumsum(sizes) - sizes
            windows = pack_block(sizes.tolist(), context)
            lengths = [sum(length for _, _, length in w) for w in windows]
            pieces = np.array([p for w in windows for p in w], np.int64)
            doc, start, length = pieces.T
            window = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
            before = np.cumsum(length) - length
            first = np.concatenate(([0], np.cumsum(lengths)))[window]
            order = np.repeat(begins[doc] + start - before, length) + np.arange(length.sum())
            steps = np.array(deal_steps(lengths, step_tokens))
            out = pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(sizes[doc]),
                    pa.array(next_id + window),
                    pa.array(before - first),
                    pa.array(np.array(lengths, np.int32)[window]),
                    pa.array(next_id + steps[window]),
                    binaries(ids[order].astype("<u4"), np.append(before, length.sum())),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id", "ids"],
            )
            next_id += len(windows)
            return out

        for batch in slices(batches, size=block_tokens * 2):
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            held.append((batch.column("doc_id"), ids, bounds))
            count += len(ids)
            if count >= block_tokens:
                yield flush()
                held, count = [], 0
        if held:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_SCHEMA)
