"""Words of whole texts in columnar form, for functions that run inside Arrow batches.

A word is a run of characters other than space and the control characters
from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Java and Python pattern of one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts worked on at a time inside a task; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Word ``i`` of text ``t`` is ``vocabulary[codes[bounds[t] + i]]``."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts into words; a NULL text has none.  ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts, texts.slice(0, 0)])  # ascii_lower needs an array that is no slice
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy()
    offsets = offsets - offsets[0]
    if b"" in vocabulary:
        real = codes != vocabulary.index(b"")
        offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
        codes = codes[real]
    return Words(vocabulary, codes, offsets.astype(np.int64))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per range of ``values`` between neighbouring ``bounds``."""
    values = np.ascontiguousarray(values)
    offsets = pa.py_buffer((np.asarray(bounds, np.int64) * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]).cast(pa.binary())


def mix64(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
