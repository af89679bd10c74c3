"""Documents rearranged for learning to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix.  Each part gets a
sentinel, and whole blocks then change places within the same buffer: turning
both blocks round, and then the two together, exchanges them.  The same turns
lead back to the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.llm.words import slices

#: What marks the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")

FORMS = ("plain", "psm", "spm")


def _turn(buffer: np.ndarray, start: int, stop: int) -> None:
    half = (stop - start) // 2
    ahead = buffer[start : start + half].copy()
    buffer[start : start + half] = buffer[stop - half : stop][::-1]
    buffer[stop - half : stop] = ahead[::-1]


def exchange(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Let the blocks ``[start, cut)`` and ``[cut, stop)`` of a buffer change places within it."""
    view = np.frombuffer(buffer, np.uint8)
    _turn(view, start, cut)
    _turn(view, cut, stop)
    _turn(view, start, stop)


def rearrange(text: bytes, first: int, second: int, form: str, sentinels: tuple[bytes, ...]) -> bytes:
    """``text``, cut at two places, in the order of ``psm`` or ``spm``, each part behind its sentinel."""
    prefix, suffix, middle = sentinels
    buffer = bytearray(text)
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[0:0] = prefix
    first += len(prefix)
    second += len(prefix) + len(middle)
    if form == "psm":
        exchange(buffer, first, second, len(buffer))
    else:
        exchange(buffer, 0, second, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    prefix, suffix, middle = sentinels
    buffer = bytearray(output)
    if form == "psm":
        first, cut = output.index(suffix), output.index(middle)
        exchange(buffer, first, cut, len(buffer))
        second = first + len(buffer) - cut
    else:
        cut = output.index(prefix)
        exchange(buffer, 0, cut, len(buffer))
        first, second = output.index(middle) - cut, len(buffer) - cut
    del buffer[second : second + len(suffix)]
    del buffer[first : first + len(middle)]
    del buffer[: len(prefix)]
    return bytes(buffer)


def _points(text: bytes) -> int:
    """Code points of UTF-8 text: all bytes but those that go on with one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def fill_in_middle(
    docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """Cut every text of ``docs(doc_id, text)`` between lines and put its middle last.

    Returns ``doc_id, n`` (the text's number of lines), ``form, prefix_chars, middle_chars, output``.  About
    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these to suffix, prefix, middle
    (``spm``), the others to prefix, suffix, middle (``psm``).  The rest are ``plain``, and so are
    empty texts and those that contain a sentinel; their output is the text itself
    and they have no sizes.  Cuts and forms depend on ``seed`` and ``doc_id`` alone.  No end of a
    sentinel may be the beginning of one.

    A NULL text counts as empty.  Rows that share an id, or have none, draw the same
    numbers.  Texts of any length are cut whole.  Other columns are ignored; an empty table
    gives no rows.
    """
    marks = tuple(s.encode() for s in sentinels)

    def cut(doc_id: int | None, text: bytes) -> tuple:
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        ends = np.concatenate(([0], ends, [len(text)] if text and not text.endswith(b"\n") else [])).astype(np.int64)
        lines = len(ends) - 1
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or h3 % 100 >= rate or any(mark in text for mark in marks):
            return lines, "plain", None, None, text
        first, second = (int(ends[i]) for i in sorted((h1 % (lines + 1), h2 % (lines + 1))))
        form = "spm" if h4 % 100 < suffix_first else "psm"
        return lines, form, _points(text[:first]), _points(text[first:second]), rearrange(text, first, second, form, marks)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text"))
            done = [cut(doc_id, text) for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts)]
            lines, forms, prefixes, middles, outputs = zip(*done)
            columns = [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                       pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Add ``restored``, the original text, to rows with the columns ``form`` and ``output``."""
    marks = tuple(s.encode() for s in sentinels)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            outputs = (output.as_buffer().to_pybytes() for output in batch.column("output"))
            texts = [restore(output, form, marks) for output, form in zip(outputs, batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "restored"])

    return rearranged.mapInArrow(rows, rearranged.withColumn("restored", F.lit("")).schema)
