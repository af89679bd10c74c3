"""Rearranged documents against a plain computation, and the way back."""

from __future__ import annotations

import hashlib
import re

from diarylake.llm.fill_in_middle import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, n string, restored int"
# Made-up texts: few and many lines, empty lines, no last line end, sentinels, very long.
TEXTS = [
    None, "", "\n", "one line", "one line\n", "a\nb\nc\n\n\nd", "é\nßtraße\r\n日本\n", "has <S> in it\nx\n", "<", "<\nP>\n<S\n>\n",
    "line\n" * 30_000, "x" * 100_000, *("".join(f"{j}<\n" for j in range(i)) for i in range(60)),
]


def _plain(doc_id, text, rate):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(lines), "plain", None, None, text
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_computation_and_restores_texts(spark):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)], SCHEMA)
    for rate in (100, 50):
        forms = set()
        for row in restore_texts(fill_in_middle(docs, rate=rate)).collect():
            text = TEXTS[row.doc_id] or ""
            assert tuple(row)[1:6] == _plain(row.doc_id, text, rate)
            assert row.restored == text
            forms.add(row.form)
        assert forms == {"plain", "psm", "spm"}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc\n", None, None), (1, "a\nb\nc\n", None, None), (1, "a\nb\nc\n", None, None)], SCHEMA)
    found = restore_texts(fill_in_middle(docs)).collect()
    assert [r.restored for r in found] == ["a\nb\nc\n"] * 3
    assert len({r.output for r in found if r.doc_id == 1}) == 1
    assert fill_in_middle(docs.where("doc_id = 2")).count() == 0
