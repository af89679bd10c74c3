"""Archives give back every page, whatever the pages hold and wherever Spark cuts the files."""

from __future__ import annotations

import hashlib

import pytest

from diarylake.llm.warc import read_pages, read_warc, write_warc
from diarylake.session import work_folder

# Made-up pages, many of which hold what looks like records of an archive.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    RECORD, "\n" + RECORD * 40, None, "", "é" * 700, "é" * 700, "é" * 700, "twice", "twice",
    "\nWARC/1.1\r\nContent-Length: 999999999\r\n\r\n", "\r\n\r\n\r\n\r\n", "x" * 40_000, "\nWARC/1.", "last",
]
SCHEMA = "page_id long, url string, html string, content string, number int"


def _rows():
    return [(i, f"http://example.org/{i}\nWARC/1.1" if i % 3 else None, html, "extra", 1) for i, html in enumerate(PAGES * 3)]


@pytest.fixture(params=[None, "900"], ids=["whole files", "cut files"])
def cut(spark, request):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    if request.param:
        for name in names:
            spark.conf.set(name, request.param)
    yield
    for name in names:
        spark.conf.unset(name)


def test_pages_come_back(spark, cut):
    rows = _rows()
    folder = work_folder(spark, "test-archive")
    write_warc(spark.createDataFrame(rows, SCHEMA).repartition(2), folder)
    found = {r.page_id: r for r in read_pages(spark, folder).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for page_id, url, html, *_ in rows:
        payload, page = (html or "").encode(), found[page_id]
        original = max(i for i, _, other, *_ in rows if other == html)
        revisits = len(payload) >= 1_000 and original != page_id
        assert page.record_type == ("revisit" if revisits else "response")
        assert page.refers_to == (original if revisits else None)
        assert (page.payload_bytes, page.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert page.payload == (None if revisits else payload)
        assert page.url == (url and url.replace("\n", "%0A"))


def test_rows_without_or_with_the_same_id(spark):
    long = "long page " * 200
    rows = [(None, None, long), (None, None, "short"), (5, None, long), (5, None, long), (4, None, long), (None, None, "y" * 2_000), (None, None, "y" * 2_000)]
    folder = work_folder(spark, "test-archive")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in read_pages(spark, folder).collect())
    assert found == [
        (0, "response", 0, 5), (0, "response", 0, 2_000), (0, "response", 0, 2_000), (0, "revisit", 5, 2_000),
        (4, "revisit", 5, 2_000), (5, "response", 0, 2_000), (5, "response", 0, 2_000),
    ]


def test_empty_table_and_broken_files(spark):
    folder = work_folder(spark, "test-archive")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_pages(spark, folder).count() == 0

    record = lambda text: f"WARC/1.0\r\ncontent-length: {len(text)}\r\n\r\n{text}\r\n\r\n"
    files = {
        "one record cut short": (record("a") + record("bcdef")[:-9], ["a"]),
        "nothing begins where the first one ends": (record("a") + "junk\r\n\r\n" + record("b"), ["a"]),
        "no archive": ("junk\n" + record("a"), []),
        "no length": (record("a") + "WARC/1.0\r\nWARC-Type: x\r\n\r\nb\r\n\r\n" + record("c"), ["a"]),
    }
    for name, (text, expected) in files.items():
        folder = work_folder(spark, "test-archive")
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(folder)
        assert [bytes(r.block).decode() for r in read_warc(spark, folder).collect()] == expected, name
