"""Importance resampling against a plain computation of the same weights, scores and ranks."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from diarylake.llm.resampling import resample

SCHEMA = "doc_id long, text string, score long, rank string"
# Made-up texts with words of two kinds; the target holds one kind.
TEXTS = [" ".join(f"{'sun' if (i + j) % 5 > i % 4 else 'Rain'}{j * i % 7}" for j in range(i % 45)) for i in range(300)]
TEXTS += ["Ünï-code wörds, ABC abc x_1\x7fy " * 10, "sun1 " * 20_000, "", None, "...", TEXTS[40], TEXTS[40]]
TARGET = ["sun1 sun2 sun3", "SUN4 sun0", None, ""]


def _features(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _plain(texts, target):
    documents = [_features(text) for text in texts]
    source = Counter(b for _, own in documents for b in own)
    wanted = Counter(b for text in target for b in _features(text)[1])
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
    rows = []
    for doc_id, (words, own) in enumerate(documents):
        weight = sum(map(gain, own)) // len(own) if own else 0
        draw = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc_id, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(draw)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: place for place, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return [(doc_id, features, weight, score, ranks.get(doc_id)) for doc_id, _, features, weight, score in rows]


def test_equals_plain_computation(spark):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS)], SCHEMA).repartition(5)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    found = resample(docs, target).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == _plain(TEXTS, TARGET)


def test_drawn_documents_resemble_the_target(spark):
    texts = [("sun light " if i % 4 == 0 else "rain cloud ") * 15 for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    drawn = resample(docs, spark.createDataFrame([("sun light " * 50,)], "text string")).where("rank is not null").collect()
    assert len(drawn) == 200
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 150


def test_missing_and_repeated_ids_and_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resample(nothing, nothing).count() == 0
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] for r in found if r.doc_id is not None) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in found if r.doc_id is None] == [(None, None)]
