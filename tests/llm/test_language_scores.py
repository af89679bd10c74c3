"""Scores of words do not depend on how many are scored together."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from diarylake.llm import language_id
from diarylake.llm.language_id import LanguageModel


def test_scores_in_small_groups_equal_those_in_one(monkeypatch):
    grams = pa.array([" a", " ab", " ab ", " b", " ba", " ba "])  # made-up words of two languages
    model = lambda: LanguageModel.fit(pa.array(["x"] * 3 + ["y"] * 3), grams, np.array([3, 3, 3, 2, 2, 2]))
    texts = pa.array(["ab ba abba", "", None, "12 ab", "b" * 50 + " a ba"])
    together = model().entropies(texts)
    monkeypatch.setattr(language_id, "SCORED_BYTES", 3)
    apart = model().entropies(texts)
    assert all(np.array_equal(a, b) for a, b in zip(together, apart)) and together[0].any()


def test_many_new_words_are_scored_in_little_memory():
    # Made-up words of six languages.
    languages, grams = zip(*[(x, g) for x in "abcdef" for g in (f" {x}", f" {x}1", "0 ", "1 ")])
    model = LanguageModel.fit(pa.array(languages), pa.array(grams), np.ones(len(grams)))
    texts = pa.array([" ".join("abcdef"[i % 6] * 12 + chr(97 + i % 26) + chr(97 + i // 26 % 26) + chr(97 + i // 676) for i in range(17_000))])
    tracemalloc.start()
    try:
        model.identify(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
