"""The statistical methods behind the corpus operators, against plain enumeration."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from diarylake.llm.language_id import ORDER, LanguageModel
from diarylake.llm.language_model import STATES, HiddenStates
from diarylake.llm.mixing import source_targets
from diarylake.llm.token_counts import SPACE, UNKNOWN_PENALTY, WordCounter


def test_hidden_states_match_a_sum_over_all_paths():
    random = np.random.default_rng(3)
    share = lambda *shape: (lambda a: a / a.sum(axis=-1, keepdims=True))(random.uniform(0.1, 1, shape))
    states = HiddenStates(share(STATES), share(STATES, STATES), share(STATES, 5))
    texts = [[4], [0, 3, 3], [2, 1], [1, 1, 4]]
    likelihood, first, following, emitted = [], np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, 5))
    for text in texts:
        paths = {}
        for path in itertools.product(range(STATES), repeat=len(text)):
            chance = states.first[path[0]] * math.prod(states.following[a, b] for a, b in zip(path, path[1:]))
            paths[path] = chance * math.prod(states.emitted[s, c] for s, c in zip(path, text))
        total = sum(paths.values())
        likelihood.append(math.log10(total))
        for path, chance in paths.items():
            first[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                following[a, b] += chance / total
            for s, c in zip(path, text):
                emitted[s, c] += chance / total
    flat, bounds = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])
    assert np.allclose(states.log10_likelihood(flat, bounds), likelihood)
    for found, expected in zip(states.expected_counts(flat, bounds), (first, following, emitted)):
        assert np.allclose(found, expected)


def test_character_models_match_the_recursive_formula():
    # Made-up words of two languages.
    words = {"x": ["abba", "ab", "ab", "banana", "nab"], "y": ["bo", "bob", "oboe", "ab", "bobbob"]}
    grams = Counter(
        (language, run[max(0, i + 1 - ORDER) : i + 1])
        for language, own in words.items() for run in (f" {w} " for w in own) for i in range(1, len(run))
    )
    model = LanguageModel.fit(
        pa.array([l for l, _ in grams]), pa.array([g for _, g in grams]), np.array(list(grams.values()))
    )

    counts = {(l, n): Counter() for l in words for n in range(1, ORDER + 1)}
    for language in words:
        for n in range(ORDER, 0, -1):
            here = counts[language, n]
            here.update({g: c for (l, g), c in grams.items() if l == language and len(g) == n})
            if n < ORDER:
                here.update(g[1:] for g in counts[language, n + 1])
    letters = len({g for l in words for g in counts[l, 1]}) + 1

    def probability(language, gram):
        if not gram:
            return 1 / letters
        here = counts[language, len(gram)]
        ones, twos = (sum(c == k for c in here.values()) for k in (1, 2))
        discount = max(0.1, ones / max(ones + 2 * twos, 1))
        context = [c for g, c in here.items() if g[:-1] == gram[:-1]]
        shorter = probability(language, gram[1:])
        if not context:
            return shorter
        return (max(here[gram] - discount, 0) + discount * len(context) * shorter) / sum(context)

    texts = ["abba", "bob nab", "oz banana 7", "q"]
    found, characters = model.entropies(pa.array(texts))
    for text, entropies, n in zip(texts, found, characters):
        runs = [f" {w} " for w in text.split() if w.isalpha()]
        asked = [run[max(0, i + 1 - ORDER) : i + 1] for run in runs for i in range(1, len(run))]
        assert n == len(asked)
        expected = [-sum(math.log(probability(language, g)) for g in asked) / n for language in model.languages]
        assert np.allclose(entropies, expected)


def test_token_counts_match_all_splits():
    # Whole scores, so that ties are exact.
    scores = {SPACE: -3.0, "a": -3.0, "b": -4.0, "ab": -6.0, SPACE + "a": -5.0, "bab": -8.0, "ba": -7.0, "aba": -9.0}
    unknown = min(scores.values()) - UNKNOWN_PENALTY

    def splits(text):
        if not text:
            yield 0.0, 0
        for end in range(1, len(text) + 1):
            piece = text[:end]
            if piece in scores or end == 1:
                own = (scores[piece], 1) if piece in scores else (unknown, len(piece.encode()))
                for score, pieces in splits(text[end:]):
                    yield own[0] + score, own[1] + pieces

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    expected = [-max((score, -pieces) for score, pieces in splits(SPACE + w))[1] for w in words]
    assert WordCounter(scores).counts([w.encode() for w in words]).tolist() == expected


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1_000, 500, 30], [1, 1, 1, 10_000], [7]])
def test_targets_reshare_what_small_sources_cannot_give(spark, sizes):
    names = ["Z", "a", "é", None][-len(sizes) :]  # by code point, NULL last
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    left, targets = 1.5 * sum(sizes), {}
    while True:
        still = [i for i in range(len(sizes)) if i not in targets]
        share = {i: left * weights[i] / sum(weights[k] for k in still) for i in still}
        full = [i for i in still if share[i] > 2 * sizes[i]]
        if not full:
            targets.update(share)
            break
        targets.update({i: 2.0 * sizes[i] for i in full})
        left -= sum(2.0 * sizes[i] for i in full)
    table = spark.createDataFrame(list(zip(names, sizes))[::-1], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx({names[i]: t for i, t in targets.items()})
