"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of the characters within
words.  A text goes to the language whose model gives it the lowest
cross-entropy per character.  The models share sorted arrays of n-gram hashes,
so one search finds a character's probability in every language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from diarylake.llm.fitting import logistic_loss, minimise, sigmoid
from diarylake.llm.sampling import bounded_sample
from diarylake.llm.words import mix64, slices, split_words

ORDER = 5

#: Texts that each language's model is fitted on at most; every tenth calibrates it.
SAMPLED_TEXTS = 3_000

#: Words whose scores a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 100_000

#: Bytes of new words that are scored together, which bounds the tables made for their characters.
SCORED_BYTES = 1 << 16

#: Bytes of texts that are split into words together, unless one text is longer.
SPLIT_BYTES = 2 << 20

_LETTERS = regex.compile(r"\p{L}+")
_BASE = np.uint64(0x100000001B3)


def _spelled(word: bytes) -> str:
    """The runs of letters of a word, in lower case, each with a space before and after."""
    return "".join(f" {run} " for run in _LETTERS.findall(word.decode().lower()))


def _hashed(letters: np.ndarray) -> np.ndarray:
    """A hash of each row of character codes."""
    out = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        out = out * _BASE + column
    return mix64(out)


@dataclass
class _Level:
    """The n-grams of one length seen in any language, and how often each was seen in which."""

    letters: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray, languages: np.ndarray, counts: np.ndarray, n_languages: int) -> "_Level":
        """From rows of an n-gram's character codes, its language and a count, which may repeat."""
        hashes, first, place = np.unique(_hashed(letters), return_index=True, return_inverse=True)
        summed = np.bincount(place * n_languages + languages, counts, len(hashes) * n_languages)
        return cls(letters[first], hashes, summed.reshape(len(hashes), n_languages))


def _probabilities(level: _Level, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated Kneser-Ney log probabilities of a level's n-grams in every language.

    ``shorter`` are those of the n-grams without their first character.  Also returns the
    hashes of the contexts and their log back-off weights.
    """
    ones, twos = (level.counts == 1).sum(axis=0), (level.counts == 2).sum(axis=0)
    discount = np.maximum(0.1, ones / np.maximum(ones + 2 * twos, 1))
    contexts, place = np.unique(_hashed(level.letters[:, :-1]), return_inverse=True)
    summed = lambda values: np.stack([np.bincount(place, column, len(contexts)) for column in values.T], axis=1)
    totals, kinds = summed(level.counts), summed(level.counts > 0)
    known = totals > 0
    backs = np.log(np.where(known, discount * kinds / np.where(known, totals, 1), 1))
    seen = np.where(level.counts > 0, (level.counts - discount) / np.maximum(totals, 1)[place], 0)
    return np.log(np.exp(backs[place] + shorter) + seen), contexts, backs


@dataclass
class LanguageModel:
    """Character models of several languages and what their scores mean."""

    languages: list[str]
    letters: int
    #: For each length, sorted n-gram hashes and the log probability in every language.
    grams: list[tuple[np.ndarray, np.ndarray]]
    #: For each length, sorted context hashes and the log back-off weight in every language.
    contexts: list[tuple[np.ndarray, np.ndarray]]
    #: Confidence is a logistic function of the lead over the second language.
    confidence: tuple[float, float] = (0.0, 10.0)
    #: Highest cross-entropy per character with which a text still counts as one of the languages.
    limit: float = math.inf
    _known: dict[bytes, int] = field(default_factory=dict, repr=False)
    _rows: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def fit(cls, languages: pa.Array, grams: pa.Array, counts: np.ndarray) -> "LanguageModel":
        """From counts of each language's longest n-grams: those that are full or begin with a word's space."""
        coded = languages.dictionary_encode()
        names = sorted(coded.dictionary.to_pylist())
        if not names:
            return cls([], 1, [], [])
        language = np.array([names.index(n) for n in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        lengths = pc.utf8_length(grams).to_numpy()
        levels: list[_Level] = []
        for n in range(ORDER, 0, -1):
            own = np.flatnonzero(lengths == n)
            text = "".join(grams.take(pa.array(own)).to_pylist())
            letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64).reshape(-1, n)
            parts = [(letters, language[own], counts[own])]
            if levels:  # shorter ones count the characters they were seen after
                kind, of = np.nonzero(levels[-1].counts)
                parts.append((levels[-1].letters[kind, 1:], of, np.ones(len(kind))))
            levels.append(_Level.of(*map(np.concatenate, zip(*parts)), len(names)))
        levels.reverse()
        letters = len(levels[0].hashes) + 1
        logs = np.full((1, len(names)), -math.log(letters))
        tables, contexts = [(np.zeros(0, np.uint64), logs[:0])], []
        for n, level in enumerate(levels, 1):
            ends = _find(levels[n - 2].hashes, _hashed(level.letters[:, 1:]))[0] if n > 1 else np.zeros(len(level.hashes), np.int64)
            logs, hashes, backs = _probabilities(level, logs[ends])
            tables.append((level.hashes, logs))
            contexts.append((hashes, backs))
        return cls(names, letters, tables, contexts)

    def _score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in every language, and its number of characters."""
        spelled = [_spelled(w) for w in words]
        points = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        space = points == 32
        owner = np.repeat(np.arange(len(words)), lengths)
        index = np.arange(len(points))
        # A run's characters are predicted from those since the space before it.
        opens = space & np.append(~space[1:], np.zeros(min(1, len(space)), bool))
        before = index - np.maximum.accumulate(np.where(opens, index, 0))
        rolling = [np.zeros(len(points), np.uint64)]
        for _ in range(ORDER):
            longer = points.copy()
            longer[1:] += rolling[-1][:-1] * _BASE
            rolling.append(longer)
        out = np.zeros((len(points), len(self.languages)))
        left = np.flatnonzero(before > 0)
        counted = left
        for n in range(ORDER, 0, -1):
            now = left[before[left] >= n - 1]
            hashes, values = self.grams[n]
            at, found = _find(hashes, mix64(rolling[n][now]))
            out[now[found]] += values[at[found]]
            missed = now[~found]
            hashes, values = self.contexts[n - 1]
            previous = rolling[n - 1][missed - 1] if n > 1 else np.zeros(len(missed), np.uint64)
            at, known = _find(hashes, mix64(previous))
            out[missed[known]] += values[at[known]]
            left = np.concatenate((left[before[left] < n - 1], missed))
        out[left] -= math.log(self.letters)
        sums = np.zeros((len(words), len(self.languages) + 1))
        for language in range(len(self.languages)):
            sums[:, language] = np.bincount(owner, out[:, language], len(words))
        sums[:, -1] = np.bincount(owner[counted], minlength=len(words))
        return sums

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and its number of characters scored."""
        words = split_words(texts)
        if self._rows is None or len(self._known) > REMEMBERED_WORDS:
            self._known, self._rows = {}, np.zeros((0, len(self.languages) + 1))
        new = [w for w in words.vocabulary if w not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            group = np.cumsum([len(w) for w in new]) // SCORED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(new)]
            self._rows = np.concatenate([self._rows, *(self._score(new[a:b]) for a, b in zip(cuts, cuts[1:]))])
        rows = self._rows[np.fromiter((self._known[w] for w in words.vocabulary), np.int64, len(words.vocabulary))]
        sums = np.stack([np.bincount(words.texts, column[words.codes], len(words.bounds) - 1) for column in rows.T], axis=1)
        return -sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]

    def calibrate(self, entropies: np.ndarray, languages: np.ndarray) -> None:
        """Set confidence and limit from texts of known language that the models were not fitted on."""
        if not len(entropies):
            return
        lead, best = _lead(entropies)
        right = (np.array(self.languages)[best] == languages).astype(np.float64)
        rows, weight = np.stack([np.ones(len(lead)), lead], axis=1), np.full(len(lead), 1 / len(lead))
        penalty = np.array([1e-3, 1e-4])  # keeps the loss's least point finite if all are right
        loss = lambda at: logistic_loss(rows @ at, right, weight) + float(penalty @ at**2) / 2

        def slope_and_curve(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            guess = sigmoid(rows @ at)
            return rows.T @ (weight * (guess - right)) + penalty * at, (rows.T * (weight * guess * (1 - guess))) @ rows + np.diag(penalty)

        a, b = minimise(loss, slope_and_curve, 2)
        self.confidence = (float(a), float(max(b, 1.0)))
        self.limit = float(np.quantile(entropies.min(axis=1), 0.999)) + 0.5

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence, and whether the text reads like that language at all."""
        entropies, characters = self.entropies(texts)
        lead, best = _lead(entropies)
        a, b = self.confidence
        score = sigmoid(a + b * lead)
        named = characters > 0
        languages = [self.languages[i] if ok else "und" for i, ok in zip(best.tolist(), named.tolist())]
        return languages, np.where(named, score, 0.0), named & (entropies.min(axis=1) <= self.limit)


def _find(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(hashes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return at, hashes[at] == wanted


def _lead(entropies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best = entropies.argmin(axis=1)
    if entropies.shape[1] == 1:
        return np.ones(len(entropies)), best
    two = np.partition(entropies, 1, axis=1)
    return two[:, 1] - two[:, 0], best


def fit_languages(labelled: DataFrame, sampled_texts: int = SAMPLED_TEXTS) -> LanguageModel:
    """Fit a model on ``labelled(text, lang)``; rows without text or language are left out.

    At most about ``sampled_texts`` texts of each language are used, drawn at
    random; longer texts count with all their words.  A tenth of them only calibrates the
    model, unless the language has few.  Repeated rows count each time.
    """
    rows = labelled.select(
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    ).where("text is not null and lang is not null")
    sample = bounded_sample(rows, "lang", sampled_texts)

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                split = split_words(own.column("text"))
                counts = np.bincount(split.codes, minlength=len(split.vocabulary))
                spelled = [_spelled(w) for w in split.vocabulary]
                keep = [i for i, s in enumerate(spelled) if s and counts[i]]
                runs = [(run, counts[i]) for i in keep for run in spelled[i].split()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(runs), pa.string()), pa.array([f" {r} " for r, _ in runs], pa.string()), pa.array([int(n) for _, n in runs], pa.int64())],
                    names=["lang", "run", "n"],
                )

    runs = sample.where("not held").mapInArrow(words, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    # A gram ends at any character after the first and holds up to ORDER characters, fewer near the start.
    ends = F.sequence(F.lit(2), F.length("run"))
    gram = lambda end: F.substring(F.col("run"), F.greatest(F.lit(1), end - (ORDER - 1)), F.least(end, F.lit(ORDER)))
    grams = runs.select("lang", F.explode(F.transform(ends, gram)).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = grams.toArrow()  # bounded by the sample
    model = LanguageModel.fit(*(counted[name].combine_chunks() for name in ("lang", "gram")), counted["n"].to_numpy())
    if not model.languages:
        return model
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SPLIT_BYTES):
            entropies, characters = shared.value.entropies(batch.column("text"))
            lists = pa.array(list(entropies), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), lists], names=["lang", "entropies"]).filter(pa.array(characters > 0))

    held = sample.where("held").select("text", "lang").mapInArrow(measure, "lang string, entropies array<double>").toArrow()
    entropies = np.array(held["entropies"].to_pylist(), np.float64).reshape(-1, len(model.languages))
    model.calibrate(entropies, np.array(held["lang"].to_pylist(), object))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_fits`` to the rows of ``docs``, by ``text`` alone.

    ``lang_pred`` is ``und``, with score 0, where the text is NULL or has no
    letter.  ``lang_fits`` is false there and where the text reads like none of
    the languages.  Columns of these names are replaced.  A model without
    languages answers ``und`` for every text.
    """
    names = ["lang_pred", "lang_score", "lang_fits"]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, size=SPLIT_BYTES):
            if model.languages:
                found = model.identify(batch.column("text"))
            else:
                found = ["und"] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            columns = [pa.array(found[0], pa.string()), pa.array(found[1]), pa.array(found[2])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *names])

    added = StructType().add("lang_pred", "string").add("lang_score", "double").add("lang_fits", "boolean")
    return docs.mapInArrow(identify, StructType([*docs.schema.fields, *added.fields]))
