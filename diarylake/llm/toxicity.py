"""Toxicity scoring by weak supervision.

Many simple voters, each a word or a word beginning, call a text toxic when
they find it.  A generative model of their votes estimates how accurate each
is and how far they merely repeat each other, and gives every training text a
probability of being toxic.  A linear classifier learns that probability and
scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.llm.fitting import logistic_loss, minimise, sigmoid
from diarylake.llm.sampling import bounded_sample
from diarylake.llm.storage import written
from diarylake.llm.words import slices, split_words

#: Labelled texts of each class that the voters are found and weighed on at most.
SAMPLED_TEXTS = 20_000

#: Voters at most, the surest first; the toxic texts each must be found in, and
#: how many times as often as in clean ones.
VOTERS, LEAST_TEXTS, LEAST_LIFT = 1_000, 3, 20.0

#: Lengths in characters of the word beginnings that are looked at.
STEMS = (4, 5, 6)

_EDGES = b".,;:!?\"'()[]{}*%$&#<>|-_/\\"


def patterns_of(word: bytes) -> list[str]:
    """The patterns that a lower-case word matches: itself, and its beginnings as ``stem*``."""
    text = word.strip(_EDGES).decode(errors="ignore")
    return [text, *(f"{text[:n]}*" for n in STEMS if len(text) >= n)] if text else []


def _matches(texts: pa.Array, wanted: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Distinct (text, pattern) pairs, and the patterns by number; of ``wanted`` patterns alone, if given."""
    words = split_words(texts)
    numbers: dict[str, int] = {} if wanted is None else wanted
    matched, sizes = [], []
    for word in words.vocabulary:
        if wanted is None:
            own = [numbers.setdefault(p, len(numbers)) for p in patterns_of(word)]
        else:
            own = [numbers[p] for p in patterns_of(word) if p in numbers]
        matched += own
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    hit = np.flatnonzero(sizes[words.codes]) if len(sizes) else np.zeros(0, np.int64)
    codes, owners = words.codes[hit], words.texts[hit]
    pairs = np.unique(owners * len(sizes) + codes) if len(hit) else np.zeros(0, np.int64)
    owners, codes = np.divmod(pairs, max(1, len(sizes)))
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    place = np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())
    flat = np.array(matched, np.int64)[place]
    pairs = np.unique(np.repeat(owners, lengths) * max(1, len(numbers)) + flat)
    owners, patterns = np.divmod(pairs, max(1, len(numbers)))
    return owners, patterns, list(numbers)


@dataclass
class ToxicityModel:
    """A linear classifier over patterns."""

    start: float
    weights: dict[str, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        wanted = {p: i for i, p in enumerate(self.weights)}
        owners, patterns, _ = _matches(texts, wanted)
        weights = np.array(list(self.weights.values()), np.float64)
        odds = self.start + np.bincount(owners, weights[patterns] if len(patterns) else None, len(texts))
        return sigmoid(odds)


@dataclass
class Votes:
    """Which voters speak up for which text, as pairs of numbers; most voters are silent on most texts."""

    texts: np.ndarray
    voters: np.ndarray
    n_texts: int
    n_voters: int

    def tally(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of its voters' weights."""
        return np.bincount(self.texts, weights[self.voters], self.n_texts)

    def support(self, weights: np.ndarray) -> np.ndarray:
        """For each voter, the sum of its texts' weights."""
        return np.bincount(self.voters, weights[self.texts], self.n_voters)

    def together(self, weights: np.ndarray, block: int = 1_000) -> np.ndarray:
        """For each two voters, the sum of the weights of the texts that both speak up for."""
        out = np.zeros((self.n_voters,) * 2)
        bounds = np.searchsorted(self.texts, np.arange(0, self.n_texts + block, block))
        for start, a, b in zip(range(0, self.n_texts, block), bounds, bounds[1:]):
            dense = np.zeros((min(block, self.n_texts - start), self.n_voters))
            dense[self.texts[a:b] - start, self.voters[a:b]] = 1
            out += (dense.T * weights[start : start + block]) @ dense
        return out

    def with_silence(self) -> "Votes":
        """The votes with one more voter, which speaks up where all others are silent."""
        silent = np.flatnonzero(np.bincount(self.texts, minlength=self.n_texts) == 0)
        texts = np.concatenate((self.texts, silent))
        voters = np.concatenate((self.voters, np.full(len(silent), self.n_voters)))
        order = np.argsort(texts, kind="stable")
        return Votes(texts[order], voters[order], self.n_texts, self.n_voters + 1)


def label_posteriors(votes: Votes, annotated: np.ndarray, stands_for: np.ndarray, tolerance: float = 1e-4) -> np.ndarray:
    """Probability that each text is toxic, from its votes, by expectation-maximisation.

    Each text counts as the number of texts that it ``stands_for``.
    ``annotated`` is the probability that the text's annotation alone gives; it
    takes part as a voter whose accuracy is known.  A voter that finds nothing
    abstains; one more voter speaks up where all others do.  A voter's log odds
    are divided by how many voters it agrees with beyond chance among texts of
    either class, so voters that repeat each other count about once.  That number
    is taken from the annotations once: counted anew in every turn it can swing for
    ever.  Each turn moves the beliefs by a smaller share of what the votes ask for, and
    the turns end once they ask for next to nothing.
    """
    votes = votes.with_silence()
    belief = annotated.astype(np.float64)
    given = np.log(belief / (1 - belief))
    repeats = np.zeros((votes.n_voters,) * 2)
    for weight in (stands_for * belief, stands_for * (1 - belief)):
        support, total = votes.support(weight), weight.sum()
        mean = (support + 0.5) / (total + 1)
        shared = votes.together(weight) - np.outer(mean, support) - np.outer(support, mean) + total * np.outer(mean, mean)
        spread = np.sqrt(np.maximum(shared.diagonal(), 0)) + 1e-9
        repeats = np.maximum(repeats, shared / np.outer(spread, spread))
    np.fill_diagonal(repeats, 1)
    repeats = np.where(repeats > 0.3, repeats, 0).sum(axis=1)
    for turn in count(1):
        toxic, clean = ((votes.support(weight) + 0.5) / (weight.sum() + 1) for weight in (stands_for * belief, stands_for * (1 - belief)))
        change = sigmoid(given + votes.tally(np.log(toxic / clean) / repeats)) - belief
        belief = belief + change / np.sqrt(turn)
        if np.average(np.abs(change), weights=stands_for) < tolerance:
            return belief


def fit_linear(votes: Votes, target: np.ndarray, stands_for: np.ndarray, penalty: float = 0.1) -> tuple[float, np.ndarray]:
    """Logistic regression on soft labels; returns the intercept and the voters' weights.

    Each text counts as the number of texts that it ``stands_for``.
    """
    ridge = np.full(votes.n_voters + 1, penalty)
    ridge[0] = 1e-3
    odds = lambda at: at[0] + votes.tally(at[1:])
    loss = lambda at: logistic_loss(odds(at), target, stands_for) + float(ridge @ at**2) / 2

    def slope_and_curve(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        guess = sigmoid(odds(at))
        miss, bend = stands_for * (guess - target), stands_for * guess * (1 - guess)
        curve = np.zeros((len(at),) * 2)
        curve[0, 0], curve[0, 1:], curve[1:, 1:] = bend.sum(), votes.support(bend), votes.together(bend)
        curve[1:, 0] = curve[0, 1:]
        return np.append(miss.sum(), votes.support(miss)) + ridge * at, curve + np.diag(ridge)

    weights = minimise(loss, slope_and_curve, votes.n_voters + 1)
    return float(weights[0]), weights[1:]


def fit_toxicity(labelled: DataFrame, docs: DataFrame | None = None, sampled_texts: int = SAMPLED_TEXTS) -> ToxicityModel:
    """Fit on ``labelled(text, toxic)``; rows with a NULL label are left out.

    If the texts are elsewhere, ``labelled`` has ``doc_id`` instead and ``docs(doc_id, text)`` holds
    them; only those drawn are then looked up.

    At most about ``sampled_texts`` texts of each class are used, drawn at
    random.  Each stands for its share of the class's texts, so scores follow the
    true share of toxic texts in a table of any size.  Texts of any length are read whole,
    and repeated rows count each time.  Without any toxic text the model calls
    nothing toxic.
    """
    own = F.col("text").cast("string").alias("text") if docs is None else F.col("doc_id")
    rows = labelled.select(own, (F.col("toxic").cast("int") == 1).alias("toxic")).where("toxic is not null")
    sample = bounded_sample(rows, "toxic", sampled_texts)
    if docs is not None:
        sample = written(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id"), "sampled-texts")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    everywhere = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not n_toxic:
        return ToxicityModel(-10.0, {})

    def count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            owners, patterns, names = _matches(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[owners]
            both = [np.bincount(patterns[toxic == t], minlength=len(names)).astype(np.int64) for t in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, both)], names=["pattern", "t", "c"])

    found = sample.mapInArrow(count_patterns, "pattern string, t long, c long").groupBy("pattern").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    lift = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    found = found.where(F.col("t") >= LEAST_TEXTS).withColumn("lift", lift).where(F.col("lift") > float(np.log(LEAST_LIFT)))
    names = [r["pattern"] for r in found.sort(F.desc(F.col("lift") * F.sqrt("t")), "pattern").limit(VOTERS).collect()]
    if not names:
        return ToxicityModel(float(np.log((everywhere[True] + 1) / (everywhere.get(False, 0) + 1))), {})
    wanted = {p: i for i, p in enumerate(names)}

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            owners, patterns, _ = _matches(batch.column("text"), wanted)
            offsets = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=batch.num_rows)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(patterns.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], names=["toxic", "votes"])

    voted = sample.mapInArrow(vote, "toxic boolean, votes array<int>")
    # Texts with the same label and the same voters are one row here.
    voted = voted.groupBy("toxic", "votes").agg(F.count(F.lit(1)).alias("n")).toArrow()
    lists = voted["votes"].combine_chunks()
    texts = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    votes = Votes(texts, lists.flatten().to_numpy(), len(lists), len(names))
    label = voted["toxic"].to_numpy().astype(bool)
    stands_for = voted["n"].to_numpy() * np.where(label, everywhere[True] / n_toxic, everywhere.get(False, 0) / max(1, n_clean))
    belief = label_posteriors(votes, np.where(label, 0.9, 0.02), stands_for)
    start, weights = fit_linear(votes, belief, stands_for)
    return ToxicityModel(start, {p: float(w) for p, w in zip(names, weights)})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for each row of ``docs(doc_id, text)``.

    NULL and empty texts get the score of a text in which no voter finds
    anything.  Other columns are ignored; an empty table gives no rows.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
