"""Exact likelihood of texts under a hidden Markov language model.

Hidden states follow one another as a Markov chain and emit word classes; each
frequent word is a class of its own, and the others are classed by their last
letters.  Within its class a word has its share of the corpus, less a discount
that is kept for words never seen.  Baum-Welch counts, summed over all
partitions, train the states; a scaled forward recursion scores whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.llm.storage import written
from diarylake.llm.words import binaries, slices, split_words

STATES = 8

#: Frequent words that are a class each, and classes for all others.
OWN_CLASSES, ENDING_CLASSES = 3_000, 512

#: The most frequent words, whose counts every task holds; others are joined.
HEAD_WORDS = 200_000

#: Share of one count that every seen word gives up for unseen words of its class.
DISCOUNT = 0.75

#: What the plain unigram baseline adds to every count.
ADDED = 0.1

#: Words that training reads as one stretch at most; each text begins a new one.
STRETCH = 128

CLASSES = OWN_CLASSES + ENDING_CLASSES + 1
END_CLASS = CLASSES - 1


def _ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


@dataclass
class HiddenStates:
    """Probabilities of the first state, of the next state, and of each class in each state."""

    first: np.ndarray
    following: np.ndarray
    emitted: np.ndarray

    @classmethod
    def begin(cls, class_counts: np.ndarray, seed: int = 0) -> "HiddenStates":
        """States that tend to last and differ a little in what they emit."""
        random = np.random.default_rng(seed)
        emitted = (class_counts + 0.5)[None, :] * random.uniform(0.5, 1.5, (STATES, len(class_counts)))
        following = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(following, 0.9)
        return cls(np.full(STATES, 1 / STATES), following, emitted / emitted.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, first: np.ndarray, following: np.ndarray, emitted: np.ndarray) -> "HiddenStates":
        share = lambda counts, more: (counts + more) / (counts + more).sum(axis=-1, keepdims=True)
        return cls(share(first, 0.1), share(following, 0.1), share(emitted, 0.01))

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The scaled forward recursion over whole sequences, all in step, longest first."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = bounds[:-1][order], lengths[order]
        running = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")  # still going at each step
        emitted = np.ascontiguousarray(self.emitted.T)
        total = np.zeros(len(order))
        state = np.broadcast_to(self.first, (len(order), STATES))
        for step, alive in enumerate(running.tolist()):
            if step:
                state = state[:alive] @ self.following
            state = state[:alive] * emitted[classes[starts[:alive] + step]]
            scale = state.sum(axis=1)
            total[:alive] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected_counts(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of first states, transitions and emissions over texts, none of them empty.

        Long texts are read in stretches.  A stretch within a text begins in
        any state as often as the chain visits it, and adds no first state.
        """
        starts, lengths, opens = _stretches(bounds)
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # still going at each step
        flat = np.concatenate([classes[starts[:alive] + t] for t, alive in enumerate(running)])
        ends = np.cumsum(running)
        steps = [slice(end - alive, end) for end, alive in zip(ends.tolist(), running.tolist())]
        emitted = np.ascontiguousarray(self.emitted.T)[flat]
        forward = np.empty((len(flat), STATES))
        scales = np.empty((len(flat), 1))
        visited = np.linalg.matrix_power(self.following, 1 << 10).mean(axis=0)
        state = np.where(opens[:, None], self.first, visited)
        for t, at in enumerate(steps):
            state = (state[: running[t]] @ self.following if t else state) * emitted[at]
            scales[at] = state.sum(axis=1, keepdims=True)
            state = state / scales[at]
            forward[at] = state
        following = np.zeros((STATES, STATES))
        counts = np.zeros((STATES, self.emitted.shape[1]))
        backward = np.ones((len(starts), STATES))
        for t in range(len(steps) - 1, -1, -1):
            at, alive = steps[t], running[t]
            forward[at] *= backward[:alive]
            if t:
                ahead = emitted[at] * backward[:alive] / scales[at]
                previous = forward[steps[t - 1]][:alive]
                following += (previous.T @ ahead) * self.following
                backward[:alive] = ahead @ self.following.T
        for k in range(STATES):
            counts[k] = np.bincount(flat, forward[:, k], self.emitted.shape[1])
        return forward[steps[0]][opens].sum(axis=0), following, counts


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the texts' stretches, longest first, and whether each begins its text."""
    pieces = -(-np.diff(bounds) // STRETCH)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(bounds[:-1], pieces) + place * STRETCH
    lengths = np.minimum(STRETCH, np.repeat(bounds[1:], pieces) - starts)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order], place[order] == 0


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)
            seen = np.flatnonzero(counts)
            vocabulary = pa.array([words.vocabulary[i] for i in seen], pa.binary())
            yield pa.RecordBatch.from_arrays([vocabulary, pa.array(counts[seen])], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, head: dict[bytes, tuple[int, int]]) -> DataFrame:
    """Each text as a sequence of classes, and the words whose counts no task holds."""
    shared = docs.sparkSession.sparkContext.broadcast(head)  # HEAD_WORDS at most

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            places = [head.get(w, (-1, 0)) for w in words.vocabulary]
            classes = np.array([c if c >= 0 else _ending_class(w) for w, (c, _) in zip(words.vocabulary, places)], np.uint16)
            known = np.array([n for _, n in places], np.int64)[words.codes]
            sequence = np.insert(classes[words.codes], words.bounds[1:], END_CLASS).astype("<u2")
            rare = np.flatnonzero(known == 0)
            bounds = np.searchsorted(rare, words.bounds).astype(np.int32)
            tail = pa.array(words.vocabulary, pa.binary()).take(pa.array(words.codes[rare]))
            own = np.array([OWN_CLASSES <= c < END_CLASS for c in classes], bool)[words.codes] & (known > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in ("row", "doc_id", "held_out")],
                    binaries(sequence, words.bounds + np.arange(len(words.bounds))),
                    pa.ListArray.from_arrays(pa.array(bounds), tail),
                    pa.array(_sums(known > 0, words.bounds).astype(np.int64)),
                    pa.array(_sums(np.log10(np.maximum(known, 1) + ADDED) * (known > 0), words.bounds)),
                    pa.array(_sums(np.log10(np.maximum(known, 1) - DISCOUNT) * own, words.bounds)),
                ],
                names=["row", "doc_id", "held_out", "classes", "rare", "n_head", "head_base", "head_score"],
            )

    return docs.mapInArrow(
        encode,
        "row long, doc_id long, held_out boolean, classes binary, rare array<binary>, n_head long, head_base double, head_score double",
    )


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    ends = np.concatenate(([0.0], np.cumsum(values)))
    return ends[bounds[1:]] - ends[bounds[:-1]]


def _train(encoded: DataFrame, states: HiddenStates, turns: int) -> HiddenStates:
    """Baum-Welch over the class sequences of all rows."""

    def one_turn(states: HiddenStates) -> HiddenStates:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))]
            for batch in slices(batches, "classes", size=1 << 20):
                texts = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("classes")]
                if texts:
                    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
                    totals = [a + b for a, b in zip(totals, states.expected_counts(np.concatenate(texts), bounds))]
            flat = np.concatenate([t.ravel() for t in totals])
            cells = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(flat[cells])], names=["cell", "n"])

        summed = np.zeros(STATES + STATES * STATES + STATES * CLASSES)
        counts = encoded.select("classes").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        found = counts.toArrow()  # one row per parameter
        summed[found["cell"].to_numpy()] = found["n"].to_numpy()
        first, following, emitted = np.split(summed, [STATES, STATES + STATES * STATES])
        return HiddenStates.from_counts(first, following.reshape(STATES, STATES), emitted.reshape(STATES, CLASSES))

    for _ in range(turns):
        states = one_turn(states)
    return states


def score_texts(docs: DataFrame, held_out: Column, turns: int = 5) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of those that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  A text's tokens are its words, A-Z taken as a-z, and one end.
    ``score`` is the base-10 log probability of the text; all words that
    training lacks count as one word of their class.  ``base_score`` is that of
    a unigram model with 0.1 added to each count.

    Words are counted over all training texts, and ``turns`` rounds of
    Baum-Welch read all of them.  Tasks hold the counts of the most frequent
    words; the rest are joined, and none of those is frequent.  NULL and empty
    texts are an end alone.  Repeated rows and rows without an id are scored
    each; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    words = written(_count_words(docs.where("not held_out")), "word-counts")
    top = words.sort(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    ranked = list(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    head = {w: (i if i < OWN_CLASSES else _ending_class(w), n) for i, (w, n) in enumerate(ranked)}
    own = words.sparkSession.createDataFrame([(w,) for w, _ in ranked[:OWN_CLASSES]], "word binary")
    by_ending = (OWN_CLASSES + F.crc32(F.expr("substring(word, -3, 3)")) % ENDING_CLASSES).cast("int")
    others = words.join(own, "word", "left_anti").withColumn("class", by_ending)
    classes = others.groupBy("class").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("types"))

    encoded = written(_encode(docs, head), "encoded")
    training = encoded.where("not held_out")
    class_counts, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classes.collect():  # one per class
        class_counts[row["class"]], types[row["class"]] = row["tokens"], row["types"]
    class_counts[: len(ranked[:OWN_CLASSES])] = [n for _, n in ranked[:OWN_CLASSES]]
    texts = training.count()
    class_counts[END_CLASS] = texts
    train_tokens, distinct = int(class_counts.sum()), int(types.sum()) + min(len(ranked), OWN_CLASSES) + (texts > 0)
    states = _train(training, HiddenStates.begin(class_counts), turns) if texts else HiddenStates.begin(class_counts)
    # A class shares its tokens among its words, each short of the discount, and the unseen.
    log_size = np.log10(np.maximum(class_counts, 1))
    log_size[:OWN_CLASSES] = log_size[END_CLASS] = 0
    unseen = np.where(types > 0, np.log10(np.maximum(types, 1) * DISCOUNT), log_size)
    base_total = float(np.log10(train_tokens + ADDED * (distinct + 1)))
    base_end = float(np.log10(texts + ADDED))

    def forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("classes")]
            bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
            flat = np.concatenate([np.zeros(0, np.uint16), *texts])
            score = states.log10_likelihood(flat, bounds) - _sums(log_size[flat], bounds)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(np.diff(bounds)), pa.array(score)], names=[*kept, "n_tokens", "states_score"]
            )

    kept = ["row", "doc_id", "held_out", "n_head", "head_base", "head_score"]
    scored = encoded.select(*kept, "classes").mapInArrow(
        forward,
        "row long, doc_id long, held_out boolean, n_head long, head_base double, head_score double, n_tokens long, states_score double",
    )

    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count(F.lit(1)).alias("times"))
    log_unseen = F.element_at(F.lit([float(x) for x in unseen[OWN_CLASSES:END_CLASS]]), F.col("class") - OWN_CLASSES + 1)
    found = rare.join(words, "word", "left").withColumn("class", by_ending)
    found = found.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_base"),
        F.sum(F.col("times") * F.coalesce(F.log10(F.col("n") - DISCOUNT), log_unseen)).alias("rare_score"),
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_head") + zero("n_rare") + F.lit(int(texts > 0))).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_base") + zero("rare_base") + base_end - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("states_score") + F.col("head_score") + zero("rare_score")).alias("score"),
    )
