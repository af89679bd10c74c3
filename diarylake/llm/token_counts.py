"""Token counts of documents under a unigram piece vocabulary, without tokenising them one by one.

The best split of a word into pieces is found by dynamic programming over its
characters, and the scores up to a character depend only on what comes before
it.  So the distinct words of many documents are taken as a trie: the scores
are worked out once per shared prefix, and each word's end stores its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.llm.words import slices, split_words

#: Stands for the space before a word.
SPACE = "▁"

#: What an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0

#: Words whose counts a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 700_000

_counters: dict[str, "WordCounter"] = {}


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file, scored as if their frequency fell with their rank.

    Models of merged pairs keep their pieces in order of frequency but no
    probabilities; one over the rank stands in for them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [(-model.get_score(i), model.id_to_piece(i)) for i in range(model.get_piece_size()) if not special(i)]
    total = sum(1 / (rank + 2) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 2) * total) for rank, (_, piece) in enumerate(sorted(pieces))}


class WordCounter:
    """Counts the pieces in the best split of words."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._known: dict[bytes, int] = {}

    @classmethod
    def of(cls, path: str) -> "WordCounter":
        """The worker's counter for a model file."""
        if path not in _counters:
            _counters[path] = cls(piece_scores(path))
        return _counters[path]

    def counts(self, words: list[bytes]) -> np.ndarray:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = [w for w in words if w not in self._known]
        if new:
            self._walk(new)
        return np.fromiter((self._known[w] for w in words), np.int64, len(words))

    def _walk(self, words: list[bytes]) -> None:
        """Visit the trie of ``words`` depth first, keeping the scores along the current path."""
        scores, longest, unknown = self._scores, self._longest, self._unknown
        path, best, count = "", [0.0], [0]
        for text, word in sorted((SPACE + w.decode(), w) for w in words):
            shared = len(commonprefix((path, text)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, pieces = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is None:
                        if start < end - 1:
                            continue
                        score, taken = unknown, len(text[start:end].encode())
                    else:
                        taken = 1
                    score += best[start]
                    if score > top or score == top and count[start] + taken < pieces:
                        top, pieces = score, count[start] + taken
                best.append(top)
                count.append(pieces)
            path = text
            self._known[word] = count[-1]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of tokens of each row of ``docs(doc_id, text)``, as ``doc_id, n_words, n_tokens``.

    Words are split at white space, and each begins with a space.  A character
    that no piece holds counts as its UTF-8 bytes.  NULL and empty texts have
    no tokens.  Repeated rows are counted each; other columns are ignored; an
    empty table gives no rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter.of(model_path)
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=False)
            ends = np.concatenate(([0], np.cumsum(counter.counts(words.vocabulary)[words.codes])))
            tokens = np.diff(ends[words.bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(tokens)], names=["doc_id", "n_words", "n_tokens"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
