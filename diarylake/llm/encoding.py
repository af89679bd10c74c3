"""Token ids of whole texts by a ready-made tokenizer file."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from diarylake.llm.words import gather, split_words

#: Words whose ids a Python worker remembers; when full, those not met for longest are forgotten.
REMEMBERED_WORDS = 500_000

#: Stands between words that are encoded together; a word of its own.
_MARK = "\x01"

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    This needs a tokenizer for which white space only separates, such as the
    BPE vocabularies with word ends: the ids of a text are then those of its
    words, one after the other.  Where the tokenizer also separates a word from
    the punctuation behind it, both are remembered on their own, so that a word
    is encoded once whatever follows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._ids(_MARK)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._apart: dict[str, bool] = {}
        added = "".join(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._punctuation = "".join(set(string.punctuation).difference(added)).encode()
        if len(self._mark) != 1 or self._ids("a b").tolist() != self._ids("a").tolist() + self._ids("b").tolist():
            raise ValueError(f"{path} gives white space ids of its own")
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        """The worker's encoder for a tokenizer file."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _separates(self, word: bytes, at: int) -> bool:
        """Whether the tokenizer cuts a word at ``at``, where the punctuation at its end begins."""
        pair = word[max(0, at - 4) : at].decode(errors="ignore")[-1:] + chr(word[at])
        if pair not in self._apart:
            self._apart[pair] = self._ids(pair).tolist() == self._ids(pair[:-1]).tolist() + self._ids(pair[-1]).tolist()
        return self._apart[pair]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words that are not among the known ones."""
        known, older = self._known, self._older
        known.update((w, older[w]) for w in words if w in older)
        new, ends = [], {}
        for word in words:
            if word not in known:
                at = len(word.rstrip(self._punctuation))
                if 0 < at < len(word) and self._separates(word, at):
                    ends[word] = at
                    new += (word[:at], word[at:])
                else:
                    new.append(word)
        new = [w for w in dict.fromkeys(new) if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        self._ask([w for w in new if w not in older])
        for word, at in ends.items():
            known[word] = known[word[:at]] + known[word[at:]]

    def _ask(self, words: list[bytes]) -> None:
        """Have the tokenizer encode words, many at a time."""
        plain = [w for w in words if _MARK.encode() not in w]
        for i in range(0, len(plain), 20_000):
            part = plain[i : i + 20_000]
            ids = self._ids(f" {_MARK} ".join(w.decode() for w in part))
            ends = np.append(np.flatnonzero(ids == self._mark[0]), len(ids)).tolist()
            if len(ends) != len(part):
                raise ValueError("the tokenizer joins words")
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self._known[word] = raw[4 * start : 4 * end]
                start = end + 1
        for word in set(words).difference(plain):
            self._known[word] = self._ids(word.decode()).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text's ids.  A NULL text counts as empty."""
        special = pc.any(pc.match_substring(pc.fill_null(texts, ""), "<|")).as_py()
        words = split_words(texts, lower=self._folds and not special)
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._older, self._known = self._known, {}
        new = [w for w in words.vocabulary if w not in self._known]
        if new:
            self._learn(new)
        pieces = [self._known[w] for w in words.vocabulary]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        ids = np.frombuffer(b"".join(pieces), "<u4")
        sizes = lengths[words.codes]
        starts = (np.cumsum(lengths) - lengths)[words.codes]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[words.bounds]
        return ids[gather(starts, sizes)], bounds

    @property
    def _folds(self) -> bool:
        """Whether the tokenizer itself gives A-Z the ids of a-z."""
        if not hasattr(self, "_folding"):
            self._folding = self._ids("ABC xYz").tolist() == self._ids("abc xyz").tolist()
        return self._folding


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append one id to each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
