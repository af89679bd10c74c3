"""Quality filtering by weak supervision over simple text rules.

Each rule votes for or against a document, or abstains.  How often each rule is
right is estimated from the votes alone by expectation-maximisation, and the
votes, weighted by that, give the probability that a document is good.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.llm.storage import written
from diarylake.llm.words import WORD_PATTERN

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

#: For each rule the text fact it looks at, the range in which it votes for a
#: document (None: it never does), and the range outside of which it votes
#: against it.  Elsewhere it abstains.
RULES: dict[str, tuple[str, tuple[float, float] | None, tuple[float, float]]] = {
    "length": ("n_words", (50, math.inf), (20, math.inf)),
    "word_length": ("chars_per_word", (3, 8), (2, 10)),
    "symbols": ("symbols_per_word", None, (0, 0.1)),
    "repeated_words": ("repeat_share", None, (0, 0.3)),
    "repeated_lines": ("dup_lines_per_line", None, (0, 0.3)),
    "capitals": ("capital_share", None, (0, 0.5)),
    "shouting": ("shouts_per_word", None, (0, 0.1)),
}

#: How often a vote is taken to be right before the data speak, which weigh as much.
ASSUMED_ACCURACY = 0.9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _removed(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _covered_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs twice or more, from the hashes of all windows in order."""

    def covered(places: Column) -> Column:
        step = F.transform(
            places, lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def repeated(pairs: Column) -> Column:
        equal = lambda pair, k: F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))
        marked = F.transform(pairs, lambda pair, k: F.when(equal(pair, k - 1) | equal(pair, k + 1), pair["p"]))
        return _let(F.sort_array(F.array_compact(marked)), covered)

    pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("p"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(pairs, repeated)).otherwise(F.lit(0))


def _repeat_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW_WORDS))))
    return F.when(F.size(words) > WINDOW_WORDS, _let(hashes, _covered_words)).otherwise(F.lit(0))


def text_facts(text: Column) -> Column:
    """What the rules look at, as a struct; a NULL text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, the lines with a word, and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words within windows of eight words
    that the text holds twice or more; ``n_capitals`` and ``n_shouts``, the
    letters A-Z and exclamation marks.
    """

    def facts(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: _removed(line, SPACES) > 0)
        by_words = lambda words: F.struct(F.size(words).alias("n"), _repeat_words(words).alias("repeated"))
        by_lines = lambda lines: F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct"))
        of_words = _let(F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})")), by_words)

        def together(words: Column, lines: Column) -> Column:
            return F.struct(
                words["n"].cast("long").alias("n_words"),
                _removed(text, SPACES).cast("long").alias("word_chars"),
                (F.length(text) - _removed(text, SYMBOLS)).cast("long").alias("n_symbols"),
                lines["n"].cast("long").alias("n_lines"),
                (lines["n"] - lines["distinct"]).cast("long").alias("n_dup_lines"),
                words["repeated"].cast("long").alias("n_repeat_words"),
                F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
                F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"),
            )

        return _let(of_words, lambda words: _let(_let(lines, by_lines), lambda lines: together(words, lines)))

    return _let(F.coalesce(text.cast("string"), F.lit("")), facts)


def rule_votes(facts: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for the document, -1 against it, 0 where it abstains."""
    per = lambda a, b: F.when(facts[b] > 0, facts[a] / facts[b]).otherwise(F.lit(0.0))
    measures = {
        "n_words": facts["n_words"],
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "dup_lines_per_line": per("n_dup_lines", "n_lines"),
        "capital_share": per("n_capitals", "word_chars"),
        "shouts_per_word": per("n_shouts", "n_words"),
    }
    return {
        rule: F.when(~measures[fact].between(*fair), -1)
        .when(measures[fact].between(*good) if good else F.lit(False), 1)
        .otherwise(0)
        for rule, (fact, good, fair) in RULES.items()
    }


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


@dataclass
class RuleModel:
    """Log odds that a document is good, and what each rule's vote (1 or -1) adds to them."""

    start: float
    weights: dict[str, dict[int, float]]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(self.start)
        for rule, weight in self.weights.items():
            odds = odds + F.when(votes[rule] == 1, weight[1]).when(votes[rule] == -1, weight[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(voted: DataFrame, tolerance: float = 1e-6) -> RuleModel:
    """Estimate the rules' accuracies from the votes of all documents, one column per rule.

    Expectation-maximisation: what the votes together say about each document
    gives how often each rule is right, which gives the votes new weights.
    Documents with equal votes are counted together first; there are three to
    the power of the number of rules such groups at most.
    """
    rules = list(RULES)
    groups = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*rules).agg(F.count(F.lit(1))).sort(*rules).collect()]
    total = sum(n for _, n in groups)
    accuracy = {(rule, vote): ASSUMED_ACCURACY for rule in rules for vote in (1, -1)}
    good = ASSUMED_ACCURACY
    while True:
        start = _logit(good)
        model = RuleModel(start, {r: {v: v * _logit(accuracy[r, v]) - start for v in (1, -1)} for r in rules})
        belief = []
        for votes, _ in groups:
            odds = start + sum(model.weights[r][v] for r, v in zip(rules, votes) if v)
            belief.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        good = (sum(n * b for (_, n), b in zip(groups, belief)) + ASSUMED_ACCURACY) / (total + 1)
        before = dict(accuracy)
        for i, rule in enumerate(rules):
            for vote in (1, -1):
                cast = [(n, b if vote > 0 else 1 - b) for (votes, n), b in zip(groups, belief) if votes[i] == vote]
                right, all_cast = sum(n * b for n, b in cast), sum(n for n, _ in cast)
                accuracy[rule, vote] = (right + ASSUMED_ACCURACY * (all_cast + 1)) / (2 * all_cast + 1)
        if max(abs(accuracy[k] - before[k]) for k in accuracy) < tolerance:
            return model


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Facts, votes and the probability of being good for each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the facts of :func:`text_facts`, one ``vote_*`` column
    per rule, ``quality`` (0 to 1) and ``good`` (``quality >= threshold``).
    NULL and empty texts have no words and are judged by the same votes.
    Repeated rows are judged alike; other columns are ignored; an empty table
    gives no rows.
    """
    facts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_facts(F.col("text")).alias("facts"))
    facts = written(facts, "quality-facts")
    votes = rule_votes(F.col("facts"))
    model = fit_rules(facts.select(*[v.alias(r) for r, v in votes.items()]))
    judged = facts.select("doc_id", "facts.*", *[v.alias(f"vote_{r}") for r, v in votes.items()])
    quality = model.probability({r: F.col(f"vote_{r}") for r in votes})
    return judged.withColumn("quality", quality).withColumn("good", F.col("quality") >= threshold)


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` calls good, with all their columns."""
    facts = docs.select(text_facts(F.col("text")).alias("facts"))
    facts = written(facts, "quality-facts")
    model = fit_rules(facts.select(*[v.alias(r) for r, v in rule_votes(F.col("facts")).items()]))
    quality = _let(text_facts(F.col("text")), lambda facts: model.probability(rule_votes(facts)))
    return docs.where(quality >= threshold)
