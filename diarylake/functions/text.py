"""Search tokens: folded runs of letters and digits.

A value is lower-cased, decomposed (Unicode NFD) with its combining marks
dropped, and cut into maximal runs of Unicode letters and digits.  Case and
accents therefore do not matter and there is no stemming.  Letters without a
decomposition, such as 'ß', stay as they are.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
COMBINING_MARKS = r"\p{Mn}"


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate`` that strip accents.

    Built by rule: every character of the Basic Multilingual Plane whose
    canonical decomposition is one base character plus combining marks maps
    to that base character.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def hangul_tables() -> list[tuple[str, str]]:
    """For the first, second and third letter of all Korean syllables, ``translate`` strings.

    Syllables without a third letter come last, where ``translate`` drops them.
    """
    syllables = sorted(map(chr, range(0xAC00, 0xD7A4)), key=lambda s: -len(unicodedata.normalize("NFD", s)))
    letters = [unicodedata.normalize("NFD", s) for s in syllables]
    return [("".join(syllables), "".join(s[i] for s in letters if len(s) > i)) for i in range(3)]


def _spell_hangul(text: Column) -> Column:
    """Korean syllables as their letters; other text as it is."""
    def spell(char: Column) -> Column:
        parts = [F.translate(char, src, dst) for src, dst in hangul_tables()]
        return F.when(char.between("\uac00", "\ud7a3"), F.concat(*parts)).otherwise(char)

    return F.when(text.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(text, ""), spell), "")).otherwise(text)


def fold(text: Column) -> Column:
    """Lower-case ``text``, drop its accents and spell Korean syllables out."""
    src, dst = fold_table()
    return _spell_hangul(F.regexp_replace(F.translate(F.lower(text), src, dst), COMBINING_MARKS, ""))


def tokens(text: Column) -> Column:
    """The search tokens of ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(fold(text), F.lit(TOKEN_PATTERN), 0)


def fold_term(term: str) -> list[str]:
    """Tokens of a search term, folded exactly as :func:`fold` folds stored text."""
    import regex

    src, dst = fold_table()
    folded = term.lower().translate(str.maketrans(src, dst))
    folded = regex.sub("[\uac00-\ud7a3]", lambda m: unicodedata.normalize("NFD", m[0]), regex.sub(COMBINING_MARKS, "", folded))
    return regex.findall(TOKEN_PATTERN, folded)


def canonical_label(label: Column) -> Column:
    """Label folded for grouping spelling variants.

    Lower-cased, accents dropped, trimmed and each run of white space
    collapsed to one space.
    """
    return F.regexp_replace(F.regexp_replace(fold(label), r"^\s+|\s+$", ""), r"\s+", " ")
