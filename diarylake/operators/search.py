"""Full-text postings and searches over the stored text columns.

Postings are plain rows ``(table_name, column_name, row_id, user_id, date,
token, token_pos)``; a search filters postings by its (few) folded terms and
groups the matches by row, so the work is a scan plus a small aggregation,
and no row is compared with any other.  Where there are no postings, the
``with_*`` functions search a table's own text in one pass without a shuffle.  Tokens are folded runs of letters
and digits (see :mod:`diarylake.functions.text`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diarylake.functions.text import fold_term, tokens
from diarylake.operators.summary import day_keys
from diarylake.schema import STORE_FILE_NAMES, TEXT_COLUMNS, Tables

POSTING_COLUMNS = ["table_name", "column_name", "row_id", "user_id", "date", "token", "token_pos"]


def text_postings(df: DataFrame, table_name: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence of ``columns`` in ``df`` (keyed by ``id``).

    NULL, empty and letterless values give no rows.  ``keep`` names extra
    columns carried along.
    """
    values = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    exploded = df.select("id", *keep, F.explode(values).alias("x")).where(F.col("x.v").isNotNull())
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        F.col("x.c").alias("column_name"),
        F.col("id").alias("row_id"),
        *keep,
        F.posexplode(tokens(F.col("x.v"))).alias("token_pos", "token"),
    ).withColumn("token_pos", F.col("token_pos").cast("int"))


def _columns_by_table(columns: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for member, column in columns:
        out.setdefault(member, []).append(column)
    return out


def table_tokens(tables: Tables, columns=TEXT_COLUMNS) -> DataFrame:
    """Postings over the five text columns without the days that rows belong to, so without joins."""
    parts = [
        text_postings(getattr(tables, member), STORE_FILE_NAMES[member], cols)
        for member, cols in _columns_by_table(columns).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_text_index(tables: Tables, columns=TEXT_COLUMNS, dated: bool = False) -> DataFrame:
    """Postings over the five text columns, with each row's day.

    A stored day carries its own ``user_id``/``date``; a child row those of
    the day it points at (NULL for orphans).  ``day_id`` records the day key a
    row belongs to, so postings can be replaced day by day.  In ``dated`` tables,
    such as freshly flattened ones, child rows have their day's ``user_id`` and
    ``date`` themselves, so no day is looked up.
    """
    parts = []
    for member, cols in _columns_by_table(columns).items():
        table = getattr(tables, member)
        if member == "days":
            rows = table.select("id", *cols, "user_id", "date", F.col("id").alias("day_id"))
        elif dated:
            rows = table.select("id", *cols, "user_id", "date", F.col("diary_entry").alias("day_id"))
        else:
            rows = (
                table.select("id", "diary_entry", *cols)
                .join(day_keys(tables.days), "diary_entry", "left")
                .withColumnRenamed("diary_entry", "day_id")
            )
        parts.append(text_postings(rows, STORE_FILE_NAMES[member], cols, ["user_id", "date", "day_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*POSTING_COLUMNS, "day_id")


def _folded_terms(terms: Iterable[str]) -> list[str]:
    out: list[str] = []
    for t in terms:
        for tok in fold_term(t):
            if tok not in out:
                out.append(tok)
    return out


def postings_of(index: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """The part of a stored index to search one table's columns with.

    Rows of different tables may share an id, so a whole index must not be
    searched for the rows of one table.
    """
    return index.where((F.col("table_name") == table_name) & F.col("column_name").isin(list(columns)))


def search_all_terms(rows: DataFrame, postings: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Rows of ``rows`` whose postings hold every folded term as a whole token.

    ``postings`` of this and the other searches are those of ``rows`` alone;
    :func:`postings_of` takes them from a stored index.
    """
    wanted = _folded_terms(terms)
    if not wanted:
        return rows.limit(0)
    hits = (
        postings.where(F.col("token").isin(wanted))
        .groupBy("row_id")
        .agg(F.count_distinct("token").alias("n"))
        .where(F.col("n") == len(wanted))
        .select(F.col("row_id").alias("id"))
    )
    return rows.join(hits, "id", "left_semi")


def search_diary(postings: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Stored days on which every term occurs somewhere, and in which columns.

    ``postings`` is a stored index over all columns; only those of the terms are read.  The terms may be
    spread over the day's notes, foods, exercises and measurements.  Returns ``user_id, date`` and
    ``found_in``, the sorted ``table.column`` names with a hit; no rows without terms.
    """
    wanted = _folded_terms(terms)
    column = F.concat_ws(".", "table_name", "column_name")
    hits = postings.where(F.col("token").isin(wanted) & F.col("user_id").isNotNull()).groupBy("user_id", "date").agg(
        F.count_distinct("token").alias("n"), F.array_sort(F.collect_set(column)).alias("found_in")
    )
    return hits.where((F.col("n") == len(wanted)) & F.lit(bool(wanted))).select("user_id", "date", "found_in")


def search_any_term(rows: DataFrame, postings: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Rows holding at least one folded term, with the number of distinct terms found."""
    wanted = _folded_terms(terms)
    hits = (
        postings.where(F.col("token").isin(wanted))
        .groupBy("row_id")
        .agg(F.count_distinct("token").cast("int").alias("n_matched"))
        .withColumnRenamed("row_id", "id")
    )
    return rows.join(hits, "id", "inner")


def search_phrase(rows: DataFrame, postings: DataFrame, phrase: str) -> DataFrame:
    """Rows whose value holds the phrase tokens at consecutive positions, in order."""
    words = fold_term(phrase)
    if not words:
        return rows.limit(0)
    # Each occurrence of a phrase word votes for the start position it implies.
    offsets = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(i).alias("i")) for i, w in enumerate(words)])
    votes = (
        postings.where(F.col("token").isin(list(set(words))))
        .select("row_id", "column_name", "token", "token_pos", F.explode(offsets).alias("o"))
        .where(F.col("o.w") == F.col("token"))
        .select("row_id", "column_name", (F.col("token_pos") - F.col("o.i")).alias("start"), F.col("o.i").alias("i"))
    )
    hits = (
        votes.groupBy("row_id", "column_name", "start")
        .agg(F.count_distinct("i").alias("n"))
        .where(F.col("n") == len(words))
        .select(F.col("row_id").alias("id"))
        .distinct()
    )
    return rows.join(hits, "id", "left_semi")


def search_prefix(rows: DataFrame, postings: DataFrame, prefix: str) -> DataFrame:
    """Rows with tokens starting with the folded prefix, and how many such tokens."""
    folded = "".join(fold_term(prefix))
    hits = (
        postings.where(F.col("token").startswith(folded))
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_tokens"))
        .withColumnRenamed("row_id", "id")
    )
    return rows.join(hits, "id", "inner")


def _row_tokens(columns: Iterable[str]) -> Column:
    none = F.array().cast("array<string>")
    return F.flatten(F.array(*[F.coalesce(tokens(F.col(c).cast("string")), none) for c in columns]))


def _words(words: Iterable[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def with_all_terms(rows: DataFrame, columns: Iterable[str], terms: Iterable[str]) -> DataFrame:
    """Rows whose ``columns`` together hold every folded term as a whole token; none without terms."""
    wanted = _folded_terms(terms)
    return rows.where(F.size(F.array_except(_words(wanted), _row_tokens(columns))) == 0 if wanted else F.lit(False))


def with_any_term(rows: DataFrame, columns: Iterable[str], terms: Iterable[str]) -> DataFrame:
    """Rows whose ``columns`` hold a folded term, with ``n_matched``, the number of distinct terms found."""
    found = F.array_intersect(_words(_folded_terms(terms)), _row_tokens(columns))
    return rows.withColumn("n_matched", F.size(found)).where("n_matched > 0")


def with_phrase(rows: DataFrame, column: str, phrase: str) -> DataFrame:
    """Rows whose ``column`` holds the phrase's tokens next to each other, in order; none without tokens."""
    words = fold_term(phrase)
    spaced = F.concat(F.lit(" "), F.array_join(_row_tokens([column]), " "), F.lit(" "))
    return rows.where(spaced.contains(f" {' '.join(words)} ") if words else F.lit(False))


def with_prefix(rows: DataFrame, columns: Iterable[str], prefix: str) -> DataFrame:
    """Rows whose ``columns`` hold tokens starting with the folded prefix, with ``n_tokens``, how many."""
    folded = "".join(fold_term(prefix))
    found = F.filter(_row_tokens(columns), lambda token: token.startswith(folded))
    return rows.withColumn("n_tokens", F.size(found)).where("n_tokens > 0")


def token_frequencies(postings: DataFrame) -> DataFrame:
    """Per token: distinct (table, row) holding it and total occurrences."""
    return postings.groupBy("token").agg(
        F.count_distinct("table_name", "row_id").alias("n_rows"),
        F.count(F.lit(1)).alias("n_occurrences"),
    )


def without_day_postings(postings: DataFrame, day_ids: DataFrame) -> DataFrame:
    """Postings but for those of the days in ``day_ids``."""
    kept = postings.join(day_ids.select(F.col("id").alias("day_id")), "day_id", "left_anti")
    return kept.select(*POSTING_COLUMNS, "day_id")


# Reference SQL (DuckDB): the same folding, applied with the same fold table.
def _sql_fold(expr: str) -> str:
    from diarylake.functions.text import fold_table

    src, dst = fold_table()
    return (
        f"regexp_replace(translate(lower({expr}), '{src.replace(chr(39), chr(39) * 2)}', "
        f"'{dst.replace(chr(39), chr(39) * 2)}'), '\\p{{Mn}}', '', 'g')"
    )


def _sql_tokens(expr: str) -> str:
    return f"regexp_extract_all({_sql_fold(expr)}, '[\\p{{L}}\\p{{N}}]+')"


def _sql_postings(source: dict[str, str] | None = None) -> str:
    """Postings of the five text columns; ``source`` maps table names to the relations read."""
    src = source or {}

    def rel(t: str) -> str:
        return src.get(t, t)

    parts = [
        f"select 'stored_days' as table_name, 'notes' as column_name, id as row_id, user_id, date, "
        f"unnest(t) as token, generate_subscripts(t, 1) as p from (select *, {_sql_tokens('notes')} as t "
        f"from {rel('stored_days')})"
    ]
    for table, column in [("stored_foods", "brand"), ("stored_foods", "name"),
                          ("stored_exercises", "name"), ("stored_measurements", "name")]:
        parts.append(
            f"select '{table}', '{column}', c.id, d.user_id, d.date, unnest(c.t), generate_subscripts(c.t, 1) "
            f"from (select id, diary_entry, {_sql_tokens(column)} as t from {rel(table)}) c "
            f"left join {rel('stored_days')} d on d.id = c.diary_entry"
        )
    return " union all ".join(parts)


def build_text_index_sql(source: dict[str, str] | None = None) -> str:
    return (
        "select table_name, column_name, row_id, user_id, date, token, cast(p - 1 as integer) as token_pos "
        f"from ({_sql_postings(source)})"
    )


BUILD_TEXT_INDEX_SQL = build_text_index_sql()

TOKEN_FREQUENCIES_SQL = (
    "select token, count(distinct table_name || '|' || row_id) as n_rows, count(*) as n_occurrences "
    f"from ({_sql_postings()}) group by token"
)


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def search_all_terms_sql(terms: Iterable[str]) -> str:
    return (
        "select id, brand, name from stored_foods where list_has_all(list_concat("
        f"coalesce({_sql_tokens('brand')}, []), coalesce({_sql_tokens('name')}, [])), "
        f"{_sql_list(_folded_terms(terms))})"
    )


def search_any_term_sql(terms: Iterable[str]) -> str:
    return (
        "select id, type, name, n_matched from (select *, cast(len(list_distinct(list_filter("
        f"{_sql_tokens('name')}, lambda x: list_contains({_sql_list(_folded_terms(terms))}, x)))) as integer) "
        "as n_matched from stored_exercises) where n_matched > 0"
    )


def search_phrase_sql(phrase: str) -> str:
    words = fold_term(phrase)
    cond = " and ".join(f"t[i + {j}] = '{w}'" for j, w in enumerate(words))
    return (
        f"select id, brand, name from (select *, {_sql_tokens('name')} as t from stored_foods) "
        f"where len(list_filter(range(1, len(t) + 1), lambda i: {cond})) > 0"
    )


def search_prefix_sql(prefix: str) -> str:
    folded = "".join(fold_term(prefix))
    return (
        "select id, user_id, date, n_tokens from (select *, cast(len(list_filter("
        f"{_sql_tokens('notes')}, lambda x: starts_with(x, '{folded}'))) as integer) as n_tokens "
        "from stored_days) where n_tokens > 0"
    )
