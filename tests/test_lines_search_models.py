"""Landing-line parsing, search semantics and the learned models."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from diarylake.functions.text import fold_term, tokens
from diarylake.operators import search

# Landing lines made up for the test, one per malformation the parser must catch.
LINES = [
    '{"user_id": "u1", "load_seq": 1, "date": "2021-07-08", "meals": {"lunch": [{"short_name": "A", "quantity": 1.5}, '
    '{"name": "B"}], "dinner": null, "snacks": []}}',
    '  {"user_id": "u2", "load_seq": 2, "date": "2021-07-09", "notes": "Caf\\u00e9", "extra": 1}  ',
    '{"user_id": "u3", "meals": {"lunch": [{"name": "A"}], "lunch": [{"name": "B"}, {"name": "C"}]}}',
    '{"user_id": "u4", "load_seq": 4, "meals": {"lunch": [{"nutrition_information": {"calories": 1, "calories": 2}}]}}',
    "",
    "   ",
    '{"user_id": "u5", "load_seq": ',
    "<html><body>502 Bad Gateway</body></html>",
    "[1, 2, 3]",
    "42",
    '"text"',
    "null",
]


def _lines(spark):
    at = datetime.datetime(2021, 7, 9)
    return spark.createDataFrame(
        [("f1", i + 1, at, body) for i, body in enumerate(LINES)],
        "source_file string, line_no bigint, received_at timestamp, body string",
    )


def test_tokens_fold_case_and_accents(spark):
    df = spark.createDataFrame([("Mum's Café-crème Straße 12kg",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["mum", "s", "cafe", "creme", "straße", "12kg"]
    assert fold_term("CRÈME") == ["creme"]


def _foods(spark):
    rows = [("1", None, "Peanut butter, smooth"), ("2", "Acme", "Butter peanut"), ("3", "Oat Co", "Oat milk"),
            ("4", "Oatly", "Milk - oat"), ("5", None, "Oats and milk"), ("6", "Acme", "peanut-butter cup")]
    return spark.createDataFrame(rows, "id string, brand string, name string")


def test_phrase_all_terms_and_prefix(spark):
    foods = _foods(spark)
    names = search.text_postings(foods, "stored_foods", ["name"])
    both = search.text_postings(foods, "stored_foods", ["brand", "name"])
    assert sorted(r.id for r in search.search_phrase(foods, names, "peanut butter").collect()) == ["1", "6"]
    assert sorted(r.id for r in search.search_all_terms(foods, both, ["MILK", "oat"]).collect()) == ["3", "4"]
    hits = search.search_prefix(foods, names, "Pea").collect()
    assert sorted((r.id, r.n_tokens) for r in hits) == [("1", 1), ("2", 1), ("6", 1)]


def test_tables_are_searched_like_their_postings(spark):
    foods = _foods(spark)
    assert sorted(r.id for r in search.with_phrase(foods, "name", "peanut butter").collect()) == ["1", "6"]
    assert search.with_phrase(foods, "name", "utter").isEmpty() and search.with_phrase(foods, "name", " - ").isEmpty()
    assert sorted(r.id for r in search.with_all_terms(foods, ["brand", "name"], ["MILK", "oat"]).collect()) == ["3", "4"]
    assert search.with_all_terms(foods, ["name"], []).isEmpty() and search.with_any_term(foods, ["name"], []).isEmpty()
    hits = search.with_any_term(foods, ["brand", "name"], ["oat", "milk", "cup"]).collect()
    assert sorted((r.id, r.n_matched) for r in hits) == [("3", 2), ("4", 2), ("5", 1), ("6", 1)]
    hits = search.with_prefix(foods, ["brand", "name"], "Oat").collect()
    assert sorted((r.id, r.n_tokens) for r in hits) == [("3", 2), ("4", 2), ("5", 1)]


def test_json_documents_reader_flags_malformed_lines(spark):
    import tempfile

    from diarylake.sources.landing import read_documents_json

    folder = f"{spark.sparkContext.getCheckpointDir()}/json-{tempfile.mktemp(dir='').strip('/')}"
    # Landing lines made up for the test: one good document and one truncated line.
    good = '{"user_id": "u1", "load_seq": 3, "date": "2021-07-08", "goals": {"calories": 2000}}'
    spark.createDataFrame([(good,), ('{"user_id": "u2", ',)], "value string").coalesce(1).write.text(folder)
    rows = read_documents_json(spark, folder).collect()
    good_rows = [r for r in rows if r["_corrupt_record"] is None]
    assert [(r.user_id, r.load_seq, r.goals) for r in good_rows] == [("u1", 3, {"calories": 2000.0})]
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
