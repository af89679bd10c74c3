"""The one-day command: its stored summary equals the summary computed from the document."""

from __future__ import annotations

from pyspark.sql import functions as F

from diarylake import jobs
from diarylake.operators import documents as doc_ops
from diarylake.operators.summary import daily_from_documents
from diarylake.sources.landing import read_documents_table


def _values(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_one_day_summary_matches_its_document(spark, sf001):
    loaded = jobs.load_one_day(spark, sf001).collect()
    assert len(loaded) == 1
    day = loaded[0]
    docs = read_documents_table(spark, f"{sf001}/diary_docs.parquet")
    chosen = doc_ops.chosen_documents(docs).where(
        (F.col("user_id") == day.user_id) & (F.col("date") == F.lit(day.date))
    )
    expected = daily_from_documents(doc_ops.select_measurements(chosen, ["Weight"])).collect()
    assert [_values(day)] == [_values(r) for r in expected]
