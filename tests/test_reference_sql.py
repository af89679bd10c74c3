"""Each job compared with its reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from diarylake import jobs
from diarylake.operators import documents_sql as docs_sql
from diarylake.operators import  search, weights
from tests.oracle import assert_same


LOADS = {
    "ingest_documents": docs_sql.INGEST_DOCUMENTS_SQL,
    "replace_days": docs_sql.REPLACE_DAYS_SQL,
    "daily_incremental": docs_sql.DAILY_INCREMENTAL_SQL,
    "update_text_index": docs_sql.UPDATE_TEXT_INDEX_SQL,
    "rebuild_store": docs_sql.REBUILD_STORE_SQL,
}


@pytest.mark.parametrize("name", sorted(LOADS))
def test_load_jobs_match_reference_sql(spark, sf0001, name):
    assert_same(getattr(jobs, name)(spark, sf0001), LOADS[name], sf0001)
