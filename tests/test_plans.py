"""Plan checks: no Python in the query plans, one food scan in the daily summary."""

from __future__ import annotations

import pytest

from diarylake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "daily_summary", "daily_from_documents", "latest_load_per_day", "flatten_exercises", "top_foods_per_user",
    "weight_asof", "weight_trend_fit", "token_frequencies", "search_phrase", "parse_doc_lines",
    "approx_calorie_quantiles", "food_name_canonical", "assemble_documents",
])
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_scans_food_once_and_prunes_columns(spark, sf0001):
    physical = _plan(jobs.daily_summary(spark, sf0001))
    scans = [line for line in physical.split("\n") if "stored_foods.parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema" in scans[0] and "unit:" not in scans[0] and "brand:" not in scans[0]


@pytest.mark.parametrize("name", ["latest_load_per_day", "find_existing_days", "affected_periods"])
def test_load_keys_do_not_read_meals(spark, sf0001, name):
    assert "meals" not in _plan(getattr(jobs, name)(spark, sf0001))


def test_goals_are_chosen_without_shuffling_meals(spark, sf0001):
    plan = jobs.flatten_goals(spark, sf0001)._jdf.queryExecution().executedPlan()
    above_scan = plan.toString().split("SortAggregate")[:-1]
    assert above_scan and not any("meals" in part for part in above_scan)


@pytest.mark.parametrize("name", ["search_all_terms", "search_any_term", "search_phrase", "search_prefix"])
def test_searches_of_tables_do_not_shuffle(spark, sf0001, name):
    assert "Exchange" not in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["audit_totals", "daily_from_documents", "verify_store"])
def test_documents_are_summed_up_before_they_move(spark, sf0001, name):
    above_scan = _plan(getattr(jobs, name)(spark, sf0001)).split("SortAggregate")[:-1]
    assert above_scan and not any("meals" in part for part in above_scan)


def test_metric_names_and_food_rows_come_from_one_choice_of_documents(spark, sf0001):
    assert "Exchange" not in _plan(jobs.widen_food_metrics(spark, sf0001))
