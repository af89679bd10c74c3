"""Approximate statistics checked against exact (brute-force) answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from diarylake.operators.approx import approx_calorie_quantiles, approx_distinct_foods, approx_top_foods
from diarylake.operators.habits import day_nutrient_sums, with_user
from diarylake.sources.landing import read_flat_tables


def test_quantiles_are_day_totals_near_the_exact_rank(spark, sf001):
    t = read_flat_tables(spark, sf001)
    approx = {r.user_id: r for r in approx_calorie_quantiles(t.foods, t.days).collect()}
    totals: dict[str, list[float]] = {}
    for r in day_nutrient_sums(t.foods, t.days).where(F.col("calories").isNotNull()).collect():
        totals.setdefault(r.user_id, []).append(r.calories)
    assert set(approx) == set(totals)
    for user, values in totals.items():
        values.sort()
        n = len(values)
        assert approx[user].n_days == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in [(0.5, approx[user].p50), (0.9, approx[user].p90)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_distinct_foods_within_five_percent(spark, sf001):
    t = read_flat_tables(spark, sf001)
    approx = {r.user_id: r for r in approx_distinct_foods(t.foods, t.days).collect()}
    rows = with_user(t.foods, t.days)
    exact = {r.user_id: (r.n, r.d) for r in rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.coalesce("brand", F.lit("\u0000")), F.coalesce("name", F.lit("\u0000"))).alias("d"),
    ).collect()}
    assert set(approx) == set(exact)
    good = sum(abs(approx[u].distinct_foods - d) <= 0.05 * d for u, (n, d) in exact.items())
    assert all(approx[u].n_rows == n and approx[u].distinct_foods >= 1 for u, (n, _) in exact.items())
    assert good >= 0.95 * len(exact)


def test_top_foods_counts_and_coverage(spark, sf001):
    foods = read_flat_tables(spark, sf001).foods
    n = foods.count()
    exact = {(r.brand, r.name): r.c for r in foods.groupBy("brand", "name").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = approx_top_foods(foods).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.est_count - exact[(r.brand, r.name)]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    listed = {(r.brand, r.name) for r in top}
    assert all(k in listed for k, c in exact.items() if c > twentieth + 0.002 * n)
