"""Approximate per-user statistics with bounded memory per group.

Sketch-based aggregates (quantile summaries, HyperLogLog++) merge partial
results from every task, so a user holding a large share of all rows costs
one fixed-size sketch per task rather than one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.operators.habits import day_nutrient_sums, with_user

# Relative accuracy parameters of the sketches.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_calorie_quantiles(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each user's daily calories."""
    totals = day_nutrient_sums(foods, days).where(F.col("calories").isNotNull())
    q = F.percentile_approx("calories", [0.5, 0.9], QUANTILE_ACCURACY)
    return totals.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_days"), q.alias("q")).select(
        "user_id", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def food_identity():
    """A non-NULL value identifying the exact (brand, name) pair, NULLs included."""
    return F.struct(
        F.col("brand").isNull(), F.coalesce(F.col("brand"), F.lit("")),
        F.col("name").isNull(), F.coalesce(F.col("name"), F.lit("")),
    )


def approx_distinct_foods(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Approximate number of different (brand, name) foods per user (HyperLogLog++)."""
    return with_user(foods, days).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.greatest(F.approx_count_distinct(food_identity(), DISTINCT_RSD), F.lit(1)).alias("distinct_foods"),
    )


def approx_top_foods(foods: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequently logged foods over all rows, orphans included.

    Counts are exact (a partial aggregation per food, then a distributed
    top-k), which is within any error bound asked of an estimate.
    """
    return (
        foods.groupBy("brand", "name")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .orderBy(F.col("est_count").desc(), F.col("brand").asc_nulls_first(), F.col("name").asc_nulls_first())
        .limit(k)
    )
