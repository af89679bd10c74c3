"""What users eat together: foods that share a sitting, and meals they repeat.

A food is an exact pair of brand and name, NULL counting as a value.  A sitting
is one meal of one stored day, and its foods are a set: neither order nor copies
matter.  Sets are sorted by brand, then name, NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diarylake.operators.summary import day_keys


def sittings(foods: DataFrame) -> DataFrame:
    """``diary_entry, meal, foods, calories``: each sitting's set of foods and what all its rows sum to."""
    return foods.groupBy("diary_entry", "meal").agg(
        F.array_sort(F.collect_set(F.struct("brand", "name"))).alias("foods"), F.sum("calories").alias("calories")
    )


def foods_eaten_together(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Pairs of foods that share a sitting, how often, and how much more often than chance.

    ``lift`` is 1 where two foods meet as often as they would if eaten independently.
    Pairs form within a sitting only, which holds as many foods as one meal does.
    """
    stored = foods.join(days.select(F.col("id").alias("diary_entry")), "diary_entry", "left_semi")
    sets = sittings(stored).select("foods")
    single = sets.select(F.explode("foods").alias("food")).groupBy("food").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("foods", F.posexplode("foods").alias("i", "a"))
    others = F.slice("foods", F.col("i") + 2, F.size("foods"))
    pairs = first.select("a", F.explode(others).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together"))
    # Structs are joined field by field, so that NULL equals NULL.
    named = lambda side: single.select(
        F.col("food.brand").alias(f"brand_{side}"), F.col("food.name").alias(f"name_{side}"), F.col("n").alias(f"n_{side}")
    )
    out = pairs.select("a", "b", "n_together")
    for side in ("a", "b"):
        of = named(side)
        same = F.col(f"{side}.brand").eqNullSafe(of[f"brand_{side}"]) & F.col(f"{side}.name").eqNullSafe(of[f"name_{side}"])
        out = out.join(of, same)
    everything = sets.agg(F.count(F.lit(1)).alias("n"))  # one row
    lift = F.col("n_together") * F.col("n") / (F.col("n_a") * F.col("n_b"))
    return out.crossJoin(everything).select(
        "brand_a", "name_a", "brand_b", "name_b", "n_together", "n_a", "n_b", lift.alias("lift")
    )


def usual_meals(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Sets of two foods or more that are the whole of several of a user's sittings.

    ``mean_calories`` is over the sittings that have any calories noted.
    """
    sets = sittings(foods).where(F.size("foods") > 1).join(day_keys(days), "diary_entry")
    return sets.groupBy("user_id", "foods").agg(
        F.count(F.lit(1)).alias("n_sittings"), F.max("date").alias("last_date"), F.avg("calories").alias("mean_calories")
    ).where("n_sittings > 1")


def food_facts(foods: DataFrame, nutrients: list[str]) -> DataFrame:
    """Each food and unit with the median of every nutrient for one unit.

    Only rows with a quantity above 0 count, as their nutrients are those of the
    whole quantity.
    """
    logged = foods.where((F.col("quantity") > 0) & ~F.isnan("quantity"))
    each = [F.median(F.col(n) / F.col("quantity")).alias(n) for n in nutrients]
    return logged.groupBy("brand", "name", "unit").agg(F.count(F.lit(1)).alias("n_logged"), *each)
