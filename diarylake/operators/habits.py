"""Per-user habits: logging regularity, intake rollups and rankings.

Child rows reach their user only through their day (``diary_entry = id``);
their own ``user_id``/``date`` are ignored and orphans drop out.  Per-user
work is expressed as partial aggregations wherever possible; the few windows
partitioned by user run over at most one row per (user, calendar day) or per
(user, distinct food), never over a user's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diarylake.functions.labels import joined_label
from diarylake.functions.text import canonical_label
from diarylake.operators.summary import day_keys, first_goals
from diarylake.schema import NUTRIENTS, Tables


def with_user(items: DataFrame, days: DataFrame) -> DataFrame:
    """Child rows with the ``user_id``/``date`` of their stored day; orphans dropped."""
    rest = [c for c in items.columns if c not in ("user_id", "date")]
    return items.select(*rest).join(day_keys(days), "diary_entry", "inner")


def day_nutrient_sums(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Per stored day with food rows: the six nutrient sums (NULL when no value)."""
    sums = foods.groupBy("diary_entry").agg(*[F.sum(n).alias(n) for n in NUTRIENTS])
    return day_keys(days).join(sums, "diary_entry", "inner")


def logging_streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of a user's stored days on consecutive calendar dates.

    Gaps and islands: ``date - row_number`` is constant within a run.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    island = F.date_sub(F.col("date"), F.row_number().over(w))
    return (
        days.select("user_id", "date")
        .withColumn("island", island)
        .groupBy("user_id", "island")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        .select(
            "user_id", "start_date", "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("n_days"),
        )
    )


def missing_days(days: DataFrame) -> DataFrame:
    """Calendar days without a diary between each user's first and last logged day."""
    return (
        days.groupBy("user_id")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
             F.count(F.lit(1)).alias("n_logged"))
        .select(
            "user_id", "first_date", "last_date", "n_logged",
            (F.datediff("last_date", "first_date") + 1 - F.col("n_logged")).cast("long").alias("n_missing"),
        )
    )


def monthly_water(days: DataFrame) -> DataFrame:
    """Water per user and calendar month; no unit conversion."""
    return days.groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("water").alias("water_days"),
        F.sum("water").alias("total_water"),
    )


def weekly_nutrients(tables: Tables) -> DataFrame:
    """Per user and Monday-started week: days logged, mean daily calories, protein."""
    sums = tables.foods.groupBy("diary_entry").agg(
        F.sum("calories").alias("cal"), F.sum("protein").alias("prot")
    )
    per_day = day_keys(tables.days).join(sums, "diary_entry", "left")
    return per_day.groupBy("user_id", F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("cal").alias("avg_calories"),
        F.sum("prot").alias("total_protein"),
    )


def exercise_type_summary(exercises: DataFrame, days: DataFrame) -> DataFrame:
    """Sessions, minutes and calories burned per user, type and exact exercise name."""
    return with_user(exercises, days).groupBy("user_id", "type", "name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("calories_burned").alias("total_calories_burned"),
    )


def latest_measurements(measurements: DataFrame, days: DataFrame) -> DataFrame:
    """Each user's most recent non-NULL value of every measurement name."""
    rows = with_user(measurements, days).where(F.col("value").isNotNull())
    order = F.struct("date", "pos")
    return rows.groupBy("user_id", "name").agg(
        F.max("date").alias("date"), F.max_by("value", order).alias("value")
    )


def top_foods_per_user(foods: DataFrame, days: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most often logged (brand, name) pairs.

    Counts come from a partial aggregation; the rank filter lets Spark keep
    only the top rows per user inside each task before the window shuffle.
    """
    counts = with_user(foods, days).groupBy("user_id", "brand", "name").agg(
        F.count(F.lit(1)).alias("n_logged")
    )
    w = Window.partitionBy("user_id").orderBy(
        F.col("n_logged").desc(), F.col("brand").asc_nulls_first(), F.col("name").asc_nulls_first()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "brand", "name", "n_logged")
    )


def meal_calorie_share(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Share of each user's calories coming from each exact meal name."""
    per_meal = with_user(foods, days).groupBy("user_id", "meal").agg(F.sum("calories").alias("calories"))
    per_user = per_meal.groupBy("user_id").agg(F.sum("calories").alias("user_total"))
    share = F.when(
        F.col("calories").isNotNull() & F.col("user_total").isNotNull() & (F.col("user_total") != 0),
        F.col("calories") / F.col("user_total"),
    )
    return per_meal.join(per_user, "user_id").select("user_id", "meal", "calories", share.alias("share"))


def user_nutrient_profile(foods: DataFrame, days: DataFrame) -> DataFrame:
    """Each user's mean daily intake of the six nutrients over days with food."""
    per_day = day_nutrient_sums(foods, days)
    return per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_days"), *[F.avg(n).alias(f"avg_{n}") for n in NUTRIENTS]
    )


def calorie_outliers(foods: DataFrame, days: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose calorie total lies more than ``threshold`` population SDs from the user's mean."""
    totals = (
        day_nutrient_sums(foods, days)
        .select("user_id", "date", F.col("calories").alias("total_calories"))
        .where(F.col("total_calories").isNotNull())
    )
    stats = totals.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total_calories").alias("mean"),
        F.stddev_pop("total_calories").alias("sd"),
    ).where(F.col("n") >= 2)
    z = F.when(F.col("sd") != 0, (F.col("total_calories") - F.col("mean")) / F.col("sd"))
    return totals.join(stats, "user_id").select(
        "user_id", "date", "total_calories", z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("outlier"),
    )


def goal_adherence(tables: Tables, tolerance: float = 0.1) -> DataFrame:
    """Per user, how often the day's calories land within ``tolerance`` of the goal."""
    cal = tables.foods.groupBy("diary_entry").agg(F.sum("calories").alias("total"))
    goal = first_goals(tables.goals).select("diary_entry", "goal_calories")
    days = (
        day_keys(tables.days).join(cal, "diary_entry").join(goal, "diary_entry")
        .where(F.col("total").isNotNull() & F.col("goal_calories").isNotNull() & (F.col("goal_calories") > 0))
    )
    within = F.abs(F.col("total") - F.col("goal_calories")) <= F.lit(tolerance) * F.col("goal_calories")
    return days.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.count(F.when(within, 1)).alias("n_within")
    ).select("user_id", "n_days", "n_within", (F.col("n_within") / F.col("n_days")).alias("share"))


def top_brands(foods: DataFrame, days: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` brands logged most often, with the number of users logging them."""
    rows = with_user(foods.where(F.col("brand").isNotNull()), days)
    ranked = (
        rows.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n_foods"), F.count_distinct("user_id").alias("n_users"))
        .orderBy(F.col("n_foods").desc(), F.col("brand").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("n_foods").desc(), F.col("brand").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "brand", "n_foods", "n_users")


def food_name_canonical(foods: DataFrame) -> DataFrame:
    """Labels grouped by their folded form, with the most frequent exact spelling."""
    labels = foods.select(joined_label(F.col("brand"), F.col("name")).alias("label")).where(
        F.col("label").isNotNull()
    )
    per_label = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_label.withColumn("canonical", canonical_label(F.col("label")))
        .groupBy("canonical")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("n").alias("n_rows"),
            F.min_by("label", F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("top_variant"),
        )
    )


# Reference SQL (DuckDB) over the flat store tables.
_FOOD_USER = "from stored_foods f join stored_days d on d.id = f.diary_entry"

LOGGING_STREAKS_SQL = (
    "select user_id, min(date) as start_date, max(date) as end_date, "
    "cast(max(date) - min(date) + 1 as integer) as n_days from ("
    "select user_id, date, date - cast(row_number() over (partition by user_id order by date) as integer) as g "
    "from stored_days) group by user_id, g"
)

MISSING_DAYS_SQL = (
    "select user_id, min(date) as first_date, max(date) as last_date, count(*) as n_logged, "
    "cast(max(date) - min(date) + 1 - count(*) as bigint) as n_missing from stored_days group by user_id"
)

MONTHLY_WATER_SQL = (
    "select user_id, strftime(date, '%Y-%m') as month, count(*) as n_days, count(water) as water_days, "
    "sum(water) as total_water from stored_days group by 1, 2"
)

WEEKLY_NUTRIENTS_SQL = (
    "select d.user_id, cast(date_trunc('week', d.date) as date) as week_start, count(*) as n_days, "
    "avg(s.cal) as avg_calories, sum(s.prot) as total_protein from stored_days d left join "
    "(select diary_entry, sum(calories) as cal, sum(protein) as prot from stored_foods group by 1) s "
    "on s.diary_entry = d.id group by 1, 2"
)

EXERCISE_TYPE_SUMMARY_SQL = (
    "select d.user_id, e.type, e.name, count(*) as sessions, sum(e.minutes) as total_minutes, "
    "sum(e.calories_burned) as total_calories_burned from stored_exercises e "
    "join stored_days d on d.id = e.diary_entry group by 1, 2, 3"
)

LATEST_MEASUREMENTS_SQL = (
    "select d.user_id, m.name, max(d.date) as date, arg_max(m.value, (d.date, m.pos)) as value "
    "from stored_measurements m join stored_days d on d.id = m.diary_entry where m.value is not null "
    "group by 1, 2"
)

TOP_FOODS_PER_USER_SQL = (
    "select user_id, cast(rk as integer) as rank, brand, name, n_logged from ("
    "select user_id, brand, name, n_logged, row_number() over (partition by user_id "
    "order by n_logged desc, brand asc nulls first, name asc nulls first) as rk from ("
    f"select d.user_id, f.brand, f.name, count(*) as n_logged {_FOOD_USER} group by 1, 2, 3)) "
    "where rk <= 5"
)

MEAL_CALORIE_SHARE_SQL = (
    "with m as (select d.user_id, f.meal, sum(f.calories) as calories "
    f"{_FOOD_USER} group by 1, 2), "
    "u as (select user_id, sum(calories) as t from m group by 1) "
    "select m.user_id, m.meal, m.calories, case when m.calories is null or u.t is null or u.t = 0 then null "
    "else m.calories / u.t end as share from m join u using (user_id)"
)

USER_NUTRIENT_PROFILE_SQL = (
    "select user_id, count(*) as n_days, "
    + ", ".join(f"avg({n}) as avg_{n}" for n in NUTRIENTS)
    + " from (select d.user_id, d.id, "
    + ", ".join(f"sum(f.{n}) as {n}" for n in NUTRIENTS)
    + f" {_FOOD_USER} group by 1, 2) group by 1"
)

CALORIE_OUTLIERS_SQL = (
    f"with t as (select d.user_id, d.date, sum(f.calories) as total_calories {_FOOD_USER} "
    "group by 1, 2 having sum(f.calories) is not null), "
    "s as (select user_id, avg(total_calories) as mean, stddev_pop(total_calories) as sd "
    "from t group by 1 having count(*) >= 2) "
    "select t.user_id, t.date, t.total_calories, "
    "case when s.sd <> 0 then (t.total_calories - s.mean) / s.sd end as z, "
    "coalesce(abs(case when s.sd <> 0 then (t.total_calories - s.mean) / s.sd end) > 3, false) as outlier "
    "from t join s using (user_id)"
)

GOAL_ADHERENCE_SQL = (
    "with c as (select diary_entry, sum(calories) as total from stored_foods group by 1), "
    "g as (select * from (select diary_entry, calories, row_number() over (partition by diary_entry "
    "order by pos) as rn from stored_goals) where rn = 1), "
    "x as (select d.user_id, c.total, g.calories as goal from stored_days d join c on c.diary_entry = d.id "
    "join g on g.diary_entry = d.id where c.total is not null and g.calories is not null and g.calories > 0) "
    "select user_id, count(*) as n_days, count(*) filter (where abs(total - goal) <= 0.1 * goal) as n_within, "
    "(count(*) filter (where abs(total - goal) <= 0.1 * goal)) / count(*) as share from x group by 1"
)

TOP_BRANDS_SQL = (
    "select cast(row_number() over (order by n_foods desc, brand) as integer) as rank, brand, n_foods, n_users "
    f"from (select f.brand, count(*) as n_foods, count(distinct d.user_id) as n_users {_FOOD_USER} "
    "where f.brand is not null group by 1 order by n_foods desc, brand limit 20)"
)


def _food_name_canonical_sql() -> str:
    from diarylake.operators.search import _sql_fold

    canonical = f"regexp_replace(regexp_replace({_sql_fold('label')}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    return (
        "with c as (select label, count(*) as n from (select case when brand is null then name "
        "else brand || ' - ' || name end as label from stored_foods) where label is not null group by label) "
        "select canonical, count(*) as n_variants, cast(sum(n) as bigint) as n_rows, "
        f"arg_min(label, (-n, label)) as top_variant from (select *, {canonical} as canonical from c) "
        "group by canonical"
    )


FOOD_NAME_CANONICAL_SQL = _food_name_canonical_sql()
