"""Body-weight analytics over the stored measurements.

A day's weight is the mean of its measurement values named exactly
'Weight' (NULLs skipped); it is computed by a partial aggregation keyed by
``diary_entry`` and joined to the day headers, so every later step sees at
most one row per stored day.  The per-user windows below therefore sort at
most one row per calendar day of a user, a size bounded by the calendar, not
by how much a user logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diarylake.operators.summary import day_keys, weight_by_day
from diarylake.schema import WEIGHT_NAME, Tables


def day_weights(measurements: DataFrame, days: DataFrame, how: str = "inner") -> DataFrame:
    """``user_id, date, weight`` for every stored day that has a weight; for all with ``how="left"``."""
    per_day = (
        measurements.where((F.col("name") == F.lit(WEIGHT_NAME)) & F.col("value").isNotNull())
        .groupBy("diary_entry")
        .agg(F.avg("value").alias("weight"))
    )
    return day_keys(days).join(per_day, "diary_entry", how).select("user_id", "date", "weight")


def intake_between_weighings(tables: Tables) -> DataFrame:
    """Each change in a user's weight beside the calories eaten and burned since the weighing before.

    Every stored day belongs to the latest weighing on or before it, found in one
    pass over the user's days in order, so no day is compared with any interval.
    """
    eaten = tables.foods.groupBy("diary_entry").agg(F.sum("calories").alias("eaten"))
    burned = tables.exercises.groupBy("diary_entry").agg(F.sum("calories_burned").alias("burned"))
    weights = weight_by_day(tables.measurements)
    days = day_keys(tables.days)
    for part in (eaten, burned, weights):
        days = days.join(part, "diary_entry", "left")
    order = Window.partitionBy("user_id").orderBy("date")
    weighed = F.when(F.col("weight").isNotNull(), F.struct("date", "weight"))
    intervals = days.withColumn("start", F.last(weighed, ignorenulls=True).over(order)).where("start is not null")
    sums = intervals.groupBy("user_id", "start").agg(
        F.count("eaten").cast("int").alias("n_logged"), F.sum("eaten").alias("calories_eaten"), F.sum("burned").alias("calories_burned")
    )
    end = F.lead("start").over(Window.partitionBy("user_id").orderBy("start.date"))
    return sums.withColumn("end", end).where("end is not null").select(
        "user_id", F.col("start.date").alias("start_date"), F.col("end.date").alias("end_date"),
        F.col("start.weight").alias("start_weight"), F.col("end.weight").alias("end_weight"),
        "n_logged", "calories_eaten", "calories_burned",
    )


def weight_trend_7d(measurements: DataFrame, days: DataFrame) -> DataFrame:
    """Each weighed day with the mean of the user's weights over the trailing 7 calendar days."""
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-6, 0)
    )
    return day_weights(measurements, days).select(
        "user_id",
        "date",
        "weight",
        F.avg("weight").over(w).alias("weight_7d"),
        F.count("weight").over(w).cast("int").alias("n_points"),
    )


def weight_asof(measurements: DataFrame, days: DataFrame) -> DataFrame:
    """For every stored day, the latest weight on or before it (as-of join).

    Expressed as a left join of the day's own weight followed by a running
    ``last(ignorenulls)`` over the user's days in date order.
    """
    all_days = day_weights(measurements, days, "left")
    w = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    weighed = F.struct(F.col("date").alias("w_date"), "weight")
    seen = F.last(F.when(F.col("weight").isNotNull(), weighed), ignorenulls=True)
    return all_days.select("user_id", "date", seen.over(w).alias("a")).select(
        "user_id", "date", F.col("a.w_date").alias("asof_date"), F.col("a.weight").alias("asof_weight")
    )


def weight_change(measurements: DataFrame, days: DataFrame) -> DataFrame:
    """Each user's first and last weighed day and the change between them."""
    return (
        day_weights(measurements, days)
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_date"),
            F.min_by("weight", "date").alias("first_weight"),
            F.max("date").alias("last_date"),
            F.max_by("weight", "date").alias("last_weight"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .select(
            "user_id", "first_date", "first_weight", "last_date", "last_weight",
            (F.col("last_weight") - F.col("first_weight")).alias("change"), "n_days",
        )
    )


def weight_trend_fit(measurements: DataFrame, days: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Least-squares weight line per user, its weekly slope and a projection.

    Uses the numerically stable ``covar_pop``/``var_pop`` aggregates, so the
    fit is a single partial aggregation per user with no sort.
    """
    x = F.unix_date(F.col("date")).cast("double")
    fit = (
        day_weights(measurements, days)
        .withColumn("x", x)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_distinct("date").alias("n_dates"),
            F.covar_pop("x", "weight").alias("cxy"),
            F.var_pop("x").alias("vx"),
            F.avg("x").alias("mx"),
            F.avg("weight").alias("my"),
            F.max("x").alias("last_x"),
        )
        .where((F.col("n_days") >= 3) & (F.col("n_dates") >= 2) & (F.col("vx") > 0))
    )
    slope = F.col("cxy") / F.col("vx")
    projected = F.col("my") + slope * (F.col("last_x") + F.lit(float(horizon_days)) - F.col("mx"))
    return fit.select(
        "user_id", "n_days", (slope * 7).alias("slope_per_week"), projected.alias("projected_weight")
    )


_DAY_WEIGHTS_SQL = (
    "select d.user_id, d.date, avg(m.value) as weight from stored_measurements m "
    "join stored_days d on d.id = m.diary_entry where m.name = 'Weight' and m.value is not null "
    "group by d.user_id, d.date"
)

WEIGHT_TREND_7D_SQL = (
    f"with w as ({_DAY_WEIGHTS_SQL}) "
    "select a.user_id, a.date, a.weight, avg(b.weight) as weight_7d, cast(count(*) as integer) as n_points "
    "from w a join w b on a.user_id = b.user_id and b.date between a.date - interval 6 day and a.date "
    "group by a.user_id, a.date, a.weight"
)

WEIGHT_ASOF_SQL = (
    f"with w as ({_DAY_WEIGHTS_SQL}) "
    "select d.user_id, d.date, x.date as asof_date, x.weight as asof_weight from stored_days d "
    "left join lateral (select w.date, w.weight from w where w.user_id = d.user_id and w.date <= d.date "
    "order by w.date desc limit 1) x on true"
)

WEIGHT_CHANGE_SQL = (
    f"with w as ({_DAY_WEIGHTS_SQL}) "
    "select user_id, min(date) as first_date, arg_min(weight, date) as first_weight, "
    "max(date) as last_date, arg_max(weight, date) as last_weight, "
    "arg_max(weight, date) - arg_min(weight, date) as change, count(*) as n_days from w group by user_id"
)

WEIGHT_TREND_FIT_SQL = (
    f"with w as ({_DAY_WEIGHTS_SQL}), "
    "s as (select user_id, count(*) as n_days, count(distinct date) as n_dates, "
    "regr_slope(weight, cast(date - date '1970-01-01' as double)) as slope, "
    "regr_intercept(weight, cast(date - date '1970-01-01' as double)) as icpt, "
    "max(cast(date - date '1970-01-01' as double)) as last_x from w group by user_id) "
    "select user_id, n_days, slope * 7 as slope_per_week, icpt + slope * (last_x + 30) as projected_weight "
    "from s where n_days >= 3 and n_dates >= 2 and slope is not null"
)
