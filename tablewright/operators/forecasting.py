"""Simple forecasts of gap-free daily series, each series by the method that has worked best for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4  # of history behind each forecast


def forecast_week(series: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``key, day, method, forecast, weekday_error, level_error`` for the seven days after each series.

    ``weekday`` takes the mean of the same weekday in the four weeks before, ``level`` that of
    all days from 34 to 7 days before, so both only need what is known a week ahead. A
    method's error is its mean absolute error over the series, on days that both can forecast. The
    smaller error wins; ``level`` wins ties and where ``weekday`` has no values.

    ``series`` has one row per key and calendar day without gaps; values may be null."""
    known = series.select(key, day, F.col(value).alias("value"), F.lit(False).alias("ahead"))
    last = known.groupBy(key).agg(F.max(day).alias("last"))
    days = F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", 7))).alias(day)
    ahead = last.select(key, days, F.lit(None).cast(known.schema["value"].dataType).alias("value"), F.lit(True).alias("ahead"))
    same_weekday = Window.partitionBy(key, F.dayofweek(day)).orderBy(day).rowsBetween(-WEEKS, -1)
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(-7 * WEEKS - 6, -7)
    tried = known.unionByName(ahead).repartition(key).select(
        "*", F.avg("value").over(same_weekday).alias("weekday"), F.avg("value").over(earlier).alias("level")
    )
    both = F.col("weekday").isNotNull() & F.col("level").isNotNull()
    errors = [
        F.avg(F.when(both, F.abs(F.col(method) - F.col("value")))).over(Window.partitionBy(key)).alias(f"{method}_error")
        for method in ("weekday", "level")
    ]
    better = F.coalesce(F.col("weekday_error") < F.col("level_error"), F.lit(False)) & F.col("weekday").isNotNull()
    return tried.select("*", *errors).where("ahead").select(
        key,
        day,
        F.when(better, "weekday").otherwise("level").alias("method"),
        F.when(better, F.col("weekday")).otherwise(F.col("level")).alias("forecast"),
        "weekday_error",
        "level_error",
    )
