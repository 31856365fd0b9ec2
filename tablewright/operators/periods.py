"""Per-entity calendar rollups: daily maxima, monthly totals, peak months and gap-free days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.profiling import q


def daily_max(df: DataFrame, entity: str, day: str, value: str, out: str) -> DataFrame:
    """Largest non-null value per entity and day key (null when all are null)."""
    return df.groupBy(q(entity).alias(entity), q(day).alias(day)).agg(F.max(q(value)).alias(out))


def monthly_totals(df: DataFrame, entity: str, month: Column, value: str, out: str) -> DataFrame:
    """Sum of non-null values per entity and month number; rows without a month or
    any non-null value are left out."""
    return (
        df.select(q(entity).alias(entity), month.alias("month"), q(value).alias("_v"))
        .where(F.col("month").isNotNull() & F.col("_v").isNotNull())
        .groupBy(entity, "month")
        .agg(F.sum("_v").cast("long").alias(out))
    )


def peak_rows(totals: DataFrame, entity: str, value: str) -> DataFrame:
    """Rows whose value equals the largest value of their entity; ties are all kept.

    ``totals`` is already aggregated (a handful of rows per entity), so the
    window partitions stay small even for the busiest entity.
    """
    best = F.max(value).over(Window.partitionBy(entity))
    return totals.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")


def without_gaps(df: DataFrame, key: str, day: str, values: Sequence[str]) -> DataFrame:
    """One row per key and calendar day from the key's first to its last one; days added have null ``values``.

    ``df`` has one row per key and day. Each row is followed by the missing days up to the next one."""
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    rows = df.select(key, F.col(day).alias("_from"), F.coalesce(F.date_sub(following, 1), day).alias("_to"), *values)
    days = rows.select("*", F.explode(F.sequence("_from", "_to")).alias(day))
    return days.select(key, day, *[F.when(F.col(day) == F.col("_from"), F.col(v)).alias(v) for v in values])
