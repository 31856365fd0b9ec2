"""Load the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine raw tables the classification and profiling jobs receive.
RAW_TABLES = (
    "card_transactions",
    "passengers",
    "trip_counts",
    "bank_calls",
    "credit_applicants",
    "loan_applications",
    "census_income",
    "cytology_samples",
    "study_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the session's default parallelism before
    CPU-heavy row-wise work, when the scan yields fewer partitions (a single
    large row group is read by one task). Inputs that are already split are
    returned unchanged, so large inputs pay no extra shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
