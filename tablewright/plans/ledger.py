"""The transaction ledger: raw card transactions loaded into a clean table by month.

A load can be repeated, also after it broke off: transactions that the ledger or
the quarantine already holds are not added again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import derive
from tablewright.session import fresh_folder
from tablewright.sources.tables import read_table

KEPT = ["TID", "CustomerID", "CustomerName", "Type", "Location", "happened_at", "month", "Amount", "Distance_from_primary_loc", "is_fraud", "ContactNo"]


def single_spaced(text: Column) -> Column:
    """Outer white space removed, inner runs of it turned into one space."""
    return derive.strip_ws(F.regexp_replace(text, f"[{derive.WHITESPACE}]+", " "))


def tidy_transactions(rows: DataFrame) -> DataFrame:
    """The ledger's columns and ``reason``: why a transaction can't stand in the ledger, null if it can."""
    date, seconds = derive.date_from_number(F.col("Date")), derive.seconds_from_number(F.col("Time"))
    happened_at = date.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    reasons = F.concat_ws(
        ", ",
        F.when(date.isNull(), "impossible date"),
        F.when(seconds.isNull(), "impossible time"),
        F.when(F.col("Amount").isNull() | F.isnan("Amount"), "no amount"),
    )
    tidied = {
        "CustomerName": single_spaced(F.col("CustomerName")),
        "Type": F.lower(derive.strip_ws(F.col("Type"))),
        "happened_at": happened_at,
        "month": F.year(date) * 100 + F.month(date),
        "reason": F.nullif(reasons, F.lit("")),
    }
    return rows.withColumns(tidied)


def load_ledger(rows: DataFrame, ledger: str, quarantine: str) -> None:
    """Add the transactions of ``rows`` (raw card transactions) that are new to ``ledger``, a
    Parquet table divided by ``month``, or to ``quarantine``, where each row has its ``reason``.

    Each TID is added once; its copies are taken to be identical. Only the months that
    occur in ``rows`` are looked up in the ledger. Two loads must not run at the same time."""
    tidied = tidy_transactions(rows)
    good, bad = tidied.where("reason is null").select(*KEPT), tidied.where("reason is not null").select(*rows.columns, "reason")
    months = [r.month for r in good.select("month").distinct().collect()]  # a calendar's months
    present = _table(good, ledger, ["month"]).where(F.col("month").isin(months))
    # Rebalancing writes few files for small months and splits large ones.
    _new(good, present).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(ledger)
    _new(bad, _table(bad, quarantine)).write.mode("append").parquet(quarantine)


def _table(like: DataFrame, path: str, by: list[str] | None = None) -> DataFrame:
    """The table at ``path``, which is made without rows if it doesn't exist."""
    like.limit(0).write.mode("append").partitionBy(*by or []).parquet(path)
    return like.sparkSession.read.schema(like.schema).parquet(path)


def _new(rows: DataFrame, present: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["TID"]).join(present.select("TID"), "TID", "left_anti")


def transaction_ledger_load(
    spark: SparkSession, folder: str, ledger: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load all card transactions into a ledger by month, bad ones into quarantine, and return the ledger.
    Without paths both are new tables in the shared scratch folder."""
    work = fresh_folder(spark, "transactions")
    ledger = ledger or f"{work}/ledger"
    load_ledger(read_table(spark, folder, "card_transactions"), ledger, quarantine or f"{work}/quarantine")
    return spark.read.parquet(ledger).select(*KEPT)


# The ledger as one DuckDB statement over the raw table as a view.
TRANSACTION_LEDGER_LOAD_SQL = r"""
WITH t AS (SELECT DISTINCT ON (TID) *, try_strptime(lpad(Date::VARCHAR, 8, '0') || lpad(Time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS happened_at
           FROM card_transactions)
SELECT TID, CustomerID, trim(regexp_replace(CustomerName, '[ \t\n\v\f\r]+', ' ', 'g')) AS CustomerName,
       lower(trim(Type, E' \t\n\v\f\r')) AS Type, Location, happened_at, (year(happened_at) * 100 + month(happened_at))::INT AS month,
       Amount, Distance_from_primary_loc, is_fraud, ContactNo
FROM t WHERE happened_at IS NOT NULL AND Amount IS NOT NULL AND NOT isnan(Amount)
"""
