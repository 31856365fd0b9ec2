"""Credit applicants: category indexes, one-hot and ordinal codes, and a
raw-columns-to-prediction risk classifier fitted as one unit."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import evaluation, features, models
from tablewright.operators import binning, profiling
from tablewright.sources.tables import read_table

TABLE = "credit_applicants"
TEXT_COLUMNS = ["Sex", "Housing", "Saving_accounts", "Checking_account", "Purpose"]
NUMBERS = ["Age", "Job", "Credit_amount", "Duration"]
SEED = 9999


def applicants(spark: SparkSession, folder: str) -> DataFrame:
    """The raw credit-applicant table."""
    return read_table(spark, folder, TABLE)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered indexes of Purpose and Saving_accounts; null gets k."""
    df = applicants(spark, folder)
    return features.index_categories(df, ["Purpose", "Saving_accounts"]).select(
        "applicant_id", "PurposeIndexed", "Saving_accountsIndexed"
    )


def savings_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """k + 1 one-hot slots of Saving_accounts; null sets the last."""
    df = applicants(spark, folder)
    model = models.pipeline(*features.one_hot(["Saving_accounts"])).fit(df)
    return model.transform(df).select("applicant_id", vector_to_array("Saving_accountsVector").alias("savings_vec"))


def distinct_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each credit text column; null listed once."""
    return profiling.distinct_values(applicants(spark, folder), TEXT_COLUMNS)


def category_codes_study(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Ordinal codes, applicants per code of each column, and one-hot vectors of the codes."""
    coded = features.ordinal_codes(applicants(spark, folder), TEXT_COLUMNS)
    bins = [c + "Bin" for c in TEXT_COLUMNS]
    per_code = profiling.frequencies(coded, bins)
    onehot = models.pipeline(*features.one_hot(bins)).fit(coded).transform(coded)
    return {
        "codes": coded.select("applicant_id", *bins),
        "per_code": per_code,
        "one_hot": onehot.select("applicant_id", *[vector_to_array(b + "Vector").alias(b + "Vector") for b in bins]),
    }


def credit_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal code (1.. in text order, null stays null) of each credit text category per applicant."""
    return category_codes_study(spark, folder)["codes"]


def credit_risk_classify_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw columns to one-vs-rest risk predictions through one fitted pipeline."""
    df = features.with_keyed_split(applicants(spark, folder), "applicant_id", SEED).withColumn(
        "label", F.when(F.col("Risk") == "bad", 1.0).otherwise(0.0)
    )
    model = models.classify_table(df.where(F.col("split") == "train"), TEXT_COLUMNS, NUMBERS)
    return model.transform(df.where(F.col("split") == "test")).select("applicant_id", "prediction")


def credit_risk_forest(spark: SparkSession, folder: str) -> DataFrame:
    """How much each applicant column drives a random forest of credit risk, and how well the forest ranks unseen applicants."""
    filled = applicants(spark, folder).fillna("(none)", TEXT_COLUMNS)
    label = F.when(F.col("Risk") == "bad", 1.0).otherwise(0.0)
    df = features.with_keyed_split(filled, "applicant_id", SEED).withColumn("label", label)
    model = models.classify_table(df.where("split = 'train'"), TEXT_COLUMNS, NUMBERS, models.random_forest().setNumTrees(100))
    test = model.transform(df.where("split = 'test'"))
    report = evaluation.ranking_report(test, evaluation.positive_probability("probability"))
    importance = models.column_importances(spark, model, NUMBERS, TEXT_COLUMNS)
    return importance.crossJoin(F.broadcast(report.select(F.col("rows").alias("test_rows"), "roc_auc")))  # one row


def credit_evidence_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each answer of an application speaks for a bad risk: the basis of a scorecard.

    Ages, amounts and durations are answers by fifth of the applicants."""
    df = applicants(spark, folder)
    answers = {c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in [*TEXT_COLUMNS, "Job"]}
    fifths = binning.quantile_bins(df, ["Age", "Credit_amount", "Duration"], 5)
    answers |= {c: F.coalesce(fifth.cast("string"), F.lit("missing")) for c, fifth in fifths.items()}
    return binning.evidence_weights(df, answers, F.col("Risk") == "bad").withColumnRenamed("rows", "applicants")


# DuckDB statements of the exact jobs above, over the raw tables as views.
def _frequency_index_sql(c: str) -> str:
    return (
        f"(SELECT coalesce((SELECT idx FROM (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS idx "
        f"FROM credit_applicants WHERE {c} IS NOT NULL GROUP BY {c}) x WHERE x.v = a.{c}), "
        f"(SELECT count(DISTINCT {c}) FROM credit_applicants)))::DOUBLE"
    )


CATEGORY_INDEX_SQL = (
    "SELECT applicant_id, "
    + _frequency_index_sql("Purpose") + " AS PurposeIndexed, "
    + _frequency_index_sql("Saving_accounts") + " AS Saving_accountsIndexed FROM credit_applicants a"
)

SAVINGS_ONE_HOT_SQL = (
    "WITH k AS (SELECT count(DISTINCT Saving_accounts) AS k FROM credit_applicants), "
    "x AS (SELECT applicant_id, " + _frequency_index_sql("Saving_accounts") + " AS idx FROM credit_applicants a) "
    "SELECT applicant_id, list_transform(range(0, k + 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS savings_vec "
    "FROM x, k"
)

DISTINCT_CATEGORY_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM credit_applicants" for c in TEXT_COLUMNS
)

CREDIT_CATEGORY_CODES_SQL = "SELECT applicant_id, " + ", ".join(
    f"(SELECT code FROM (SELECT {c} AS v, (row_number() OVER (ORDER BY {c}))::INT AS code FROM "
    f"(SELECT DISTINCT {c} FROM credit_applicants WHERE {c} IS NOT NULL)) x WHERE x.v = a.{c}) AS {c}Bin"
    for c in TEXT_COLUMNS
) + " FROM credit_applicants a"


def credit_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants per ordinal code of each credit text column (null code counted as its own value)."""
    return category_codes_study(spark, folder)["per_code"]


CREDIT_CODE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}Bin' AS \"column\", code::VARCHAR AS value, count(*) AS count FROM "
    f"(SELECT (SELECT x.code FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS code FROM "
    f"(SELECT DISTINCT {c} FROM credit_applicants WHERE {c} IS NOT NULL)) x WHERE x.v = a.{c}) AS code "
    f"FROM credit_applicants a) GROUP BY code"
    for c in TEXT_COLUMNS
)


_FIFTHS = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, CASE WHEN a.{c} IS NULL THEN 'missing' ELSE (SELECT count(*) FROM range(1, 5) k(k) WHERE a.{c} > "
    f"(SELECT min(v) FROM (SELECT {c} AS v, cume_dist() OVER (ORDER BY {c}) AS below FROM credit_applicants WHERE {c} IS NOT NULL) "
    f"WHERE below >= k.k / 5.0))::VARCHAR END AS answer, Risk FROM credit_applicants a"
    for c in ("Age", "Credit_amount", "Duration")
)
CREDIT_EVIDENCE_WEIGHTS_SQL = (
    "WITH x AS ("
    + "".join(f"SELECT '{c}' AS attribute, coalesce({c}::VARCHAR, 'missing') AS answer, Risk FROM credit_applicants UNION ALL " for c in [*TEXT_COLUMNS, "Job"])
    + _FIFTHS
    + """), t AS (SELECT count_if(Risk = 'bad') AS b, count(*) - count_if(Risk = 'bad') AS g FROM credit_applicants),
n AS (SELECT attribute, answer, count(*) AS applicants, count_if(Risk = 'bad')::BIGINT AS bad FROM x GROUP BY ALL),
w AS (SELECT n.*, b, g, CASE WHEN b > 0 AND g > 0 THEN ln((bad + 0.5) / b) - ln((applicants - bad + 0.5) / g) END AS weight FROM n, t)
SELECT attribute, answer, applicants, bad, weight,
       sum((bad / b - (applicants - bad) / g) * weight) OVER (PARTITION BY attribute) AS strength FROM w
"""
)
