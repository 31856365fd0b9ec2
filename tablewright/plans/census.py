"""Census income: column profile and an encoded logistic model with hold-out
diagnostics (through SQL) and cross-validated tuning."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.derive import strip_ws
from tablewright.ml import evaluation, features, models
from tablewright.operators import profiling
from tablewright.sources.tables import read_table

TABLE = "census_income"
NUMBERS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORIES = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


def census(spark: SparkSession, folder: str) -> DataFrame:
    """The raw census table."""
    return read_table(spark, folder, TABLE)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven statistics per census column (exact distinct counts and quartiles)."""
    return profiling.profile(census(spark, folder))


def income_label(income):
    """1.0 when the income text, stripped of spaces and a trailing dot, is '>50K'."""
    clean = F.regexp_replace(strip_ws(income), r"\.$", "")
    return F.when(clean == ">50K", 1.0).otherwise(0.0)


CONFUSION_SQL = """
SELECT count_if(label = 1 AND prediction = 1) AS tp,
       count_if(label = 0 AND prediction = 1) AS fp,
       count_if(label = 0 AND prediction = 0) AS tn,
       count_if(label = 1 AND prediction = 0) AS fn
FROM income_holdout
"""


def income_rows(spark: SparkSession, folder: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out rows (``label, features``); the encoding is learned from the training rows."""
    df = census(spark, folder).where(F.col("income").isNotNull()).withColumn("label", income_label(F.col("income")))
    train, test = features.split_table(df, [0.7, 0.3], seed)
    prep = models.pipeline(
        *features.one_hot(CATEGORIES), features.assembler(NUMBERS, [c + "Vector" for c in CATEGORIES], invalid="keep")
    ).fit(train)
    return tuple(prep.transform(part).select("label", "features") for part in (train, test))


def income_model_training(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Hold-out confusion counts (through SQL), curve areas and the cross-validated ROC area of the income model.

    The last is the best over a grid of regularisation, mixing and iterations."""
    train, test = (part.persist(StorageLevel.MEMORY_AND_DISK) for part in income_rows(spark, folder))
    p1 = evaluation.positive_probability("probability")
    pred = LogisticRegression().fit(train).transform(test).select(
        "label", p1.alias("p1"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    lr = LogisticRegression()
    tuned = models.cross_validate(lr, models.logistic_grid(lr), train, folds=folds, parallelism=8)
    result = models.materialise(
        pred.agg(F.count("*").alias("test_rows"))
        .crossJoin(evaluation.query_predictions(pred, "income_holdout", CONFUSION_SQL))
        .crossJoin(evaluation.curve_areas(pred, "p1"))
        .select("*", F.lit(tuned.areas[tuned.best]).alias("cv_roc_auc"))
    )
    train.unpersist()
    test.unpersist()
    return result


def income_objective_history(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss per iteration of the income logistic model."""
    return models.objective_history(spark, LogisticRegression().fit(income_rows(spark, folder)[0]))


# DuckDB statement of the column profile, over the raw tables as views.
_CENSUS_TEXT = CATEGORIES + ["income"]


def _quantile_sql(c: str, p: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS rn FROM census_income "
        f"WHERE {c} IS NOT NULL) WHERE rn = greatest(1, ceil({p} * (SELECT count({c}) FROM census_income))))"
    )


def _profile_sql(c: str) -> str:
    if c in _CENSUS_TEXT:
        stats = ", ".join(f"NULL::DOUBLE AS {s}" for s in ("mean", "stddev", "variance", "min", "max", "q25", "q50", "q75"))
    else:
        stats = (
            f"avg({c}) AS mean, stddev_samp({c}) AS stddev, var_samp({c}) AS variance, "
            f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
            + ", ".join(f"{_quantile_sql(c, p)} AS q{q}" for p, q in (("0.25", 25), ("0.5", 50), ("0.75", 75)))
        )
    return (
        f"SELECT '{c}' AS \"column\", count({c}) AS count, count(DISTINCT {c}) AS \"distinct\", "
        f"count_if({c} IS NULL) AS nulls, {stats} FROM census_income"
    )


_CENSUS_ORDER = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship",
    "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]
COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in _CENSUS_ORDER)
