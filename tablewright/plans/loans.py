"""Home-loan applications: gap handling, feature vectors, a saved feature unit,
a small network and a six-model comparison."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import evaluation, features, models
from tablewright.operators import cleaning, profiling
from tablewright.session import fresh_folder
from tablewright.sources.tables import read_table

TABLE = "loan_applications"
# Constants that replace missing loan fields.
FILLS = {
    "Gender": "Female",
    "Married": "Yes",
    "Dependents": "2",
    "Self_Employed": "No",
    "LoanAmount": 146.4,
    "Loan_Amount_Term": 90.0,
    "Credit_History": 1.0,
}
LABEL_ORDER = ["N", "Y"]
NUMBERS = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
VECTOR_CATEGORIES = ["Property_Area", "Education"]
CODE_NUMBERS = ["Credit_History", "LoanAmount", "Loan_Amount_Term", "ApplicantIncome", "CoapplicantIncome"]
CODE_CATEGORIES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
SEED = 9999


def loans(spark: SparkSession, folder: str) -> DataFrame:
    """The raw loan-application table."""
    return read_table(spark, folder, TABLE)


def drop_incomplete_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loan applications without any null (or NaN) field."""
    return cleaning.drop_missing(loans(spark, folder))


def table_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """All loan applications and those holding a missing value."""
    return profiling.completeness(loans(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per loan column (null, or NaN in floating columns)."""
    return profiling.missing_counts(loans(spark, folder))


def constant_fill_study(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    df = loans(spark, folder)
    filled = cleaning.fill_constants(df, FILLS)
    return {"filled": filled, "missing": cleaning.missing_report(df, filled)}


def loan_constant_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Loan applications with missing fields filled by the fixed per-column constants."""
    return constant_fill_study(spark, folder)["filled"]


def loan_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """N -> 0.0, Y -> 1.0; any other status fails the job naming it."""
    df = loans(spark, folder)
    return df.select("Loan_ID", "Loan_Status", features.label_from_order(F.col("Loan_Status"), LABEL_ORDER, "Loan_Status").alias("label"))


AMOUNT_FEATURES = ["ApplicantIncome", "CoapplicantIncome", "Graduate", "Urban", "Semiurban"]


def loan_amount_study(spark: SparkSession, folder: str) -> tuple[LinearRegressionModel, DataFrame]:
    """Least squares of LoanAmount on income, education and area, fitted on the training loans, and all loans with its prediction."""
    def indicator(column: str, value: str):
        return F.coalesce((F.col(column) == value).cast("double"), F.lit(0.0)).alias(value)

    rows = loans(spark, folder).where("LoanAmount is not null and not isnan(LoanAmount)")
    numbers = rows.select(
        "Loan_ID", "LoanAmount", "ApplicantIncome", "CoapplicantIncome",
        indicator("Education", "Graduate"), indicator("Property_Area", "Urban"), indicator("Property_Area", "Semiurban"),
    )
    data = features.assembler(AMOUNT_FEATURES).transform(features.with_keyed_split(numbers, "Loan_ID", SEED))
    model = LinearRegression(labelCol="LoanAmount", solver="normal").fit(data.where("split = 'train'"))
    return model, model.transform(data)


def loan_amount_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the least-squares model of the loan amount, and its errors on unseen loans."""
    model, scored = loan_amount_study(spark, folder)
    weights = models.coefficients(spark, model, AMOUNT_FEATURES).select(F.lit("coefficient").alias("part"), F.col("feature").alias("name"), F.col("coefficient").alias("value"))
    errors = evaluation.regression_errors(scored.where("split = 'test'"), "LoanAmount")
    measures = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in errors.columns])
    return weights.unionByName(errors.select(F.inline(measures)).select(F.lit("test").alias("part"), "name", "value"))


def vector_pipeline():
    """One-hot area and education (k + 1 slots each), then the five numbers first."""
    return models.pipeline(
        *features.one_hot(VECTOR_CATEGORIES),
        features.assembler(NUMBERS, [c + "Vector" for c in VECTOR_CATEGORIES], invalid="skip"),
    )


def loan_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled loan vectors; rows missing a number are skipped."""
    df = loans(spark, folder)
    model = vector_pipeline().fit(df)
    return model.transform(df).select("Loan_ID", vector_to_array("features").alias("features"))


def loan_feature_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit indexing, encoding, mean imputation, assembly and label indexing on
    training loans as one saved unit, reload it, and apply it to all rows."""
    df = features.with_keyed_split(loans(spark, folder), "Loan_ID", SEED)
    unit = features.feature_pipeline(
        CODE_CATEGORIES, NUMBERS, impute=["LoanAmount", "Loan_Amount_Term", "Credit_History"],
        label=("Loan_Status", LABEL_ORDER),
    )
    model = unit.fit(df.where(F.col("split") == "train"))
    path = fresh_folder(spark, "loan-features")
    models.save_model(model, path)
    applied = models.load_pipeline(path).transform(df)
    return applied.select("Loan_ID", "split", vector_to_array("features").alias("features"), "label")


def loan_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network (hidden 5 and 4) on loan vectors fitted on training rows."""
    df = features.with_keyed_split(loans(spark, folder), "Loan_ID", SEED).withColumn(
        "label", features.label_from_order(F.col("Loan_Status"), LABEL_ORDER, "Loan_Status")
    )
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    prep = vector_pipeline().fit(train)
    train_f = prep.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    width = len(train_f.select("features").first()[0]) if train_f.take(1) else len(NUMBERS) + 2
    mlp = models.perceptron(width, 2)
    model = mlp.fit(train_f)
    train_f.unpersist()
    pred = model.transform(prep.transform(test))
    p1 = evaluation.positive_probability("probability")
    return pred.select("Loan_ID", p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def model_comparison_study(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Constant fills, then six classifiers on category codes and numbers."""
    raw = loans(spark, folder)
    filled = cleaning.fill_constants(raw, FILLS)
    df = features.with_keyed_split(filled, "Loan_ID", SEED).withColumn(
        "label", F.when(F.col("Loan_Status") == "Y", 1.0).otherwise(0.0)
    )
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    prep = models.pipeline(
        features.indexer(CODE_CATEGORIES, suffix="Code"),
        features.assembler(CODE_NUMBERS + [c + "Code" for c in CODE_CATEGORIES], invalid="keep"),
    ).fit(train)
    keep = ["Loan_ID", "label", "features"]
    train_f = prep.transform(train).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    test_f = prep.transform(test).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    summary, confusion = models.compare_classifiers(train_f, test_f)
    train_f.unpersist()
    test_f.unpersist()
    return {
        "missing": cleaning.missing_report(raw, filled),
        "summary": summary.select("model", "test_rows", "roc_auc", "pr_auc", "accuracy"),
        "confusion": confusion,
    }


def loan_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows, ROC and PR areas and accuracy of six classifiers on filled loan data."""
    return model_comparison_study(spark, folder)["summary"]


# DuckDB statements of the exact jobs above, over the raw tables as views.
_LOAN_COLUMNS = [
    ("Loan_ID", "s"), ("Gender", "s"), ("Married", "s"), ("Dependents", "s"), ("Education", "s"),
    ("Self_Employed", "s"), ("ApplicantIncome", "i"), ("CoapplicantIncome", "d"), ("LoanAmount", "d"),
    ("Loan_Amount_Term", "d"), ("Credit_History", "d"), ("Property_Area", "s"), ("Loan_Status", "s"),
]


def _missing(c: str, kind: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if kind == "d" else f"{c} IS NULL"


DROP_INCOMPLETE_LOANS_SQL = "SELECT * FROM loan_applications WHERE NOT (" + " OR ".join(
    _missing(c, k) for c, k in _LOAN_COLUMNS
) + ")"

TABLE_COMPLETENESS_SQL = "SELECT count(*) AS total_rows, count_if(" + " OR ".join(
    _missing(c, k) for c, k in _LOAN_COLUMNS
) + ") AS incomplete_rows FROM loan_applications"

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({_missing(c, k)}) AS missing FROM loan_applications" for c, k in _LOAN_COLUMNS
)

LOAN_CONSTANT_FILL_SQL = "SELECT " + ", ".join(
    (
        f"CASE WHEN {_missing(c, k)} THEN {FILLS[c]!r} ELSE {c} END AS {c}"
        if c in FILLS
        else c
    )
    for c, k in _LOAN_COLUMNS
) + " FROM loan_applications"

LOAN_LABEL_INDEX_SQL = (
    "SELECT Loan_ID, Loan_Status, CASE Loan_Status WHEN 'N' THEN 0.0 WHEN 'Y' THEN 1.0 END::DOUBLE AS label "
    "FROM loan_applications"
)


def _vocabulary_sql(c: str) -> str:
    """Frequency-ordered vocabulary of a column (ties by text), positions from 0, and its size."""
    return (
        f"voc_{c} AS (SELECT {c} AS val, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS idx "
        f"FROM loan_applications WHERE {c} IS NOT NULL GROUP BY {c}), "
        f"k_{c} AS (SELECT count(*) AS k FROM voc_{c})"
    )


def _one_hot_sql(c: str) -> str:
    """k + 1 slots with a single 1.0; null or unseen takes the last slot."""
    return (
        f"list_transform(range(0, k_{c}.k + 1), lambda i: CASE WHEN i = coalesce(voc_{c}.idx, k_{c}.k) "
        f"THEN 1.0 ELSE 0.0 END::DOUBLE)"
    )


LOAN_FEATURE_VECTORS_SQL = (
    "WITH " + ", ".join(_vocabulary_sql(c) for c in VECTOR_CATEGORIES)
    + " SELECT Loan_ID, list_concat(["
    + ", ".join(f"{c}::DOUBLE" for c in NUMBERS) + "], "
    + ", ".join(_one_hot_sql(c) for c in VECTOR_CATEGORIES)
    + ") AS features FROM loan_applications l "
    + " ".join(f"LEFT JOIN voc_{c} ON voc_{c}.val = l.{c} CROSS JOIN k_{c}" for c in VECTOR_CATEGORIES)
    + " WHERE " + " AND ".join(f"l.{c} IS NOT NULL" for c in NUMBERS)
)


def loan_fill_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per loan column before and after the constant fills."""
    return constant_fill_study(spark, folder)["missing"]


LOAN_FILL_MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({_missing(c, k)}) AS missing_before, "
    f"{'0::BIGINT' if c in FILLS else f'count_if({_missing(c, k)})'} AS missing_after FROM loan_applications"
    for c, k in _LOAN_COLUMNS
)
