"""Bank marketing calls: conformed columns, frequencies, fixed-vocabulary
dummies and a no-intercept term-deposit model."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import evaluation, models
from tablewright.ml.features import dummy_columns, split_table
from tablewright.operators import cleaning, profiling
from tablewright.sources.tables import read_table

TABLE = "bank_calls"
CATEGORIES = ["job", "marital", "default", "housing", "loan", "poutcome"]
# Fixed vocabularies of the dummy encoding; position i gives column <name>_<i>.
VOCABULARIES = {
    "job": ["unemployed", "services", "blue-collar", "unknown", "housemaid", "entrepreneur",
            "self-employed", "retired", "admin.", "management", "technician", "student"],
    "marital": ["unknown", "divorced", "single", "married"],
    "default": ["unknown", "no", "yes"],
    "housing": ["unknown", "no", "yes"],
    "loan": ["unknown", "no", "yes"],
    "poutcome": ["nonexistent", "failure", "success"],
}
NUMBERS = ["age", "duration", "previous", "empvarrate"]


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bank-call table."""
    return read_table(spark, folder, TABLE)


def conform_bank_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The columns the term-deposit job uses, cast and renamed."""
    keep = ["age", "job", "marital", "default", "housing", "loan", "duration", "previous", "poutcome", "emp_var_rate", "y"]
    return cleaning.conform(
        calls(spark, folder), keep,
        rename={"emp_var_rate": "empvarrate"},
        casts={"age": "double", "duration": "double", "previous": "double"},
    )


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per value of each categorical column (null would be its own group)."""
    return profiling.frequencies(calls(spark, folder), CATEGORIES)


def bank_dummy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 column per entry of the fixed job, marital, default, housing, loan and poutcome vocabularies; unknown values fail the job."""
    return dummy_columns(calls(spark, folder), VOCABULARIES)


def term_deposit_study(spark: SparkSession, folder: str, seed: int = 42) -> dict[str, DataFrame]:
    """Frequencies, dummies and a no-intercept logistic model on a seeded 80/20 split."""
    conformed = conform_bank_calls(spark, folder)
    dummies = dummy_columns(conformed, VOCABULARIES, keep=NUMBERS + ["y"])
    slots = NUMBERS + [f"{c}_{i}" for c, v in VOCABULARIES.items() for i in range(len(v))]
    data = dummies.select(
        array_to_vector(F.array(*[F.col(s).cast("double") for s in slots])).alias("features"),
        F.when(F.col("y") == "yes", 1.0).otherwise(0.0).alias("label"),
    )
    train, test = split_table(data, [0.8, 0.2], seed)
    model = models.logistic_no_intercept().fit(train)
    pred = model.transform(test)
    p1 = evaluation.positive_probability("probability")
    scored = pred.select("label", p1.alias("p1"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("pred"))
    counts = train.agg(F.count("*").alias("train_rows")).crossJoin(test.agg(F.count("*").alias("test_rows")))
    result = (
        counts.crossJoin(evaluation.accuracy(scored, "label", "pred"))
        .crossJoin(evaluation.roc_auc(scored, "p1", "label"))
    )
    return {
        "frequencies": profiling.frequencies(calls(spark, folder), CATEGORIES),
        "dummies": dummies,
        "result": result.select("train_rows", "test_rows", "accuracy", "roc_auc"),
    }


#: Session setting that names the folder of the term-deposit model: training saves to it, ranking loads from it.
MODEL_SETTING = "spark.tablewright.termDepositModel"


def ranked_calls(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """``features, label, train`` of every call. Categories outside their vocabulary have no dummy.

    A seeded hash of the whole row draws 80% of the calls for training, so any later
    job finds the same ones, and repeated calls stay on one side."""
    conformed = conform_bank_calls(spark, folder)
    train = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in conformed.columns]), F.lit(10)) < 8
    dummies = dummy_columns(conformed.withColumn("train", train), VOCABULARIES, keep=[*NUMBERS, "y", "train"], unknown="zeros")
    slots = NUMBERS + [f"{c}_{i}" for c, v in VOCABULARIES.items() for i in range(len(v))]
    label = F.when(F.col("y") == "yes", 1.0).otherwise(0.0)
    return dummies.select(array_to_vector(F.array(*slots)).alias("features"), label.alias("label"), "train")


def term_deposit_training(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Train the no-intercept term-deposit model and save it to ``path``, else where MODEL_SETTING says,
    else to a fresh shared folder. Returns the folder."""
    model = models.pipeline(models.logistic_no_intercept()).fit(ranked_calls(spark, folder).where("train"))
    return models.save_model(model, path or models.target_folder(spark, MODEL_SETTING, "term-deposit-model"))


def term_deposit_gains(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out calls ranked by a saved model: how many subscribers each tenth of them captures."""
    model = models.load_pipeline(model_path or models.saved_folder(spark, MODEL_SETTING, "term-deposit"))
    scored = model.transform(ranked_calls(spark, folder).where("not train"))
    found = evaluation.gains(scored, evaluation.positive_probability("probability"))
    return found.select(F.col("part").alias("tenth"), F.col("rows").alias("calls"), F.col("positives").alias("subscribers"), "captured", "lift")


def term_deposit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows, test rows, accuracy and ROC area of the no-intercept term-deposit model."""
    return term_deposit_study(spark, folder)["result"]


# DuckDB statements of the exact jobs above, over the raw tables as views.
CONFORM_BANK_CALLS_SQL = """
SELECT age::DOUBLE AS age, job, marital, "default", housing, loan, duration::DOUBLE AS duration,
       previous::DOUBLE AS previous, poutcome, emp_var_rate AS empvarrate, y
FROM bank_calls
"""

CATEGORY_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", \"{c}\" AS value, count(*) AS count FROM bank_calls GROUP BY \"{c}\""
    for c in CATEGORIES
)

BANK_DUMMY_COLUMNS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN \"{c}\" = '{v}' THEN 1.0 ELSE 0.0 END::DOUBLE AS {c}_{i}"
    for c, vocab in VOCABULARIES.items()
    for i, v in enumerate(vocab)
) + " FROM bank_calls"
