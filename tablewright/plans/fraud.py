"""Fraud model: train and save with its feature steps, reload, score batches.

The saved unit is a ``PipelineModel`` (assembler + logistic regression), so a
scoring job needs no label and repeats no feature code. Resent copies of a
transaction are identical, so each TID is scored once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.derive import date_from_number
from tablewright.ml import features, models
from tablewright.ml.evaluation import positive_probability, ranking_report
from tablewright.session import fresh_folder
from tablewright.sources.tables import read_table

FEATURES = ["Amount", "Distance_from_primary_loc"]
SCORED_COLUMNS = ["TID", "CustomerID", "Amount", "Distance_from_primary_loc", "probability"]


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with both features, one per TID."""
    df = read_table(spark, folder, "card_transactions").select("TID", "is_fraud", *FEATURES)
    present = F.col("is_fraud").isNotNull() & F.col("Amount").isNotNull() & F.col("Distance_from_primary_loc").isNotNull()
    return df.where(present).dropDuplicates(["TID"]).withColumn("label", F.col("is_fraud").cast("double"))


def fraud_pipeline():
    return models.pipeline(features.assembler(FEATURES), models.logistic(labelCol="label"))


def train_fraud_model(spark: SparkSession, folder: str, path: str | None = None, overwrite: bool = False) -> tuple[PipelineModel, str]:
    """Fit the fraud model and save it (with its assembler) to ``path`` or a fresh shared folder."""
    model = fraud_pipeline().fit(training_rows(spark, folder))
    path = path or fresh_folder(spark, "fraud-model")
    models.save_model(model, path, overwrite=overwrite)
    return model, path


#: Session setting that names the folder of the fraud model: the training job saves to it, scoring jobs load from it.
MODEL_SETTING = "spark.tablewright.fraudModel"


def fraud_model_training(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Coefficients (intercept, Amount, distance) of the fraud model, saved to
    ``path``, else where MODEL_SETTING says, else to a fresh shared folder."""
    model, _ = train_fraud_model(spark, folder, path or spark.conf.get(MODEL_SETTING, None))
    return models.coefficients(spark, model.stages[-1], FEATURES)


def fraud_model_path(spark: SparkSession) -> str:
    """The folder that MODEL_SETTING names."""
    return models.saved_folder(spark, MODEL_SETTING, "fraud")


def scorable(df: DataFrame) -> DataFrame:
    return df.where(F.col("Amount").isNotNull() & F.col("Distance_from_primary_loc").isNotNull())


def flag_frauds(model: PipelineModel, df: DataFrame, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Score rows with a loaded model and keep those with class-1 probability above the threshold."""
    scored = model.transform(scorable(df)).withColumn("probability", positive_probability("probability"))
    return scored.where(F.col("probability") > F.lit(threshold)).select(*SCORED_COLUMNS, *(keep or []))


def fraud_batch_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predicted frauds over all transactions, one row per TID, without reading the label."""
    model = models.load_pipeline(model_path or fraud_model_path(spark))
    txns = read_table(spark, folder, "card_transactions").select("TID", "CustomerID", *FEATURES)
    return flag_frauds(model, txns).dropDuplicates(["TID"])


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and predictions of a fitted model and of its saved copy
    reloaded in a separate session, side by side per TID."""
    rows = training_rows(spark, folder)
    model, path = train_fraud_model(spark, folder)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    before = model.transform(rows).select(
        "TID", positive_probability("probability").alias("p_before"), F.col("prediction").alias("prediction_before")
    )
    after_rows = (
        read_table(other, folder, "card_transactions")
        .select("TID", "is_fraud", *FEATURES)
        .where(F.col("is_fraud").isNotNull() & F.col("Amount").isNotNull() & F.col("Distance_from_primary_loc").isNotNull())
        .dropDuplicates(["TID"])
    )
    after = reloaded.transform(after_rows).select(
        "TID", positive_probability("probability").alias("p_after"), F.col("prediction").alias("prediction_after")
    )
    handoff = fresh_folder(spark, "reloaded-scores")
    after.write.parquet(handoff)
    return before.join(spark.read.parquet(handoff), "TID").select("TID", "p_before", "p_after", "prediction_before", "prediction_after")


def fraud_model_backtest(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """For each quarter but the first: how well a model trained on all earlier quarters ranks its
    frauds (ROC area), and the frauds among its highest-scoring 1% of transactions."""
    amount = F.nanvl("Amount", F.lit(None).cast("double")).alias("Amount")
    day = date_from_number(F.col("Date"))
    rows = read_table(spark, folder, "card_transactions").select(
        "TID", (F.year(day) * 10 + F.quarter(day)).alias("quarter"), amount, "Distance_from_primary_loc", F.col("is_fraud").cast("double").alias("label")
    )
    path = fresh_folder(spark, "backtest-rows")  # every quarter is read several times, by itself
    rows.dropna().dropDuplicates(["TID"]).write.partitionBy("quarter").parquet(path)
    rows = spark.read.schema("Amount double, Distance_from_primary_loc double, label double, quarter int").parquet(path)
    quarters = sorted(r.quarter for r in rows.select("quarter").distinct().collect())

    def test(quarter: int) -> tuple:
        past, present = rows.where(F.col("quarter") < quarter), rows.where(F.col("quarter") == quarter)
        seen = past.agg(F.count("*").alias("rows"), F.count_distinct("label").alias("classes")).first()
        scored = fraud_pipeline().fit(past).transform(present).select("label", positive_probability("probability").alias("score"))
        report = ranking_report(scored, "score", top=100).first()
        area = report.roc_auc if seen.classes == 2 else None
        return quarter, seen.rows, report.rows, report.positives, area, report.top_positives

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(test, quarters[1:]))
    return spark.createDataFrame(results, "quarter int, train_rows long, test_rows long, frauds long, roc_auc double, top_frauds long")
