"""Hold-out quality floors and simple laws of the trained models on the middle scale."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewright.ml import evaluation
from tablewright.plans import bank, census, credit, cytology, fraud, loans


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_term_deposit(spark, folder):
    r = bank.term_deposit_model(spark, folder).first()
    assert r["train_rows"] + r["test_rows"] == spark.read.parquet(f"{folder}/bank_calls.parquet").count()
    assert r["roc_auc"] >= 0.70


def test_income(spark, folder):
    r = census.income_model_training(spark, folder).first()
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["test_rows"]
    assert r["roc_auc"] >= 0.78 and 0 < r["cv_roc_auc"] <= 1


def test_cytology(spark, folder):
    r = cytology.cytology_malignancy_model(spark, folder).first()
    assert r["roc_auc"] >= 0.95 and 0 <= r["best_threshold"] <= 1


def test_cytology_reports(spark, folder):
    weights = {r["feature"]: r["coefficient"] for r in cytology.cytology_coefficients(spark, folder).collect()}
    assert list(weights) == [*cytology.MEASURES, "intercept"]
    # Every measure grows with malignancy, so none may speak against it.
    assert all(weights[m] >= 0 for m in cytology.MEASURES) and max(weights.values()) > 0 > weights["intercept"]
    curve = sorted((r["fpr"], r["tpr"]) for r in cytology.cytology_training_roc(spark, folder).collect())
    assert curve[-1] == (1.0, 1.0) and [t for _, t in curve] == sorted(t for _, t in curve)
    assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip([(0.0, 0.0), *curve], curve)) >= 0.95


@pytest.mark.parametrize("job", [cytology.cytology_objective_history, census.income_objective_history])
def test_loss_falls(spark, folder, job):
    losses = [r["objective"] for r in sorted(job(spark, folder).collect())]
    assert len(losses) > 2 and losses[-1] < losses[0] and losses[-1] == min(losses)


def test_loan_models(spark, folder):
    rows = {r["model"]: r for r in loans.loan_model_comparison(spark, folder).collect()}
    assert rows["logistic"]["roc_auc"] >= 0.65
    assert all(r["roc_auc"] > 0.5 for r in rows.values())


def test_fraud_model(spark, folder):
    coef = {r["feature"]: r["coefficient"] for r in fraud.fraud_model_training(spark, folder).collect()}
    assert coef["Distance_from_primary_loc"] > 0
    model, _ = fraud.train_fraud_model(spark, folder)
    pred = model.transform(fraud.training_rows(spark, folder))
    auc = evaluation.roc_auc(pred, evaluation.positive_probability("probability")).first()[0]
    assert auc >= 0.62


def _beats_majority(pred, labels):
    joined = pred.join(labels, "key")
    acc = joined.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    share = labels.join(pred.select("key"), "key").groupBy("label").count().agg(F.max("count")).first()[0]
    return acc > share / pred.count()


def test_credit_one_vs_rest(spark, folder):
    pred = credit.credit_risk_classify_table(spark, folder).withColumnRenamed("applicant_id", "key")
    labels = spark.read.parquet(f"{folder}/credit_applicants.parquet").select(
        F.col("applicant_id").alias("key"), F.when(F.col("Risk") == "bad", 1.0).otherwise(0.0).alias("label")
    )
    assert _beats_majority(pred, labels)


def test_perceptron(spark, folder):
    pred = loans.loan_perceptron(spark, folder)
    labels = spark.read.parquet(f"{folder}/loan_applications.parquet").select(
        "Loan_ID", F.when(F.col("Loan_Status") == "Y", 1).otherwise(0).alias("label")
    ).dropDuplicates(["Loan_ID"])
    auc = evaluation.roc_auc(pred.join(labels, "Loan_ID"), "probability").first()[0]
    assert auc > 0.5
