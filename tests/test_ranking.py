"""Gains, backtests, regression and forest importance against plain computations."""

import math
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.ml import evaluation, features
from tablewright.operators import association, outliers
from tablewright.plans import bank, credit, fraud, loans, study


@pytest.mark.parametrize("n,levels", [(0, 1), (7, 3), (103, 2), (1000, 40)])
def test_gains_of_ties(spark, n, levels):
    draw = random.Random(n)
    rows = [(draw.randrange(levels) / levels, float(draw.random() < 0.3)) for _ in range(n)]
    df = spark.createDataFrame(rows, "score double, label double")
    found = sorted(evaluation.gains(df, "score").collect())
    ranked = [label for _, label in sorted(rows, key=lambda r: (-r[0], r[1]))]
    sizes = [n // 10 + (k < n % 10) for k in range(10)] if n else []
    ends = np.cumsum([0, *sizes])
    want = [int(sum(ranked[a:b])) for a, b in zip(ends, ends[1:])]
    assert [(r.part, r.rows, r.positives) for r in found] == [(k + 1, s, w) for k, (s, w) in enumerate(zip(sizes, want))]
    if n:
        assert found[-1].captured == 1 and all(a.captured <= b.captured for a, b in zip(found, found[1:]))
        assert sum(r.rows * (r.lift or 0) for r in found) / n == pytest.approx(1)
        report = evaluation.ranking_report(df, "score", top=7).first()
        assert (report.rows, report.positives, report.top_positives) == (n, sum(ranked), sum(ranked[: math.ceil(n / 7)]))


def test_term_deposit_gains(spark, data_dir, tmp_path):
    folder, model = f"{data_dir}/sf0.01", f"{tmp_path}/model"
    bank.term_deposit_training(spark, folder, model)
    rows = sorted(bank.term_deposit_gains(spark, folder, model).collect())
    test = bank.ranked_calls(spark, folder).where("not train")
    assert [r.tenth for r in rows] == list(range(1, 11)) and max(r.calls for r in rows) - min(r.calls for r in rows) <= 1
    assert sum(r.calls for r in rows) == test.count() > 500
    assert sum(r.subscribers for r in rows) == test.agg(F.sum("label")).first()[0]
    assert rows[0].lift >= 2.5 and rows[-1].captured == 1


def test_model_scores_in_another_process(spark, data_dir, tmp_path):
    """Training in this process, scoring in a new one that only knows the setting with the folder."""
    folder = f"{data_dir}/sf0.001"
    bank.term_deposit_training(spark, folder, f"{tmp_path}/calls")
    study.case_control_model_training(spark, folder, f"{tmp_path}/study")
    job = (
        "import sys; from pyspark.sql import SparkSession; from tablewright.plans import bank, study\n"
        f"spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.checkpoint.dir', '{tmp_path}')"
        f".config(bank.MODEL_SETTING, '{tmp_path}/calls').config(study.MODEL_SETTING, '{tmp_path}/study').getOrCreate()\n"
        f"print(sum(r.calls for r in bank.term_deposit_gains(spark, '{folder}').collect()), round(study.case_control_scores(spark, '{folder}').groupBy().sum('score').first()[0], 6))"
    )
    out = subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, timeout=300, check=True).stdout.split()
    scores = study.case_control_scores(spark, folder, f"{tmp_path}/study").groupBy().sum("score").first()[0]
    assert int(out[-2]) == bank.ranked_calls(spark, folder).where("not train").count()
    assert float(out[-1]) == pytest.approx(scores, abs=1e-5)
    with pytest.raises(ValueError):
        bank.term_deposit_gains(spark, folder)


def test_unknown_categories_have_no_dummy(spark):
    df = spark.createDataFrame([("a",), ("x",), (None,)], "c string")
    found = features.dummy_columns(df, {"c": ["a", "b"]}, unknown="zeros").collect()
    assert [tuple(r) for r in found] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_backtest(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sorted(fraud.fraud_model_backtest(spark, folder).collect())
    table = spark.read.parquet(f"{folder}/card_transactions.parquet").dropDuplicates(["TID"]).dropna(subset=["is_fraud", "Amount", "Distance_from_primary_loc"])
    quarter = F.expr("Date div 10000 * 10 + (Date div 100 % 100 + 2) div 3")
    counts = sorted((r[0], r[1], r[2]) for r in table.groupBy(quarter).agg(F.count("*"), F.sum("is_fraud")).collect())
    assert [(r.quarter, r.test_rows, r.frauds) for r in rows] == counts[1:]
    assert [r.train_rows for r in rows] == list(np.cumsum([c[1] for c in counts])[:-1])
    for row in rows:
        assert 0 <= row.top_frauds <= min(row.frauds, math.ceil(row.test_rows / 100))
        assert row.roc_auc >= 0.7 or min(row.train_rows, row.test_rows) <= 2000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regression_equals_closed_form(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {(r.part, r.name): r.value for r in loans.loan_amount_regression(spark, folder).collect()}
    _, scored = loans.loan_amount_study(spark, folder)
    rows = scored.select("split", "LoanAmount", *loans.AMOUNT_FEATURES).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]

    def design(part):
        return np.column_stack([np.ones(len(part)), part[loans.AMOUNT_FEATURES].to_numpy(float)])

    weights, *_ = np.linalg.lstsq(design(train), train.LoanAmount, rcond=None)
    assert [found["coefficient", n] for n in ("intercept", *loans.AMOUNT_FEATURES)] == pytest.approx(list(weights), rel=1e-6)
    assert (train.LoanAmount - design(train) @ weights).mean() == pytest.approx(0, abs=1e-6)
    error = test.LoanAmount - design(test) @ weights
    want = (len(test), (error**2).mean() ** 0.5, error.abs().mean(), 1 - (error**2).sum() / ((test.LoanAmount - test.LoanAmount.mean()) ** 2).sum())
    assert [found["test", n] for n in ("rows", "rmse", "mae", "r2")] == pytest.approx(want, rel=1e-6)


def test_forest_importance(spark, data_dir, tmp_path):
    rows = credit.credit_risk_forest(spark, f"{data_dir}/sf0.01").collect()
    assert {r.column for r in rows} == {*credit.NUMBERS, *credit.TEXT_COLUMNS} and len(rows) == 9
    assert sum(r.importance for r in rows) == pytest.approx(1) and min(r.importance for r in rows) >= 0
    assert len({(r.test_rows, r.roc_auc) for r in rows}) == 1
    assert rows[0].test_rows > 400 and rows[0].roc_auc >= 0.58
    # Made-up purposes that no training row has are scored all the same.
    table = features.with_keyed_split(spark.read.parquet(f"{data_dir}/sf0.001/credit_applicants.parquet"), "applicant_id")
    purpose = F.when(F.col("split") == "test", F.concat("Purpose", F.lit("?"))).otherwise(F.col("Purpose"))
    table.withColumn("Purpose", purpose).drop("split").write.parquet(f"{tmp_path}/credit_applicants.parquet")
    assert credit.credit_risk_forest(spark, str(tmp_path)).first().test_rows == table.where("split = 'test'").count()


def test_correlations_with_nulls_as_zero(spark):
    rows = [(1.0, 2.0), (2.0, None), (None, 5.0), (float("nan"), 1.0), (4.0, 3.0), (7.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    plain = np.nan_to_num(np.array(rows, float))
    assert association.correlations(df, [("a", "b")], nulls="zero").first().correlation == pytest.approx(np.corrcoef(plain.T)[0, 1])
    assert association.covariances(df, [("a", "b")], nulls="zero").first().covariance == pytest.approx(np.cov(plain.T)[0, 1])
    apart = spark.createDataFrame([(1.0, None), (2.0, None), (None, 1.0), (None, 3.0)], "a double, b double")
    assert tuple(association.gap_correlations(apart, [("a", "b")]).first())[2:5:2] == (4, pytest.approx(np.corrcoef([1, 2, 0, 0], [0, 0, 1, 3])[0, 1]))


def test_a_nan_changes_no_outlier_rule(spark):
    values = [float(k % 7) for k in range(60)] + [500.0]
    plain = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "id int, v double").coalesce(1)
    odd = plain.union(spark.createDataFrame([(99, float("nan")), (100, None)], "id int, v double"))
    for rule in (outliers.sigma_outliers, outliers.zscore_outliers, outliers.mad_outliers):
        assert sorted(map(tuple, rule(plain, "v", keep=["id"]).collect())) == sorted(map(tuple, rule(odd, "v", keep=["id"]).collect())) != []
    reports = [sorted(map(str, outliers.outlier_report(df, "v").collect())) for df in (plain, odd)]
    assert reports[0] == reports[1]


def test_study_gaps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.field: r for r in study.case_control_gaps(spark, folder).collect()}
    lines = [r.line.split(",") for r in spark.read.parquet(f"{folder}/study_lines.parquet").collect()]
    data = [[f.strip() for f in line] for line in lines if len(line) == 14 and line[0].strip() != "STR"]
    usable = [[f.replace(".", "", 1).isdigit() and f[0] != "." and f[-1] != "." for f in line] for line in data]
    assert rows.keys() == set(study.FIELDS)
    assert [rows[f].gaps for f in study.FIELDS] == [sum(not u[k] for u in usable) for k in range(14)]
    assert {r.complete for r in rows.values()} == {sum(map(all, usable))} == {study.case_control_rows(spark, folder).count()}
