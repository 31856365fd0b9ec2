"""Curve areas, thresholds and class metrics on small hand-made predictions."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tablewright.ml import evaluation
from tablewright.operators.cumulative import running_totals

SCORES = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.2, 0.1, 0.05]
LABELS = [1, 0, 1, 1, 0, 1, 1, 0, 0, 0]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(list(zip(SCORES, LABELS)), "score double, label int")


def test_roc_and_pr_area(scored):
    assert evaluation.roc_auc(scored, "score").first()[0] == pytest.approx(0.76)
    assert evaluation.pr_auc(scored, "score").first()[0] == pytest.approx(0.764167, abs=1e-6)


def test_areas_match_spark_evaluator(scored):
    vec = scored.select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("raw"),
    )
    for metric, ours in (("areaUnderROC", evaluation.roc_auc), ("areaUnderPR", evaluation.pr_auc)):
        spark_value = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName=metric, numBins=0).evaluate(vec)
        assert ours(scored, "score").first()[0] == pytest.approx(spark_value)


def test_roc_curve_laws(scored):
    pts = sorted(evaluation.roc_curve(scored, "score").collect(), key=lambda r: -r["threshold"])
    assert len(pts) == len(set(SCORES))
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(pts, pts[1:]))
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_best_threshold_prefers_higher_on_ties(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.4, 1), (0.1, 0)], "score double, label int")
    # F1 at 0.9 is 2/3; at 0.4 is 0.8; at 0.5 is 0.5.
    row = evaluation.best_threshold(df, "score").first()
    assert row["threshold"] == 0.4 and row["f1"] == pytest.approx(0.8)


def test_one_class_gives_null_area(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "score double, label int")
    assert evaluation.roc_auc(df, "score").first()[0] is None
    negatives = spark.createDataFrame([(0.3, 0), (0.6, 0)], "score double, label int")
    assert evaluation.roc_auc(negatives, "score").first()[0] is None
    assert evaluation.pr_auc(negatives, "score").first()[0] is None
    row = evaluation.best_threshold(negatives, "score").first()
    assert row["f1"] == 0.0


def test_multiclass_report_matches_spark(spark, scored):
    pred = scored.select(
        F.col("label").cast("double").alias("label"), F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    row = evaluation.multiclass_report(pred).first()
    assert row["accuracy"] == pytest.approx(0.7)
    assert row["weighted_precision"] == pytest.approx(0.708333, abs=1e-6)
    assert row["weighted_f1"] == pytest.approx(0.696970, abs=1e-6)
    assert row["weighted_fpr"] == pytest.approx(0.3)
    for metric, key in (("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"),
                        ("weightedFMeasure", "weighted_f1"), ("weightedFalsePositiveRate", "weighted_fpr")):
        assert row[key] == pytest.approx(MulticlassClassificationEvaluator(metricName=metric).evaluate(pred))


def test_binary_report_standard_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    r = evaluation.binary_report(df).first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 1, 1, 2)
    assert r["correct_ratio"] == pytest.approx(0.6)


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_running_totals_match_prefix_sums(spark, ranges):
    rows = [(float(i), i % 3, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "o double, a long, b long")
    out = {r["o"]: (r["cum_a"], r["cum_b"]) for r in running_totals(df, "o", ["a", "b"], True, ranges).collect()}
    acc_a = acc_b = 0
    for o, a, b in sorted(rows, reverse=True):
        acc_a, acc_b = acc_a + a, acc_b + b
        assert out[o] == (acc_a, acc_b)


def test_curve_areas_match_the_single_areas(scored):
    both = evaluation.curve_areas(scored, "score").first()
    assert both["roc_auc"] == pytest.approx(evaluation.roc_auc(scored, "score").first()[0])
    assert both["pr_auc"] == pytest.approx(evaluation.pr_auc(scored, "score").first()[0])
