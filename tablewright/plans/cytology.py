"""Cytology samples: elastic-net logistic model of malignancy with hold-out
curve areas, the best-F1 threshold, the training ROC curve, weights and loss history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import evaluation, features, models
from tablewright.sources.tables import read_table

TABLE = "cytology_samples"
MEASURES = [
    "Clump_Thickness", "Uniformity_of_Cell_Size", "Uniformity_of_Cell_Shape", "Marginal_Adhesion",
    "Single_Epithelial_Cell_Size", "Bare_Nuclei", "Bland_Chromatin", "Normal_Nucleoli", "Mitoses",
]


def malignancy_model(
    spark: SparkSession, folder: str, seed: int = 42
) -> tuple[LogisticRegressionModel, DataFrame, DataFrame]:
    """The fitted model with its training and hold-out rows (``label, features``)."""
    df = read_table(spark, folder, TABLE).na.drop(subset=MEASURES).withColumn(
        "label", F.when(F.col("class") == 4, 1.0).otherwise(0.0)
    )
    data = features.assembler(MEASURES).transform(df).select("label", "features")
    train, test = features.split_table(data, [0.9, 0.1], seed)
    return models.logistic_elastic_net().fit(train), train, test


def _scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("label", evaluation.positive_probability("probability").alias("p1"))


def cytology_malignancy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows, ROC and PR areas, best-F1 training threshold and hold-out F1 of the malignancy model."""
    model, train, test = malignancy_model(spark, folder)
    best = evaluation.best_threshold(_scored(model, train), "p1").first()
    threshold = float(best["threshold"]) if best else 0.5
    held_out = _scored(model, test).withColumn("prediction", F.when(F.col("p1") > threshold, 1.0).otherwise(0.0))
    f1 = evaluation.class_metrics(held_out).where(F.col("label") == 1.0).select(F.col("f1").alias("test_f1"))
    return (
        held_out.agg(F.count("*").alias("test_rows"))
        .crossJoin(evaluation.curve_areas(held_out, "p1"))
        .select("*", F.lit(threshold).alias("best_threshold"))
        .join(f1, how="left")
        .select("test_rows", "roc_auc", "pr_auc", "best_threshold", F.coalesce("test_f1", F.lit(0.0)).alias("test_f1"))
    )


def cytology_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weights and intercept of the elastic-net malignancy model, by measure."""
    return models.coefficients(spark, malignancy_model(spark, folder)[0], MEASURES)


def cytology_training_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve points (threshold, fpr, tpr) of the malignancy model on its training rows."""
    model, train, _ = malignancy_model(spark, folder)
    return evaluation.roc_curve(_scored(model, train), "p1")


def cytology_objective_history(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss per iteration of the elastic-net malignancy model."""
    return models.objective_history(spark, malignancy_model(spark, folder)[0])
