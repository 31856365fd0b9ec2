"""Classifiers, fit-time parameter overrides, model reports, tuning and persistence.

Estimators are Spark ML's own; these helpers fix the settings the jobs use,
pass explicit seeds (the default seed differs between processes), and turn
fitted-model facts (coefficients, loss history) into small DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoderModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import evaluation
from tablewright.session import fresh_folder

SEED = 1

#: Rows that the fits of one search hold in memory together; a forest keeps each row's bins and a count per tree.
ROWS_IN_FITS = 40_000_000


def logistic(**params) -> LogisticRegression:
    """Logistic regression; unpenalised with 100 iterations unless overridden."""
    return LogisticRegression(**params)


def logistic_elastic_net(max_iter: int = 10, reg: float = 0.3, mixing: float = 0.8) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=mixing)


def logistic_no_intercept() -> LogisticRegression:
    """Two-class logistic regression without an intercept term."""
    return LogisticRegression(fitIntercept=False, family="binomial")


def naive_bayes() -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative."""
    return NaiveBayes()


def decision_tree(seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(seed=seed)


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(seed=seed)


def boosted_trees(seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(maxIter=10, seed=seed)


def one_vs_rest(base: LogisticRegression | None = None) -> OneVsRest:
    """One binary model per class; a row takes the class with the highest margin."""
    return OneVsRest(classifier=base or LogisticRegression(regParam=0.01))


def perceptron(n_inputs: int, n_classes: int, hidden: Sequence[int] = (5, 4), seed: int = 1234) -> MultilayerPerceptronClassifier:
    """Feed-forward network; input and output widths come from the data."""
    return MultilayerPerceptronClassifier(
        layers=[n_inputs, *hidden, n_classes], blockSize=128, seed=seed, maxIter=100
    )


def fit_with_overrides(estimator, train: DataFrame, *maps: dict):
    """Fit with parameter maps merged left to right (later maps win)."""
    merged: dict = {}
    for m in maps:
        merged.update(m)
    return estimator.fit(train, merged)


def coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Fitted weights of a binary linear model, plus its intercept, as rows."""
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def column_importances(spark: SparkSession, model: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``column, importance`` of a tree model fitted by :func:`classify_table`: the share of each source
    column in the impurity reduction, summed over the features that were made from it."""
    (encoder,) = [s for s in model.stages if isinstance(s, OneHotEncoderModel)]
    values = model.stages[-1].featureImportances.toArray()
    sizes = [1] * len(numeric) + [int(n) for n in encoder.categorySizes]
    ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
    rows = [(c, float(values[end - size : end].sum())) for c, size, end in zip([*numeric, *categorical], sizes, ends, strict=True)]
    return spark.createDataFrame(rows, "column string, importance double")


def objective_history(spark: SparkSession, model) -> DataFrame:
    """Training loss per recorded iteration, numbered from 0."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double")


class Search(NamedTuple):
    """Mean ROC area of each setting over the folds, and the best setting's model fitted on all rows."""

    areas: list[float]
    best: int
    model: Model


def cross_validate(
    estimator,
    grid: list,
    train: DataFrame,
    folds: int = 5,
    seed: int = SEED,
    parallelism: int = 4,
    score: str = "probability",
    rows_in_fits: int = ROWS_IN_FITS,
) -> Search:
    """k-fold search by ROC area: every setting is fitted and scored on every fold.

    Each fit runs in a thread with job properties of its own. ``CrossValidator`` lets all its threads
    share one set, in which a job that ends clears the execution id that another one is about to read.

    Each fit also keeps its own copy of the training rows. ``parallelism`` fits run at a time, or fewer
    on large tables, so that these copies stay within ``rows_in_fits`` rows (one fit always runs).
    """
    spark = train.sparkSession
    at_once = max(1, min(parallelism, rows_in_fits // max(1, train.count())))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, metricName="areaUnderROC", numBins=0)
    numbered = train.withColumn("_fold", F.rand(seed))
    areas = []
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for k in range(folds):
            held_out = (F.col("_fold") >= k * (1.0 / folds)) & (F.col("_fold") < (k + 1) * (1.0 / folds))
            rest, fold = numbered.where(~held_out).cache(), numbered.where(held_out).cache()

            def area(setting: dict, rest: DataFrame = rest, fold: DataFrame = fold) -> float:
                return evaluator.evaluate(estimator.fit(rest, setting).transform(fold))

            started = [pool.submit(inheritable_thread_target(spark)(area), setting) for setting in grid]
            areas.append([f.result() for f in started])
            rest.unpersist()
            fold.unpersist()
    means = [sum(of_setting) / folds for of_setting in zip(*areas, strict=True)]
    best = max(range(len(grid)), key=means.__getitem__)
    return Search(means, best, estimator.fit(train, grid[best]))


def logistic_grid(lr: LogisticRegression, mixing=(0.0, 0.5, 1.0), reg=(0.01, 0.5, 2.0), iters=(1, 5, 10)) -> list:
    return (
        ParamGridBuilder()
        .addGrid(lr.elasticNetParam, list(mixing))
        .addGrid(lr.regParam, list(reg))
        .addGrid(lr.maxIter, list(iters))
        .build()
    )


def forest_grid(rf: RandomForestClassifier, bins=(25, 28, 31), depth=(4, 6, 8), impurity=("entropy", "gini")) -> list:
    return (
        ParamGridBuilder()
        .addGrid(rf.maxBins, list(bins))
        .addGrid(rf.maxDepth, list(depth))
        .addGrid(rf.impurity, list(impurity))
        .build()
    )


def describe_setting(param_map: dict, order: Sequence[str]) -> str:
    """'name=value' pairs joined by ', ' in the given parameter order."""
    by_name = {p.name: v for p, v in param_map.items()}
    return ", ".join(f"{n}={by_name[n]}" for n in order if n in by_name)


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Save a fitted model; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def target_folder(spark: SparkSession, setting: str, purpose: str) -> str:
    """Where to save a model: the folder that a session setting names, else a fresh shared one."""
    return spark.conf.get(setting, None) or fresh_folder(spark, purpose)


def saved_folder(spark: SparkSession, setting: str, model: str) -> str:
    """The folder that a session setting names for a saved model; ``model`` says which in the error without it."""
    path = spark.conf.get(setting, None)
    if not path:
        raise ValueError(f"pass the folder of a saved {model} model, or name it in {setting}")
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def pipeline(*stages) -> Pipeline:
    return Pipeline(stages=list(stages))


def classify_table(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], estimator=None, label: str = "label") -> PipelineModel:
    """Raw columns to predictions in one fitted unit: index and one-hot the
    categories (a slot for null or unseen values), assemble numbers first, then
    the estimator (one-vs-rest logistic regression by default)."""
    from tablewright.ml import features

    est = estimator or one_vs_rest()
    est = est.setLabelCol(label) if hasattr(est, "setLabelCol") else est
    stages = [*features.one_hot(categorical), features.assembler(numeric, [c + "Vector" for c in categorical], invalid="keep"), est]
    return Pipeline(stages=stages).fit(train)


def materialise(df: DataFrame) -> DataFrame:
    """Compute a small, bounded result now (a few summary rows) so the cached
    inputs it came from can be released."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _evaluate(name: str, est, train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    pred = est.fit(train).transform(test)
    if name == "one_vs_rest":
        # One-vs-rest has no probability column; it is ranked by its predicted class.
        score = F.col("prediction")
        hard = F.col("prediction")
    else:
        score = evaluation.positive_probability("probability")
        hard = F.when(score > 0.5, 1.0).otherwise(0.0)
    pred = pred.select("label", score.alias("_score"), hard.alias("_pred"))
    summary = evaluation.holdout_summary(pred, "_score", "label", "_pred").select(F.lit(name).alias("model"), "*")
    confusion = evaluation.confusion_matrix(pred, "label", "_pred").select(F.lit(name).alias("model"), "*")
    # Both results are a few rows; compute them while the fitted model is at hand.
    return materialise(summary), materialise(confusion)


def compare_classifiers(train: DataFrame, test: DataFrame, parallelism: int = 6) -> tuple[DataFrame, DataFrame]:
    """Fit the six classifiers on one split, concurrently (each fit is its own set
    of Spark jobs); hold-out metrics and confusion counts per model."""
    candidates = {
        "logistic": logistic(),
        "naive_bayes": naive_bayes(),
        "decision_tree": decision_tree(),
        "random_forest": random_forest(),
        "boosted_trees": boosted_trees(),
        "one_vs_rest": one_vs_rest(),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(_evaluate, name, est, train, test) for name, est in candidates.items()]
        results = [f.result() for f in futures]
    out, conf = results[0]
    for s, c in results[1:]:
        out, conf = out.unionByName(s), conf.unionByName(c)
    return out, conf
