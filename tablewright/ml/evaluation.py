"""Classifier evaluation: confusion reports, exact ROC and precision-recall
curves and areas, the best-F1 threshold and per-class metrics.

Curves are computed from one row per distinct score (a grouped count, with
map-side combining) and running totals cut into ranges
(:func:`tablewright.operators.cumulative.running_totals`), so no step sorts
the whole prediction table in one task and no binning approximates the area.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.cumulative import running_totals
from tablewright.session import scratch_root


def positive_probability(probability: str = "probability") -> Column:
    """Class-1 probability out of a Spark ML probability vector."""
    return vector_to_array(F.col(probability)).getItem(1)


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (prediction, label) pair that occurs."""
    return pred.groupBy(F.col(prediction).alias(prediction), F.col(label).alias(label)).count()


def binary_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Totals, the four confusion cells (standard definitions) and correct/wrong ratios."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    counts = pred.agg(
        F.count("*").alias("total"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y != p).alias("wrong"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("correct"), F.col("total")).alias("correct_ratio"),
        F.try_divide(F.col("wrong"), F.col("total")).alias("wrong_ratio"),
    )


def score_counts(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """One row per distinct score: positives, negatives, and the running counts
    of each at or above that score (highest score first)."""
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label).cast("double")
    per_score = (
        pred.select(s.cast("double").alias("threshold"), y.alias("_y"))
        .where(F.col("threshold").isNotNull() & F.col("_y").isNotNull())
        .groupBy("threshold")
        .agg(F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") != 1).alias("neg"))
    )
    # The per-score table feeds three branches (range cuts, windows, totals);
    # a reliable checkpoint computes it once and cuts the lineage.
    scratch_root(pred.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    cum = running_totals(per_score, "threshold", ["pos", "neg"], descending=True)
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) for each distinct score, predicting 1 at or above it."""
    c = score_counts(pred, score, label)
    return c.select(
        "threshold",
        F.try_divide(F.col("cum_neg"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )


def _roc_area(c) -> Column:
    area = F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")).cast("double")) / (
        2.0 * F.first("P").cast("double") * F.first("N").cast("double")
    )
    return F.when((F.first("P") > 0) & (F.first("N") > 0), area)


def _pr_area() -> Column:
    cum_all = F.col("cum_pos") + F.col("cum_neg")
    prev_all = cum_all - F.col("pos") - F.col("neg")
    precision = F.col("cum_pos") / cum_all
    prev_precision = F.when(prev_all == 0, precision).otherwise((F.col("cum_pos") - F.col("pos")) / prev_all)
    # Aggregates are computed before the guard below, so divide safely here.
    piece = F.try_divide(F.col("pos"), F.col("P")) * (precision + prev_precision) / 2.0
    return F.when(F.first("P") > 0, F.sum(piece))


def roc_auc(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """Exact trapezoid area under the ROC curve; tied scores form one point."""
    c = score_counts(pred, score, label)
    return c.agg(_roc_area(c).alias("roc_auc"))


def pr_auc(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """Exact trapezoid area under precision-recall, starting at (0, first precision)."""
    return score_counts(pred, score, label).agg(_pr_area().alias("pr_auc"))


def curve_areas(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """Both exact areas (ROC and precision-recall) from one pass over the score counts."""
    c = score_counts(pred, score, label)
    return c.agg(_roc_area(c).alias("roc_auc"), _pr_area().alias("pr_auc"))


def _positives_above(rank: Column) -> Column:
    """Positives among the ``rank`` highest-scoring rows, from score counts. Of equal scores, negatives come first."""
    first = F.col("cum_pos") + F.col("cum_neg") - F.col("pos")
    return F.sum(F.greatest(F.least(F.col("pos"), rank - first), F.lit(0)))


def ranking_report(pred: DataFrame, score: Column | str, label: str = "label", top: int = 100) -> DataFrame:
    """Rows, positives, exact ROC area, and positives among the highest-scoring one in ``top`` rows (rounded up)."""
    c = score_counts(pred, score, label)
    total = F.col("P") + F.col("N")
    return c.agg(
        F.coalesce(F.first(total), F.lit(0)).alias("rows"),
        F.coalesce(F.first("P"), F.lit(0)).alias("positives"),
        _roc_area(c).alias("roc_auc"),
        F.coalesce(_positives_above(F.floor((total + top - 1) / top)), F.lit(0)).alias("top_positives"),
    )


def gains(pred: DataFrame, score: Column | str, label: str = "label", groups: int = 10) -> DataFrame:
    """Rows cut into equal groups by descending score: ``part`` (from 1), ``rows``, ``positives``,
    ``captured`` (share of all positives up to this group) and ``lift`` (share of positives over that of all rows).

    Sizes differ by one row at most, larger groups first. Groups are exact, also where equal
    scores are cut apart, and come from the counts per score: no task sorts the rows."""
    total = F.col("P") + F.col("N")
    ends = [F.floor(total / groups) * k + F.least(total % groups, F.lit(k)) for k in range(groups + 1)]
    at_ends = F.array(*[F.struct(F.first(end).alias("rank"), _positives_above(end).alias("found")) for end in ends])
    summary = score_counts(pred, score, label).agg(at_ends.alias("ends"), F.first("P").alias("P"), F.first(total).alias("n"))
    part = F.explode(F.sequence(F.lit(1), F.lit(groups))).alias("part")
    each = summary.where("n > 0").select("P", "n", part, "ends")
    above, below = F.get("ends", F.col("part") - 1), F.get("ends", F.col("part"))
    counted = each.select("part", "P", "n", (below["rank"] - above["rank"]).alias("rows"), (below["found"] - above["found"]).alias("positives"), below["found"].alias("found"))
    return counted.select(
        "part",
        "rows",
        "positives",
        F.try_divide("found", "P").alias("captured"),
        F.try_divide(F.try_divide("positives", "rows"), F.try_divide("P", "n")).alias("lift"),
    )


def regression_errors(pred: DataFrame, truth: str, prediction: str = "prediction") -> DataFrame:
    """Rows, root of the mean squared error, mean absolute error and share of explained variance, in one pass."""
    error = F.col(truth) - F.col(prediction)
    unexplained = F.try_divide(F.avg(error * error), F.var_pop(truth))
    return pred.agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), (1 - unexplained).alias("r2")
    )


def best_threshold(pred: DataFrame, score: Column | str, label: str = "label") -> DataFrame:
    """The score threshold (predict 1 at or above) with the highest F1; ties go to the higher threshold."""
    c = score_counts(pred, score, label)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("P") - F.col("cum_pos")
    scored = c.select(
        "threshold",
        F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double").alias("f1"),
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.try_divide(tp, tp + fn).cast("double").alias("recall"),
    )
    return scored.orderBy(F.desc_nulls_last("f1"), F.desc("threshold")).limit(1)


def class_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per label value: support, precision, recall, F1 and false-positive rate.

    One pass: the confusion counts (a grouped count, one row per label and
    prediction pair) are each counted once for their label's class and once
    for their predicted class; a window over the few class rows adds the total.
    """
    conf = confusion_matrix(pred, label, prediction)
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sides = conf.select(
        F.inline(
            F.array(
                F.struct(y.alias("c"), F.col("count").alias("as_label"), F.lit(0).cast("long").alias("as_pred"),
                         F.when(y == p, F.col("count")).otherwise(F.lit(0)).alias("hit"), F.col(label).alias("raw")),
                F.struct(p.alias("c"), F.lit(0).cast("long").alias("as_label"), F.col("count").alias("as_pred"),
                         F.lit(0).cast("long").alias("hit"), F.lit(None).cast(pred.schema[label].dataType).alias("raw")),
            )
        )
    )
    per_class = sides.groupBy("c").agg(
        F.sum("as_label").alias("support"),
        F.sum("as_pred").alias("predicted"),
        F.sum("hit").alias("tp"),
        F.max("raw").alias("raw"),
    )
    m = per_class.where(F.col("support") > 0).withColumn("n", F.sum("support").over(Window.partitionBy()))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    others = F.col("n") - F.col("support")
    fpr = F.when(others > 0, (F.col("predicted") - F.col("tp")) / others).otherwise(0.0)
    with_pr = m.select("raw", "support", "tp", "n", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return with_pr.select(
        F.col("raw").alias(label), "support", "tp", "n", "precision", "recall", f1.alias("f1"), "fpr"
    )


def per_class_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return class_metrics(pred, label, prediction).select(label, "support", "precision", "recall", "f1", "fpr")


def multiclass_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 and false-positive rate."""
    m = class_metrics(pred, label, prediction)
    w = F.col("support") / F.col("n")
    return m.agg(
        (F.sum("tp") / F.first("n")).alias("accuracy"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("f1")).alias("weighted_f1"),
        F.sum(w * F.col("fpr")).alias("weighted_fpr"),
    )


def query_predictions(pred: DataFrame, view: str, sql: str) -> DataFrame:
    """Expose predictions as a session view and answer SQL text over it."""
    pred.createOrReplaceTempView(view)
    return pred.sparkSession.sql(sql)


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return pred.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"))


def holdout_summary(pred: DataFrame, score: Column | str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """test_rows, roc_auc, pr_auc and accuracy of one scored hold-out set, as one row."""
    rows = pred.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"),
    )
    return rows.crossJoin(curve_areas(pred, score, label)).select("test_rows", "roc_auc", "pr_auc", "accuracy")
