"""Bins of equal shares, and what they tell: evidence for an outcome, and drift between periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.quantiles import exact_quantiles

LEAST_SHARE = 0.0001  # an empty bin counts as this share, so that its logarithm is finite


def quantile_bins(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, Column]:
    """For each column its bin, 0 to ``bins`` - 1, with edges at the exact quantiles of ``df``.

    A value's bin is the number of edges below it, so equal values share a bin and
    some bins may be empty. Null and NaN have no bin, and no value has one if ``df`` has none."""
    edges = exact_quantiles(df, columns, [k / bins for k in range(1, bins)])
    return {c: _edges_below(F.col(f"`{c}`").cast("double"), list(edges[c].values())) for c in columns}


def _edges_below(value: Column, edges: list[float | None]) -> Column:
    below = F.lit(0)
    for edge in edges:
        below = below + (value > F.lit(edge).cast("double")).cast("int")
    return F.when(~F.isnan(value), below)


def evidence_weights(df: DataFrame, answers: dict[str, Column], bad: Column) -> DataFrame:
    """``attribute, answer, rows, bad, weight, strength``: how strongly each answer speaks for a bad outcome.

    The weight is the logarithm of the answer's share of all bad rows over its share
    of all others, with half a row added to each count; an attribute's strength (its information
    value) sums the weights by the difference of these shares. Both are null if all outcomes are alike."""
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), answer.cast("string").alias("answer")) for name, answer in answers.items()])
    outcome = F.coalesce(bad, F.lit(False)).cast("long")
    counts = df.select(outcome.alias("bad"), F.inline(pairs)).groupBy("attribute", "answer").agg(
        F.count("*").alias("rows"), F.sum("bad").alias("bad")
    )
    table = Window.partitionBy("attribute")
    good, all_bad = F.col("rows") - F.col("bad"), F.sum("bad").over(table)
    all_good = F.sum(good).over(table)
    weight = F.ln(F.try_divide(F.col("bad") + 0.5, all_bad)) - F.ln(F.try_divide(good + 0.5, all_good))
    share = F.try_divide("bad", all_bad) - F.try_divide(good, all_good)
    weighed = counts.select("*", weight.alias("weight"), share.alias("share"))
    return weighed.withColumn("strength", F.sum(F.col("share") * F.col("weight")).over(table)).drop("share")


def drift(df: DataFrame, period: str, is_baseline: Column, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """``period, input, rows, missing, drift`` for each period after the baseline and each column.

    Drift is the population stability index: the sum over the baseline's quantile bins of
    (p - b) * ln(p / b), where p and b are the bin's shares in the period and in the baseline.
    It is null where either has no values. ``df`` is read several times."""
    bin_of = quantile_bins(df.where(is_baseline), columns, bins)
    numbers = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)) for c in columns}
    inputs = [F.struct(F.lit(c).alias("input"), numbers[c].isNull().alias("gap"), bin_of[c].alias("bin")) for c in columns]
    when = F.when(~is_baseline, F.col(period))  # null: the baseline
    counts = df.select(when.alias("period"), F.inline(F.array(*inputs))).groupBy("period", "input").agg(
        F.count("*").alias("rows"),
        F.count_if("gap").alias("missing"),
        F.array(*[F.count_if(F.col("bin") == k) for k in range(bins)]).alias("n"),
    )
    values = F.col("rows") - F.col("missing")
    shares = counts.withColumn("p", F.transform("n", lambda n: F.greatest(F.try_divide(n, values), F.lit(LEAST_SHARE))))
    shares = shares.withColumn("p", F.when(values > 0, F.col("p")))
    base = shares.where("period is null").select("input", F.col("p").alias("b"))  # a row per column
    terms = F.zip_with("p", "b", lambda p, b: (p - b) * F.ln(p / b))
    return shares.where("period is not null").join(F.broadcast(base), "input").select(
        F.col("period").alias(period), "input", "rows", "missing", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("drift")
    )
