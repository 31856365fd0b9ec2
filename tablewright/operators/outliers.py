"""Outlier rules: sigma bands, z-scores and median absolute deviation.

Bounds are table-wide scalars. They are computed first (one aggregate, or the
distributed exact median of :mod:`tablewright.operators.quantiles`) and then
applied as literal predicates, so the flagging scan is a plain filter that the
Parquet reader can use to skip row groups. All comparisons are strict and the
two tails are reported separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quantiles import SKETCH_ACCURACY, median_and_mad

MAD_SCALE = 1.4826  # makes the MAD a consistent estimator of the normal deviation


def mean_and_sd(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Mean and sample deviation of the numbers in ``col``; NaN counts as missing."""
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    row = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    return row["m"], row["s"]


def _side(x: Column, lower: float, upper: float) -> Column:
    return F.when(x > F.lit(upper), F.lit("upper")).when(x < F.lit(lower), F.lit("lower"))


def sigma_outliers(df: DataFrame, col: str, keep: Sequence[str], ks: Sequence[int] = (2, 3)) -> DataFrame:
    """One row per (row, k) with ``col`` outside mean +/- k sample deviations."""
    m, s = mean_and_sd(df, col)
    x = F.col(col).cast("double")
    if m is None or s is None:
        return df.select(*keep, x.alias(col), F.lit(None).cast("int").alias("k"), F.lit(None).cast("string").alias("side")).limit(0)
    widest = min(ks)
    flagged = df.where(((x > F.lit(m + widest * s)) | (x < F.lit(m - widest * s))) & ~F.isnan(x))
    per_k = flagged.select(*keep, x.alias(col), F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    upper = F.lit(m) + F.col("k") * F.lit(s)
    lower = F.lit(m) - F.col("k") * F.lit(s)
    side = F.when(F.col(col) > upper, F.lit("upper")).when(F.col(col) < lower, F.lit("lower"))
    return per_k.select(*keep, col, "k", side.alias("side")).where(F.col("side").isNotNull())


def zscore_outliers(df: DataFrame, col: str, keep: Sequence[str], k: float = 3.0) -> DataFrame:
    """Rows with |z| > k, z = (x - mean) / sample deviation; none when the deviation is 0."""
    m, s = mean_and_sd(df, col)
    x = F.col(col).cast("double")
    z = (x - F.lit(m)) / F.lit(s) if m is not None and s else F.lit(None).cast("double")
    scored = df.select(*keep, x.alias(col), z.alias("z"))
    return scored.where((F.abs("z") > F.lit(k)) & ~F.isnan("z")).select(
        *keep, col, "z", F.when(F.col("z") > 0, F.lit("upper")).otherwise(F.lit("lower")).alias("side")
    )


def mad_outliers(df: DataFrame, col: str, keep: Sequence[str], k: float = 3.0) -> DataFrame:
    """Rows outside median +/- k * MAD (exact medians), with the median and MAD used."""
    med, mad = median_and_mad(df, col, MAD_SCALE)
    return _apply_mad(df, col, keep, k, med, mad)


def approx_mad_outliers(
    df: DataFrame, col: str, keep: Sequence[str], k: float = 3.0, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """As :func:`mad_outliers`, with both medians from ``percentile_approx``.

    Two aggregate passes whatever the table size; each median's rank is within
    n/accuracy of n/2, and the rows flagged are exact for the reported bounds.
    """
    x = F.col(col).cast("double")
    valid = df.where(x.isNotNull() & ~F.isnan(x))
    med = valid.agg(F.percentile_approx(x, 0.5, accuracy)).first()[0]
    mad = None
    if med is not None:
        mad = MAD_SCALE * valid.agg(F.percentile_approx(F.abs(x - F.lit(med)), 0.5, accuracy)).first()[0]
    return _apply_mad(df, col, keep, k, med, mad)


def _apply_mad(df, col, keep, k, med, mad) -> DataFrame:
    x = F.col(col).cast("double")
    if med is None:
        return df.select(
            *keep, x.alias(col), F.lit(None).cast("string").alias("side"),
            F.lit(None).cast("double").alias("med"), F.lit(None).cast("double").alias("mad"),
        ).limit(0)
    upper, lower = med + k * mad, med - k * mad
    return df.where(((x > F.lit(upper)) | (x < F.lit(lower))) & ~F.isnan(x)).select(
        *keep,
        x.alias(col),
        _side(x, lower, upper).alias("side"),
        F.lit(float(med)).alias("med"),
        F.lit(float(mad)).alias("mad"),
    )


def outlier_bounds(df: DataFrame, col: str) -> dict[str, tuple[float | None, float | None]]:
    """(lower, upper) bounds of the sigma2, sigma3, zscore3 and mad3 rules."""
    m, s = mean_and_sd(df, col)
    med, mad = median_and_mad(df, col, MAD_SCALE)
    bounds: dict[str, tuple[float | None, float | None]] = {}
    for name, k in (("sigma2", 2), ("sigma3", 3), ("zscore3", 3)):
        bounds[name] = (m - k * s, m + k * s) if m is not None and s is not None else (None, None)
    bounds["mad3"] = (med - 3 * mad, med + 3 * mad) if med is not None else (None, None)
    return bounds


def outlier_report(df: DataFrame, col: str, bounds: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Per rule and tail: how many values fall outside, and their mean, deviation and extremes.

    All rules and tails are evaluated with conditional aggregates in one scan;
    empty tails still get a row with n = 0.
    """
    bounds = bounds or outlier_bounds(df, col)
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    structs = []
    for method, (lower, upper) in bounds.items():
        for side in ("upper", "lower"):
            if lower is None:
                cond = F.lit(False)
            else:
                cond = x > F.lit(upper) if side == "upper" else x < F.lit(lower)
            v = F.when(cond, x)
            structs.append(
                F.struct(
                    F.lit(method).alias("method"),
                    F.lit(side).alias("side"),
                    F.count(v).alias("n"),
                    F.avg(v).alias(f"mean_{col.lower()}"),
                    F.stddev_samp(v).alias(f"stddev_{col.lower()}"),
                    F.min(v).alias(f"min_{col.lower()}"),
                    F.max(v).alias(f"max_{col.lower()}"),
                )
            )
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))
