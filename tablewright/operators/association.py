"""Two-variable statistics: correlation, covariance, cross tabulation and the
Pearson chi-square independence test.

Correlations and covariances for any number of pairs are one aggregate. The
chi-square test needs only the non-empty cells of the contingency table (a
grouped count) and its margins, never the full grid of both vocabularies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.profiling import q


def _number(column: str, nulls: str = "skip") -> Column:
    """The column as a double; NaN counts as null, and null as 0 if ``nulls`` is "zero"."""
    value = F.nanvl(q(column).cast("double"), F.lit(None).cast("double"))
    return F.coalesce(value, F.lit(0.0)) if nulls == "zero" else value


def _pair_rows(df: DataFrame, pairs: Sequence[tuple[str, str]], stat, nulls: str = "skip") -> DataFrame:
    structs = []
    for a, b in pairs:
        x, y = _number(a, nulls), _number(b, nulls)
        both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        structs.append(
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.count_if(both).alias("n"),
                stat(F.when(both, x), F.when(both, y)),
            )
        )
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "skip") -> DataFrame:
    """Pearson correlation per pair over rows where both are present, or with
    ``nulls="zero"`` over all rows, nulls counting as 0.

    Null when fewer than two rows remain or either side is constant; built from
    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` so a zero variance gives null
    rather than an ANSI division error.
    """
    return _pair_rows(df, pairs, lambda x, y: _correlation(x, y).alias("correlation"), nulls)


def _correlation(x: Column, y: Column) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def covariances(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "skip") -> DataFrame:
    """Sample covariance per pair over rows where both are present (null when n < 2), or with
    ``nulls="zero"`` over all rows, nulls counting as 0."""
    return _pair_rows(df, pairs, lambda x, y: F.covar_samp(x, y).alias("covariance"), nulls)


def gap_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair the rows where either value is missing, and the Pearson correlation when these are
    skipped, filled with 0 or filled with the column's mean; null where it is undefined.

    All come from one aggregate. Filled means add nothing to a column's squared deviations, and
    the products of deviations only need shifting from the means of complete pairs to those of the columns."""
    structs = []
    for a, b in pairs:
        x, y = _number(a), _number(b)
        both = F.regr_count(y, x)
        shift = both * (F.regr_avgx(y, x) - F.avg(x)) * (F.regr_avgy(y, x) - F.avg(y))
        deviations = F.sqrt(F.var_pop(x) * F.count(x) * F.var_pop(y) * F.count(y))
        structs.append(
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                (F.count("*") - both).alias("incomplete"),
                _correlation(x, y).alias("skipped"),
                _correlation(_number(a, "zero"), _number(b, "zero")).alias("zero_filled"),
                # Without any complete pair, all products of deviations are 0.
                F.try_divide(F.coalesce(F.regr_sxy(y, x) + shift, F.lit(0.0)), deviations).alias("mean_filled"),
            )
        )
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))


def crosstab(df: DataFrame, a: str, b: str, values: Sequence[str] | None = None) -> DataFrame:
    """Two-way counts: one row per value of ``a`` (as text), one column per value of ``b``.

    Absent combinations are 0. Without ``values`` the vocabulary of ``b`` is
    discovered by the pivot (capped by ``spark.sql.pivotMaxValues``).
    """
    keyed = df.select(q(a).cast("string").alias(f"{a}_{b}"), q(b).cast("string").alias("_b"))
    wide = keyed.groupBy(f"{a}_{b}").pivot("_b", list(values) if values is not None else None).count()
    value_cols = sorted(c for c in wide.columns if c != f"{a}_{b}")
    return wide.select(
        f"{a}_{b}", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in value_cols]
    )


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson independence test: statistic, (r-1)(c-1) degrees of freedom and p-value.

    Only non-empty cells are materialised: an empty cell contributes its
    expected count E, and all expected counts sum to n, so
    statistic = sum over non-empty cells of ((O - E)^2 / E - E) + n.
    The statistic is aggregated in Spark; only the final scalar goes through
    the chi-square survival function.
    """
    cells = df.groupBy(q(a).alias("a"), q(b).alias("b")).agg(F.count("*").alias("o"))
    row_tot = cells.groupBy("a").agg(F.sum("o").alias("ra"))
    col_tot = cells.groupBy("b").agg(F.sum("o").alias("cb"))
    # Counting structs keeps a null category as one level.
    n = cells.agg(
        F.sum("o").alias("n"),
        F.count_distinct(F.struct("a")).alias("r"),
        F.count_distinct(F.struct("b")).alias("c"),
    )
    e = F.col("ra") * F.col("cb") / F.col("n")
    stat = (
        cells.join(row_tot, cells["a"].eqNullSafe(row_tot["a"]))
        .join(col_tot, cells["b"].eqNullSafe(col_tot["b"]))
        .crossJoin(F.broadcast(n))
        .agg(
            (F.sum((F.col("o") - e) * (F.col("o") - e) / e - e) + F.first("n")).alias("statistic"),
            F.first("r").alias("r"),
            F.first("c").alias("c"),
        )
        .first()
    )
    dof = (stat["r"] - 1) * (stat["c"] - 1) if stat["r"] else 0
    value = stat["statistic"]
    p = chi2_sf(value, dof) if value is not None and dof > 0 else None
    spark = df.sparkSession
    return spark.range(1).select(
        F.lit(value).cast("double").alias("statistic"),
        F.lit(dof).cast("int").alias("degrees_of_freedom"),
        F.lit(p).cast("double").alias("p_value"),
    )


def chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-square distribution: Q(k/2, x/2), the regularised gamma."""
    return _gamma_q(k / 2.0, x / 2.0)


def _gamma_q(s: float, x: float) -> float:
    if x <= 0:
        return 1.0
    log_front = s * math.log(x) - x - math.lgamma(s)
    if x < s + 1.0:
        # Series for the lower function P, then Q = 1 - P.
        term = total = 1.0 / s
        a = s
        for _ in range(10_000):
            a += 1.0
            term *= x / a
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    # Continued fraction for Q (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - s
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h
