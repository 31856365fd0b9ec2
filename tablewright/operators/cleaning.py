"""Projections, filters and missing-value handling.

All of these are narrow transformations (no shuffle); the imputers compute
their fill values with one aggregate, as a fitted Spark ML ``Imputer`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.profiling import missing_counts, q
from tablewright.functions.derive import strip_ws
from tablewright.sources.text import NUMERAL


def conform(
    df: DataFrame,
    keep: Sequence[str],
    rename: Mapping[str, str] | None = None,
    casts: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """One ``select``: keep columns in order, cast and rename them, add constants."""
    rename = dict(rename or {})
    casts = dict(casts or {})
    cols: list[Column] = []
    for c in keep:
        expr = q(c)
        if c in casts:
            expr = expr.cast(casts[c])
        cols.append(expr.alias(rename.get(c, c)))
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def filter_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with lo <= col <= hi; nulls are dropped."""
    return df.where(q(col).between(F.lit(lo), F.lit(hi)))


def keep_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Replace values outside ``allowed`` (exact match) with null."""
    c = q(col)
    return df.withColumn(col, F.when(c.isin(list(allowed)), c))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or NaN in a floating column."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill null (and NaN) per column with a constant of that column's type."""
    cols = []
    for f in df.schema.fields:
        if f.name in values:
            c = q(f.name)
            missing = c.isNull()
            if f.dataType.typeName() in ("double", "float"):
                missing = missing | F.isnan(c)
            cols.append(F.when(missing, F.lit(values[f.name]).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Means of the non-null values, in one aggregate."""
    row = df.agg(*[F.avg(q(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def impute_mean(df: DataFrame, columns: Sequence[str], means: Mapping[str, float] | None = None) -> DataFrame:
    """Cast to double, then fill nulls with the column mean (no truncation).

    ``means`` lets a caller apply means fitted on other rows (training rows).
    """
    means = dict(means or column_means(df, columns))
    out = df
    for c in columns:
        x = q(c).cast("double")
        out = out.withColumn(c, F.coalesce(x, F.lit(means[c]).cast("double")))
    return out


def impute_mixed(df: DataFrame, mean_columns: Sequence[str], constants: Mapping[str, object]) -> DataFrame:
    """Mean-fill numeric columns and constant-fill the others in one projection."""
    return fill_constants(impute_mean(df, mean_columns), constants)


def missing_report(before: DataFrame, after: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing counts per column before and after a fill, side by side."""
    b = missing_counts(before, columns).withColumnRenamed("missing", "missing_before")
    a = missing_counts(after, columns).withColumnRenamed("missing", "missing_after")
    return b.join(a, "column")


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows by a Column predicate or SQL text (e.g. ``"is_fraud = 1 AND Amount > 100"``)."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def parse_numeric(df: DataFrame, columns: Sequence[str], sentinel: float | None = None) -> DataFrame:
    """Text columns to doubles: decimal numerals parse, anything else (blank, '.',
    trailing comments) becomes ``sentinel`` (null by default)."""
    out = df
    for c in columns:
        text = strip_ws(q(c))
        value = F.when(text.rlike(NUMERAL), text.try_cast("double"))
        out = out.withColumn(c, value if sentinel is None else F.coalesce(value, F.lit(float(sentinel))))
    return out


def drop_sentinel_rows(df: DataFrame, columns: Sequence[str], sentinel: float | None = None) -> DataFrame:
    """Drop rows where any listed column holds the missing marker (null, or the sentinel value)."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & (q(c).isNotNull() if sentinel is None else (q(c) != F.lit(sentinel)))
    return df.where(keep)
