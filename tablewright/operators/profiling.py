"""Table and column profiling: shapes, gaps, summaries, frequencies, modes.

Each operator is a single aggregate (or a grouped count) over the input, so a
report costs one scan however many columns it covers. Per-column reports turn
the table into (column, value) pairs with ``inline`` so one shuffle serves all
columns; map-side partial aggregation collapses repeated values before the
shuffle, which keeps hot values cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.quantiles import exact_quantiles, sketched_quantiles

FLOATING = (T.FloatType, T.DoubleType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, FLOATING):
        return q(name).isNull() | F.isnan(q(name))
    return q(name).isNull()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def completeness(df: DataFrame) -> DataFrame:
    """All rows, and rows where some column is null or some floating column is NaN."""
    any_missing = F.lit(False)
    for c in df.columns:
        any_missing = any_missing | is_missing(df, c)
    return df.agg(
        F.count("*").alias("total_rows"), F.count_if(any_missing).alias("incomplete_rows")
    )


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows where it is null (or NaN for floating columns)."""
    columns = list(columns or df.columns)
    row = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.count_if(is_missing(df, c)).alias("missing"))
            for c in columns
        ]
    )
    return df.agg(row.alias("r")).select(F.inline("r"))


def _pairs(df: DataFrame, columns: Sequence[str], numbered: bool = False) -> DataFrame:
    """(column, value-as-text) for every cell of the listed columns; ``numbered``
    gives a column's place in the list instead of its name, which shuffles less."""
    cells = []
    for i, c in enumerate(columns):
        value = q(c)
        if isinstance(df.schema[c].dataType, FLOATING):
            value = value + F.lit(0.0)  # folds -0.0 into 0.0, as grouping does
        cells.append(F.struct(F.lit(i if numbered else c).alias("column"), value.cast("string").alias("value")))
    return df.select(F.inline(F.array(*cells)))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column, compared as text; null is listed once."""
    columns = [c for c in columns if c in df.columns]
    return _pairs(df, columns).distinct()


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count per column and value; null is a group, absent columns are skipped."""
    columns = [c for c in columns if c in df.columns]
    return _pairs(df, columns).groupBy("column", "value").count()


def frequency_share(df: DataFrame, col: str) -> DataFrame:
    """Count per value and its share of all rows; null is one group."""
    counts = df.groupBy(q(col).alias(col)).count()
    # Derived from the grouped counts, so the scan and its exchange are shared.
    total = counts.agg(F.sum("count").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, "count", (F.col("count") / F.col("_total")).alias("share")
    )


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, sample variance and sample deviation per column over non-null values."""
    row = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.avg(q(c).cast("double")).alias("mean"),
                F.var_samp(q(c).cast("double")).alias("variance"),
                F.stddev_samp(q(c).cast("double")).alias("stddev"),
            )
            for c in columns
        ]
    )
    return df.agg(row.alias("r")).select(F.inline("r"))


def modes(df: DataFrame, col: str) -> DataFrame:
    """Every non-null value tied for the highest count, with that count."""
    counts = df.where(q(col).isNotNull()).groupBy(q(col).alias(col)).count()
    top = counts.agg(F.max("count").alias("count"))
    return counts.join(F.broadcast(top), "count").select(col, "count")


def group_stats(df: DataFrame, by: str, col: str, prefix: str) -> DataFrame:
    """Sum, count, max, min and sample deviation of ``col`` per group of ``by``."""
    x = q(col).cast("double")
    return df.groupBy(q(by).alias(by)).agg(
        F.sum(x).alias(f"{prefix}_sum"),
        F.count(x).alias(f"{prefix}_count"),
        F.max(x).alias(f"{prefix}_max"),
        F.min(x).alias(f"{prefix}_min"),
        F.stddev_samp(x).alias(f"{prefix}_stddev"),
    )


def pivot_max(df: DataFrame, row: str, column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Wide table of the largest ``value`` per row key and listed column value.

    The column values are given, not discovered, so the width is known up front
    and no extra job collects the vocabulary. Cells without data stay null.
    """
    return df.groupBy(q(row).alias(row)).pivot(column, list(values)).agg(F.max(q(value)))


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bin counts over [lo, hi]; every bin is listed, even when empty.

    Bin b covers [lo + (b-1) w, lo + b w); the last bin also holds ``hi``.
    Values outside [lo, hi] are ignored. The bin found by division is checked
    against the computed edges, so a value on an edge lands where the edges say.
    """
    width = (hi - lo) / bins
    x = q(col).cast("double")
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    edge_lo = F.lit(lo) + (guess - 1) * F.lit(width)
    edge_hi = F.lit(lo) + guess * F.lit(width)
    fixed = F.when(x < edge_lo, guess - 1).when(x >= edge_hi, guess + 1).otherwise(guess)
    binned = F.least(fixed, F.lit(bins))
    counts = (
        df.where(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi)))
        .groupBy(binned.alias("bin"))
        .count()
    )
    spark = df.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_hi"),
    )
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def _value_counts(columns: Sequence[str]) -> list[Column]:
    """Non-null, non-NaN counts and distinct estimates, to feed exact quantiles."""
    exprs = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        valid = x.isNotNull() & ~F.isnan(x)
        exprs += [F.count_if(valid).alias(f"_n{i}"), F.approx_count_distinct(F.when(valid, x), 0.02).alias(f"_d{i}")]
    return exprs


def summarize(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), approx_quartiles: bool = False
) -> DataFrame:
    """Count, mean, sample deviation, min, max and quartiles per numeric column.

    Quartile p is the smallest value v with at least a share p of values <= v.
    The statistics and the value counts the quartiles need come from one
    aggregate; the result has one row per column. With ``approx_quartiles`` a
    sketch gives them in one further pass, each within a ten-thousandth of the
    rows of its rank.
    """
    stats = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        stats += [F.count(x).alias(f"count{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"stddev{i}"),
                  F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    if approx_quartiles:
        row = df.agg(*stats).first()
        quant = sketched_quantiles(df, columns, probs)
    else:
        row = df.agg(*stats, *_value_counts(columns)).first()
        counts = {c: row[f"_n{i}"] for i, c in enumerate(columns)}
        distinct = {c: row[f"_d{i}"] for i, c in enumerate(columns)}
        quant = exact_quantiles(df, columns, probs, counts, distinct)
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = [
        (c, row[f"count{i}"], row[f"mean{i}"], row[f"stddev{i}"], row[f"min{i}"], row[f"max{i}"],
         *[quant[c][p] for p in probs])
        for i, c in enumerate(columns)
    ]
    schema = "column string, count long, mean double, stddev double, min double, max double, " + ", ".join(
        f"{n} double" for n in names
    )
    return df.sparkSession.createDataFrame(rows, schema)


def profile(
    df: DataFrame,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    approx_distinct: bool = False,
    approx_quartiles: bool = False,
) -> DataFrame:
    """Eleven statistics per column in one typed row per column.

    count, exact distinct and null counts for every column; mean, sample
    deviation and variance, min, max and exact quartiles for numeric columns,
    null for text. Distinct counts come from one grouped pass over
    (column, value) pairs rather than one distinct aggregate per column; with
    ``approx_distinct`` they are HyperLogLog++ estimates (2% error) computed in
    the statistics aggregate, which avoids that shuffle. ``approx_quartiles``
    takes the quartiles from a sketch, as in :func:`summarize`.
    """
    numeric = numeric_columns(df)
    quantiles = sketched_quantiles if approx_quartiles else exact_quantiles
    quant = quantiles(df, numeric, probs) if numeric else {}
    rows = []
    for c in df.columns:
        is_num = c in numeric
        x = q(c).cast("double") if is_num else None
        none = F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(q(c)).alias("count"),
                F.count_if(q(c).isNull()).alias("nulls"),
                (F.avg(x) if is_num else none).alias("mean"),
                (F.stddev_samp(x) if is_num else none).alias("stddev"),
                (F.var_samp(x) if is_num else none).alias("variance"),
                (F.min(x) if is_num else none).alias("min"),
                (F.max(x) if is_num else none).alias("max"),
                *[
                    (F.lit(quant[c][p]).cast("double") if is_num else none).alias(f"q{int(round(p * 100))}")
                    for p in probs
                ],
            )
        )
    if approx_distinct:
        rows = [
            F.struct(*[r.getField(f) for f in ("column", "count")],
                     F.approx_count_distinct(q(c), 0.02).alias("distinct"),
                     *[r.getField(f) for f in ("nulls", "mean", "stddev", "variance", "min", "max")],
                     *[r.getField(f"q{int(round(p * 100))}") for p in probs])
            for r, c in zip(rows, df.columns)
        ]
        return df.agg(F.array(*rows).alias("r")).select(F.inline("r"))
    stats = df.agg(F.array(*rows).alias("r")).select(F.inline("r"))
    distinct = (
        _pairs(df, df.columns)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column")
        .agg(F.count("*").alias("distinct"))
    )
    return stats.join(F.broadcast(distinct), "column", "left").select(
        "column",
        "count",
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        "nulls",
        "mean",
        "stddev",
        "variance",
        "min",
        "max",
        *[f"q{int(round(p * 100))}" for p in probs],
    )


def health_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing cells, exact distinct values and duplicate rows per table column.

    Per table, one grouped count over (column, value-as-text) pairs gives rows,
    missing cells (null, or NaN in floating columns) and distinct non-null
    values of every column; a whole-row distinct gives the duplicates. Partial
    aggregation collapses repeated values before each shuffle.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        floating = [i for i, c in enumerate(cols) if isinstance(df.schema[c].dataType, FLOATING)]
        counts = _pairs(df, cols, numbered=True).groupBy("column", "value").count()
        missing = F.col("value").isNull() | (F.col("column").isin(floating) & (F.col("value") == "NaN"))
        listed = df.sparkSession.createDataFrame(list(enumerate(cols)), "number int, name string")  # an empty table has its rows, too
        per_column = counts.groupBy(F.col("column").alias("number")).agg(
            F.sum("count").alias("rows"),
            F.coalesce(F.sum(F.when(missing, F.col("count"))), F.lit(0)).cast("long").alias("nulls"),
            F.count_if(F.col("value").isNotNull()).alias("distinct"),
        )
        unique_rows = df.select(*[q(c) for c in cols]).distinct().agg(F.count("*").alias("unique_rows"))
        parts.append(
            listed.join(F.broadcast(per_column), "number", "left").crossJoin(F.broadcast(unique_rows)).select(
                F.lit(name).alias("table"),
                F.col("name").alias("column"),
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct")],
                (F.coalesce("rows", F.lit(0)) - F.col("unique_rows")).alias("duplicate_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_counts(df: DataFrame, columns: Sequence[str], n: int, ascending: bool = False) -> DataFrame:
    """The n most (or least) frequent value combinations with their counts and
    rank; ties broken by the values. A top-k, so Spark keeps only n rows per task."""
    counts = df.groupBy(*[q(c).alias(c) for c in columns]).agg(F.count("*").alias("count"))
    order = [F.asc("count") if ascending else F.desc("count")] + [F.asc_nulls_first(c) for c in columns]
    top = counts.orderBy(*order).limit(n)
    key = F.struct((F.col("count") if ascending else -F.col("count")).alias("o"), *[F.col(c) for c in columns])
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(key.alias("k"), *[F.col(c) for c in columns], "count"))).alias("a"))
    return ranked.select(F.posexplode("a").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), *[F.col(f"r.{c}").alias(c) for c in columns], "r.count"
    )


def stack_reports(*reports: DataFrame) -> DataFrame:
    """Union labelled report rows by column name; columns missing from a report are null."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out
