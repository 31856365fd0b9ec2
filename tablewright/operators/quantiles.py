"""Exact and approximate order statistics that stay distributed.

``F.median`` and ``percentile_disc`` merge every distinct value of a group into
one aggregation buffer, so a global median over a very large table ends in a
single task. :func:`select_ranks` instead narrows a value bracket around each
wanted rank with ``percentile_approx`` (each round shrinks the candidate set by
roughly the sketch accuracy) and finishes with a running count over the few
distinct values left in the bracket. Every step is a distributed job; the
driver only receives the answers and a handful of counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.cumulative import running_totals

# Distinct values a bracket may hold before it is resolved by a grouped count.
HISTOGRAM_LIMIT = 100_000
# percentile_approx accuracy used while narrowing a bracket, and the finest
# accuracy tried when a bracket fails its check.
SKETCH_ACCURACY = 10_000
MAX_ACCURACY = 1_000_000


def quantile_rank(p: float, n: int) -> int:
    """1-based rank of the smallest value v with at least a share p of values <= v."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def median_ranks(n: int) -> tuple[int, int]:
    """The one or two middle ranks (1-based) of n sorted values."""
    return (n + 1) // 2, n // 2 + 1


def _as_long(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One (key, v) row per non-null, non-NaN value of each named expression."""
    if len(columns) == 1:
        ((name, expr),) = columns.items()
        long = df.select(F.lit(name).alias("key"), expr.cast("double").alias("v"))
    else:
        pairs = F.array(
            *[F.struct(F.lit(name).alias("key"), expr.cast("double").alias("v")) for name, expr in columns.items()]
        )
        long = df.select(F.inline(pairs))
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def select_ranks(
    long: DataFrame,
    targets: dict[str, Sequence[int]],
    counts: dict[str, int],
    histogram_limit: int = HISTOGRAM_LIMIT,
    accuracy: int = SKETCH_ACCURACY,
    distinct: dict[str, int] | None = None,
) -> dict[str, dict[int, float]]:
    """Exact k-th smallest values of ``v`` per ``key``.

    ``long`` holds columns ``key`` (string) and ``v`` (double, no nulls or NaN);
    ``counts`` gives the number of rows per key and ``targets`` the wanted
    1-based ranks. Candidate values live in regions (a key and a value range);
    the wanted ranks start in one region per key. Each round is two jobs:

    1. one aggregate over regions with more rows than ``histogram_limit``: the
       distinct-value estimate, and a ``percentile_approx`` bracket around each
       rank (or pair of adjacent ranks);
    2. one grouped count: the value histogram of small regions, and for large
       ones the counts between the proposed bracket edges.

    Small regions are resolved with a running count over their histogram
    (a window per region, at most ``histogram_limit`` rows); large ones shrink
    to the verified brackets. A large region that no sketch can narrow is
    counted range by range, so its size does not matter either. The driver receives only answers and counts.
    ``distinct`` (estimates per key) lets low-cardinality keys skip the sketch.
    """
    spark = long.sparkSession
    regions: list[dict] = []
    brackets: list[dict] = []
    for key, ranks in targets.items():
        if not ranks:
            continue
        few = distinct is not None and distinct.get(key, histogram_limit) <= 0.9 * histogram_limit
        regions.append(
            {"key": key, "lo": None, "hi": None, "below": 0, "m": counts[key], "force": few, "stuck": False, "acc": accuracy}
        )
        for k in sorted(set(ranks)):
            if brackets and brackets[-1]["key"] == key and k - brackets[-1]["ranks"][-1] <= 1:
                brackets[-1]["ranks"].append(k)
            else:
                brackets.append({"key": key, "ranks": [k], "region": len(regions) - 1})
    result: dict[str, dict[int, float]] = {key: {} for key in targets}
    open_brackets = list(range(len(brackets)))
    v, t = F.col("v"), F.col("t")
    while open_brackets:
        live = sorted({brackets[b]["region"] for b in open_brackets})

        def inside(r: int) -> Column:
            reg = regions[r]
            cond = F.col("key") == F.lit(reg["key"])
            if reg["lo"] is not None:
                cond = cond & (v >= F.lit(reg["lo"])) & (v <= F.lit(reg["hi"]))
            return cond

        # A plain range filter, which a scan of a single column can take over.
        within_any = long.where(reduce(or_, [inside(r) for r in live]))
        keys = [regions[r]["key"] for r in live]
        if len(set(keys)) == len(keys):
            # One region per key: regions cannot overlap, a CASE tags each row once.
            tag = None
            for r in live:
                tag = F.when(inside(r), F.lit(r)) if tag is None else tag.when(inside(r), F.lit(r))
            tagged = within_any.select("v", tag.alias("t"))
        else:
            # Regions of one key may overlap (heavy ties): a row joins each region holding it.
            tagged = within_any.select(
                "v", F.explode(F.array_compact(F.array(*[F.when(inside(r), F.lit(r)) for r in live]))).alias("t")
            )
        # A region with no more rows than the limit cannot hold more distinct
        # values: it needs no sketch.
        sure = [r for r in live if regions[r]["force"] or regions[r]["m"] <= histogram_limit]
        unsure = [r for r in live if r not in sure]
        stats = {}
        if unsure:
            exprs = [F.approx_count_distinct(F.when(t == r, v), 0.02).alias(f"d{r}") for r in unsure]
            for b in open_brackets:
                if brackets[b]["region"] not in unsure:
                    continue
                reg = regions[brackets[b]["region"]]
                margin = 3.0 / reg["acc"]  # three times the sketch's rank error
                f_lo = min(1.0, max(0.0, (brackets[b]["ranks"][0] - reg["below"]) / reg["m"] - margin))
                f_hi = min(1.0, max(0.0, (brackets[b]["ranks"][-1] - reg["below"]) / reg["m"] + margin))
                sketch = F.percentile_approx(F.when(t == brackets[b]["region"], v), F.array(F.lit(f_lo), F.lit(f_hi)), reg["acc"])
                exprs.append(sketch.alias(f"p{b}"))
            stats = tagged.where(t.isin(unsure)).agg(*exprs).first().asDict()
        small = sure + [r for r in unsure if stats[f"d{r}"] <= histogram_limit]
        big = [r for r in live if r not in small]
        edges = {
            r: sorted({x for b in open_brackets if brackets[b]["region"] == r for x in stats[f"p{b}"]}) for r in big
        }
        # Class 2j: below edge j; 2j+1: equal to edge j; 2k: above every edge.
        cls = F.lit(None).cast("int")
        value = v
        for r in big:
            c = None
            for j, e in enumerate(edges[r]):
                c = F.when(v < F.lit(e), F.lit(2 * j)) if c is None else c.when(v < F.lit(e), F.lit(2 * j))
                c = c.when(v == F.lit(e), F.lit(2 * j + 1))
            cls = F.when(t == r, c.otherwise(F.lit(2 * len(edges[r])))).otherwise(cls)
            value = F.when(t == r, F.lit(None).cast("double")).otherwise(value)
        grouped = (
            tagged.groupBy(t.alias("t"), cls.alias("cls"), value.alias("v"))
            .agg(F.count("*").alias("n"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        sides: dict[int, dict[int, int]] = {r: {} for r in big}
        if big:
            for row in grouped.where(F.col("cls").isNotNull()).collect():
                sides[row["t"]][row["cls"]] = row["n"]
        wanted = [
            (r, k - regions[r]["below"])
            for b in open_brackets
            for r in [brackets[b]["region"]]
            if r in small
            for k in brackets[b]["ranks"]
        ]
        answers: dict[tuple[int, int], float] = {}
        if wanted:
            want = spark.createDataFrame(wanted, "wt int, want long")
            stuck = [r for r in small if regions[r]["stuck"]]
            hist = _running_counts(grouped.where(F.col("cls").isNull()).select("t", "v", "n"), stuck)
            hits = hist.join(
                F.broadcast(want),
                (F.col("t") == F.col("wt")) & (F.col("cum") - F.col("n") < F.col("want")) & (F.col("cum") >= F.col("want")),
            )
            answers = {(row["wt"], row["want"]): row["v"] for row in hits.select("wt", "want", "v").collect()}
        grouped.unpersist()
        still = []
        for b in open_brackets:
            br = brackets[b]
            r = br["region"]
            reg = regions[r]
            if r in small:
                for k in br["ranks"]:
                    result[br["key"]][k] = answers[(r, k - reg["below"])]
                continue
            lo, hi = stats[f"p{b}"]
            j_lo, j_hi = edges[r].index(lo), edges[r].index(hi)
            below = sum(n for c, n in sides[r].items() if c < 2 * j_lo + 1)
            within = sum(n for c, n in sides[r].items() if 2 * j_lo + 1 <= c <= 2 * j_hi + 1)
            first, last = br["ranks"][0] - reg["below"], br["ranks"][-1] - reg["below"]
            if below < first and below + within >= last and within < reg["m"]:
                if lo == hi:
                    for k in br["ranks"]:
                        result[br["key"]][k] = lo
                    continue
                regions.append(
                    {"key": br["key"], "lo": lo, "hi": hi, "below": reg["below"] + below, "m": within,
                     "force": False, "stuck": False, "acc": accuracy}
                )
                br["region"] = len(regions) - 1
            elif reg["acc"] < MAX_ACCURACY:
                # The sketch gave no usable, narrower bracket: sketch again, finer.
                reg["acc"] = min(MAX_ACCURACY, reg["acc"] * 10)
            else:
                # Even the finest sketch cannot narrow it: count its values next round.
                reg["force"] = reg["stuck"] = True
            still.append(b)
        open_brackets = still
    return result


def _running_counts(hist: DataFrame, large: Sequence[int]) -> DataFrame:
    """Add ``cum``, the running count by value within each region ``t``; the
    ``large`` regions are cut into ranges, each with a window of its own."""
    running = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = hist.where(~F.col("t").isin(list(large))).select("*", F.sum("n").over(running).alias("cum"))
    for r in large:
        one = running_totals(hist.where(F.col("t") == r), "v", ["n"], descending=False)
        out = out.unionByName(one.withColumnRenamed("cum_n", "cum"))
    return out


def column_counts(df: DataFrame, columns: Sequence[str]) -> tuple[dict[str, int], dict[str, int]]:
    """Non-null, non-NaN value counts and distinct-value estimates per column, in one aggregate."""
    exprs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        valid = x.isNotNull() & ~F.isnan(x)
        exprs += [F.count_if(valid).alias(f"n{i}"), F.approx_count_distinct(F.when(valid, x), 0.02).alias(f"d{i}")]
    row = df.agg(*exprs).first()
    return {c: row[f"n{i}"] for i, c in enumerate(columns)}, {c: row[f"d{i}"] for i, c in enumerate(columns)}


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    counts: dict[str, int] | None = None,
    distinct: dict[str, int] | None = None,
) -> dict[str, dict[float, float | None]]:
    """For each column and p, the smallest value v with at least a share p of values <= v.

    ``counts`` (non-null, non-NaN values per column) and ``distinct`` estimates
    may come from an aggregate the caller runs anyway; otherwise one is run."""
    if counts is None:
        counts, distinct = column_counts(df, columns)
    targets = {c: [quantile_rank(p, counts[c]) for p in probs] for c in columns if counts[c]}
    if not targets:
        return {c: dict.fromkeys(probs) for c in columns}
    long = _as_long(df, {c: F.col(f"`{c}`") for c in targets})
    picked = select_ranks(long, targets, counts, distinct=distinct)
    return {
        c: {p: (picked[c][quantile_rank(p, counts[c])] if counts[c] else None) for p in probs}
        for c in columns
    }


def sketched_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> dict[str, dict[float, float | None]]:
    """Like :func:`exact_quantiles`, but from one aggregate: each value's rank is
    within n/accuracy of the wanted one."""
    sketches = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        wanted = F.array(*[F.lit(float(p)) for p in probs])
        sketches.append(F.percentile_approx(F.when(~F.isnan(x), x), wanted, accuracy).alias(f"q{i}"))
    row = df.agg(*sketches).first()
    return {c: dict(zip(probs, row[i] or [None] * len(probs), strict=True)) for i, c in enumerate(columns)}


def exact_median_value(df: DataFrame, expr: Column) -> tuple[int, float | None]:
    """(n, median) of a numeric expression; the mean of the middle pair for even n."""
    n, distinct = _value_counts(df, expr)
    return n, _median_of(df, expr, n, distinct)


def _value_counts(df: DataFrame, expr: Column) -> tuple[int, int]:
    x = expr.cast("double")
    valid = x.isNotNull() & ~F.isnan(x)
    return tuple(df.agg(F.count_if(valid), F.approx_count_distinct(F.when(valid, x), 0.02)).first())


def _median_of(df: DataFrame, expr: Column, n: int, distinct: int) -> float | None:
    if n == 0:
        return None
    k1, k2 = median_ranks(n)
    picked = select_ranks(_as_long(df, {"x": expr}), {"x": [k1, k2]}, {"x": n}, distinct={"x": distinct})["x"]
    return (picked[k1] + picked[k2]) / 2.0


def median_and_mad(df: DataFrame, col: str, scale: float = 1.4826) -> tuple[float | None, float | None]:
    """Exact median of ``col`` and ``scale`` times the exact median of |col - median|."""
    x = F.col(col).cast("double")
    n, distinct = _value_counts(df, x)
    med = _median_of(df, x, n, distinct)
    if med is None:
        return None, None
    # As many distances as values, and no more distinct ones (infinite medians aside): no second count.
    if not math.isfinite(med):
        return med, scale * (exact_median_value(df, F.abs(x - F.lit(med)))[1] or 0.0)
    return med, scale * _median_of(df, F.abs(x - F.lit(med)), n, distinct)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """One row per p: n and an input value whose rank is within n/accuracy of p*n."""
    x = F.col(col).cast("double")
    return (
        df.where(x.isNotNull() & ~F.isnan(x))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(x, F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("q"),
        )
        .select(
            F.inline(
                F.arrays_zip(
                    F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                    F.col("q").alias("value"),
                )
            ),
            "n",
        )
        .select("p", "n", "value")
    )
