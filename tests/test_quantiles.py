"""Distributed exact selection against brute force, including the sketch path."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import cumulative, profiling, quantiles


def brute_kth(values, k):
    return sorted(values)[k - 1]


@pytest.mark.parametrize("limit", [5, 100_000])
def test_select_ranks_matches_sorting(spark, limit):
    rng = np.random.default_rng(7)
    # Mostly distinct values, plus one value that holds a third of the rows.
    values = list(rng.normal(50, 20, 4000).round(2)) + [13.0] * 2000
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(8)
    long = df.select(F.lit("x").alias("key"), F.col("x").alias("v"))
    ranks = [1, 17, 1999, 2000, 3000, 3001, 5999, 6000]
    got = quantiles.select_ranks(long, {"x": ranks}, {"x": len(values)}, histogram_limit=limit, accuracy=100)
    for k in ranks:
        assert got["x"][k] == brute_kth(values, k)


def test_exact_median_even_and_odd(spark):
    # 1, 3, 4, 9 and a null: the median is 3.5 (percentile_approx would give 3).
    df = spark.createDataFrame([(1.0,), (3.0,), (4.0,), (9.0,), (None,)], "x double")
    assert quantiles.exact_median_value(df, F.col("x")) == (4, 3.5)
    df2 = spark.createDataFrame([(5.0,), (1.0,), (2.0,)], "x double")
    assert quantiles.exact_median_value(df2, F.col("x")) == (3, 2.0)


def test_exact_median_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert quantiles.exact_median_value(df, F.col("x")) == (0, None)


def test_median_and_mad_constant_column(spark):
    df = spark.createDataFrame([(2.0,)] * 5, "x double")
    assert quantiles.median_and_mad(df, "x") == (2.0, 0.0)


def test_exact_quantiles_definition(spark):
    values = [float(v) for v in range(1, 11)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = quantiles.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    # Smallest v with at least a share p of values <= v.
    assert got == {0.25: 3.0, 0.5: 5.0, 0.75: 8.0}


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(10, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    out = quantiles.approx_quantiles(df, "x", [0.01, 0.5, 0.99]).collect()
    srt = np.sort(values)
    n = len(values)
    for r in out:
        lo, hi = np.searchsorted(srt, r["value"], "left") + 1, np.searchsorted(srt, r["value"], "right")
        assert r["n"] == n
        assert lo - 0.001 * n <= r["p"] * n <= hi + 0.001 * n


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=400),
    picks=st.lists(st.floats(0, 1), min_size=1, max_size=4),
    limit=st.sampled_from([1, 3, 50, 100_000]),
    accuracy=st.sampled_from([10, 100, 10_000]),
)
def test_select_ranks_property(spark, values, picks, limit, accuracy):
    n = len(values)
    ranks = sorted({min(n, max(1, int(p * n) + 1)) for p in picks})
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    long = df.select(F.lit("k").alias("key"), "v")
    got = quantiles.select_ranks(long, {"k": ranks}, {"k": n}, histogram_limit=limit, accuracy=accuracy)["k"]
    srt = sorted(values)
    assert {k: got[k] for k in ranks} == {k: srt[k - 1] for k in ranks}


def test_region_that_no_sketch_narrows(spark):
    values = [1.0] * 5 + [2.0] * 5 + [float("inf")]
    long = spark.createDataFrame([("x", v) for v in values], "key string, v double")
    got = quantiles.select_ranks(long, {"x": [5, 6, 11]}, {"x": len(values)}, histogram_limit=1)
    assert got == {"x": {5: 1.0, 6: 2.0, 11: float("inf")}}


def test_running_counts_of_large_regions(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "ROWS_PER_RANGE", 7)
    rows = [(t, float(v), v % 3 + 1) for t in (0, 1) for v in range(40)]
    hist = spark.createDataFrame(rows, "t int, v double, n long")
    found = {(r.t, r.v): r.cum for r in quantiles._running_counts(hist, [1]).collect()}
    assert found == {(t, v): sum(n for s, w, n in rows if s == t and w <= v) for t, v, _ in rows}


def test_sketched_quartiles_of_a_summary(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"), F.lit(None).cast("double").alias("none"))
    exact, sketched = (
        {r["column"]: r for r in profiling.summarize(df, ["x", "none"], approx_quartiles=a).collect()} for a in (False, True)
    )
    assert exact["none"] == sketched["none"] and exact["none"]["q50"] is None
    assert all(abs(exact["x"][c] - sketched["x"][c]) <= 1 for c in ("q25", "q50", "q75"))


def test_value_ranges_reach_the_scan(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/card_transactions.parquet")
    long = quantiles._as_long(table, {"x": F.col("Amount")})
    inside = long.where((F.col("key") == "x") & (F.col("v") >= 5.0) & (F.col("v") <= 9.0))
    plan = inside._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Amount,5.0), LessThanOrEqual(Amount,9.0)" in plan
