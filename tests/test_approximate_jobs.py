"""Approximate jobs against brute force on the middle scale: stated error bounds hold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.plans import transactions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def amounts(spark, folder):
    rows = spark.read.parquet(f"{folder}/card_transactions.parquet").select("Amount").where(F.col("Amount").isNotNull()).collect()
    return np.sort(np.array([r[0] for r in rows]))


def rank_range(sorted_values, v):
    return np.searchsorted(sorted_values, v, "left") + 1, np.searchsorted(sorted_values, v, "right")


def test_monthly_distinct_customers_within_five_percent(spark, folder):
    df = spark.read.parquet(f"{folder}/card_transactions.parquet")
    exact = {
        r["month"]: (r["rows"], r["customers"])
        for r in df.groupBy((F.col("Date") / 100).cast("int").alias("month"))
        .agg(F.count("*").alias("rows"), F.count_distinct("CustomerID").alias("customers"))
        .collect()
    }
    got = {r["month"]: (r["rows"], r["customers"]) for r in transactions.approx_monthly_distinct_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, (rows, customers) in got.items():
        assert rows == exact[m][0]
        assert abs(customers - exact[m][1]) <= 0.05 * exact[m][1]


def test_approx_quantiles_rank_tolerance(spark, folder, amounts):
    n = len(amounts)
    out = transactions.approx_amount_quantiles(spark, folder).collect()
    values = [r["value"] for r in sorted(out, key=lambda r: r["p"])]
    assert values == sorted(values)
    for r in out:
        lo, hi = rank_range(amounts, r["value"])
        assert r["n"] == n and hi >= lo
        assert lo - 0.001 * n <= r["p"] * n <= hi + 0.001 * n


def test_approx_mad_outliers_bounds_and_flags(spark, folder, amounts):
    n = len(amounts)
    out = transactions.approx_mad_outliers(spark, folder).collect()
    med, mad = out[0]["med"], out[0]["mad"]
    lo, hi = rank_range(amounts, med)
    assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n
    dev = np.sort(np.abs(amounts - med))
    dlo, dhi = rank_range(dev, mad / 1.4826)
    assert dlo - 0.001 * n - 1 <= n / 2 <= dhi + 0.001 * n + 1
    expected = int(np.sum((amounts > med + 3 * mad) | (amounts < med - 3 * mad)))
    assert len(out) == expected
    assert all(r["med"] == med and r["mad"] == mad for r in out)
