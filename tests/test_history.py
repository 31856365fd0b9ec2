"""Sliced histories equal one plain window per key, and daily series have no gaps."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import history
from tablewright.operators.history import busy_keys, earlier_totals, trailing_totals
from tablewright.plans import transactions, trips
from tests.oracle import assert_close, duck


def test_slices_equal_one_window(spark):
    draw = random.Random(7)
    places = {(draw.choice("aaab"), draw.randint(-50, 300)) for _ in range(400)} | {("alone", 7), ("far", 0), ("far", 5000)}
    rows = [(k, at, draw.choice([None, 1, 5, -3])) for k, at in sorted(places)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    for period in (1, 10, 37, 1000):
        found = trailing_totals(df, "k", "at", period, {"recent": "v"})
        found = earlier_totals(found, "k", "at", period, {"past": "v"}, latest="previous")
        time = Window.partitionBy("k").orderBy("at")
        past = time.rangeBetween(Window.unboundedPreceding, -1)
        plain = df.select(
            "k", "at", "v",
            F.sum("v").over(time.rangeBetween(-period, -1)).alias("recent"),
            F.sum("v").over(past).alias("past"),
            F.max("at").over(past).alias("previous"),
        )
        assert sorted(map(tuple, found.select(plain.columns).collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_rows_of_a_key_together_equal_one_window(spark):
    draw = random.Random(5)
    rows = [(draw.choice("aab"), draw.randint(-20, 300), draw.choice([None, 1, 5, -3])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    summed = df.groupBy("k", "at").agg(F.sum("v").alias("v"))
    found = earlier_totals(df, "k", "at", 20, {"past": "v"}, "previous", summed)
    found = trailing_totals(found, "k", "at", 20, {"recent": "v"}, whole=True)
    time = Window.partitionBy("k").orderBy("at")
    past = time.rangeBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "*", F.sum("v").over(past).alias("past"), F.max("at").over(past).alias("previous"), F.sum("v").over(time.rangeBetween(-20, -1)).alias("recent")
    )
    assert sorted(map(tuple, found.select(plain.columns).collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_busy_keys_are_few(spark, monkeypatch):
    df = spark.createDataFrame([(k,) for k in "aaaaabbbbcccde"], "k string")
    monkeypatch.setattr(history, "BUSY_ROWS", 2)
    assert {r.k for r in busy_keys(df, "k").collect()} == {"a", "b", "c"}
    monkeypatch.setattr(history, "MOST_BUSY_KEYS", 2)
    assert {r.k for r in busy_keys(df, "k").collect()} == {"a", "b"}


def test_transactions_at_one_moment_share_their_history(spark, tmp_path):
    rows = [
        (1, 7, 20240228, 235959, 10.0), (2, 7, 20240229, 235959, 5.0), (2, 7, 20240229, 235959, 5.0), (3, 7, 20240229, 235959, float("nan")),
        (4, 7, 20240301, 0, None), (5, 7, 20240230, 0, 1.0), (6, 7, 20240301, 6000, 1.0), (7, 8, 20240301, 905, 1.0), (8, 7, 20240307, 235959, 2.0),
    ]
    schema = "TID long, CustomerID long, Date int, Time int, Amount double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/card_transactions.parquet")
    found = {r.TID: tuple(r)[2:] for r in transactions.customer_behaviour_features(spark, str(tmp_path)).collect()}
    same = (86400, 1, 10.0, 10.0)
    assert found == {
        1: (None, 0, 0.0, None), 2: same, 3: same, 4: (1, 2, 15.0, 7.5), 7: (None, 0, 0.0, None), 8: (7 * 86400 - 1, 0, 5.0, 7.5),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_behaviour_equals_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_close(transactions.customer_behaviour_features(spark, folder), duck(folder), transactions.CUSTOMER_BEHAVIOUR_FEATURES_SQL)


@pytest.mark.parametrize("busy_rows", [0, 30])
def test_busy_customers_equal_sql(spark, data_dir, monkeypatch, busy_rows):
    monkeypatch.setattr(history, "BUSY_ROWS", busy_rows)
    folder = f"{data_dir}/odd"
    assert_close(transactions.customer_behaviour_features(spark, folder), duck(folder), transactions.CUSTOMER_BEHAVIOUR_FEATURES_SQL)


@pytest.mark.parametrize("busy_rows", [0, 30])
def test_transactions_without_customer_or_amount(spark, tmp_path, monkeypatch, busy_rows):
    monkeypatch.setattr(history, "BUSY_ROWS", busy_rows)
    rows = [(1, None, 20240101, 0, 1.0), (2, None, 20240101, 5, 1.0), (3, 7, 20240101, 0, None), (4, 7, 20240101, 1, None), (4, 7, 20240101, 1, None)]
    schema = "TID long, CustomerID long, Date int, Time int, Amount double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/card_transactions.parquet")
    found = sorted(map(tuple, transactions.customer_behaviour_features(spark, str(tmp_path)).collect()))
    assert found == [(3, 7, None, 0, 0.0, None), (4, 7, 1, 1, 0.0, None)]


def test_all_windows_run_after_one_shuffle_by_customer(spark, data_dir):
    plan = transactions.customer_behaviour_features(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan()
    usual = plan.initialPlan().children().head().toString()
    windows = usual.partition("Union")[0]
    assert windows.count("+- Window") >= 3 and windows.count("Exchange") == 1


def test_daily_series(spark, tmp_path):
    rows = [
        ("B", "1/2/2024", 5), ("B", " 2024-01-02\n", 7), ("B", "01/10/2024", 9), ("B", "1/11/2024", None), ("B", "13/1/2024", 1),
        ("B", "2024-1-3", 1), ("B", None, 1), ("b", "2/29/2024", 3), ("B", "1/9/2024", 1),
    ]
    schema = "dispatching_base_number string, date string, trips int"
    folders = [f"{tmp_path}/once", f"{tmp_path}/twice"]
    for folder, content in zip(folders, (rows, rows * 2), strict=True):
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/trip_counts.parquet")
    first, again = [sorted(map(tuple, trips.trip_daily_demand(spark, folder).collect())) for folder in folders]
    january = [datetime.date(2024, 1, day) for day in range(2, 11)]
    assert first == again
    assert [r[1] for r in first if r[0] == "B"] == january
    assert [r[2] for r in first if r[0] == "B"] == [7, *[None] * 6, 1, 9]
    assert [r[3:] for r in first if r[0] == "B"][5:] == [(7.0, None), (7.0, None), (1.0, -6), (5.0, None)]
    assert first[-1] == ("b", datetime.date(2024, 2, 29), 3, 3.0, None)
