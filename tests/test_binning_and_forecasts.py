"""Bins, evidence, drift and weekly forecasts on small tables with ties, gaps and odd numbers."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tablewright.operators.binning import drift, evidence_weights, quantile_bins
from tablewright.operators.forecasting import forecast_week


def test_equal_values_share_a_bin(spark):
    values = [1.0] * 6 + [2.0, 3.0, None, float("nan"), float("inf"), 9.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    found = [r[0] for r in df.coalesce(1).select(quantile_bins(df, ["x"], 5)["x"]).collect()]
    # Edges are 1, 1, 1 and 3: six of the ten numbers are 1.
    assert found == [0] * 6 + [3, 3, None, None, 4, 4]
    empty = df.limit(0)
    assert {r[0] for r in df.select(quantile_bins(empty, ["x"], 5)["x"]).collect()} == {None}


def test_evidence_needs_both_outcomes(spark):
    df = spark.createDataFrame([("a", True), ("a", False), ("b", False), (None, None)], "answer string, bad boolean")
    found = {r.answer: r for r in evidence_weights(df, {"x": F.col("answer")}, F.col("bad")).collect()}
    assert found["a"].weight == pytest.approx(math.log(1.5 / 1) - math.log(1.5 / 3))
    assert found["b"].weight == found[None].weight == pytest.approx(math.log(0.5 / 1) - math.log(1.5 / 3))
    good = evidence_weights(df.where("not bad"), {"x": F.col("answer")}, F.col("bad")).collect()
    assert {(r.weight, r.strength) for r in good} == {(None, None)}


def test_drift_is_zero_for_equal_periods(spark):
    rows = [(period, float(v) + (100 if period == 3 else 0)) for period in (1, 2, 3) for v in range(50)]
    df = spark.createDataFrame([*rows, (2, None), (2, float("nan")), (4, None)], "period int, x double")
    found = {r.period: r for r in drift(df, "period", F.col("period") == 1, ["x"]).collect()}
    assert found.keys() == {2, 3, 4}
    assert (found[2].rows, found[2].missing, found[2].drift) == (52, 2, pytest.approx(0))
    assert found[3].drift > 5 and found[4].drift is None
    assert drift(df.limit(0), "period", F.col("period") == 1, ["x"]).count() == 0


def test_forecast_takes_the_better_method(spark):
    start = datetime.date(2024, 1, 1)
    days = [start + datetime.timedelta(k) for k in range(70)]
    weekly = [("weekly", d, 100 * d.weekday()) for d in days]
    steady = [("steady", d, 7) for d in days]  # both methods are right: a tie
    df = spark.createDataFrame([*weekly, *steady, ("new", start, 5)], "base string, day date, trips int")
    found = {(r.base, r.day): r for r in forecast_week(df, "base", "day", "trips").collect()}
    assert len(found) == 21
    for (base, day), row in found.items():
        want = {"weekly": ("weekday", 100.0 * day.weekday()), "steady": ("level", 7.0)}
        if base == "new":  # its only day counts once it is a week old
            want["new"] = ("level", 5.0 if (day - start).days == 7 else None)
            assert row.level_error is None
        assert (row.method, row.forecast) == want[base]
