"""Tables stored as folders, saved models without labels, empty tables and odd text."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions.derive import date_from_mdy
from tablewright.operators.outliers import mad_outliers
from tablewright.operators.profiling import health_report
from tablewright.plans import fraud
from tablewright.sources.text import parse_delimited_lines
from tablewright.streaming import scoring


def test_stream_reads_folders_and_resumes(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    _, model = fraud.train_fraud_model(spark, source)
    table = spark.read.parquet(f"{source}/card_transactions.parquet")
    folder = f"{tmp_path}/tables"
    table.drop("is_fraud").repartition(3).write.parquet(f"{folder}/card_transactions.parquet")
    batch = sorted(fraud.fraud_batch_scoring(spark, folder, model).collect())
    places = {"output": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"}
    assert batch and sorted(scoring.fraud_stream_scoring(spark, folder, model, **places).collect()) == batch
    assert sorted(scoring.fraud_stream_scoring(spark, folder, model, **places).collect()) == batch
    assert sorted(scoring.fraud_stream_scoring(spark, source, model).collect()) == batch


def test_scoring_needs_a_model(spark, data_dir):
    with pytest.raises(ValueError, match="saved fraud model"):
        fraud.fraud_batch_scoring(spark, f"{data_dir}/sf0.001")


def test_text_with_trailing_line_ends(spark):
    dates = spark.createDataFrame([("1/5/2024",), ("1/5/2024\n",)], "d string")
    assert [r[0] is None for r in dates.select(date_from_mdy(F.col("d"))).collect()] == [False, True]
    lines = spark.createDataFrame([("1,2",), ("1,2\u0085",)], "line string")
    assert parse_delimited_lines(lines, "line", ["a", "b"]).count() == 1


def test_nan_is_no_outlier(spark):
    rows = spark.createDataFrame([(k, float(k)) for k in range(20)] + [(20, float("nan")), (21, 1e6)], "id int, x double")
    assert [r.id for r in mad_outliers(rows, "x", ["id"]).collect()] == [21]


def test_health_of_an_empty_table(spark):
    report = health_report({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(tuple(r) for r in report) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]
