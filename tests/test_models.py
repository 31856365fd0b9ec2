"""Model invariants: saved models reload identically, losses fall, coefficients
explain probabilities, overrides apply, and the stream equals the batch."""

import glob
import math
import os
import shutil
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablewright.ml import models
from tablewright.plans import fraud, study
from tablewright.session import fresh_folder
from tablewright.streaming import scoring


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fraud_model_reload_scores_identically(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = fraud.model_save_reload(spark, folder).collect()
    assert rows
    assert all(r["p_before"] == r["p_after"] and r["prediction_before"] == r["prediction_after"] for r in rows)


def test_saving_into_existing_folder_needs_overwrite(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _, path = fraud.train_fraud_model(spark, folder)
    with pytest.raises(Exception):
        fraud.train_fraud_model(spark, folder, path=path)
    fraud.train_fraud_model(spark, folder, path=path, overwrite=True)


def test_batch_scores_follow_coefficients(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, path = fraud.train_fraud_model(spark, folder)
    lr = PipelineModel.load(path).stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    out = fraud.fraud_batch_scoring(spark, folder, model_path=path).collect()
    assert out and len({r["TID"] for r in out}) == len(out)
    for r in out[:200]:
        z = b + w[0] * r["Amount"] + w[1] * r["Distance_from_primary_loc"]
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)
        assert r["probability"] > 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch_after_restart(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, path = fraud.train_fraud_model(spark, folder)
    txns = spark.read.parquet(f"{folder}/card_transactions.parquet")
    work = fresh_folder(spark, "stream-test")
    incoming = f"{work}/incoming"
    # Two arrivals; the second resends rows of the first.
    first = txns.where(F.col("Date") < 20240101)
    second = txns.where(F.col("Date") >= 20231201)
    first.write.parquet(f"{work}/part1")
    second.repartition(3).write.parquet(f"{work}/part2")
    os.makedirs(incoming)
    for f in glob.glob(f"{work}/part1/*.parquet"):
        shutil.copy(f, f"{incoming}/a-{os.path.basename(f)}")
    q = scoring.start_fraud_stream(spark, incoming, txns.schema, path, f"{work}/out", f"{work}/ck")
    scoring.run_to_completion(q)
    for f in glob.glob(f"{work}/part2/*.parquet"):
        shutil.copy(f, f"{incoming}/b-{os.path.basename(f)}")
    q = scoring.start_fraud_stream(spark, incoming, txns.schema, path, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    scoring.run_to_completion(q)
    streamed = sorted(tuple(r) for r in scoring.read_output(spark, f"{work}/out").collect())
    batch = sorted(tuple(r) for r in fraud.fraud_batch_scoring(spark, folder, model_path=path).collect())
    assert streamed == batch


def test_later_overrides_win(spark):
    rows = [(float(k % 7 > 2), Vectors.dense(float(k % 7), float(k % 3))) for k in range(60)]
    data = spark.createDataFrame(rows, ["label", "features"])
    lr = LogisticRegression(maxIter=50, regParam=0.0)
    model = models.fit_with_overrides(lr, data, {lr.maxIter: 1, lr.regParam: 0.5}, {lr.maxIter: 20})
    wanted = LogisticRegression(maxIter=20, regParam=0.5).fit(data)
    assert (model.getMaxIter(), model.getRegParam()) == (20, 0.5)
    assert model.coefficients.toArray() == pytest.approx(wanted.coefficients.toArray())


def test_case_control_model_beats_intercept_only(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    model, path = study.case_control_model(spark, folder)
    rows = study.case_control_rows(spark, folder)
    scored = PipelineModel.load(path).transform(rows).select("FNDX", "probability").collect()
    p = [r["probability"][1] for r in scored]
    y = [r["FNDX"] for r in scored]
    base = sum(y) / len(y)
    ll = -sum(t * math.log(q) + (1 - t) * math.log(1 - q) for t, q in zip(y, p)) / len(y)
    ll0 = -sum(t * math.log(base) + (1 - t) * math.log(1 - base) for t in y) / len(y)
    assert ll <= ll0 + 1e-9


def test_stream_with_resend_horizon_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, path = fraud.train_fraud_model(spark, folder)
    txns = spark.read.parquet(f"{folder}/card_transactions.parquet")
    work = fresh_folder(spark, "stream-horizon")
    # Deliver the table in its arrival order as four consecutive files.
    ordered = txns.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    os.makedirs(f"{work}/incoming")
    for i in range(4):
        part = ordered.where((F.col("_pos") >= i * n // 4) & (F.col("_pos") < (i + 1) * n // 4)).drop("_pos")
        part.coalesce(1).write.parquet(f"{work}/chunk{i}")
        for f in glob.glob(f"{work}/chunk{i}/*.parquet"):
            shutil.copy(f, f"{work}/incoming/{i}-{os.path.basename(f)}")
            os.utime(f"{work}/incoming/{i}-{os.path.basename(f)}", (1_700_000_000 + i, 1_700_000_000 + i))
    q = scoring.start_fraud_stream(
        spark, f"{work}/incoming", txns.schema, path, f"{work}/out", f"{work}/ck",
        max_files_per_trigger=1, resend_horizon="60 days",
    )
    scoring.run_to_completion(q)
    streamed = sorted(tuple(r) for r in scoring.read_output(spark, f"{work}/out").collect())
    batch = sorted(tuple(r) for r in fraud.fraud_batch_scoring(spark, folder, model_path=path).collect())
    assert streamed == batch


def test_search_threads_keep_their_own_job_properties(spark):
    both_set, seen = threading.Barrier(2, timeout=120), []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            own = str(self.getRegParam())
            if threading.current_thread() is not threading.main_thread():
                spark.sparkContext.setLocalProperty("test.setting", own)
                both_set.wait()
                seen.append((own, spark.sparkContext.getLocalProperty("test.setting")))
                both_set.wait()
            return super()._fit(dataset)

    rows = [(float(i % 2), Vectors.dense([float(i % 2 + i % 3)])) for i in range(60)]
    lr = Watched(maxIter=2)
    grid = [{lr.regParam: 0.1}, {lr.regParam: 0.2}]
    models.cross_validate(lr, grid, spark.createDataFrame(rows, ["label", "features"]), folds=2, parallelism=2)
    assert sorted(seen) == [("0.1", "0.1")] * 2 + [("0.2", "0.2")] * 2


@pytest.mark.parametrize(("rows_in_fits", "most"), [(59, 1), (120, 2)])
def test_search_holds_few_copies_of_a_large_table(spark, rows_in_fits, most):
    lock, running, seen = threading.Lock(), [], []

    class Counted(LogisticRegression):
        def _fit(self, dataset):
            with lock:
                running.append(1)
                seen.append(len(running))
            try:
                return super()._fit(dataset)
            finally:
                with lock:
                    running.pop()

    rows = [(float(i % 2), Vectors.dense([float(i % 2 + i % 3)])) for i in range(60)]
    lr = Counted(maxIter=2)
    grid = [{lr.regParam: r / 10} for r in range(4)]
    train = spark.createDataFrame(rows, ["label", "features"])
    found = models.cross_validate(lr, grid, train, folds=2, parallelism=4, rows_in_fits=rows_in_fits)
    assert max(seen) == most
    assert len(seen) == 2 * len(grid) + 1
    assert len(found.areas) == len(grid)
