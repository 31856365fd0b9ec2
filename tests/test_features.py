"""Encoders: index order, unseen values, fixed vocabularies, label orders, scaling, CSV round trips."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablewright.ml import features, models
from tablewright.operators import cleaning
from tablewright.plans import embeddings
from tablewright.session import fresh_folder
from tablewright.sources import text


def test_index_order_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    model = models.pipeline(*features.one_hot(["x"])).fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",), (None,)], "x string")
    rows = model.transform(test).select("xIndexed", vector_to_array("xVector").alias("v")).collect()
    assert [r["xIndexed"] for r in rows] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert all(len(r["v"]) == 4 and sum(r["v"]) == 1.0 for r in rows)


def test_dummy_columns_reject_unknown_values(spark):
    df = spark.createDataFrame([("a",), ("b",)], "j string")
    out = features.dummy_columns(df, {"j": ["a", "b", "c"]}).collect()
    assert [tuple(r) for r in out] == [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0)]
    bad = spark.createDataFrame([("q",)], "j string")
    with pytest.raises(Exception, match="outside the vocabulary: q"):
        features.dummy_columns(bad, {"j": ["a", "b"]}).select("j_1").collect()


def test_label_order_is_explicit(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("Y",)], "s string")
    assert [r[0] for r in df.select(features.label_from_order(F.col("s"), ["N", "Y"], "s")).collect()] == [1.0, 0.0, 1.0]
    with pytest.raises(Exception, match="outside the class order"):
        spark.createDataFrame([("maybe",)], "s string").select(features.label_from_order(F.col("s"), ["N", "Y"], "s")).collect()


def test_ordinal_codes_depend_on_values_only(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("b", 4)], "x string, id int")
    got = {r["id"]: r["xBin"] for r in features.ordinal_codes(df, ["x"]).collect()}
    assert got == {1: 2, 2: 1, 3: None, 4: 2}


def test_slice_and_scale_laws(spark, data_dir):
    out = embeddings.embedding_slice_scale(spark, f"{data_dir}/sf0.001").collect()
    arr = np.array([r["scaled"] for r in out])
    assert arr.shape[1] == 8
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(arr.std(axis=0, ddof=1), 1, atol=1e-9)


def test_mean_imputation_keeps_fractions(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    assert [r[0] for r in cleaning.impute_mean(df, ["a"]).collect()] == [1.0, 2.0, 1.5]


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(" Private", 1.5, None), ("x", None, "y")], "a string, b double, c string")
    path = text.write_csv(df, fresh_folder(spark, "csv-test"), header=False)
    back = text.read_csv_typed(spark, path, "a string, b double, c string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        text.write_csv(df, path, header=False)


def test_csv_round_trip_keeps_line_breaks(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("two\nlines", 1), ("a, b", 2), ("plain", 3)], "a string, b int")
    path = text.write_csv(df, fresh_folder(spark, "csv-test"))
    typed = text.read_csv_typed(spark, path, df.schema, header=True, multi_line=True)
    inferred = text.read_csv_inferred(spark, path, multi_line=True)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, inferred.collect())) == sorted(map(tuple, df.collect()))


def test_delimited_lines(spark):
    # Made-up lines with deliberate defects: header, dot, spaces, short line, comment, empty.
    lines = spark.createDataFrame(
        [(1, "1,2,3"), (2, "A,B,C"), (3, "1,.,3"), (4, "1, 2 ,-3.5\r"), (5, "1,2"), (6, "1,2,3 # note"), (7, "")],
        "n long, line string",
    )
    out = text.parse_delimited_lines(lines, "line", ["a", "b", "c"], keep=["n"]).collect()
    assert [tuple(r) for r in out] == [(1, 1.0, 2.0, 3.0), (4, 1.0, 2.0, -3.5)]


def test_keyed_split_table_is_stable_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = features.split_table(df, [0.7, 0.3], seed=9999, key="k")
    b = features.split_table(df.repartition(7), [0.7, 0.3], seed=9999, key="k")
    ka = [sorted(r.k for r in p.collect()) for p in a]
    kb = [sorted(r.k for r in p.collect()) for p in b]
    assert ka == kb and sum(len(x) for x in ka) == 2000 and 1250 < len(ka[0]) < 1550


def test_parse_numeric_and_sentinel_rows(spark):
    df = spark.createDataFrame([("1.5", " 2 "), (".", "3"), ("", "-1")], "a string, b string")
    parsed = cleaning.parse_numeric(df, ["a", "b"], sentinel=-1.0)
    assert [tuple(r) for r in parsed.collect()] == [(1.5, 2.0), (-1.0, 3.0), (-1.0, -1.0)]
    assert [tuple(r) for r in cleaning.drop_sentinel_rows(parsed, ["a", "b"], -1.0).collect()] == [(1.5, 2.0)]
    assert cleaning.filter_rows(parsed, "a > 0 AND b = 2").count() == 1


def test_read_delimited_text_from_files(spark):
    # Made-up file content with a header and a malformed line.
    folder = fresh_folder(spark, "lines-test")
    spark.createDataFrame([("a,b",), ("1,2",), ("3,.",), ("4.5,6",)], "value string").coalesce(1).write.text(folder)
    rows = text.read_delimited_text(spark, folder, ["a", "b"]).collect()
    assert sorted(tuple(r) for r in rows) == [(1.0, 2.0), (4.5, 6.0)]


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from tablewright.session import fresh_folder, scratch_root

    root = scratch_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a.startswith(root + "/x-") and a != b
