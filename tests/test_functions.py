"""Scalar derivations, text cleaning and statistics helpers on edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions import derive
from tablewright.functions.sql import register_functions
from tablewright.functions.text import clean_text
from tablewright.operators import association, profiling

EXAMPLE = "Go to https://example.com/a1 for 100 Cafés, B2B!"


def test_clean_text_keeps_ascii_letters_and_digits_only(spark):
    texts = [chr(c) for c in [*range(1, 0x250), 0x0301, 0x0661, 0x2003, 0x212A, 0xFF21, 0x1D400, 0x1F600]]
    df = spark.createDataFrame([(f"abc{t}def",) for t in texts] + [("",), (None,)], "t string")
    found = {r.t: r.c for r in df.select("t", clean_text(F.col("t")).alias("c")).collect()}
    kept = {t for t in texts if t.isascii() and t.isalnum()}
    assert found == {f"abc{t}def": f"abc{t}def" if t in kept else "abc def" for t in texts} | {"": "", None: None}


def test_clean_text_at_the_ends_of_a_text(spark):
    cases = {"ab": "", "123": "", " ab": " ", "ab 12\t": " ", "ab\n\ncde": " cde", "cde  12 x": "cde ", "1a2 12a 123": "1a2 12a ", "  ": " ", "a_bcd": " bcd"}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.c for r in df.select("t", clean_text(F.col("t"), strip_links=False).alias("c")).collect()} == cases


def test_clean_text_both_orders(spark):
    df = spark.createDataFrame([(EXAMPLE,)], "t string")
    row = df.select(clean_text(F.col("t")).alias("a"), clean_text(F.col("t"), strip_links=False).alias("b")).first()
    assert row["a"] == " for Caf B2B "
    assert row["b"] == " https example com for Caf B2B "


def test_month_from_text_is_strict(spark):
    cases = {
        "1/5/2024": 1, "01/05/2024": 1, "12/31/2023": 12, "2/29/2024": 2, "2/29/2023": None,
        "13/1/2024": None, "2024-01-05": None, " 1/5/2024": None, "1/5/24": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["m"] for r in df.select("d", derive.month_from_mdy(F.col("d")).alias("m")).collect()}
    assert got == cases


def test_titles_and_groups(spark):
    # Made-up names for the test.
    names = [
        ("Abcd, Mrs. Efg (Hij Klm)", "female", "Mrs", 1),
        ("Abcd, the Countess. of X", "female", "the Countess", 1),
        ("Abcd, Dr. Efg", " male ", "Drmale", 4),
        ("Abcd, Dr. Efg", None, None, 5),
        ("Abcd Efg", "male", None, 5),
        ("Abcd,  Zzz. Efg", "male", "Zzz", 5),
        ("Abcd, Master Efg", "male", "Master Efg", 5),
    ]
    df = spark.createDataFrame([(n, s) for n, s, _, _ in names], "Name string, Sex string")
    t = derive.extract_title(F.col("Name"), F.col("Sex"))
    got = df.select(t.alias("t"), derive.title_group(t).alias("g")).collect()
    assert [(r["t"], r["g"]) for r in got] == [(t, g) for _, _, t, g in names]


def test_sql_functions_match_dataframe_functions(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT title_group_of('Abcd, Dr. Efg', 'female') AS g, month_of_mdy('7/4/2024') AS m, "
        "split_base_date('B1:1/2/2024') AS p"
    ).first()
    assert (row["g"], row["m"], row["p"]) == (3, 7, ["B1", "1/2/2024"])


def test_deck_code_and_key(spark):
    df = spark.createDataFrame([("B57 B59",), ("Z1",), (None,)], "c string")
    assert [r[0] for r in df.select(derive.deck_code(F.col("c"))).collect()] == ["257 B59", "01", None]
    k = spark.createDataFrame([("B1", None), ("B1", "x")], "a string, b string").select(
        derive.composite_key([F.col("a"), F.col("b")]).alias("k")
    )
    assert [r["k"] for r in k.collect()] == [None, "B1:x"]


def test_keyed_split_is_known_hash(spark):
    import hashlib

    ids = list(range(1, 200))
    df = spark.createDataFrame([(i,) for i in ids], "id long").select("id", derive.keyed_split(F.col("id")).alias("s"))
    for r in df.collect():
        h = int(hashlib.md5(f"9999:{r['id']}".encode()).hexdigest()[:8], 16)
        assert r["s"] == ("train" if h % 10000 < 7000 else "test")


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (102.6,), (513.0,), (513.1,), (-1.0,), (None,)], "x double")
    got = {r["bin"]: r["count"] for r in profiling.histogram(df, "x", 0.0, 513.0, 5).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1}


def test_correlation_and_covariance_skip_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (None, 4.0), (5.0, 3.0), (3.0, 9.0)], "a double, b double")
    c = association.correlations(df, [("a", "b")]).first()
    v = association.covariances(df, [("a", "b")]).first()
    assert c["n"] == 3 and c["correlation"] == pytest.approx(0.240192, abs=1e-6)
    assert v["covariance"] == pytest.approx(2.0)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert association.correlations(df, [("a", "b")]).first()["correlation"] is None


def test_chi2_tail():
    assert association.chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-12)
    assert association.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert association.chi2_sf(3.931597, 8) == pytest.approx(0.863242, abs=1e-6)


def test_modes_keep_ties(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (2.0,), (3.0,), (None,), (None,), (None,)], "Age double")
    assert sorted(tuple(r) for r in profiling.modes(df, "Age").collect()) == [(1.0, 2), (2.0, 2)]


def test_top_counts_ranks_with_ties(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",), (None,)], "x string")
    rows = [tuple(r) for r in profiling.top_counts(df, ["x"], 3).collect()]
    assert rows == [(1, "b", 2), (2, "c", 2), (3, None, 1)]


def test_profile_with_estimated_distinct_counts(spark):
    df = spark.createDataFrame([(float(i % 50), f"t{i % 7}") for i in range(500)] + [(None, None)], "x double, s string")
    exact = {r["column"]: tuple(r) for r in profiling.profile(df).collect()}
    approx = {r["column"]: tuple(r) for r in profiling.profile(df, approx_distinct=True).collect()}
    for c in ("x", "s"):
        assert exact[c][:2] == approx[c][:2] and exact[c][3:] == approx[c][3:]
        assert abs(exact[c][2] - approx[c][2]) <= 0.1 * exact[c][2]


def test_content_words_drop_stop_words(spark):
    from tablewright.functions.text import content_words

    df = spark.createDataFrame([(" The cat and THE hat ",), ("",)], "t string")
    assert [r["words"] for r in content_words(df, "t").collect()] == [["cat", "hat"], []]


def test_spread_only_widens_narrow_inputs(spark):
    from tablewright.sources.tables import spread

    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(16)
    assert spread(narrow, 8).rdd.getNumPartitions() == 8
    assert spread(wide, 8) is wide


def test_command_line_lists_and_runs(spark, data_dir, capsys):
    from tablewright.__main__ import jobs, main

    assert "transactions.exact_median" in jobs()
    main(["run", "transactions.table_shape", f"{data_dir}/sf0.001"])
    assert "n_rows" in capsys.readouterr().out
