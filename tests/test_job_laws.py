"""Laws of jobs whose output is open-ended or defined by a property."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.ml import features
from tablewright.plans import credit, loans, passengers


def test_exploration_covers_each_analysis(spark, data_dir):
    rows = passengers.passenger_exploration(spark, f"{data_dir}/sf0.001").collect()
    analyses = {r["analysis"] for r in rows}
    assert analyses == {"shape", "missing", "moments", "correlation", "covariance", "survival", "chi_square"}
    found = {(r["analysis"], r["col_a"], r["col_b"], r["statistic"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    df = spark.read.parquet(f"{data_dir}/sf0.001/passengers.parquet").toPandas()
    assert found["shape", "passengers", None, "n_rows"] == len(df)
    assert found["shape", "passengers", None, "n_columns"] == 12.0
    assert found["missing", "Age", None, "missing"] == df.Age.isna().sum()
    assert found["moments", "Fare", None, "mean"] == pytest.approx(df.Fare.mean())
    assert found["moments", "Age", None, "stddev"] == pytest.approx(df.Age.std())
    assert found["correlation", "Age", "Fare", "correlation"] == pytest.approx(df.Age.corr(df.Fare))
    assert found["covariance", "SibSp", "Parch", "covariance"] == pytest.approx(df.SibSp.cov(df.Parch))
    for level, part in df.groupby("Pclass"):
        assert found["survival", "Pclass", str(int(level)), "survival_rate"] == pytest.approx(part.Survived.mean())
    assert sum(v for (a, c, _, s), v in found.items() if (a, c, s) == ("survival", "Sex", "rows")) == len(df)
    counts = pd.crosstab(df.Pclass, df.Survived)
    expected = counts.sum(axis=1).to_numpy()[:, None] * counts.sum().to_numpy()[None, :] / counts.to_numpy().sum()
    statistic = ((counts.to_numpy() - expected) ** 2 / expected).sum()
    assert found["chi_square", "Pclass", "Survived", "statistic"] == pytest.approx(statistic)


def test_feature_unit_applies_to_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = loans.loan_feature_preparation(spark, folder)
    total = spark.read.parquet(f"{folder}/loan_applications.parquet").count()
    rows = out.collect()
    assert len(rows) == total
    assert {r["split"] for r in rows} == {"train", "test"}
    assert {r["label"] for r in rows} <= {0.0, 1.0}
    assert len({len(r["features"]) for r in rows}) == 1


def test_sql_functions_equal_dataframe_titles(spark, data_dir):
    folder = f"{data_dir}/odd"
    via_sql = sorted(tuple(r) for r in passengers.sql_registered_functions(spark, folder).collect())
    via_df = sorted(tuple(r) for r in passengers.passenger_title_group(spark, folder).select("PassengerId", "title_group").collect())
    assert via_sql == via_df


def test_ordinal_codes_ignore_repeated_known_values(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/credit_applicants.parquet")
    more = df.unionByName(df.limit(20).withColumn("applicant_id", F.col("applicant_id") + 10**9))
    a = {r["applicant_id"]: tuple(r)[1:] for r in features.ordinal_codes(df, credit.TEXT_COLUMNS).select("applicant_id", *[c + "Bin" for c in credit.TEXT_COLUMNS]).collect()}
    b = {r["applicant_id"]: tuple(r)[1:] for r in features.ordinal_codes(more, credit.TEXT_COLUMNS).select("applicant_id", *[c + "Bin" for c in credit.TEXT_COLUMNS]).collect()}
    assert all(b[k] == v for k, v in a.items())


def test_keyed_split_is_the_same_for_repeated_rows(spark, data_dir):
    out = passengers.passenger_keyed_split(spark, f"{data_dir}/odd")
    per_key = out.groupBy("PassengerId").agg(F.count_distinct("split").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
