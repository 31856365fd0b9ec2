"""Physical-plan checks: native expressions only, filters pushed into the scan,
only the needed columns read."""

import re

import pytest

from tablewright.plans import documents, fraud, loans, passengers, study, transactions, trips

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        documents.document_text_clean,
        passengers.passenger_title_group,
        passengers.cabin_deck_code,
        trips.trip_month_number,
        study.case_control_rows,
        loans.loan_feature_vectors,
        transactions.customer_activity_summary,
        transactions.amount_mad_outliers,
    ],
)
def test_no_python_in_plans(spark, data_dir, job):
    plan = executed_plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_text_cleaning_has_one_test_a_character(spark, data_dir):
    plan = executed_plan(documents.document_text_clean(spark, f"{data_dir}/sf0.001"))
    assert r"\P{Alnum}" in plan and "[^a-zA-Z0-9]" not in plan


def test_outlier_bounds_reach_the_scan(spark, data_dir):
    plan = executed_plan(transactions.amount_mad_outliers(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[Or\(GreaterThan\(Amount", plan)
    assert "ReadSchema: struct<TID:bigint,Amount:double>" in plan


def test_scoring_reads_only_feature_columns(spark, data_dir):
    plan = executed_plan(fraud.fraud_batch_scoring(spark, f"{data_dir}/sf0.001", fraud.train_fraud_model(spark, f"{data_dir}/sf0.001")[1]))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "is_fraud" not in schema and "CustomerName" not in schema


def test_range_filter_is_pushed(spark, data_dir):
    plan = executed_plan(transactions.large_amount_filter(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(Amount,10000.0)" in plan and "LessThanOrEqual(Amount,1000000.0)" in plan
