"""Data-quality reports across the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profiling
from tablewright.sources.tables import RAW_TABLES, read_table


def table_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing cells, exact distinct values and duplicate rows per column of every raw table."""
    return profiling.health_report({t: read_table(spark, folder, t) for t in RAW_TABLES})


# DuckDB statement of the health report. Column lists of the raw tables, with
# 'd' marking floating columns (NaN counts as missing).
RAW_COLUMNS = {
    "card_transactions": "CustomerID TID CustomerName Type Location Date Time Amount:d Distance_from_primary_loc is_fraud ContactNo",
    "passengers": "PassengerId Survived Pclass Name Sex Age:d SibSp Parch Ticket Fare:d Cabin Embarked",
    "trip_counts": "dispatching_base_number date active_vehicles trips",
    "bank_calls": "age job marital education default housing loan contact month day_of_week duration campaign pdays "
    "previous poutcome emp_var_rate:d cons_price_idx:d y",
    "credit_applicants": "applicant_id Age Sex Job Housing Saving_accounts Checking_account Credit_amount Duration Purpose Risk",
    "loan_applications": "Loan_ID Gender Married Dependents Education Self_Employed ApplicantIncome CoapplicantIncome:d "
    "LoanAmount:d Loan_Amount_Term:d Credit_History:d Property_Area Loan_Status",
    "census_income": "age:d workclass fnlwgt:d education education_num:d marital_status occupation relationship race sex "
    "capital_gain:d capital_loss:d hours_per_week:d native_country income",
    "cytology_samples": "Id_Number Clump_Thickness Uniformity_of_Cell_Size Uniformity_of_Cell_Shape Marginal_Adhesion "
    "Single_Epithelial_Cell_Size Bare_Nuclei Bland_Chromatin Normal_Nucleoli Mitoses class",
    "study_lines": "line_no line",
}


def _health_sql(table: str, spec: str) -> str:
    parts = []
    for item in spec.split():
        c, _, kind = item.partition(":")
        missing = f'("{c}" IS NULL OR isnan("{c}"))' if kind == "d" else f'"{c}" IS NULL'
        parts.append(
            f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, count_if({missing}) AS nulls, "
            f"count(DISTINCT \"{c}\") AS \"distinct\", "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}"
        )
    return " UNION ALL ".join(parts)


TABLE_HEALTH_REPORT_SQL = " UNION ALL ".join(_health_sql(t, spec) for t, spec in RAW_COLUMNS.items())
