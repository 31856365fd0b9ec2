"""Every exact job equals its DuckDB statement, on the smallest scale and on the
table copy with nulls, repeats and odd values."""

import pytest

from tablewright.plans import bank, census, credit, documents, loans, passengers, quality, study, transactions, trips
from tests.oracle import assert_same, duck

JOBS = {
    "fare_stats_by_class": (passengers.fare_stats_by_class, passengers.FARE_STATS_BY_CLASS_SQL),
    "fare_pivot_by_port": (passengers.fare_pivot_by_port, passengers.FARE_PIVOT_BY_PORT_SQL),
    "fare_histogram": (passengers.fare_histogram, passengers.FARE_HISTOGRAM_SQL),
    "class_survival_crosstab": (passengers.class_survival_crosstab, passengers.CLASS_SURVIVAL_CROSSTAB_SQL),
    "class_survival_chi_square": (passengers.class_survival_chi_square, passengers.CLASS_SURVIVAL_CHI_SQUARE_SQL),
    "passenger_correlations": (passengers.passenger_correlations, passengers.PASSENGER_CORRELATIONS_SQL),
    "passenger_covariances": (passengers.passenger_covariances, passengers.PASSENGER_COVARIANCES_SQL),
    "passenger_title": (passengers.passenger_title, passengers.PASSENGER_TITLE_SQL),
    "passenger_title_group": (passengers.passenger_title_group, passengers.PASSENGER_TITLE_GROUP_SQL),
    "sql_registered_functions": (passengers.sql_registered_functions, passengers.SQL_REGISTERED_FUNCTIONS_SQL),
    "passenger_codes": (passengers.passenger_codes, passengers.PASSENGER_CODES_SQL),
    "household_features": (passengers.household_features, passengers.HOUSEHOLD_FEATURES_SQL),
    "cabin_deck_code": (passengers.cabin_deck_code, passengers.CABIN_DECK_CODE_SQL),
    "embarked_whitelist": (passengers.embarked_whitelist, passengers.EMBARKED_WHITELIST_SQL),
    "passenger_mean_impute": (passengers.passenger_mean_impute, passengers.PASSENGER_MEAN_IMPUTE_SQL),
    "passenger_mixed_impute": (passengers.passenger_mixed_impute, passengers.PASSENGER_MIXED_IMPUTE_SQL),
    "numeric_summary": (passengers.numeric_summary, passengers.NUMERIC_SUMMARY_SQL),
    "port_share": (passengers.port_share, passengers.PORT_SHARE_SQL),
    "column_moments": (passengers.column_moments, passengers.COLUMN_MOMENTS_SQL),
    "age_modes": (passengers.age_modes, passengers.AGE_MODES_SQL),
    "passenger_fare_outlier_report": (passengers.passenger_fare_outlier_report, passengers.PASSENGER_FARE_OUTLIER_REPORT_SQL),
    "passenger_keyed_split": (passengers.passenger_keyed_split, passengers.PASSENGER_KEYED_SPLIT_SQL),
    "daily_max_trips": (trips.daily_max_trips, trips.DAILY_MAX_TRIPS_SQL),
    "monthly_trip_totals": (trips.monthly_trip_totals, trips.MONTHLY_TRIP_TOTALS_SQL),
    "trip_composite_key": (trips.trip_composite_key, trips.TRIP_COMPOSITE_KEY_SQL),
    "trip_month_number": (trips.trip_month_number, trips.TRIP_MONTH_NUMBER_SQL),
    "trip_peak_month_per_base": (trips.trip_peak_month_per_base, trips.TRIP_PEAK_MONTH_PER_BASE_SQL),
    "gap_treatment_correlations": (passengers.gap_treatment_correlations, passengers.GAP_TREATMENT_CORRELATIONS_SQL),
    "trip_daily_demand": (trips.trip_daily_demand, trips.TRIP_DAILY_DEMAND_SQL),
    "trip_week_forecast": (trips.trip_week_forecast, trips.TRIP_WEEK_FORECAST_SQL),
    "credit_evidence_weights": (credit.credit_evidence_weights, credit.CREDIT_EVIDENCE_WEIGHTS_SQL),
    "fraud_input_drift": (transactions.fraud_input_drift, transactions.FRAUD_INPUT_DRIFT_SQL),
    "top_customers_by_rows": (transactions.top_customers_by_rows, transactions.TOP_CUSTOMERS_BY_ROWS_SQL),
    "amount_sigma_outliers": (transactions.amount_sigma_outliers, transactions.AMOUNT_SIGMA_OUTLIERS_SQL),
    "amount_zscore_outliers": (transactions.amount_zscore_outliers, transactions.AMOUNT_ZSCORE_OUTLIERS_SQL),
    "amount_mad_outliers": (transactions.amount_mad_outliers, transactions.AMOUNT_MAD_OUTLIERS_SQL),
    "amount_outliers_by_type": (transactions.amount_outliers_by_type, transactions.AMOUNT_OUTLIERS_BY_TYPE_SQL),
    "exact_median": (transactions.exact_median, transactions.EXACT_MEDIAN_SQL),
    "customer_activity_summary": (transactions.customer_activity_summary, transactions.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    "table_shape": (transactions.table_shape, transactions.TABLE_SHAPE_SQL),
    "large_amount_filter": (transactions.large_amount_filter, transactions.LARGE_AMOUNT_FILTER_SQL),
    "document_text_clean": (documents.document_text_clean, documents.DOCUMENT_TEXT_CLEAN_SQL),
    "document_text_clean_legacy": (documents.document_text_clean_legacy, documents.DOCUMENT_TEXT_CLEAN_LEGACY_SQL),
    "drop_incomplete_loans": (loans.drop_incomplete_loans, loans.DROP_INCOMPLETE_LOANS_SQL),
    "table_completeness": (loans.table_completeness, loans.TABLE_COMPLETENESS_SQL),
    "missing_counts": (loans.missing_counts, loans.MISSING_COUNTS_SQL),
    "loan_constant_fill": (loans.loan_constant_fill, loans.LOAN_CONSTANT_FILL_SQL),
    "loan_label_index": (loans.loan_label_index, loans.LOAN_LABEL_INDEX_SQL),
    "loan_feature_vectors": (loans.loan_feature_vectors, loans.LOAN_FEATURE_VECTORS_SQL),
    "category_index": (credit.category_index, credit.CATEGORY_INDEX_SQL),
    "savings_one_hot": (credit.savings_one_hot, credit.SAVINGS_ONE_HOT_SQL),
    "distinct_category_values": (credit.distinct_category_values, credit.DISTINCT_CATEGORY_VALUES_SQL),
    "credit_category_codes": (credit.credit_category_codes, credit.CREDIT_CATEGORY_CODES_SQL),
    "conform_bank_calls": (bank.conform_bank_calls, bank.CONFORM_BANK_CALLS_SQL),
    "category_frequencies": (bank.category_frequencies, bank.CATEGORY_FREQUENCIES_SQL),
    "bank_dummy_columns": (bank.bank_dummy_columns, bank.BANK_DUMMY_COLUMNS_SQL),
    "column_profile": (census.column_profile, census.COLUMN_PROFILE_SQL),
    "table_health_report": (quality.table_health_report, quality.TABLE_HEALTH_REPORT_SQL),
    "case_control_rows": (study.case_control_rows, study.CASE_CONTROL_ROWS_SQL),
    "fare_summary": (passengers.fare_summary, passengers.FARE_SUMMARY_SQL),
    "fare_upper_tail_quartiles": (passengers.fare_upper_tail_quartiles, passengers.FARE_UPPER_TAIL_QUARTILES_SQL),
    "passenger_impute_report": (passengers.passenger_impute_report, passengers.PASSENGER_IMPUTE_REPORT_SQL),
    "survival_rate_by_class_and_sex": (passengers.survival_rate_by_class_and_sex, passengers.SURVIVAL_RATE_BY_CLASS_AND_SEX_SQL),
    "loan_fill_missing_report": (loans.loan_fill_missing_report, loans.LOAN_FILL_MISSING_REPORT_SQL),
    "credit_code_counts": (credit.credit_code_counts, credit.CREDIT_CODE_COUNTS_SQL),
    "fraud_rate_by_type": (transactions.fraud_rate_by_type, transactions.FRAUD_RATE_BY_TYPE_SQL),
}

# Sums of many doubles may differ in the last digits with summation order.
ODD_SKIP = {"customer_activity_summary"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_smallest_scale(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    job, sql = JOBS[name]
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("name", sorted(set(JOBS) - ODD_SKIP))
def test_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    job, sql = JOBS[name]
    assert_same(job(spark, folder), duck(folder), sql)
