"""Session SQL functions for the derivation helpers.

They are SQL-bodied temporary functions, so queries written as SQL text use
the same native expressions as the DataFrame API, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.functions.derive import MDY_PATTERN, OTHER_TITLE_GROUP, TITLE_GROUPS


def _title_sql(name: str, sex: str) -> str:
    second = f"get(split({name}, ','), 1)"
    title = f"regexp_replace(substring_index({second}, '.', 1), '^\\\\s+|\\\\s+$', '')"
    sex_clean = f"regexp_replace({sex}, '^\\\\s+|\\\\s+$', '')"
    return f"CASE WHEN {title} = 'Dr' THEN concat({title}, {sex_clean}) ELSE {title} END"


def _group_sql(title: str) -> str:
    cases = " ".join(f"WHEN '{t}' THEN {g}" for t, g in TITLE_GROUPS.items())
    return f"CASE {title} {cases} ELSE {OTHER_TITLE_GROUP} END"


def register_functions(spark: SparkSession) -> list[str]:
    """Register title_of, title_group_of, month_of_mdy and split_base_date for this session."""
    pattern = MDY_PATTERN.replace("\\", "\\\\")
    iso = (
        f"concat_ws('-', regexp_extract(d, '{pattern}', 3), "
        f"lpad(regexp_extract(d, '{pattern}', 1), 2, '0'), "
        f"lpad(regexp_extract(d, '{pattern}', 2), 2, '0'))"
    )
    statements = {
        "title_of": f"CREATE OR REPLACE TEMPORARY FUNCTION title_of(name STRING, sex STRING) "
        f"RETURNS STRING RETURN {_title_sql('name', 'sex')}",
        "title_group_of": f"CREATE OR REPLACE TEMPORARY FUNCTION title_group_of(name STRING, sex STRING) "
        f"RETURNS INT RETURN {_group_sql(_title_sql('name', 'sex'))}",
        "month_of_mdy": f"CREATE OR REPLACE TEMPORARY FUNCTION month_of_mdy(d STRING) RETURNS INT "
        f"RETURN CASE WHEN d RLIKE '{pattern}' THEN month(try_to_date({iso}, 'yyyy-MM-dd')) END",
        "split_base_date": "CREATE OR REPLACE TEMPORARY FUNCTION split_base_date(k STRING) "
        "RETURNS ARRAY<STRING> RETURN split(k, ':')",
    }
    for sql in statements.values():
        spark.sql(sql)
    return list(statements)
