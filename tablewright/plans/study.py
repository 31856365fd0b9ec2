"""Case-control study lines: parse raw text into typed rows and fit a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import features, models
from tablewright.ml.evaluation import positive_probability
from tablewright.operators.cleaning import drop_sentinel_rows, parse_numeric
from tablewright.sources.tables import read_table
from tablewright.sources.text import parse_delimited_lines

FIELDS = ["STR", "OBS", "AGMT", "FNDX", "HIGD", "DEG", "CHK", "AGP1", "AGMN", "NLV", "LIV", "WT", "AGLP", "MST"]
LABEL = "FNDX"


def case_control_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the lines with 14 numeric fields; headers and gaps drop out."""
    lines = read_table(spark, folder, "study_lines")
    return parse_delimited_lines(lines, "line", FIELDS, keep=["line_no"])


#: Session setting that names the folder of the case-control model.
MODEL_SETTING = "spark.tablewright.caseControlModel"


def case_control_model(spark: SparkSession, folder: str, path: str | None = None, overwrite: bool = False):
    """Unpenalised logistic regression of FNDX on the other fields, saved with its assembler to
    ``path``, else where MODEL_SETTING says, else to a fresh shared folder."""
    rows = case_control_rows(spark, folder)
    predictors = [f for f in FIELDS if f != LABEL]
    unit = models.pipeline(features.assembler(predictors), models.logistic(labelCol=LABEL))
    model = unit.fit(rows)
    path = path or models.target_folder(spark, MODEL_SETTING, "case-control-model")
    models.save_model(model, path, overwrite=overwrite)
    return model, path


def case_control_model_training(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Coefficients (and intercept) of the saved FNDX model fitted on the clean study rows."""
    model, _ = case_control_model(spark, folder, path)
    return models.coefficients(spark, model.stages[-1], [f for f in FIELDS if f != LABEL])


def case_control_scores(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Probability of FNDX = 1 for every clean study row, by a saved model."""
    model = models.load_pipeline(model_path or models.saved_folder(spark, MODEL_SETTING, "case-control"))
    return model.transform(case_control_rows(spark, folder)).select("line_no", positive_probability("probability").alias("score"))


GAP = -1.0  # stands for unusable fields; study fields are never negative


def case_control_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per study field: the data lines of 14 fields, those without a usable number in this field, and those without any gap."""
    fields = F.split("line", ",", -1)
    whole = read_table(spark, folder, "study_lines").select(fields.alias("fields")).where(F.size("fields") == len(FIELDS))
    text = whole.select(*[F.col("fields")[i].alias(name) for i, name in enumerate(FIELDS)]).where(F.trim(FIELDS[0]) != FIELDS[0])
    numbers = parse_numeric(text, FIELDS, sentinel=GAP)
    complete = drop_sentinel_rows(numbers, FIELDS, sentinel=GAP).agg(F.count("*").alias("complete"))
    gaps = [F.struct(F.lit(f).alias("field"), F.count("*").alias("lines"), F.count_if(F.col(f) == GAP).alias("gaps")) for f in FIELDS]
    return numbers.agg(F.array(*gaps).alias("r")).select(F.inline("r")).crossJoin(F.broadcast(complete))  # one row


# DuckDB statement of the line parser, over the raw tables as views.
_FIELD = "regexp_replace(f[{i}], '^\\s+|\\s+$', '', 'g')"
CASE_CONTROL_ROWS_SQL = (
    "WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM study_lines), "
    "p AS (SELECT line_no, len(f) AS n, "
    + ", ".join(
        f"CASE WHEN regexp_full_match({_FIELD.format(i=i + 1)}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN {_FIELD.format(i=i + 1)}::DOUBLE END AS {name}"
        for i, name in enumerate(FIELDS)
    )
    + " FROM s) SELECT line_no, " + ", ".join(FIELDS) + " FROM p WHERE n = 14 AND "
    + " AND ".join(f"{name} IS NOT NULL" for name in FIELDS)
)
