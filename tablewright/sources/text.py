"""Delimited text: parse raw lines, read CSV folders, write predictions as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.derive import strip_ws

# A field holds a value when, stripped of surrounding white space, it is a
# decimal numeral: optional minus, digits, optionally a dot and more digits.
NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_delimited_lines(
    lines: DataFrame, column: str, names: Sequence[str], sep: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Split text lines on ``sep`` only and keep those with exactly len(names)
    numeric fields, typed as doubles. Lines with a missing or malformed field
    (including repeated header lines) are dropped.

    Each line is split once and all fields are parsed by one ``transform``, so
    the work per line stays linear in its length even where the filter is
    evaluated apart from the projection.
    """
    def parse(field: Column) -> Column:
        text = strip_ws(field)
        return F.when(text.rlike(NUMERAL), text.try_cast("double"))

    values = F.transform(F.split(F.col(column), sep, -1), parse)
    parsed = lines.select(*keep, values.alias("_values"))
    complete = (F.size("_values") == len(names)) & F.forall("_values", lambda x: x.isNotNull())
    return parsed.where(complete).select(*keep, *[F.col("_values")[i].alias(n) for i, n in enumerate(names)])


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """CSV with a header, types inferred from the text (an extra pass over the data).

    ``multi_line`` reads quoted fields that hold line breaks; a file is then one task."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, multiLine=multi_line)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """CSV read against a declared schema (no inference pass); empty fields read as null.

    ``multi_line`` reads quoted fields that hold line breaks; a file is then one task."""
    return spark.read.schema(schema).csv(path, sep=sep, header=header, multiLine=multi_line)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> str:
    """Write delimited text, keeping surrounding spaces; vector columns, which
    text cannot hold, are left out. An existing folder is an error. Fields with
    line breaks are quoted: read them back with ``multi_line``."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)]
    writer = (
        df.select(*[F.col(f"`{c}`") for c in keep])
        .write.option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    writer.mode("errorifexists").csv(path)
    return path


def read_delimited_text(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Read text files line by line and keep the lines with exactly len(names)
    numeric fields, typed as doubles (see :func:`parse_delimited_lines`)."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_delimited_lines(lines, "line", names, sep)
