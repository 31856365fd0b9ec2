"""Document text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import clean_text
from tablewright.sources.tables import read_table, spread


def document_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Links, punctuation, numbers and short words removed; whole texts, case kept."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", clean_text(F.col("text")).alias("cleaned"))


def document_text_clean_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same cleaning with punctuation removed first, so links survive as words."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", clean_text(F.col("text"), strip_links=False).alias("cleaned"))


# DuckDB statements of the jobs above, over the raw tables as views.
_CLEAN_STEPS = """
regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  {text}, '[^a-zA-Z0-9]', ' ', 'g'), '\\b[0-9]+\\b', '', 'g'), '\\b[a-zA-Z0-9]{{1,2}}\\b', '', 'g'), '\\s+', ' ', 'g')
"""
DOCUMENT_TEXT_CLEAN_SQL = "SELECT doc_id, {} AS cleaned FROM documents".format(
    _CLEAN_STEPS.format(text="regexp_replace(text, 'https?://\\S*', '', 'g')")
)
DOCUMENT_TEXT_CLEAN_LEGACY_SQL = "SELECT doc_id, {} AS cleaned FROM documents".format(_CLEAN_STEPS.format(text="text"))
