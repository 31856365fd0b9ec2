"""Stages of the corpus pipeline: ``stage(spark, docs, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import without_contaminated
from tablewright.llm.language import language_samples, with_language
from tablewright.llm.mixing import mixed_documents
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.quality import quality_scores
from tablewright.sources.tables import read_table


MIN_QUALITY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told; the languages are those of the ``lang`` column."""
    column = _free_name(docs, "language")
    found = with_language(docs, language_samples(docs), column=column)
    return found.where(~F.col(column)["rejected"]).select(*_columns(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a fair chance of good quality, learned from the ``labels`` table."""
    scores = quality_scores(docs, read_table(spark, folder, "labels"), F.lit(False))
    poor = scores.where(F.col("score") < MIN_QUALITY).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(poor["id"]) & (F.xxhash64(docs["text"]) == poor["text_hash"])
    return docs.join(poor, same, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id and its text, one stays."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    text = _free_name(docs, "text_hash")
    kept = docs.join(dropped, "doc_id", "left_anti").withColumn(text, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", text]).select(*_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of the ``benchmark`` table."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed by source, small sources repeated up to three times."""
    return mixed_documents(docs, from_files=_has_files(docs))


def _has_files(docs: DataFrame) -> bool:
    """Whether the rows of ``docs`` still have places in files, as those that a stage wrote do."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]
