"""From raw documents to a training mix, stage by stage.

Each stage gets the documents that its predecessor kept, takes
``(spark, docs, folder)`` and returns a DataFrame; between stages the documents
are written as Parquet and read again, so a stage can be rerun on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import stages
from tablewright.llm.stored import stored
from tablewright.sources.tables import read_table

STAGES = [
    ("language", stages.keep_known_languages),
    ("quality", stages.keep_good_quality),
    ("near duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
