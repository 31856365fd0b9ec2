"""Embedding vectors: slot selection and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.features import slice_and_scale
from tablewright.sources.tables import read_table

SLOTS = list(range(8))


def embedding_slice_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Slots 0-7 of each embedding, centred and scaled to unit sample deviation."""
    df = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return slice_and_scale(df, "embedding", SLOTS).select("vec_id", "scaled")
