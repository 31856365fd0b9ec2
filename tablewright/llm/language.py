"""Language identification by compression.

Every language gets a zstandard dictionary of raw text. A text is encoded with
each of them, and the language whose dictionary gives the smallest output is the
prediction. Texts are encoded in short blocks, so that the dictionary matters to
the end of a long text as much as to its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tablewright.llm.tokens import text_bytes

UNKNOWN = "und"
UNKNOWN_ROW = (UNKNOWN, 0.0, True)
BLOCK = 2048  # bytes encoded at a time
LEVEL = 5  # zstandard's effort


def language_samples(labelled: DataFrame, snippets: int = 256, length: int = 400) -> dict[str, bytes]:
    """Raw dictionary content per ``lang``: up to ``snippets`` excerpts of ``length``
    characters, one from each of as many hash classes of the texts. Where an excerpt
    begins follows from the text's hash and length, so that shared openings such as
    headers and licences do not fill the dictionaries.

    Rows with null ``lang`` or ``text`` are ignored. Every row can be drawn, the
    result is bounded by languages * snippets * length.
    """
    order = F.xxhash64("text")
    places = F.greatest(F.length("text") - length + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(order), places) + 1).cast("int")
    drawn = (
        labelled.where("lang is not null and text is not null")
        .groupBy("lang", F.pmod(order, F.lit(snippets)).alias("part"))
        .agg(F.min_by(F.lower(F.substring("text", start, F.lit(length))), order).alias("excerpt"))
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.collect()):
        samples.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(excerpts).encode() for lang, excerpts in samples.items()}


def with_language(
    docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.005, column: str = "language"
) -> DataFrame:
    """``docs`` with a struct column, ``language`` unless named otherwise:

    - ``lang``: the predicted language; ``und`` for null, for texts without a letter, or without any samples,
    - ``score``: 0 to 1, the weight of the best language if each byte of output saved counts double,
    - ``rejected``: whether the language is unknown or the second best needs less than
      ``min_margin`` more output.

    Equal sizes go to the language that comes first by name and are rejected. An
    existing column of this name is replaced.
    """
    text = F.col("text")
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    names = [c for c in docs.columns if c != column]
    rows = docs.select(F.struct(*[f"`{c}`" for c in names]).alias("doc"), F.when(letters, F.lower(text)).alias("text"))
    language = StructType().add("lang", StringType()).add("score", DoubleType()).add("rejected", BooleanType())
    encode = partial(_encode, samples=sorted(samples.items()), min_margin=min_margin)
    found = rows.mapInArrow(encode, StructType([rows.schema["doc"]]).add("language", language))
    return found.select("doc.*", F.col("language").alias(column))


def _encode(
    batches: Iterator[pa.RecordBatch], samples: list[tuple[str, bytes]], min_margin: float
) -> Iterator[pa.RecordBatch]:
    fields = pa.struct({"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})
    names, encoders = [lang for lang, _ in samples], []
    for _, sample in samples:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK, dict_size=len(sample), write_content_size=0, write_dict_id=0
        )
        content.precompute_compress(compression_params=options)
        encoders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=options))
    for batch in batches:
        texts = batch.column("text")
        found = [_predict(text_bytes(t), names, encoders, min_margin) if t.is_valid and names else UNKNOWN_ROW for t in texts]
        language = pa.array([dict(zip(fields.names, f, strict=True)) for f in found], fields)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), language], names=["doc", "language"])


def _predict(text: bytes, names: list[str], encoders: list, min_margin: float) -> tuple[str, float, bool]:
    blocks = [text[k : k + BLOCK] for k in range(0, len(text), BLOCK)]
    sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in encoders])
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -1000.0)).sum()
    return names[best], float(score), bool(len(others) and others.min() < (1 + min_margin) * sizes[best])
