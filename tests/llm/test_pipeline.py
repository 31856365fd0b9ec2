"""The corpus pipeline over the smallest tables."""

import corpus_pipeline
from tablewright.llm.stored import stored


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, names = docs.columns, [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "quality", "near duplicates", "decontamination", "mixing"]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name != "mixing":
            assert 0.5 * before.count() < docs.count() <= before.count()
    assert stage(spark, docs.limit(0), folder).count() == 0
