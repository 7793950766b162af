"""The corpus pipeline from end to end, and its stages on awkward tables."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stages_keep_the_columns(spark, table, workdir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{workdir}/{k}")
        docs, before = spark.read.parquet(f"{workdir}/{k}"), docs
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == first.dtypes and 0 < docs.count() <= before.count()
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
