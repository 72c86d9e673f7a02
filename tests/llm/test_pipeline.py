"""The chained stages on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_folder


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = data_folder("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows.count(), stage(spark, rows, folder)
        assert rows.columns == documents.columns
        assert 0 < rows.count() <= before * (2 if name == "mixing" else 1)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= documents.count()
