"""The corpus pipeline over small landed tables."""

import os

import pytest

import corpus_pipeline
from tidepool.llm.tables import landed


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pipeline_keeps_columns_and_ends_with_ids(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = landed(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        docs = kept
    tokens = corpus_pipeline.run(spark, data_dir)
    assert 0 < tokens.count() < landed(spark, data_dir, "documents").count()
    assert tokens.where("NOT restored").isEmpty()
