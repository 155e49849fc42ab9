"""The whole chain from documents to token ids, on small made-up tables with odd rows."""

import os

import pytest

import corpus_pipeline
from corpora import documents, odd_rows, prose


@pytest.fixture()
def corpus(spark, scratch):
    def written(rows, labels):
        documents(spark, rows).toDF("doc_id", "text", "source", "size", "kept", "a.b", "mark").write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return written


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of published rank files")
def test_odd_rows_pass_all_stages(spark, corpus):
    rows = [(100 + i, prose(i, 40), f"s{i % 4}") for i in range(60)]
    rows += [(200 + i, prose(i, 40) + " " * i, None) for i in range(20)] + odd_rows()
    labels = [(100 + i, 1, int(i % 6 == 0)) for i in range(60)] + [(None, None, None), (100, None, None)]
    tokens = corpus_pipeline.run(spark, corpus(rows, labels))
    ids = {r["doc_id"] for r in tokens.select("doc_id").collect()}
    assert len(ids) > 30
    assert not ids & set(range(201, 220))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of published rank files")
def test_an_empty_table_stays_empty(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0
