"""The pipeline keeps clean documents, applies each stage and packs all that is left."""

from __future__ import annotations

import corpus_pipeline
from marketlane.llm.common import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_over_the_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"test-{name}")
        if name == "pack":
            break
        assert docs.columns == COLUMNS
        ids = {row.doc_id for row in docs.select("doc_id").collect()}
        assert ids <= before
        if name == "language":
            assert len(ids) > 0.95 * len(before)
        before = ids
    assert {doc_id for row in docs.collect() for doc_id in row.doc_ids} == before


def test_nulls_and_extra_columns_survive_every_stage(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, None, "en", None, 0), (-2, "", None, "src1", None)], docs.schema)
    docs = docs.unionByName(odd).selectExpr("*", "doc_id AS id", "text AS kept", "1 AS rate")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), f"test-{name}")
    assert docs.count() > 0


def test_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), f"test-{name}")
    assert docs.count() == 0
