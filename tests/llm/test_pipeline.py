"""The corpus pipeline on a small table: every stage works on what the one before kept."""

from __future__ import annotations

import os

import corpus_pipeline

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages(spark, tmp_path):
    docs = spark.read.parquet(f"{ROOT}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, ROOT).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= before
        assert name == "packing" and kept == before or docs.columns == columns
        before = kept
    assert {"sequence_id", "offset", "length"} <= set(docs.columns)
