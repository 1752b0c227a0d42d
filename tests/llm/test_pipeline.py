"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from docfold.session import materialize


def test_stages_keep_columns_and_only_drop_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == columns, name
        left = [r[0] for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and set(left) <= ids, name
        assert len(left) == len(ids) if name == "line dedup" else left, name
        ids = set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == ids
