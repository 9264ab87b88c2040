import numpy as np

import corpus_pipeline
from cohortlake.llm.storage import saved


def test_stages_keep_columns_and_only_shrink(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, small), "test")
        assert docs.columns == columns
        assert 0.7 * rows < docs.count() <= rows
        rows = docs.count()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.pack_sequences(spark, docs, small).collect()
    assert {i for s in packed for i in s.doc_ids} == ids
    assert sum(np.frombuffer(s.ids, "<u4").size == 2048 for s in packed) >= len(packed) - 1


def test_odd_documents(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 100 and packed.columns == ["sequence_id", "length", "doc_ids", "ids"]
