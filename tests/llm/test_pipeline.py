"""The whole pipeline on all documents of the smallest tables and on an empty table."""

import corpus_pipeline
from pathlytics.llm.tables import keep, read_documents


def test_stages_keep_columns_and_shrink_the_corpus(spark, small_root):
    docs = read_documents(spark, small_root)
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, small_root), "test-stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[3] > counts[0] / 3
    assert docs.where("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0
    packed = corpus_pipeline.packing(spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_documents(spark, small_root):
    docs = read_documents(spark, small_root).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, small_root), "test-stage")
        assert docs.count() == 0
