"""The five stages over given and odd documents."""

from __future__ import annotations

import corpus_pipeline
from keelson.llm import jobs
from tests.llm.corpus import empty_documents, odd_documents, save


def test_stages_keep_the_columns_and_good_documents(spark, small_dir):
    docs = given = jobs.table(spark, small_dir, "documents")
    quality = {r.doc_id: r.quality for r in jobs.table(spark, small_dir, "labels").collect()}
    long_enough = {r.doc_id for r in given.collect() if len(r.text.split()) >= 50}
    good = {doc_id for doc_id in long_enough if quality.get(doc_id) == 1}
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == given.columns
        kept = {r.doc_id for r in docs.collect()}
        assert len(good - kept) <= 0.02 * len(good)
    bad = {doc_id for doc_id in long_enough if quality.get(doc_id) == 0}
    assert len(bad & kept) <= 0.1 * len(bad)


def test_whole_pipeline(spark, tiny_dir, tmp_path):
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0
    labels = jobs.table(spark, tiny_dir, "labels")
    for docs, name in ((odd_documents(spark), "odd"), (empty_documents(spark), "none")):
        save(labels, save(docs, tmp_path / name), "labels")
        corpus_pipeline.run(spark, str(tmp_path / name)).count()
