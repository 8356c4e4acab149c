import os

import corpus_pipeline


def test_pipeline_keeps_documents_and_adds_tokens(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    left = corpus_pipeline.run(spark, odd)
    assert left.columns == [*docs.columns, "token_ids", "decoded"]
    assert 0.6 * docs.count() < left.count() < docs.count()
    assert left.where("size(token_ids) = 0").count() == 0
