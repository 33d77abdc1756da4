"""The corpus pipeline end to end."""

import corpus_pipeline


def test_stages_keep_the_columns_and_narrow_the_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    seen = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids <= seen and len(ids) > 0.5 * len(seen)
        docs, seen = kept, ids
    assert {r.doc_id for r in corpus_pipeline.run(spark, odd).select("doc_id").collect()} == seen


def test_empty_documents_table(spark, odd, scratch_dir):
    spark.read.parquet(f"{odd}/documents.parquet").limit(0).write.parquet(f"{scratch_dir}/tables/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/tables").count() == 0
