import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), name)
        assert docs.columns == columns and 0.7 * left < docs.count() <= left
        left = docs.count()
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001)
    assert mixed.columns == columns
    assert corpus_pipeline.write_tokens(spark, mixed, sf0001).count() == mixed.count()
