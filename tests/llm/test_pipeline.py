import corpus_pipeline

from promolens.llm.common import table


def test_stages_keep_the_columns_and_clean_documents(spark, odd_root, small_root):
    for root in (small_root, odd_root):
        docs = table(spark, root, "documents")
        mixed = corpus_pipeline.run(spark, root)
        assert mixed.columns == [*docs.columns, "copy"]
        assert mixed.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert mixed.count() > 0
