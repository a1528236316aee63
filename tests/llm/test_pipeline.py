"""The corpus pipeline over the smallest delivered tables."""

import os

import corpus_pipeline


def test_stages_hand_on_documents_and_the_last_packs_them(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, documents.limit(0), folder)
        assert result.columns == documents.columns and result.count() == 0, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
