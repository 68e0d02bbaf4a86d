import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_token_ids(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    done = corpus_pipeline.run(spark, folder)
    assert done.columns[-1] == "token_ids" and 0 < done.count() < before
