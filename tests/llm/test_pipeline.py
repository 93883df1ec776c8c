import glob

import corpus_pipeline


def test_only_the_result_is_left(spark, small):
    folders = lambda: set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/playlake-corpus-*/*"))
    before = folders()
    out = corpus_pipeline.run(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert [f.rsplit("/", 1)[1] for f in folders() - before] == [corpus_pipeline.STAGES[-1][0]]
    assert set(docs.columns) < set(out.columns)
    assert 0 < out.select("doc_id").distinct().count() < docs.count() == docs.select("doc_id").distinct().count()
