"""Named queries and the pipeline over the test tables."""

import os
import zlib

import corpus_pipeline
from martkit.llm import queries


def test_folds_and_predictions(spark, small_dir):
    for query, folds, fold in ((queries.quality_query, 3, 1), (queries.toxicity_query, 5, 0)):
        for r in query(spark, small_dir).collect():
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold)
            assert r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1
    for r in queries.lattice_score_query(spark, small_dir).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.3 * sizes[0]
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}
