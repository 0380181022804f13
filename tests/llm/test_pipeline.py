"""The corpus pipeline on rows whose ids are missing or repeated."""

import random

import corpus_pipeline
from reviewlens.sources.storage import written


def test_one_row_of_each_group_stays(spark, tmp_folder):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    x, y, z = (" ".join(rng.choices(vocabulary, k=200)) for _ in range(3))
    near = f"{x} more"
    rows = [(None, x), (None, x), (None, near), (5, y), (5, y), (7, y), (7, z), (8, z[:-1]), (9, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], schema).write.parquet(
        f"{tmp_folder}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    documents = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        documents = written(stage(spark, documents, tmp_folder), "pipeline-test")
    kept = sorted(((r["doc_id"] or 0, r["text"]) for r in documents.collect()))
    assert kept == sorted([(0, x), (7, y), (7, z)])
