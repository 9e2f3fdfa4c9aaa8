"""Quality scores on documents that training has not seen."""

import zlib

import numpy as np

from gleaner.llm import quality


def test_held_out_documents(spark, data_root):
    scores = quality.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 500 and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    good = np.array([r.score for r in rows if r.quality])
    bad = np.array([r.score for r in rows if not r.quality])
    ranked = np.searchsorted(np.sort(bad), good).mean() / len(bad)
    assert ranked > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_scores_are_the_softmax_of_average_vectors():
    texts = ["plain words in a line " * 5, "### !!! $$$ %%% " * 4, "one", "", "é" * 50, "the the the"]
    samples = [(*quality.shares(text), i % 2) for i, text in enumerate(texts)]
    vectors, layer = quality.learn(samples, epochs=3)
    model = quality.train(samples, epochs=3)
    for text in texts:
        average = np.mean([vectors[kind].mean(axis=0) for kind in quality.features(text)], axis=0)
        odds = np.exp(average @ layer)
        assert abs(model.score(text) - odds[1] / odds.sum()) < 1e-5


def test_every_document_has_a_score(spark, small_dir):
    got = quality.document_quality(spark, small_dir)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= quality.KEEP_SCORE) for r in rows)


def test_odd_rows_and_labels(spark):
    good, bad = "plain words in a line ", "### !!! $$$ %%% "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 5)) for i in range(60)] + [(None, good), (70, None), (71, ""), (1, good), (72, "a"), (73, bad * 20_000)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, label int")
    labels = [(i, i % 2) for i in range(60)] + [(None, 1), (70, None), (3, 1), (3, 0), (99, 1)]
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = quality.score_quality(docs, model).collect()
    assert len(got) == len(rows)
    of = {r.doc_id: r.quality_score for r in got}
    assert of[5] > 0.5 > of[6] and of[73] < 0.5 and of[70] == of[71] and 0 < of[71] < 1
    none = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality_score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0
