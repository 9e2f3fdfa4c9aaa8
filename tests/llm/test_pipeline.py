"""Every stage of the corpus pipeline on real tables and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from gleaner.llm import quality


def test_stages_act_on_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2] > 0
    final = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in final.collect()} == {r.doc_id for r in docs.collect()}


def test_odd_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(quality, "EPOCHS", 1)
    text = " ".join(f"word{i}" for i in range(60))
    # Made-up rows: nulls, repeats, copies, an empty text, a column named like the decision.
    rows = [(1, text, True), (1, text, True), (2, text.replace(" ", "\n"), True), (3, text + " more", None), (None, text, True), (5, None, True), (6, "", None)]
    extra = ["meta.lang", "_id", "_score", "score", "id", "row", "number", "digest"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean").select("*", *[F.lit(c).alias(c) for c in extra])
    for (name, stage), want in zip(corpus_pipeline.STAGES, [None, [None, 1, 3, 5], [None, 1, 5, 6], None]):
        got = stage(spark, docs, small_dir)
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
        if want:
            assert sorted((r.doc_id for r in got.collect()), key=lambda i: i or 0) == want, name
            assert got.columns == docs.columns and got.where(" AND ".join(f"`{c}` = '{c}'" for c in extra)).count() == got.count()
        else:
            got.collect()


def test_different_texts_with_one_id(spark, small_dir):
    # Made-up rows: two texts under id 1, one of them repeated, and copies of both under larger ids.
    first, second = (" ".join(f"{word}{i}" for i in range(60)) for word in ("one", "two"))
    rows = [(1, first), (1, second), (1, second.replace(" ", "  ")), (2, first), (3, second), (4, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        got = sorted((r.doc_id, " ".join(r.text.split())) for r in stage(spark, docs, small_dir).collect())
        assert got == [(1, first), (1, second), (4, "other")], name
