"""Capped members, row batches, saved preparation, and files read by position."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from gleaner.functions.features import feature_value
from gleaner.operators import pseudolabel
from gleaner.operators.sampling import smallest_k_bounds, within_bound
from gleaner.plans import labeling, models
from gleaner.plans.stages import PseudoLabeler
from tests.brute import fit_members, gaussian_logpdf, h, normal_label


def test_smallest_rows_of_every_group(spark):
    """Hashes that repeat often, so that ids decide."""
    rows = spark.range(5000).selectExpr("id", "id % 4 AS g", "(id * 7919) % 300 * 1000 AS h").unionByName(
        spark.createDataFrame([(9001, 9, 5), (9002, None, 1)], "id long, g long, h long")
    )
    bounds = smallest_k_bounds(rows, F.col("g"), F.col("h"), F.col("id"), [1, 37, 1250, 4000])
    data = rows.where("g IS NOT NULL").collect()
    for (group, k), bound in bounds.items():
        got = {r.id for r in rows.where((F.col("g") == group) & within_bound(F.col("h"), F.col("id"), bound)).collect()}
        assert got == {i for _, i in sorted((r.h, r.id) for r in data if r.g == group)[:k]}
    assert len(bounds) == 20


def test_votes_of_small_members(spark, small_dir):
    points = spark.read.parquet(f"{small_dir}/points.parquet")
    table = points.select("point_id", "label", *[feature_value(f).alias(f) for f in models.POINT_FEATURES]).toPandas()
    x, labels, ids = table[models.POINT_FEATURES].to_numpy(), normal_label(table["label"]), table["point_id"].to_numpy()
    share = 100 * (labels == 1).sum() / (labels >= 0).sum()
    votes = {}
    for size in (0, 50):
        used = np.zeros(len(ids), dtype=bool)
        for member in range(5):
            shard = sorted((h("shard", i), i, at) for at, i in enumerate(ids) if labels[at] != 1 and h("shard", i) % 5 == member)
            used[[at for _, _, at in shard[: size or None]]] = True
        members = fit_members(x[used], labels[used], ids[used], shared=False)
        scores = np.stack([gaussian_logpdf(x[labels == -1], *m) for m in members], axis=1)
        low, high = np.percentile(scores, share, axis=0), np.percentile(scores, 100 - share, axis=0)
        votes[size] = used.sum(), (scores < low).all(axis=1), (scores > high).all(axis=1)
    sizes, models.MEMBER_SIZES = models.MEMBER_SIZES, (50, 10_000, 0)
    try:
        got = {r.max_rows: tuple(r)[1:] for r in models.member_size_study_job(spark, small_dir).collect()}
    finally:
        models.MEMBER_SIZES = sizes
    n, low, high = votes[50]
    assert got[50] == (n, low.sum(), high.sum(), (low & votes[0][1]).sum(), (high & votes[0][2]).sum())
    assert got[10_000] == got[0]


def test_labelling_as_a_pipeline_stage(spark, small_dir, tmp_path):
    """The stage labels as the label-only run does, before saving and after loading."""
    points = spark.read.parquet(f"{small_dir}/points.parquet")
    stage = PseudoLabeler(featureCols=models.POINT_FEATURES, idCol="point_id")
    stage.save(str(tmp_path / "stage"))
    model = Pipeline(stages=[PseudoLabeler.load(str(tmp_path / "stage"))]).fit(points)
    model.save(str(tmp_path / "model"))
    want = {(r.point_id, r.label) for r in labeling.label_rows(
        labeling.point_rows(points), hash_id=F.col("point_id"), keep_cols=["point_id"], features=models.POINT_FEATURES
    ).labelled.collect()}
    for each in (model, PipelineModel.load(str(tmp_path / "model"))):
        got = each.transform(points).where("pseudo_label IS NOT NULL").select("point_id", "pseudo_label").collect()
        assert {tuple(r) for r in got} == want


def test_member_sizes_are_fitted_and_scored_once_each(spark, small_dir, monkeypatch):
    cached = []

    def votes(scored, *args, **kwargs):
        cached.append(scored.is_cached)
        return pseudolabel.votes(scored, *args, **kwargs)

    monkeypatch.setattr(models, "votes", votes)
    whole = {r.max_rows: r for r in models.member_size_study_job(spark, small_dir).collect()}[0]
    assert cached == [True] * len(models.MEMBER_SIZES)
    assert (whole.same_positives, whole.same_negatives) == (whole.pseudo_positives, whole.pseudo_negatives)
