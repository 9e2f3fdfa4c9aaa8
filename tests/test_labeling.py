import numpy as np
import pandas as pd

from gleaner.plans import labeling
from tests import brute

FEATURES = [f"f{i:02d}" for i in range(1, 11)]


def _points(path):
    pdf = pd.read_parquet(f"{path}/points.parquet")
    x = pdf[FEATURES].astype(float).to_numpy()
    x = np.where(np.isnan(x), 0.0, x)
    labels = brute.normal_label(pdf["label"].tolist())
    return pdf["point_id"].to_numpy(), x, labels


def test_label_table_job_matches_brute_force(spark, sf_dir):
    ids, x, labels = _points(sf_dir)
    expected = sorted(brute.label_table(x, labels, ids))
    got = sorted(
        (r.point_id, r.label, r.alpha, r.is_pseudolabel)
        for r in labeling.label_table_job(spark, sf_dir).collect()
    )
    assert got == expected


def test_label_table_job_on_odd_rows(spark, odd_dir):
    ids, x, labels = _points(odd_dir)
    expected = sorted(brute.label_table(x, labels, ids))
    got = sorted(
        (r.point_id, r.label, r.alpha, r.is_pseudolabel)
        for r in labeling.label_table_job(spark, odd_dir).collect()
    )
    assert got == expected


def test_majority_label_table_job(spark, small_dir):
    ids, x, labels = _points(small_dir)
    expected = sorted(brute.label_table(x, labels, ids, voting="majority", alpha_negative=0.5))
    got = sorted(
        (r.point_id, r.label, r.alpha, r.is_pseudolabel)
        for r in labeling.majority_label_table_job(spark, small_dir).collect()
    )
    assert got == expected
    unanimous = {
        (r.point_id, r.label)
        for r in labeling.label_table_job(spark, small_dir).collect()
    }
    assert unanimous <= {(r[0], r[1]) for r in got}


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    pts = labeling.point_rows(spark.read.parquet(f"{small_dir}/points.parquet"))
    results = []
    for parts in (1, 7, 23):
        run = labeling.label_rows(
            pts.repartition(parts), hash_id=F.col("point_id"), keep_cols=["point_id"], features=FEATURES
        )
        results.append(sorted(tuple(r) for r in run.labelled.collect()))
    assert results[0] == results[1] == results[2]


def test_ground_truth_is_never_relabelled(spark, small_dir):
    ids, x, labels = _points(small_dir)
    truth = {i: l for i, l in zip(ids, labels) if l in (0, 1)}
    for r in labeling.label_table_job(spark, small_dir).collect():
        if r.point_id in truth:
            assert r.is_pseudolabel == 0 and r.label == truth[r.point_id]


def test_pooled_label_table_job_matches_brute_force(spark, small_dir):
    ids, x, labels = _points(small_dir)
    expected = sorted(brute.label_table(x, labels, ids, shared=False))
    got = sorted(
        (r.point_id, r.label, r.alpha, r.is_pseudolabel)
        for r in labeling.pooled_label_table_job(spark, small_dir).collect()
    )
    assert got == expected
