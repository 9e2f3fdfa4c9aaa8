"""Physical-plan checks: filters reach the scan, reads are pruned, the
labelling plan stays on the JVM, and top-k limits each partition."""

import numpy as np

from gleaner.functions.features import feature_value
from gleaner.functions.labels import int_label
from gleaner.operators import profile, transform
from gleaner.operators.mixture import Component, GaussianEnsemble
from gleaner.operators.pseudolabel import with_scores

FEATURES = [f"f{i:02d}" for i in range(1, 11)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_predicates_are_pushed_to_the_scan(spark, small_dir):
    obs = spark.read.parquet(f"{small_dir}/observations.parquet")
    kept = transform.where_all(obs, ["amount > 100", "item_count IS NOT NULL"]).select("obs_id")
    text = plan(kept)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,100.00), IsNotNull(item_count)]" in text
    assert "ReadSchema: struct<obs_id:bigint,amount:decimal(18,2),item_count:bigint>" in text


def test_scoring_stays_in_generated_code(spark, small_dir):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(10, 10))
    ens = GaussianEnsemble(FEATURES, [[Component(1.0, np.full(10, 0.5), a @ a.T + np.eye(10))] for _ in range(5)])
    pts = spark.read.parquet(f"{small_dir}/points.parquet")
    rows = pts.select("point_id", int_label("label").alias("label"), *[feature_value(f).alias(f) for f in FEATURES])
    text = plan(with_scores(rows, ens, FEATURES))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_wide_features_use_one_arrow_udf(spark):
    d = 20
    names = [f"c{i}" for i in range(d)]
    ens = GaussianEnsemble(names, [[Component(1.0, np.zeros(d), np.eye(d))] for _ in range(3)])
    df = spark.createDataFrame([tuple(float(i + j) for j in range(d)) for i in range(5)], ", ".join(f"{n} double" for n in names))
    scored = with_scores(df, ens, names)
    assert "ArrowEvalPython" in plan(scored)
    got = np.array([[r[f"score_{m}"] for m in range(3)] for r in scored.collect()])
    x = np.array([[float(i + j) for j in range(d)] for i in range(5)])
    np.testing.assert_allclose(got, ens.score_numpy(x), rtol=1e-12)


def test_top_k_limits_each_partition_before_the_shuffle(spark, small_dir):
    obs = spark.read.parquet(f"{small_dir}/observations.parquet")
    text = plan(profile.top_k_vocabulary(obs, ["device"], 5))
    assert "WindowGroupLimit" in text
