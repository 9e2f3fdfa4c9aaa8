"""Groups with their own models and percentiles, null among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleaner.operators.percentiles import percentiles, percentiles_per_group
from gleaner.plans import labeling
from tests.brute import label_table
from tests.oracle import rows_of


def test_null_is_a_group_on_every_route(spark):
    rows = spark.range(600).select(F.when(F.col("id") % 3 != 0, "x").alias("g"), F.rand(3).alias("v"))
    rows = rows.unionByName(rows.where("g IS NULL").withColumn("g", F.lit("same"))).cache()
    for limit in (10**9, 10):
        got = {r.g: (r.n, r["values"]) for r in percentiles(rows, ["v"], [0.1, 0.5], ["g"], max_exact_group=limit).collect()}
        assert got[None] == got["same"] and got[None][0] == 200 and len(got) == 3


def test_own_fractions_of_many_groups(spark):
    draw = np.random.default_rng(8)
    data, want = [], {}
    for group in [None, *range(300)]:
        size = 40_000 if group == 7 else int(draw.integers(1, 60))
        values = np.where(draw.random(size) < 0.3, 0.25, draw.random(size))
        fractions = sorted(draw.random(2).tolist()) if group != 9 else [0.0, 1.0]
        data += [(group, float(v)) for v in values]
        want[group] = fractions, np.percentile(values, [100 * f for f in fractions])
    rows = spark.createDataFrame(data, "g long, v double")
    own = spark.createDataFrame([(g, f) for g, (f, _) in want.items()], "g long, fractions array<double>")
    got = {r.g: r["values"] for r in percentiles_per_group(rows, ["v"], own, ["g"]).collect()}
    assert got.keys() == want.keys()
    for group, (_, values) in want.items():
        np.testing.assert_allclose(got[group], values, rtol=1e-12)


def test_each_group_is_labelled_as_if_alone(spark):
    """Invented measurements in four groups, one of them null and one without normal rows."""
    draw = np.random.default_rng(2)
    features, data, want = ["a", "b"], [], []
    for group, size in (("x", 900), (None, 700), ("lacking", 300), ("empty", 3)):
        x = draw.normal(size=(size, 2))
        labels = draw.choice([-1, 0, 1], size=size, p=[0.9, 0.07, 0.03] if group != "lacking" else [0.9, 0, 0.1])
        ids = np.arange(len(data), len(data) + size)
        data += [(int(i), group, float(a), float(b), int(c)) for i, (a, b), c in zip(ids, x, labels)]
        rows = label_table(x, labels, ids) if size > 300 else [(int(i), int(c), 1.0, 0) for i, c in zip(ids, labels) if c >= 0]
        want += [(int(i), group, *rest) for i, *rest in rows]
    frame = spark.createDataFrame(data, "id long, g string, a double, b double, label int")
    run = labeling.label_rows_per_group(
        frame, group_cols=["g"], hash_id=F.col("id"), keep_cols=["id"], features=features, both_classes=True, keep_truth=True
    )
    got = run.labelled.select("id", "g", "label", "alpha", "is_pseudolabel").collect()
    assert rows_of(got) == rows_of(want)
    assert {r.g for r in run.models.where("reason IS NULL").collect()} == {"x", None}
    assert labeling.group_parameters(run.models, ["g"], features).count() == 10
    assert run.scores.is_cached
    run.release()
    assert not run.scores.is_cached


def test_countries_with_their_own_models(spark, sf_dir):
    got = labeling.country_models_job(spark, sf_dir).cache()
    known = spark.read.parquet(f"{sf_dir}/observations.parquet").where("label IN ('anomalous', 'normal')")
    assert got.where("is_pseudolabel = 0").agg(F.sum("copies")).first()[0] == known.count()
    assert got.groupBy("obs_id", "label").count().where("count > 1").count() == 0
    own = {r.country for r in got.where("NOT shared").select("country").distinct().collect()}
    for country in list(own)[:2]:
        # One country alone gives the same rows as among the others.
        rows = labeling.observation_rows(spark.read.parquet(f"{sf_dir}/observations.parquet").where(F.col("country").eqNullSafe(country)))
        run = labeling.label_rows(rows, hash_id=F.col("obs_id"), keep_cols=["obs_id"], features=labeling.OBSERVATION_FEATURES)
        alone = run.labelled.select("obs_id", "label", "is_pseudolabel").distinct().collect()
        among = got.where(F.col("country").eqNullSafe(country)).select("obs_id", "label", "is_pseudolabel").collect()
        assert rows_of(alone) == rows_of(among)
