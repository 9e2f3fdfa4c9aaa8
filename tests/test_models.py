import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gleaner.operators.mixture import Component, GaussianEnsemble
from gleaner.operators.percentiles import percentiles
from gleaner.plans import models
from tests import brute

FEATURES = [f"f{i:02d}" for i in range(1, 11)]


def _saved(path, name):
    mp = pd.read_parquet(f"{path}/mixture_params.parquet")
    mp = mp[mp.model_name == name].sort_values(["member", "component"])
    members = {}
    for r in mp.itertuples():
        members.setdefault(r.member, []).append((r.weight, np.array(r.mean), np.array(r.covariance).reshape(10, 10)))
    return [members[m] for m in sorted(members)]


def _mixture_logpdf(x, comps):
    logs = np.stack([np.log(w) + brute.gaussian_logpdf(x, mu, cov) for w, mu, cov in comps], axis=1)
    top = logs.max(axis=1)
    return top + np.log(np.exp(logs - top[:, None]).sum(axis=1))


def _points(path):
    pdf = pd.read_parquet(f"{path}/points.parquet")
    x = pdf[FEATURES].astype(float).to_numpy()
    x = np.where(np.isnan(x), 0.0, x)
    return pdf, x, brute.normal_label(pdf["label"].tolist())


def test_score_ensemble_matches_numpy(spark, sf_dir):
    pdf, x, _ = _points(sf_dir)
    members = _saved(sf_dir, "double_full")
    got = models.score_ensemble(spark, sf_dir).toPandas().sort_values(["point_id", "member"])
    exp = np.stack([_mixture_logpdf(x, comps) for comps in members], axis=1)
    exp_df = pd.DataFrame(exp, index=pdf["point_id"]).stack().reset_index()
    exp_df.columns = ["point_id", "member", "score"]
    exp_df = exp_df.sort_values(["point_id", "member"])
    np.testing.assert_allclose(got["score"].to_numpy(), exp_df["score"].to_numpy(), rtol=1e-9, atol=1e-9)


def test_cutoffs_votes_and_pseudo_labels(spark, sf_dir):
    pdf, x, labels = _points(sf_dir)
    members = _saved(sf_dir, "double_full")
    unl = labels == -1
    scores = np.stack([_mixture_logpdf(x[unl], comps) for comps in members], axis=1)
    cuts = models.score_cutoffs(spark, sf_dir).toPandas().sort_values("member")
    np.testing.assert_allclose(cuts["low_cut"], np.percentile(scores, 5, axis=0), rtol=1e-9)
    np.testing.assert_allclose(cuts["high_cut"], np.percentile(scores, 95, axis=0), rtol=1e-9)
    votes = models.ensemble_vote(spark, sf_dir).toPandas().set_index("point_id").sort_index()
    lo, hi = np.percentile(scores, 5, axis=0), np.percentile(scores, 95, axis=0)
    ids = pdf["point_id"].to_numpy()[unl]
    order = np.argsort(ids)
    assert (votes["low_votes"].to_numpy() == (scores < lo).sum(axis=1)[order]).all()
    assert (votes["high_votes"].to_numpy() == (scores > hi).sum(axis=1)[order]).all()
    assert (votes["majority_pos"] >= votes["unanimous_pos"]).all()
    expected = sorted(brute.vote_rows(pdf["point_id"].to_numpy(), labels, scores, 5, 95, "majority", 0.8, 0.6))
    got = sorted(tuple(r) for r in models.pseudo_label(spark, sf_dir).collect())
    assert got == expected


def test_pseudo_label_by_segment_and_batch(spark, small_dir):
    pdf, x, labels = _points(small_dir)
    members = _saved(small_dir, "double_full")
    for query, group in ((models.pseudo_label_by_segment, pdf["segment"].to_numpy()),
                         (models.pseudo_label_by_batch, (pdf["batch_no"] // 24).to_numpy())):
        expected = []
        for g in np.unique(group):
            sel = group == g
            lab = labels[sel]
            unl = lab == -1
            scores = np.stack([_mixture_logpdf(x[sel][unl], comps) for comps in members], axis=1)
            for r in brute.vote_rows(pdf["point_id"].to_numpy()[sel], lab, scores, 5, 95):
                expected.append(r)
        got = sorted((r.point_id, r.label, r.alpha, r.is_pseudolabel) for r in query(spark, small_dir).collect())
        assert got == sorted(expected)


def test_percentile_routes_agree(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=3000), 3)  # repeated values on purpose
    groups = rng.integers(0, 3, size=3000)
    pdf = pd.DataFrame({"g": groups, "v": vals, "w": vals * 2})
    pdf.loc[::97, "v"] = np.nan
    df = spark.createDataFrame(pdf).selectExpr("g", "CASE WHEN isnan(v) THEN NULL ELSE v END AS v", "w")
    fr = [0.0, 0.05, 0.1, 0.5, 0.9, 0.95, 1.0]
    a = percentiles(df, ["v", "w"], fr, ["g"], max_exact_group=10**9).toPandas()
    b = percentiles(df, ["v", "w"], fr, ["g"], max_exact_group=10).toPandas()
    a = a.sort_values(["g", "key"]).reset_index(drop=True)
    b = b.sort_values(["g", "key"]).reset_index(drop=True)
    assert (a["n"].to_numpy() == b["n"].to_numpy()).all()
    np.testing.assert_allclose(np.stack(a["values"]), np.stack(b["values"]), rtol=1e-12)
    for row in a.itertuples():
        col = pdf.loc[pdf.g == row.g, row.key].dropna().to_numpy()
        np.testing.assert_allclose(row.values, np.percentile(col, [f * 100 for f in fr]), rtol=1e-12)


def test_bracket_route_without_groups(spark):
    values = np.random.default_rng(3).normal(size=(5000, 2)).round(2)
    df = spark.createDataFrame(pd.DataFrame(values, columns=["v", "w"]))
    got = {r.key: r for r in percentiles(df, ["v", "w"], [0.001, 0.37, 0.9], max_exact_group=10).collect()}
    for i, name in enumerate(["v", "w"]):
        assert got[name].n == 5000
        np.testing.assert_allclose(got[name]["values"], np.percentile(values[:, i], [0.1, 37, 90]), rtol=1e-12)


def test_constant_scores_give_no_pseudo_labels(spark):
    ens = GaussianEnsemble(["a"], [[Component(1.0, np.zeros(1), np.eye(1))]])
    from gleaner.operators.pseudolabel import pseudo_label

    rows = spark.createDataFrame([(i, -1, 0.5) for i in range(20)] + [(99, 1, 0.1)], "id long, label int, a double")
    out = pseudo_label(rows, ens, ["a"], "label", ["id"], 10, 90).collect()
    assert [(r.id, r.label, r.is_pseudolabel) for r in out] == [(99, 1, 0)]


def test_overlapping_percentiles_emit_both_labels(spark):
    ens = GaussianEnsemble(["a"], [[Component(1.0, np.zeros(1), np.eye(1))]])
    from gleaner.operators.pseudolabel import pseudo_label

    # scores are monotone in |a|, so ten distinct rows give ten distinct scores
    rows = spark.createDataFrame([(i, -1, float(i)) for i in range(1, 11)], "id long, label int, a double")
    with pytest.warns(UserWarning):
        out = pseudo_label(rows, ens, ["a"], "label", ["id"], 70, 30).collect()
    assert len(out) == 14


@pytest.mark.parametrize("accuracy", [20, 1000, 100000])
def test_bracket_route_is_exact_with_copies(spark, accuracy):
    from gleaner.operators.percentiles import _by_bracket

    rng = np.random.default_rng(accuracy)
    vals = rng.normal(size=4000)
    vals[:1600] = 0.25  # a value with 40% of the rows, as repeated rows give
    groups = rng.integers(0, 2, size=4000)
    pdf = pd.DataFrame({"g": groups, "v": vals})
    df = spark.createDataFrame(pdf)
    fr = [0.0, 0.05, 0.3, 0.5, 0.9, 0.95, 1.0]
    got = _by_bracket(df, ["v"], fr, ["g"], accuracy=accuracy).toPandas()
    for row in got.itertuples():
        col = pdf.loc[pdf.g == row.g, "v"].to_numpy()
        assert row.n == len(col)
        np.testing.assert_allclose(row.values, np.percentile(col, [f * 100 for f in fr]), rtol=1e-12)


def test_smallest_k_is_exact_with_repeated_ids(spark):
    from gleaner.operators import sampling

    ids = list(range(500)) + [7] * 300  # id 7 arrives 301 times
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    keys = sorted((brute.h("t", i), i) for i in ids)
    for k in (1, 37, 250, 799):
        flagged = sampling.flag_smallest(df, "t", "id", k, flag="f").where("f").count()
        bound = keys[k - 1]
        assert flagged == sum(1 for key in keys if key <= bound)


def test_no_unlabelled_rows_pass_ground_truth(spark):
    from gleaner.operators.pseudolabel import pseudo_label

    ens = GaussianEnsemble(["a"], [[Component(1.0, np.zeros(1), np.eye(1))] for _ in range(3)])
    rows = spark.createDataFrame([(1, 1, 0.1), (2, 0, 0.2)], "id long, label int, a double")
    out = sorted(tuple(r) for r in pseudo_label(rows, ens, ["a"], "label", ["id"], 10, 90).collect())
    assert out == [(1, 1, 1.0, 0), (2, 0, 1.0, 0)]


def test_group_without_unlabelled_rows_passes_its_ground_truth(spark):
    from gleaner.operators.pseudolabel import pseudo_label

    ens = GaussianEnsemble(["a"], [[Component(1.0, np.zeros(1), np.eye(1))]])
    data = [(i, "x", -1, float(i)) for i in range(1, 21)] + [(100, "y", 1, 0.3), (101, "y", 0, 0.4)]
    rows = spark.createDataFrame(data, "id long, g string, label int, a double")
    out = pseudo_label(rows, ens, ["a"], "label", ["id"], 10, 90, group_cols=["g"]).collect()
    ys = sorted((r.id, r.label, r.is_pseudolabel) for r in out if r.g == "y")
    assert ys == [(100, 1, 0), (101, 0, 0)]
    xs = {(r.id, r.label) for r in out if r.g == "x"}
    # scores fall with |a|, so the largest values are the most anomalous
    assert (20, 1) in xs and (19, 1) in xs and (1, 0) in xs and (2, 0) in xs


@pytest.mark.parametrize("model_name", ["single_full", "double_full"])
def test_score_text_equals_column_form(spark, small_dir, model_name):
    ens = GaussianEnsemble.from_frame(spark.read.parquet(f"{small_dir}/mixture_params.parquet"), model_name)
    pts = spark.read.parquet(f"{small_dir}/points.parquet").fillna(0.0)
    names = list(ens.feature_names)
    by_text = ens.score_columns(names)
    by_column = ens.score_columns([F.col(n) for n in names])
    cols = [c.alias(f"t{m}") for m, c in enumerate(by_text)] + [c.alias(f"c{m}") for m, c in enumerate(by_column)]
    rows = pts.select("point_id", *cols).collect()
    assert rows
    for r in rows:
        for m in range(ens.k):
            assert r[f"t{m}"] == r[f"c{m}"]
