import numpy as np
import pandas as pd
import pytest
from gleaner.operators.mixture import shard_moments


def _frame(spark, x, groups):
    names = [f"c{i}" for i in range(x.shape[1])]
    rows = [(int(g), *map(float, r)) for g, r in zip(groups, x)]
    return spark.createDataFrame(rows, "g int, " + ", ".join(f"{n} double" for n in names)), names


@pytest.mark.parametrize("d", [3, 20])
def test_moments_match_numpy(spark, d):
    rng = np.random.default_rng(d)
    x = rng.normal(size=(600, d)) * 3 + 100  # a large offset tests cancellation
    groups = rng.integers(0, 3, size=600)
    df, names = _frame(spark, x, groups)
    got = {s["g"]: s for s in shard_moments(df, names, ["g"])}
    for g in range(3):
        sel = x[groups == g]
        assert got[g]["n"] == len(sel)
        np.testing.assert_allclose(got[g]["mean"], sel.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(got[g]["cov"], np.cov(sel.T, bias=True), rtol=1e-8, atol=1e-10)


def _numpy_em_step(x, weights, means, covs, cov_type, reg):
    c = len(weights)
    logp = np.stack([np.log(weights[j]) + _logpdf(x, means[j], covs[j]) for j in range(c)], axis=1)
    top = logp.max(axis=1, keepdims=True)
    norm = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
    resp = np.exp(logp - norm[:, None])
    nk = resp.sum(axis=0)
    mu = (resp.T @ x) / nk[:, None]
    scat = [((x - mu[j]) * resp[:, j:j + 1]).T @ (x - mu[j]) / nk[j] for j in range(c)]
    d = x.shape[1]
    if cov_type == "full":
        cv = [s + reg * np.eye(d) for s in scat]
    elif cov_type == "tied":
        t = sum((nk[j] / nk.sum()) * scat[j] for j in range(c)) + reg * np.eye(d)
        cv = [t] * c
    elif cov_type == "diag":
        cv = [np.diag(np.diag(s) + reg) for s in scat]
    else:
        cv = [np.eye(d) * (np.mean(np.diag(s)) + reg) for s in scat]
    return nk / nk.sum(), mu, cv, norm.mean()


def _logpdf(x, mean, cov):
    d = x.shape[1]
    inv = np.linalg.inv(cov)
    diff = x - mean
    return -0.5 * (d * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + np.einsum("ij,jk,ik->i", diff, inv, diff))


def test_fit_by_covariance_type(spark, small_dir):
    from gleaner.plans import models

    got = models.fit_mixture_ensemble_by_covariance(spark, small_dir).collect()
    assert sorted({r.covariance_type for r in got}) == ["diag", "full", "spherical", "tied"]
    assert len(got) == 20
    assert all(np.isfinite(r.mean_log_likelihood) and r.iterations >= 1 for r in got)
    # The full-covariance rows are the plain two-component fit.
    full = sorted((r.member, r.mean_log_likelihood, r.iterations) for r in got if r.covariance_type == "full")
    plain = sorted(tuple(r) for r in models.fit_mixture_ensemble(spark, small_dir).collect())
    assert [(m, i) for m, _, i in full] == [(m, i) for m, _, i in plain]
    np.testing.assert_allclose([v for _, v, _ in full], [v for _, v, _ in plain], rtol=1e-9)
