"""Profiles, summaries and training runs recomputed with pandas and NumPy."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gleaner.plans import labeling, models, preparation, profiling, training
from tests import brute
from tests.test_new_jobs import POINTS, auc, features, table

NUMERIC = ["amount", "latency_ms", "balance_delta", "item_count", "retry_count"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def obs(folder):
    return table(folder, "observations")


def as_text(column):
    values = column.dropna()
    if column.name in ("item_count", "retry_count"):
        values = values.astype("int64")
    return values.astype(str).str.lower() if column.name == "flagged" else values.astype(str)


def numbers(column):
    return np.sort(column.astype(float).dropna().to_numpy())


def top(column, k):
    return sorted(((-n, v) for v, n in Counter(as_text(column)).items()))[:k]


def test_approximate_profiles_stay_within_their_errors(spark, folder, obs):
    for row in profiling.approx_cardinality(spark, folder).collect():
        assert abs(row.estimate - obs[row.column_name].nunique()) <= 0.05 * obs[row.column_name].nunique()
    rows = profiling.quantile_profile_approx(spark, folder).collect()
    assert len(rows) == 5 * len(NUMERIC)
    for row in rows:
        column = numbers(obs[row.column_name])
        low, high = np.searchsorted(column, row.value), np.searchsorted(column, row.value, "right")
        assert low < high and low - 0.01 * len(column) <= row.fraction * len(column) <= high + 0.01 * len(column)
    counts, n = Counter(obs.device.dropna()), obs.device.notna().sum()
    got = {row.value: row.n for row in profiling.top_k_vocabulary_approx(spark, folder).collect()}
    assert len(got) <= 100 and {v for v, c in counts.items() if c > n / 100} <= got.keys()
    assert None not in got and all(abs(c - counts[v]) <= 0.01 * n for v, c in got.items())


def test_profile_of_every_column(spark, folder, obs):
    got = profiling.profile_table_job(spark, folder).collect()
    assert [r.column_name for r in got] == list(obs.columns) and [r.position for r in got] == list(range(len(got)))
    for row in got:
        column = obs[row.column_name]
        if row.role in ("numeric", "both"):
            values = numbers(column)
            want = (len(values), values.mean(), values.var(ddof=1), values[0], values[-1])
            assert np.allclose((row.n_values, row["mean"], row.variance, row.min, row.max), want)
        if row.role in ("discrete", "both"):
            assert row.n_distinct == as_text(column).nunique() and row.mode == top(column, 1)[0][1]


def test_profile_under_a_predicate(spark, folder, obs):
    part = obs[obs.loaded_at < pd.Timestamp("2026-04-01")]
    got = {(r.column_name, r.statistic): (r.number, r.text) for r in profiling.table_profile(spark, folder).collect()}
    for c in NUMERIC:
        values = numbers(part[c])
        shift = got[c, "log_shift"][0]
        logs = np.log(values + shift)
        want = {"mean": values.mean(), "variance": values.var(ddof=1), "min": values[0], "max": values[-1],
                "median": np.median(values), "log_mean": logs.mean(), "log_variance": logs.var(ddof=1)}
        assert np.allclose([got[c, s][0] for s in want], list(want.values()))
    for c in ["channel", "country", "device", "flagged", "item_count", "retry_count"]:
        assert got[c, "cardinality"][0] == as_text(part[c]).nunique()
        best = [(float(-n), v) for n, v in top(part[c], 5)]
        assert [got[c, f"top_{i + 1}"] for i in range(len(best))] == best and got[c, "mode"] == best[0]


def test_columns_and_features(spark, folder, obs):
    roles = {r.column_name: (r.is_numeric, r.is_string, r.is_discrete, r.is_categorical, r.is_binary) for r in profiling.column_roles(spark, folder).collect()}
    assert roles.keys() == set(obs.columns) - {"label"}
    assert roles["loaded_at"] == (False, False, True, False, False) and roles["flagged"] == (False, False, True, False, True)
    assert roles["amount"] == (True, False, False, False, False) and roles["retry_count"][:3] == (True, False, True)
    assert roles["channel"] == (False, True, True, obs.channel.nunique() <= 20, False) and roles["tags"] == (False,) * 5
    kept = [r.column_name for r in preparation.select_features(spark, folder).collect()]
    assert kept == [c for c in obs.columns if c not in ("obs_id", "note", "tags", "origin", "split", "label")]
    names = [tuple(r) for r in preparation.clean_column_names(spark, folder).collect()]
    new = [n for _, _, n in names]
    assert "origin_host" in new and "origin_zone" in new and new.count("amount") == 1 and len(set(new)) == len(new)
    points = table(folder, "points").set_index("point_id")[POINTS]
    for row in preparation.assemble_features(spark, folder).limit(200).collect():
        assert np.array_equal(np.array(row.features, dtype=float), points.loc[row.point_id].to_numpy(), equal_nan=True)


def test_summaries_of_a_labelling_run(spark, folder, obs):
    points = table(folder, "points")
    rows = pd.DataFrame(brute.label_table(features(points, POINTS), brute.normal_label(points.label), points.point_id.to_numpy()), columns=["point_id", "label", "alpha", "pseudo"])
    want = {k: (len(g), g.alpha.sum()) for k, g in rows.groupby(["label", "pseudo"])}
    assert {(r.label, r.is_pseudolabel): (r.n, r.alpha_sum) for r in training.labeling_summary(spark, folder).collect()} == want
    rows["day"] = rows.point_id.map(points.set_index("point_id").batch_no) // 24
    by_day = rows.groupby("day").agg(pseudo_share=("pseudo", "mean"), positive_share=("label", "mean"))
    running = by_day.expanding().mean()
    got = training.running_metrics(spark, folder).collect()
    assert len(got) == 2 * len(by_day)
    for r in got:
        assert math.isclose(r.value, by_day.loc[r.batch_id, r.metric], abs_tol=1e-12)
        assert math.isclose(r.running_mean, running.loc[r.batch_id, r.metric], abs_tol=1e-12)

    labels = np.array([{"anomalous": 1, "normal": 0}.get(v, -1) for v in obs.label])
    account = dict(zip(obs.obs_id, obs.account_id))
    want = {}
    for i, lab, _, pseudo in brute.label_table(features(obs, NUMERIC), labels, obs.obs_id.to_numpy()):
        row = want.setdefault(account[i], [0, 0, 0, 0])
        row[0] += 1
        for at, kind in ((1, (0, 1)), (2, (1, 1)), (3, (1, 0))):
            row[at] += (pseudo, lab) == kind
    got = {r.account_id: list(r)[1:] for r in labeling.account_pseudo_label_share(spark, folder).collect()}
    assert got == want


def test_warm_start_continues_from_the_last_parameters(spark, folder):
    got = models.refit_warm_start(spark, folder, batches=2, max_iter=3).collect()
    assert {(r.refit_batch, r.member) for r in got} == {(b, m) for b in (0, 1) for m in range(5)}
    assert all(1 <= r.iterations <= 3 and math.isfinite(r.mean_log_likelihood) for r in got)


def metrics_of(rows):
    labels, prob = np.array([r.label for r in rows]), np.array([r.prob for r in rows])
    out = {("auc", None): auc(labels, prob)}
    for t in np.arange(1, 10) / 10:
        hit = prob > t
        true = (hit & (labels == 1)).sum()
        out["precision", round(t, 1)] = true / hit.sum() if hit.any() else 0.0
        out["recall", round(t, 1)] = true / (labels == 1).sum()
    return out
