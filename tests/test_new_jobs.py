"""Wide labelling, threshold sweep, saved preparation and training on own tables."""

import numpy as np
import pandas as pd

from gleaner.plans import labeling, models, training
from tests import brute

POINTS = [f"f{i:02d}" for i in range(1, 11)]


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def features(frame, names):
    return frame[names].astype(float).fillna(0.0).to_numpy()


def test_wide_labelling_matches_brute_force(spark, sf_dir):
    wide = table(sf_dir, "wide_points")
    labels = brute.normal_label(wide["label"])
    want = brute.label_table(features(wide, labeling.WIDE_FEATURES), labels, wide["wide_id"].to_numpy())
    got = labeling.label_wide_features_job(spark, sf_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_threshold_sweep_matches_brute_force(spark, sf_dir):
    points = table(sf_dir, "points")
    labels = brute.normal_label(points["label"])
    x = features(points, POINTS)
    params = table(sf_dir, "mixture_params").query("model_name == 'single_full'").sort_values("member")
    scores = np.stack([brute.gaussian_logpdf(x, np.array(m), np.array(c).reshape(10, 10)) for m, c in zip(params["mean"], params["covariance"])], axis=1)
    scores += np.log(params["weight"].to_numpy())
    want = []
    for side, own, other, pcts in (("positive", 1, 0, (0.1, 1, 10)), ("negative", 0, 1, (50, 90, 95))):
        for p in pcts:
            cut = np.percentile(scores[labels == -1], p, axis=0)
            voted = ((scores < cut) if side == "positive" else (scores > cut)).all(axis=1)
            pseudo, agree, oppose = ((voted & (labels == c)).sum() for c in (-1, own, other))
            want.append((side, p, pseudo, agree, oppose, agree / max(agree + oppose, 1), agree / max((labels == own).sum(), 1)))
    got = [tuple(r) for r in models.threshold_sweep_job(spark, sf_dir).collect()]
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5:] for g in got], [w[5:] for w in want])


def auc(labels, prob):
    """Area over the thresholds i / 199, by the trapezoid rule."""
    labels, prob = np.array(labels), np.array(prob)
    at = [((prob > t)[labels == 0].mean(), (prob > t)[labels == 1].mean()) for t in [-1e-7, *(i / 199 for i in range(1, 199)), 1 + 1e-7]]
    x, y = np.array(at)[::-1].T
    return float(np.sum(np.diff(x) * (y[1:] + y[:-1]) / 2))
