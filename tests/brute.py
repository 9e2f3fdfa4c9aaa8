"""Brute-force NumPy versions of the labelling rules, used as test oracles."""

import hashlib

import numpy as np


def h(purpose, ident, seed=42):
    return int(hashlib.md5(f"{seed}:{purpose}:{ident}".encode()).hexdigest()[:8], 16)


def normal_label(values):
    out = []
    for v in values:
        out.append(int(v) if v in (0, 1) and v == v else -1)
    return np.array(out)


def gaussian_logpdf(x, mean, cov):
    d = x.shape[1]
    inv = np.linalg.inv(cov)
    _, logdet = np.linalg.slogdet(cov)
    diff = x - mean
    return -0.5 * (d * np.log(2 * np.pi) + logdet + np.einsum("ij,jk,ik->i", diff, inv, diff))


def fit_members(x, labels, ids, k=5, reg=1e-6, shared=True, purpose="shard"):
    member = np.array([h(purpose, i) % k for i in ids])
    unl = labels == -1
    neg = labels == 0
    out = []
    for m in range(k):
        sel = (unl & (member == m)) | (neg if shared else (neg & (member == m)))
        xm = x[sel]
        mean = xm.mean(axis=0)
        cov = np.cov(xm.T, bias=True).reshape(x.shape[1], x.shape[1]) + reg * np.eye(x.shape[1])
        out.append((mean, cov))
    return out


def vote_rows(ids, labels, scores, low_pct, high_pct, voting="unanimous",
              alpha=1.0, alpha_negative=None):
    """Emitted (id, label, alpha, is_pseudolabel) rows for scores of the unlabelled rows."""
    alpha_negative = alpha if alpha_negative is None else alpha_negative
    k = scores.shape[1]
    need = k if voting == "unanimous" else k // 2 + 1
    unl = labels == -1
    out = []
    for i, lab in zip(ids, labels):
        if lab in (0, 1):
            out.append((i, int(lab), 1.0, 0))
    if unl.sum():
        lo = np.percentile(scores, low_pct, axis=0)
        hi = np.percentile(scores, high_pct, axis=0)
        lv = (scores < lo).sum(axis=1)
        hv = (scores > hi).sum(axis=1)
        for i, a, b in zip(ids[unl], lv >= need, hv >= need):
            if a:
                out.append((i, 1, float(alpha), 1))
            if b:
                out.append((i, 0, float(alpha_negative), 1))
    return out


def label_table(x, labels, ids, k=5, voting="unanimous", alpha=1.0, alpha_negative=None, shared=True):
    p_count = int((labels == 1).sum())
    n_count = int((labels == 0).sum())
    p = 100.0 * p_count / (p_count + n_count)
    members = fit_members(x, labels, ids, k, shared=shared)
    unl = labels == -1
    scores = np.stack([gaussian_logpdf(x[unl], m, c) for m, c in members], axis=1)
    return vote_rows(ids, labels, scores, p, 100 - p, voting, alpha, alpha_negative)
