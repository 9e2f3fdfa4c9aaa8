"""Ensemble queries: shards, fits, scores, cut-offs, votes and pseudo-labels.

The saved ensembles live in ``mixture_params`` (one row per member and
component); loading one collects K * C small rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.features import feature_value
from gleaner.functions.hashing import row_hash
from gleaner.functions.labels import NEGATIVE, POSITIVE, UNLABELED, int_label
from gleaner.operators.counts import label_counts, thresholds_from_counts
from gleaner.operators.em import COVARIANCE_TYPES
from gleaner.operators.em import fit_mixture_ensemble as fit_mixtures
from gleaner.operators.mixture import (
    GaussianEnsemble,
    assign_member,
    explode_shards,
    fit_gaussian_ensemble as fit_members,
    gaussians_from_stats,
    long_parameters,
    shard_moments,
)
from gleaner.operators.percentiles import percentiles
from gleaner.operators.pseudolabel import (
    MAJORITY,
    UNANIMOUS,
    pseudo_label as pseudo_label_rows,
    score_cutoffs as cutoffs,
    score_names,
    votes,
    with_scores,
)
from gleaner.operators.sampling import smallest_k_bounds, within_bound
from gleaner.session import run_dir

POINT_FEATURES = [f"f{i:02d}" for i in range(1, 11)]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/points.parquet")


def load_ensemble(spark: SparkSession, data_dir: str, model_name: str) -> GaussianEnsemble:
    return GaussianEnsemble.from_frame(spark.read.parquet(f"{data_dir}/mixture_params.parquet"), model_name)


def scoring_rows(points: DataFrame, features: list[str], extra: list[str] = ()) -> DataFrame:
    return points.select(
        "point_id",
        *extra,
        int_label("label").alias("label"),
        *[feature_value(f).alias(f) for f in features],
    )


# ------------------------------------------------------------------ shards and fits
def _shards(spark: SparkSession, data_dir: str, shared: bool) -> DataFrame:
    rows = _points(spark, data_dir).select("point_id", int_label("label").alias("label"))
    member = assign_member(F.col("label"), F.col("point_id"), 5, shared_negatives=shared)
    return rows.select("point_id", member.alias("member"), "label")


def shard_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled and normal points split over five members by hash."""
    return _shards(spark, data_dir, shared=False).where(F.col("member").isNotNull())


def shard_shared_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled points split over five members; every normal point in all five."""
    return explode_shards(_shards(spark, data_dir, shared=True), "member", 5)


def fit_gaussian_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and regularised population covariance of each member, one row per
    matrix entry."""
    rows = scoring_rows(_points(spark, data_dir), POINT_FEATURES)
    ens = fit_members(rows, POINT_FEATURES, "label", "point_id", k=5)
    return spark.createDataFrame(
        long_parameters(ens), "member int, i int, j int, mean_i double, cov_ij double"
    )


def cap_members(rows: DataFrame, member: Column, row_id: Column, sizes: Sequence[int], seed: int = 42) -> dict[int, Column]:
    """For each size, the member of a row if it is among that many rows of the member with
    the smallest (hash, id), else null; size 0 caps nothing. Rows shared by all members are
    capped as a shard of their own."""
    h = row_hash("shard", row_id, seed)
    bounds = smallest_k_bounds(rows, member, h, row_id, [k for k in sizes if k])
    capped = {0: member}
    for k in sizes:
        if k:
            inside = F.lit(False)
            for (m, size), bound in bounds.items():
                if size == k:
                    inside = inside | ((member == m) & within_bound(h, row_id, bound))
            capped[k] = F.when(inside, member)
    return {k: capped[k] for k in sizes}


MEMBER_SIZES = (100, 1000, 10_000, 50_000, 0)


def member_size_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows a member should train on: the ensemble fitted with fewer rows per
    member, and how far its votes agree with those of the ensemble fitted on all (0)."""
    rows = scoring_rows(_points(spark, data_dir), POINT_FEATURES)
    label, row_id = F.col("label"), F.col("point_id")
    totals = label_counts(rows).first()
    low, high = thresholds_from_counts(totals["positive"], totals["negative"])
    capped = cap_members(rows, assign_member(label, row_id, 5, shared_negatives=False), row_id, MEMBER_SIZES)
    cached: list[DataFrame] = []

    def vote(size: int, unlabeled: DataFrame, keep: Sequence[str]) -> tuple[int, DataFrame]:
        stats = shard_moments(rows.select("label", capped[size].alias("member"), *POINT_FEATURES).where("member IS NOT NULL"), POINT_FEATURES, ["label", "member"])
        ensemble = gaussians_from_stats(stats, POINT_FEATURES, 5)
        # Cut-offs and votes read the scores several times.
        scored = with_scores(unlabeled, ensemble, POINT_FEATURES).select(*keep, *score_names(ensemble.k)).persist()
        cached.append(scored)
        return sum(s["n"] for s in stats), votes(scored, ensemble.k, low, high, largest_group=totals["unlabeled"])

    wins, same = [F.col("win_low"), F.col("win_high")], ["all_low", "all_high"]
    out = []
    try:
        used, whole = vote(0, rows.where(label == UNLABELED).select(*POINT_FEATURES).hint("rebalance"), POINT_FEATURES)
        # Each row carries its votes of the run on all rows to the other runs.
        whole = whole.select("*", *[win.alias(name) for win, name in zip(wins, same)])
        for size in MEMBER_SIZES:
            n, voted = vote(size, whole.select(*POINT_FEATURES, *same), same) if size else (used, whole)
            found = voted.agg(*[F.count_if(c) for c in [*wins, *[win & F.col(name) for win, name in zip(wins, same)]]]).first()
            out.append((size, n, *found))
            if size:
                cached.pop().unpersist()
    finally:
        for frame in cached:
            frame.unpersist()
    return spark.createDataFrame(
        out,
        "max_rows long, training_rows long, pseudo_positives long, pseudo_negatives long, same_positives long, same_negatives long",
    )


# ------------------------------------------------------------------ scores and votes
def score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-density of every point under each member of the two-component ensemble."""
    ens = load_ensemble(spark, data_dir, "double_full")
    rows = scoring_rows(_points(spark, data_dir), ens.feature_names)
    scored = with_scores(rows, ens, ens.feature_names)
    entries = F.array(
        *[F.struct(F.lit(m).alias("member"), F.col(n).alias("score")) for m, n in enumerate(score_names(ens.k))]
    )
    return scored.select("point_id", F.inline(entries))


def _unlabeled_scores(spark: SparkSession, data_dir: str, model_name: str, extra=()):
    ens = load_ensemble(spark, data_dir, model_name)
    rows = scoring_rows(_points(spark, data_dir), ens.feature_names, list(extra))
    scored = with_scores(rows.where(F.col("label") == UNLABELED), ens, ens.feature_names)
    return ens, scored.drop(*ens.feature_names)


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th and 95th percentiles of each member's scores over unlabelled points."""
    ens, scored = _unlabeled_scores(spark, data_dir, "double_full")
    return cutoffs(scored, ens.k, 5.0, 95.0)


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote counts and unanimous / majority decisions per unlabelled point."""
    ens, scored = _unlabeled_scores(spark, data_dir, "double_full")
    una = votes(scored, ens.k, 5.0, 95.0, UNANIMOUS)
    maj_need = ens.k // 2 + 1
    return una.select(
        "point_id",
        "low_votes",
        "high_votes",
        F.col("win_low").alias("unanimous_pos"),
        F.col("win_high").alias("unanimous_neg"),
        (F.col("low_votes") >= maj_need).alias("majority_pos"),
        (F.col("high_votes") >= maj_need).alias("majority_neg"),
    )


SWEEP = {"positive": (0.1, 1.0, 10.0), "negative": (50.0, 90.0, 95.0)}


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For several percentiles on each side: how many unlabelled points would be
    pseudo-labelled, and how the same votes agree with the known labels. All
    cuts come from one pass over the scores, all counts from another."""
    ens = load_ensemble(spark, data_dir, "single_full")
    rows = scoring_rows(_points(spark, data_dir), ens.feature_names)
    scored = with_scores(rows, ens, ens.feature_names).select("label", *score_names(ens.k)).persist()
    try:
        steps = [(side, pct) for side, pcts in SWEEP.items() for pct in pcts]
        cuts = percentiles(scored.where(F.col("label") == UNLABELED), score_names(ens.k), [pct / 100 for _, pct in steps])
        by_member = {r["key"]: r["values"] for r in cuts.collect()}
        counts = []
        for i, (side, _) in enumerate(steps):
            own, other = (POSITIVE, NEGATIVE) if side == "positive" else (NEGATIVE, POSITIVE)
            voted = F.lit(bool(by_member))
            for name, values in by_member.items():
                voted = voted & (F.col(name) < values[i] if side == "positive" else F.col(name) > values[i])
            counts += [F.count_if(voted & (F.col("label") == c)) for c in (UNLABELED, own, other)]
            counts.append(F.count_if(F.col("label") == own))
        found = list(scored.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first())
    finally:
        scored.unpersist()
    share = lambda part, whole: part / whole if whole else 0.0
    out = []
    for i, (side, pct) in enumerate(steps):
        pseudo, agreeing, opposing, known = found[4 * i : 4 * i + 4]
        out.append((side, pct, pseudo, agreeing, opposing, share(agreeing, agreeing + opposing), share(agreeing, known)))
    return spark.createDataFrame(
        out,
        "side string, percentile double, pseudo_rows bigint, agreeing bigint, opposing bigint, "
        "vote_precision double, vote_recall double",
    )


def _saved_pseudo_label(
    spark: SparkSession,
    data_dir: str,
    voting: str,
    alpha: float,
    alpha_negative: float,
    group_cols: list[str] = (),
    points: DataFrame | None = None,
) -> DataFrame:
    """Points labelled by the saved two-component ensemble. Scores are computed once and
    released when the labelled rows are written."""
    ens = load_ensemble(spark, data_dir, "double_full")
    rows = scoring_rows(_points(spark, data_dir) if points is None else points, ens.feature_names, list(group_cols))
    scores: list = []
    labelled = pseudo_label_rows(
        rows,
        ens,
        ens.feature_names,
        "label",
        ["point_id"],
        5.0,
        95.0,
        voting=voting,
        alpha=alpha,
        alpha_negative=alpha_negative,
        group_cols=group_cols,
        cached=scores,
    )
    path = f"{run_dir(spark, 'pseudo_labels')}/labelled"
    labelled.write.parquet(path)
    for frame in scores:
        frame.unpersist()
    return spark.read.schema(labelled.schema).parquet(path)


def pseudo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-vote pseudo-labels from the saved two-component ensemble,
    weights 0.8 (anomalous) and 0.6 (normal)."""
    out = _saved_pseudo_label(spark, data_dir, MAJORITY, 0.8, 0.6)
    return out.select("point_id", "label", "alpha", "is_pseudolabel")


def pseudo_label_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unanimous pseudo-labels with cut-offs taken within each day of arrival."""
    pts = _points(spark, data_dir).withColumn("batch_id", (F.col("batch_no") / 24).cast("int"))
    out = _saved_pseudo_label(spark, data_dir, UNANIMOUS, 1.0, 1.0, ["batch_id"], pts)
    return out.select("point_id", "batch_id", "label", "alpha", "is_pseudolabel")


def pseudo_label_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unanimous pseudo-labels with cut-offs taken within each business segment."""
    out = _saved_pseudo_label(spark, data_dir, UNANIMOUS, 1.0, 1.0, ["segment"])
    return out.select("point_id", "segment", "label", "alpha", "is_pseudolabel")


# ------------------------------------------------------------------ mixtures by EM
REPORT_SCHEMA = "member int, mean_log_likelihood double, iterations int"


def fit_mixture_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component full-covariance mixtures per member by EM (tolerance
    1e-3 on the mean log-likelihood, at most 100 iterations)."""
    rows = scoring_rows(_points(spark, data_dir), POINT_FEATURES)
    _, reports = fit_mixtures(rows, POINT_FEATURES, "label", "point_id", k=5, n_components=2)
    return spark.createDataFrame(
        [(r.member, r.mean_log_likelihood, r.iterations) for r in reports], REPORT_SCHEMA
    )


def fit_mixture_ensemble_by_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component mixtures per member by EM under each covariance type
    (full, tied, diag, spherical) on the same hash shards: one row per type
    and member with the mean log-likelihood of the member's training rows
    and the iterations used, to choose the covariance family."""
    rows = scoring_rows(_points(spark, data_dir), POINT_FEATURES)
    out = []
    for cov_type in COVARIANCE_TYPES:
        _, reports = fit_mixtures(
            rows, POINT_FEATURES, "label", "point_id", k=5, n_components=2, covariance_type=cov_type
        )
        out += [(cov_type, r.member, r.mean_log_likelihood, r.iterations) for r in reports]
    return spark.createDataFrame(out, "covariance_type string, " + REPORT_SCHEMA)


def refit_warm_start(spark: SparkSession, data_dir: str, batches: int = 4, max_iter: int = 20) -> DataFrame:
    """Refit the saved two-component ensemble on successive arrival batches.

    The points are cut into ``batches`` consecutive ranges of ``batch_no``;
    each range's fit starts from the parameters the previous range ended
    with (the first from the saved ensemble). One row per range and member
    with the iterations run and the mean log-likelihood reached.
    """
    pts = _points(spark, data_dir)
    top = pts.agg(F.max("batch_no")).first()[0]
    width = top // batches + 1
    ensemble = load_ensemble(spark, data_dir, "double_full")
    names = ensemble.feature_names
    rows = scoring_rows(pts, names, ["batch_no"]).withColumn(
        "refit_batch", (F.col("batch_no") / width).cast("int")
    )
    out = []
    for b in range(batches):
        part = rows.where(F.col("refit_batch") == b)
        ensemble, reports = fit_mixtures(
            part, names, "label", "point_id", k=ensemble.k, n_components=2, max_iter=max_iter, init=ensemble
        )
        out += [(b, r.member, r.iterations, r.mean_log_likelihood) for r in reports]
    return spark.createDataFrame(out, "refit_batch int, member int, iterations int, mean_log_likelihood double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names). NaN is
# tested through its text form because DuckDB may skip NaN rows when an isnan
# filter is pushed into a Parquet scan.

_SHARD = "('0x' || substr(md5('42:shard:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT % 5"
_POINT_LABEL = "CASE WHEN label IN (0, 1) THEN label ELSE -1 END"

SHARD_POOLED_SQL = f"""
SELECT point_id, CAST({_SHARD} AS INTEGER) AS member, {_POINT_LABEL} AS label
FROM points WHERE label IS NULL OR label <> 1
"""

SHARD_SHARED_NEGATIVES_SQL = f"""
SELECT point_id, CAST({_SHARD} AS INTEGER) AS member, -1 AS label
FROM points WHERE label IS NULL OR label NOT IN (0, 1)
UNION ALL
SELECT point_id, CAST(m AS INTEGER), 0 FROM points, range(5) AS t(m) WHERE label = 0
"""

FIT_GAUSSIAN_ENSEMBLE_SQL = (
    "WITH s AS (" + SHARD_SHARED_NEGATIVES_SQL + "), x AS (SELECT s.member, "
    + ", ".join(f"coalesce(CASE WHEN (CAST(p.{c} AS VARCHAR) = 'nan') THEN 0.0 ELSE p.{c} END, 0.0) AS {c}" for c in POINT_FEATURES)
    + " FROM s JOIN points p USING (point_id)), "
    "l AS (SELECT member, unnest([" + ", ".join(POINT_FEATURES) + "]) AS v, "
    "unnest(range(1, 11)) AS i, [" + ", ".join(POINT_FEATURES) + "] AS row FROM x), "
    "pairs AS (SELECT member, i, CAST(j AS INTEGER) AS j, v AS vi, row[j] AS vj FROM l, range(1, 11) AS t(j)) "
    "SELECT CAST(member AS INTEGER) AS member, CAST(i AS INTEGER) AS i, j, avg(vi) AS mean_i, "
    "covar_pop(vi, vj) + CASE WHEN i = j THEN 1e-6 ELSE 0 END AS cov_ij FROM pairs GROUP BY member, i, j"
)
