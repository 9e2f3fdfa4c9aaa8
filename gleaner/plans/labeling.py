"""Label-only runs: check, fit the ensemble, vote, and write labelled rows.

``label_rows`` is the reusable core; the ``*_job`` functions read a folder of
tables, run it with a fixed configuration, write the outputs to catalog
tables below the session's shared folder and return the labelled rows read
back from the written table.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.features import feature_value
from gleaner.functions.labels import NEGATIVE, POSITIVE, UNLABELED, int_label, label_from_spellings
from gleaner.operators.checks import enforce, training_table_checks
from gleaner.operators.counts import thresholds_from_counts
from gleaner.operators.mixture import (
    GaussianEnsemble,
    assign_member,
    gaussians_from_stats,
    shard_moments,
)
from gleaner.operators.mixture import joined_score_columns, member_parameters, moments_frame, moments_of
from gleaner.operators.percentiles import percentiles_per_group
from gleaner.operators.pseudolabel import UNANIMOUS, emit_labels, pseudo_label, score_names, votes_from_cuts
from gleaner.session import join_groups, run_dir, save_table, ship_package

POINT_FEATURES = [f"f{i:02d}" for i in range(1, 11)]
OBSERVATION_FEATURES = ["amount", "latency_ms", "balance_delta", "item_count", "retry_count"]


@dataclass
class LabelRun:
    labelled: DataFrame
    ensemble: GaussianEnsemble
    positive: int
    negative: int
    unlabeled: int
    low_pct: float
    high_pct: float
    warnings: list[str] = field(default_factory=list)
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached scores once the labelled rows are written."""
        for frame in self.cached:
            frame.unpersist()
        self.cached.clear()


def label_rows(
    rows: DataFrame,
    *,
    hash_id: Column,
    keep_cols: Sequence[str],
    features: Sequence[str],
    label_col: str = "label",
    k: int = 5,
    low_pct: float | None = None,
    high_pct: float | None = None,
    voting: str = UNANIMOUS,
    alpha: float = 1.0,
    alpha_negative: float | None = None,
    reg_covar: float = 1e-6,
    shared_negatives: bool = True,
    seed: int = 42,
    group_cols: Sequence[str] = (),
    batch_size: int | None = None,
    on_conflict: str = "both",
    persist_scores: bool = True,
    fit_rows: DataFrame | None = None,
    ensemble: GaussianEnsemble | None = None,
) -> LabelRun:
    """Check, fit and pseudo-label ``rows``.

    ``rows`` must hold ``label_col`` as 1 / 0 / -1 and the ``features`` as
    filled doubles. One aggregate pass yields both the class counts (for the
    checks and the automatic thresholds) and the per-shard moments of the
    fit; percentiles the caller fixes are used as given.

    ``fit_rows``, when given, is a table of the same columns on which the
    ensemble is fitted instead (one more aggregate pass); ``rows`` are still
    the ones checked, cut and voted on. A training run uses it to fit on
    every row before the test rows are held out.

    ``ensemble``, when given, is used as it is and nothing is fitted; this is
    how members with several components, fitted by EM, take part.
    """
    lab = F.col(label_col)
    member = assign_member(lab, hash_id, k, shared_negatives, seed)
    carry = list(dict.fromkeys([*keep_cols, *group_cols]))
    staged = rows.select(
        *carry, lab.alias("label"), *[F.col(f) for f in features], member.alias("_member")
    )
    stats = shard_moments(staged, features, ["label", "_member"])
    fit_stats = stats
    if fit_rows is not None:
        fit_staged = fit_rows.select(lab.alias("label"), *[F.col(f) for f in features], member.alias("_member"))
        fit_stats = shard_moments(fit_staged, features, ["label", "_member"])
    positive = sum(s["n"] for s in stats if s["label"] == POSITIVE)
    negative = sum(s["n"] for s in stats if s["label"] == NEGATIVE)
    unlabeled = sum(s["n"] for s in stats if s["label"] == UNLABELED)
    total = positive + negative + unlabeled
    warned = enforce(training_table_checks(total, positive, negative, k, batch_size))
    if warned:
        warnings.warn(f"training table warnings: {', '.join(warned)}", stacklevel=2)
    low, high = thresholds_from_counts(positive, negative, low_pct, high_pct)
    if low is None or high is None:
        raise ValueError("thresholds need labelled rows or explicit values")
    ensemble = ensemble or gaussians_from_stats(fit_stats, features, k, reg_covar, "label", "_member")
    cached: list = []
    labelled = pseudo_label(
        staged,
        ensemble,
        features,
        "label",
        keep_cols,
        low,
        high,
        voting=voting,
        alpha=alpha,
        alpha_negative=alpha_negative,
        group_cols=group_cols,
        on_conflict=on_conflict,
        unlabeled_count=unlabeled,
        persist_scores=persist_scores,
        cached=cached,
    )
    return LabelRun(labelled, ensemble, positive, negative, unlabeled, low, high, warned, cached)


@dataclass
class GroupedRun:
    """Labelled rows, and per group its class counts, percentiles and ensemble;
    ``reason`` tells why a group could not be labelled, else it is null."""

    labelled: DataFrame
    models: DataFrame
    scores: DataFrame

    def release(self) -> None:
        """Drop the cached scores once the labelled rows are written."""
        self.scores.unpersist()


MODEL_FIELDS = (
    "positive long, negative long, unlabeled long, low_pct double, high_pct double, reason string, "
    "_consts array<double>, _means array<array<double>>, _inverses array<array<double>>, covariances array<array<double>>"
)


def fit_groups(
    stats: DataFrame, features: Sequence[str], group_cols: Sequence[str], k: int, reg_covar: float, both_classes: bool
) -> DataFrame:
    """One ensemble per group from its moments per label and member (``moments_frame``)."""
    types = ", ".join(f"`{c}` {stats.schema[c].dataType.simpleString()}" for c in group_cols)
    features, group_cols = list(features), list(group_cols)
    names = [*group_cols, *[f.split()[0] for f in MODEL_FIELDS.split(", ")]]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = [{"label": r["label"], "_member": None if pd.isna(r["_member"]) else int(r["_member"]), **moments_of(r, len(features))} for r in rows.to_dict("records")]
        counts = [sum(s["n"] for s in found if s["label"] == label) for label in (POSITIVE, NEGATIVE, UNLABELED)]
        model = [None] * 7
        try:
            enforce(training_table_checks(sum(counts), counts[0], counts[1], k))
            if both_classes and not (counts[0] and counts[1]):
                raise ValueError("a class has no labelled rows")
            ensemble = gaussians_from_stats(found, features, k, reg_covar, "label", "_member")
            covariances = [member[0].cov.reshape(-1).tolist() for member in ensemble.members]
            model = [*thresholds_from_counts(*counts[:2]), None, *member_parameters(ensemble), covariances]
        except ValueError as problem:
            model[2] = str(problem)
        return pd.DataFrame([(*rows[group_cols].iloc[0], *counts, *model)], columns=names)

    return stats.groupBy(*group_cols).applyInPandas(fit, f"{types}, {MODEL_FIELDS}")


def label_rows_per_group(
    rows: DataFrame,
    *,
    group_cols: Sequence[str],
    hash_id: Column,
    keep_cols: Sequence[str],
    features: Sequence[str],
    label_col: str = "label",
    k: int = 5,
    reg_covar: float = 1e-6,
    shared_negatives: bool = True,
    seed: int = 42,
    both_classes: bool = False,
    keep_truth: bool = False,
) -> GroupedRun:
    """``label_rows`` run independently within each group: each gets its own checks,
    thresholds, ensemble and cut-offs, as if it were the only data. Null is a group.

    All groups share the same few jobs: one grouped moments aggregate, a fit of each
    group's ensemble in a task, a join of every row to its group's parameters (K means
    and inverse Cholesky factors, broadcast only when the table is small), and exact
    cut-offs at each group's own percentiles. Nothing is collected, so there may be any
    number of groups. Scores are computed once, by rows dealt out evenly, and cached until
    the run is released. With ``both_classes``, a group needs rows of both; with
    ``keep_truth``, the labelled rows of groups that could not be labelled pass as well.
    """
    spark = rows.sparkSession
    ship_package(spark)
    lab = F.col(label_col)
    member = assign_member(lab, hash_id, k, shared_negatives, seed)
    carry = list(dict.fromkeys([*group_cols, *keep_cols]))
    staged = rows.select(*carry, lab.alias("label"), *[F.col(f) for f in features if f not in carry], member.alias("_member"))
    models = fit_groups(moments_frame(staged, features, [*group_cols, "label", "_member"]), features, group_cols, k, reg_covar, both_classes)
    path = f"{run_dir(spark, 'group_models')}/models"
    models.write.parquet(path)
    models = spark.read.schema(models.schema).parquet(path)
    able = models.where("reason IS NULL")
    count, d = able.count(), len(features)
    truth = staged.where(F.col("label").isin(POSITIVE, NEGATIVE))
    if not keep_truth:
        truth = join_groups(truth, able.select(*group_cols), group_cols, count)
    truth = truth.select(
        *carry, F.col("label").cast("int").alias("label"), F.lit(1.0).alias("alpha"), F.lit(0).cast("bigint").alias("is_pseudolabel")
    )
    parameters = able.select(*group_cols, "_consts", "_means", "_inverses")
    unlabeled = join_groups(staged.where(F.col("label") == UNLABELED).hint("rebalance"), parameters, group_cols, count, 8 * k * (1 + d + d * d) + 64)
    scored = unlabeled.select(*carry, *[c.alias(n) for c, n in zip(joined_score_columns(features, k), score_names(k))])
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    fractions = able.select(*group_cols, F.array(F.col("low_pct") / 100, F.col("high_pct") / 100).alias("fractions"))
    cuts = percentiles_per_group(scored, score_names(k), fractions, group_cols).select(
        *group_cols,
        F.substring_index(F.col("key"), "_", -1).cast("int").alias("member"),
        F.col("values")[0].alias("low_cut"),
        F.col("values")[1].alias("high_cut"),
    )
    voted = votes_from_cuts(scored, cuts, k, UNANIMOUS, group_cols)
    return GroupedRun(emit_labels(truth, voted, carry, 1.0, 1.0), models, scored)


def group_parameters(models: DataFrame, group_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The groups' ensembles as a parameter table: one row per group and member."""
    members = F.arrays_zip(F.col("_means").alias("mean"), F.col("covariances").alias("covariance"))
    long = models.where("reason IS NULL").select(*group_cols, F.posexplode(members).alias("member", "fit"))
    return long.select(
        *group_cols, "member", F.col("fit.mean").alias("mean"), F.col("fit.covariance").alias("covariance"),
        F.array(*[F.lit(f) for f in features]).alias("feature_names"),
    )


def point_rows(points: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Points as labelling input: normalised label, filled features."""
    return points.select(
        "point_id",
        *extra,
        int_label("label").alias("label"),
        *[feature_value(f).alias(f) for f in POINT_FEATURES],
    )


def _write_run(spark: SparkSession, name: str, run: LabelRun, labelled: DataFrame) -> DataFrame:
    folder = run_dir(spark, name)
    save_table(run.ensemble.to_frame(spark, name), f"{name}_ensemble", f"{folder}/ensemble")
    written = save_table(labelled, f"{name}_labelled", f"{folder}/labelled")
    run.release()
    return written


def label_points(
    spark: SparkSession,
    data_dir: str,
    name: str,
    voting: str = UNANIMOUS,
    alpha: float = 1.0,
    alpha_negative: float | None = None,
    shared_negatives: bool = True,
) -> DataFrame:
    points = spark.read.parquet(f"{data_dir}/points.parquet")
    run = label_rows(
        point_rows(points),
        hash_id=F.col("point_id"),
        keep_cols=["point_id"],
        features=POINT_FEATURES,
        voting=voting,
        alpha=alpha,
        alpha_negative=alpha_negative,
        shared_negatives=shared_negatives,
    )
    out = run.labelled.select("point_id", "label", "alpha", "is_pseudolabel")
    return _write_run(spark, name, run, out)


def label_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-only run over ``points``: five one-Gaussian members on hash
    shards (normal rows shared), thresholds from the labelled share,
    unanimous strict votes; writes the labelled rows and the ensemble."""
    return label_points(spark, data_dir, "label_table")


def majority_label_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``label_table_job`` with majority voting and weight 0.5 for
    pseudo-normal rows."""
    return label_points(
        spark, data_dir, "majority_label_table", voting="majority", alpha=1.0, alpha_negative=0.5
    )


def pooled_label_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``label_table_job`` but with the normal rows pooled into the hash
    shards (each normal row trains one member) instead of shared by all."""
    return label_points(spark, data_dir, "pooled_label_table", shared_negatives=False)


WIDE_FEATURES = [f"f{i:02d}" for i in range(1, 65)]


def label_wide_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``label_table_job`` over ``wide_points`` and its 64 features, of which
    24 are one-hot columns; moments and scores take the route for wide tables."""
    points = spark.read.parquet(f"{data_dir}/wide_points.parquet")
    rows = points.select("wide_id", int_label("label").alias("label"), *[feature_value(f).alias(f) for f in WIDE_FEATURES])
    run = label_rows(rows, hash_id=F.col("wide_id"), keep_cols=["wide_id"], features=WIDE_FEATURES)
    return _write_run(spark, "label_wide_features", run, run.labelled.select("wide_id", "label", "alpha", "is_pseudolabel"))


def observation_rows(observations: DataFrame, *extra: str) -> DataFrame:
    """Raw observations as labelling input: 'anomalous' / 'normal' labels and
    the five numeric columns as doubles, null and NaN as 0.0."""
    return observations.select(
        "obs_id",
        "account_id",
        *extra,
        label_from_spellings("label", "anomalous", "normal").alias("label"),
        *[feature_value(f).alias(f) for f in OBSERVATION_FEATURES],
    )


def label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = spark.read.parquet(f"{data_dir}/observations.parquet")
    run = label_rows(
        observation_rows(observations),
        hash_id=F.col("obs_id"),
        keep_cols=["obs_id", "account_id"],
        features=OBSERVATION_FEATURES,
    )
    out = run.labelled.select("obs_id", "account_id", "label", "alpha", "is_pseudolabel")
    return _write_run(spark, "label_observations", run, out)


def label_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-path labelling of the raw observations. Re-delivered copies are
    labelled as separate rows (they share a shard); identical output rows are
    returned once with their number of ``copies``."""
    written = label_observations(spark, data_dir)
    return written.groupBy("obs_id", "label", "alpha", "is_pseudolabel").agg(
        F.count(F.lit(1)).alias("copies")
    )


def account_pseudo_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: output rows, true anomalies, pseudo-anomalies and
    pseudo-normal rows after labelling the observations (every copy counted)."""
    written = label_observations(spark, data_dir)
    pseudo = F.col("is_pseudolabel") == 1
    return written.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~pseudo & (F.col("label") == POSITIVE)).alias("true_pos"),
        F.count_if(pseudo & (F.col("label") == POSITIVE)).alias("pseudo_pos"),
        F.count_if(pseudo & (F.col("label") == NEGATIVE)).alias("pseudo_neg"),
    )


MIN_COUNTRY_ROWS = 1000


def country_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the observations with an ensemble and percentiles of each country's own.
    Countries with few rows, or without labelled rows of both classes, share one
    ensemble; if they lack a class together, only their labelled rows pass. Writes the
    labelled rows and one table with every group's ensemble."""
    observations = spark.read.parquet(f"{data_dir}/observations.parquet")
    rows = observation_rows(observations, "country")
    sizes = rows.groupBy("country").agg(
        ((F.count(F.lit(1)) < MIN_COUNTRY_ROWS) | (F.count_if(F.col("label") == POSITIVE) == 0) | (F.count_if(F.col("label") == NEGATIVE) == 0)).alias("shared")
    )
    grouped = join_groups(rows, sizes, ["country"]).withColumn("own_country", F.when(~F.col("shared"), F.col("country")))
    groups = ["shared", "own_country"]
    run = label_rows_per_group(
        grouped, group_cols=groups, hash_id=F.col("obs_id"), keep_cols=["obs_id", "country"], features=OBSERVATION_FEATURES,
        both_classes=True, keep_truth=True,
    )
    folder = run_dir(spark, "country_models")
    save_table(group_parameters(run.models, groups, OBSERVATION_FEATURES), "country_ensembles", f"{folder}/ensembles")
    written = save_table(run.labelled, "country_labelled", f"{folder}/labelled")
    run.release()
    return written.groupBy("obs_id", "country", "shared", "label", "alpha", "is_pseudolabel").agg(F.count(F.lit(1)).alias("copies"))
