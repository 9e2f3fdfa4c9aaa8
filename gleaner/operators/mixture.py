"""Gaussian mixture ensembles: sharding, fitting, scoring and the parameter table.

An ensemble is K members; each member is a mixture of C Gaussian components.
Members are fitted on disjoint hash shards of the unlabelled rows, and the
normal rows are either shared by every member or divided like the rest.
Anomalous rows never take part in a fit.

The fitted parameters (K * C * d * d numbers) are the only thing that reaches
the Spark driver. Rows stay on the executors: a one-component fit is one
aggregate of means and population co-moments per shard, and scoring is a
projection (column expressions for small d, an Arrow-batched pandas UDF for
wide features).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.hashing import row_hash
from gleaner.functions.labels import NEGATIVE, POSITIVE, UNLABELED
from gleaner.session import ship_package

SHARED = -1
EXPRESSION_MAX_DIM = 16

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("member", T.IntegerType(), False),
        T.StructField("component", T.IntegerType(), False),
        T.StructField("weight", T.DoubleType(), False),
        T.StructField("mean", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("covariance", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("feature_names", T.ArrayType(T.StringType(), False), False),
    ]
)


@dataclass
class Component:
    weight: float
    mean: np.ndarray
    cov: np.ndarray


@dataclass
class GaussianEnsemble:
    """K fitted mixtures over the same ordered features."""

    feature_names: list[str]
    members: list[list[Component]]
    stats: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.members)

    @property
    def dim(self) -> int:
        return len(self.feature_names)

    # ----------------------------------------------------------------- table
    def to_frame(self, spark: SparkSession, model_name: str = "ensemble") -> DataFrame:
        rows = []
        for m, comps in enumerate(self.members):
            for c, comp in enumerate(comps):
                rows.append(
                    (
                        model_name,
                        m,
                        c,
                        float(comp.weight),
                        [float(v) for v in comp.mean],
                        [float(v) for v in np.asarray(comp.cov).reshape(-1)],
                        list(self.feature_names),
                    )
                )
        return spark.createDataFrame(rows, PARAMS_SCHEMA)

    @classmethod
    def from_frame(cls, params: DataFrame, model_name: str | None = None) -> "GaussianEnsemble":
        """Load from a parameter table (one row per member and component)."""
        if model_name is not None:
            params = params.where(F.col("model_name") == model_name)
        rows = (
            params.select("member", "component", "weight", "mean", "covariance", "feature_names")
            .dropDuplicates(["member", "component"])
            .orderBy("member", "component")
            .collect()
        )
        if not rows:
            raise ValueError(f"no parameters for model {model_name!r}")
        names = list(rows[0]["feature_names"])
        d = len(names)
        by_member: dict[int, list[Component]] = {}
        for r in rows:
            if list(r["feature_names"]) != names:
                raise ValueError("members disagree on feature names")
            cov = np.asarray(r["covariance"], dtype=float).reshape(d, d)
            by_member.setdefault(int(r["member"]), []).append(
                Component(float(r["weight"]), np.asarray(r["mean"], dtype=float), cov)
            )
        members = [by_member[m] for m in sorted(by_member)]
        return cls(names, members)

    # --------------------------------------------------------------- scoring
    def _prepared(self):
        d = self.dim
        out = []
        for comps in self.members:
            prepared = []
            for comp in comps:
                chol = np.linalg.cholesky(np.asarray(comp.cov, dtype=float))
                inv = np.linalg.inv(chol)
                const = (
                    math.log(comp.weight)
                    - 0.5 * d * math.log(2.0 * math.pi)
                    - float(np.sum(np.log(np.diag(chol))))
                )
                prepared.append((const, np.asarray(comp.mean, dtype=float), inv))
            out.append(prepared)
        return out

    def score_numpy(self, x: np.ndarray) -> np.ndarray:
        """Log-density of each row of ``x`` (n, d) under each member: (n, K)."""
        x = np.asarray(x, dtype=float)
        cols = []
        for prepared in self._prepared():
            logs = []
            for const, mean, inv in prepared:
                z = (x - mean) @ inv.T
                logs.append(const - 0.5 * np.sum(z * z, axis=1))
            stacked = np.stack(logs, axis=1)
            top = np.max(stacked, axis=1)
            cols.append(top + np.log(np.sum(np.exp(stacked - top[:, None]), axis=1)))
        return np.stack(cols, axis=1)

    def score_columns(self, features: Sequence[Column | str]) -> list[Column]:
        """K log-density columns, lower meaning more anomalous.

        For small d the score is plain column arithmetic through the Cholesky
        factor, so it stays inside whole-stage code generation; for wide
        features it is one pandas UDF returning all K scores per row.
        """
        cols = [F.col(c) if isinstance(c, str) else c for c in features]
        if len(cols) != self.dim:
            raise ValueError(f"expected {self.dim} features, got {len(cols)}")
        if self.dim > EXPRESSION_MAX_DIM:
            ship_package(SparkSession.getActiveSession())
            packed = self._score_udf()(F.array(*[c.cast("double") for c in cols]))
            return [packed.getItem(m) for m in range(self.k)]
        if all(isinstance(c, str) for c in features):
            # The same arithmetic as SQL text: one call per member instead
            # of one per operator, which costs seconds on the driver.
            names = [f"`{c.replace('`', '``')}`" for c in features]
            return [F.expr(sql) for sql in self.score_sql(names)]
        scores = []
        for prepared in self._prepared():
            logs = []
            for const, mean, inv in prepared:
                centred = [cols[j] - F.lit(float(mean[j])) for j in range(self.dim)]
                quad = None
                for i in range(self.dim):
                    z = None
                    for j in range(i + 1):
                        coef = float(inv[i, j])
                        if coef == 0.0:
                            continue
                        term = centred[j] * F.lit(coef)
                        z = term if z is None else z + term
                    if z is None:
                        continue
                    sq = z * z
                    quad = sq if quad is None else quad + sq
                quad = quad if quad is not None else F.lit(0.0)
                logs.append(F.lit(const) - F.lit(0.5) * quad)
            if len(logs) == 1:
                scores.append(logs[0])
            else:
                top = F.greatest(*logs)
                total = None
                for lg in logs:
                    e = F.exp(lg - top)
                    total = e if total is None else total + e
                scores.append(top + F.log(total))
        return scores

    def score_sql(self, features: Sequence[str]) -> list[str]:
        """Each member's log-density as SQL over the features' own SQL."""
        return [_member_sql(prepared, features) for prepared in self._prepared()]

    def _score_udf(self):
        ensemble = GaussianEnsemble(self.feature_names, self.members)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def score(batch: pd.Series) -> pd.Series:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, ensemble.dim))
            return pd.Series(list(ensemble.score_numpy(x)))

        return score


# ---------------------------------------------------------------------- shards
def assign_member(
    label: Column,
    row_id: Column,
    k: int,
    shared_negatives: bool = True,
    seed: int = 42,
) -> Column:
    """Member of a row: ``h('shard', id) mod k`` for unlabelled rows (and for
    normal rows when they are pooled), ``SHARED`` (-1) for normal rows given
    to every member, and null for anomalous rows, which train no member."""
    shard = F.pmod(row_hash("shard", row_id, seed), F.lit(k)).cast("int")
    neg = F.lit(SHARED).cast("int") if shared_negatives else shard
    return (
        F.when(label == UNLABELED, shard)
        .when(label == NEGATIVE, neg)
        .otherwise(F.lit(None).cast("int"))
    )


def explode_shards(df: DataFrame, member_col: str, k: int) -> DataFrame:
    """One row per (row, member): shared rows are repeated for every member."""
    members = F.when(
        F.col(member_col) == SHARED, F.sequence(F.lit(0), F.lit(k - 1))
    ).otherwise(F.array(F.col(member_col)))
    return df.where(F.col(member_col).isNotNull()).withColumn(member_col, F.explode(members))


def _sql_double(v: float) -> str:
    """A double literal that reads back as exactly ``v``."""
    return f"({float(v)!r}D)"


def _member_sql(prepared, names: Sequence[str]) -> str:
    """One member's log-density as SQL over feature identifiers: per
    component, const - 0.5 * |L^-1 (x - mean)|^2, then log-sum-exp of the
    components. Additions keep the left-to-right order of the column form."""
    logs = []
    for const, mean, inv in prepared:
        centred = [f"({names[j]} - {_sql_double(mean[j])})" for j in range(len(names))]
        quad = None
        for i in range(len(names)):
            z = None
            for j in range(i + 1):
                coef = float(inv[i, j])
                if coef == 0.0:
                    continue
                term = f"({centred[j]} * {_sql_double(coef)})"
                z = term if z is None else f"({z} + {term})"
            if z is None:
                continue
            sq = f"({z} * {z})"
            quad = sq if quad is None else f"({quad} + {sq})"
        quad = quad if quad is not None else _sql_double(0.0)
        logs.append(f"({_sql_double(const)} - ({_sql_double(0.5)} * {quad}))")
    if len(logs) == 1:
        return logs[0]
    top = f"greatest({', '.join(logs)})"
    total = None
    for lg in logs:
        e = f"exp(({lg} - {top}))"
        total = e if total is None else f"({total} + {e})"
    return f"({top} + ln({total}))"


# --------------------------------------------------------------------- fitting
def shard_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> list[dict]:
    """Count, mean and population covariance of ``features`` per group.

    Up to ``EXPRESSION_MAX_DIM`` features this is one aggregate job: Spark
    computes partial co-moments map-side (the built-in ``covar_pop`` merges
    them stably), so only one small row per group and partition is shuffled.
    Wider feature sets use ``wide_moments``.
    """
    if len(features) > EXPRESSION_MAX_DIM:
        return wide_moments(df, features, group_cols)
    rows = moments_frame(df, features, group_cols).collect()
    return [{**{g: r[g] for g in group_cols}, **moments_of(r, len(features))} for r in rows]


def moments_frame(df: DataFrame, features: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """One row per group with its moments as columns, for ``moments_of``."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(features[i], features[j]).alias(f"_c{i}_{j}"))
    return df.groupBy(*group_cols).agg(*aggs)


def moments_of(row, d: int) -> dict:
    """Count, mean and covariance from a row of ``moments_frame``."""
    mean = np.array([row[f"_m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"_c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    return {"n": int(row["_n"]), "mean": mean, "cov": cov}


def wide_moments(df: DataFrame, features: Sequence[str], group_cols: Sequence[str]) -> list[dict]:
    """Moments of many features in two passes: per-group means (one small
    aggregate), then per partition and group the count and the first and
    second moments around those means (NumPy over Arrow batches), summed on
    the JVM with MLlib's ``Summarizer``. Shifting by the mean keeps the
    second moments free of cancellation."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    ship_package(df.sparkSession)
    d = len(features)
    group_cols = list(group_cols)
    means = df.groupBy(*group_cols).agg(*[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)]).collect()
    shifts = {tuple(r[g] for g in group_cols): np.array([r[f"_m{i}"] for i in range(d)], dtype=float) for r in means}
    key_fields = [f for f in df.select(*group_cols).schema.fields]
    schema = T.StructType(key_fields + [T.StructField("stats", T.ArrayType(T.DoubleType()))])
    names = list(features)

    def per_partition(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            for key, idx in pdf.groupby(group_cols, dropna=False, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in key)
                diff = x[idx] - shifts[key]
                vec = np.concatenate([[len(idx)], diff.sum(axis=0), (diff.T @ diff).reshape(-1)])
                acc[key] = acc[key] + vec if key in acc else vec
        if acc:
            out = {g: [k[i] for k in acc] for i, g in enumerate(group_cols)}
            out["stats"] = [v.tolist() for v in acc.values()]
            yield pd.DataFrame(out)

    partial = df.select(*group_cols, *names).mapInPandas(per_partition, schema)
    summed = partial.groupBy(*group_cols).agg(Summarizer.sum(array_to_vector(F.col("stats"))).alias("t"))
    rows = summed.select(*group_cols, vector_to_array("t").alias("t")).collect()
    out = []
    for r in rows:
        key = tuple(r[g] for g in group_cols)
        t = np.asarray(r["t"], dtype=float)
        n = int(round(t[0]))
        delta = t[1 : 1 + d] / n
        cov = t[1 + d :].reshape(d, d) / n - np.outer(delta, delta)
        out.append({**dict(zip(group_cols, key)), "n": n, "mean": shifts[key] + delta, "cov": cov})
    return out


def merge_moments(parts: Sequence[dict]) -> tuple[int, np.ndarray, np.ndarray]:
    """Pool (n, mean, population covariance) of disjoint row sets."""
    parts = [p for p in parts if p["n"] > 0]
    n = sum(p["n"] for p in parts)
    if n == 0:
        raise ValueError("a member has no rows to fit")
    mean = sum(p["n"] * p["mean"] for p in parts) / n
    cov = sum(p["n"] * (p["cov"] + np.outer(p["mean"] - mean, p["mean"] - mean)) for p in parts) / n
    return n, mean, cov


def label_shard_stats(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    member_col: str,
) -> list[dict]:
    """One pass giving class counts and per-shard moments together."""
    return shard_moments(df, features, [label_col, member_col])


def gaussians_from_stats(
    stats: Sequence[dict],
    features: Sequence[str],
    k: int,
    reg_covar: float = 1e-6,
    label_col: str = "label",
    member_col: str = "member",
) -> GaussianEnsemble:
    """Combine per-shard moments into K one-component members.

    Member m pools its own shard with the shared normal rows; the covariance
    is the population form plus ``reg_covar`` on the diagonal.
    """
    if reg_covar <= 0:
        raise ValueError("reg_covar must be positive")
    d = len(features)
    shared = [s for s in stats if s[member_col] == SHARED and s[label_col] != POSITIVE]
    members = []
    for m in range(k):
        own = [s for s in stats if s[member_col] == m and s[label_col] != POSITIVE]
        n, mean, cov = merge_moments(own + shared)
        members.append([Component(1.0, mean, cov + reg_covar * np.eye(d))])
    ens = GaussianEnsemble(list(features), members)
    ens.stats = {"rows_per_member": [], "stats": list(stats)}
    return ens


def fit_gaussian_ensemble(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    id_col: str,
    k: int = 5,
    reg_covar: float = 1e-6,
    shared_negatives: bool = True,
    seed: int = 42,
) -> GaussianEnsemble:
    """Fit K one-component Gaussians on hash shards (labels already 1/0/-1,
    features already filled)."""
    member = assign_member(F.col(label_col), F.col(id_col), k, shared_negatives, seed)
    rows = df.select(F.col(label_col), member.alias("member"), *[F.col(f) for f in features])
    rows = rows.where(F.col("member").isNotNull())
    stats = label_shard_stats(rows, features, label_col, "member")
    return gaussians_from_stats(stats, features, k, reg_covar, label_col, "member")


def long_parameters(ensemble: GaussianEnsemble) -> list[tuple]:
    """(member, i, j, mean_i, cov_ij) rows of a one-component ensemble, 1-based i, j."""
    out = []
    for m, comps in enumerate(ensemble.members):
        comp = comps[0]
        d = len(comp.mean)
        for i in range(d):
            for j in range(d):
                out.append((m, i + 1, j + 1, float(comp.mean[i]), float(comp.cov[i, j])))
    return out


# ------------------------------------------------------------ per-group models
PARAM_COLUMNS = ("_consts", "_means", "_inverses")


def member_parameters(ensemble: GaussianEnsemble) -> tuple[list[float], list[list[float]], list[list[float]]]:
    """Per member of a one-component ensemble: the log-density constant, the
    mean and the inverse Cholesky factor (row-major), for joining as data."""
    consts, means, inverses = [], [], []
    for prepared in ensemble._prepared():
        if len(prepared) != 1:
            raise ValueError("parameters as data support one-component members")
        const, mean, inv = prepared[0]
        consts.append(float(const))
        means.append([float(v) for v in mean])
        inverses.append([float(v) for v in inv.reshape(-1)])
    return consts, means, inverses


def joined_score_columns(features: Sequence[str], k: int) -> list[Column]:
    """K log-densities from parameters held in columns ``_consts``,
    ``_means`` and ``_inverses`` (see ``member_parameters``), evaluated with
    SQL higher-order functions, so every row can carry its own model."""
    d = len(features)
    x = "array(array(" + ", ".join(f"CAST(`{f}` AS DOUBLE)" for f in features) + "))"
    out = []
    for m in range(k):
        # Lambda variables hide columns of the same name, so they take names no feature has.
        inner = (
            f"aggregate(sequence(0, _row), CAST(0 AS DOUBLE), (_sum, _at) -> _sum + "
            f"element_at(_inverses[{m}], _row * {d} + _at + 1) * (element_at(_x, _at + 1) - element_at(_means[{m}], _at + 1)))"
        )
        quad = f"aggregate(sequence(0, {d - 1}), CAST(0 AS DOUBLE), (_total, _row) -> _total + pow({inner}, 2))"
        # The features become a variable, so that their array is made once and not for every term.
        out.append(F.expr(f"transform({x}, _x -> _consts[{m}] - 0.5 * {quad})[0]"))
    return out
