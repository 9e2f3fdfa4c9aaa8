"""Cut-offs, votes and pseudo-labels.

Each unlabelled row is scored by every member. Per member (and per group,
when cut-offs are taken within batches or segments), the low and high cuts
are the ``low_pct``-th and ``high_pct``-th percentiles of the unlabelled
scores. A member votes "anomalous" when the score is strictly below its low
cut and "normal" when strictly above its high cut. Unanimous voting needs all
K members, majority voting more than K div 2.

Output rows: ground truth keeps its label with weight 1.0 and
``is_pseudolabel`` 0; a row winning the low vote becomes label 1 with weight
``alpha``; one winning the high vote becomes label 0 with weight
``alpha_negative``; a row winning both is emitted twice (or dropped with
``on_conflict='drop'``); a row winning neither is dropped.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.labels import NEGATIVE, POSITIVE, UNLABELED
from gleaner.operators.mixture import GaussianEnsemble
from gleaner.operators.percentiles import percentiles
from gleaner.session import join_groups, run_dir

UNANIMOUS = "unanimous"
MAJORITY = "majority"


def score_names(k: int) -> list[str]:
    return [f"score_{m}" for m in range(k)]


def with_scores(df: DataFrame, ensemble: GaussianEnsemble, features: Sequence[str]) -> DataFrame:
    """Add ``score_0 .. score_{K-1}``: each member's log-density of the row."""
    cols = ensemble.score_columns(list(features))
    return df.select("*", *[c.alias(n) for c, n in zip(cols, score_names(ensemble.k))])


def score_cutoffs(
    scored: DataFrame,
    k: int,
    low_pct: float,
    high_pct: float,
    group_cols: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Per group and member: ``low_cut`` and ``high_cut`` of the given scores."""
    for pct in (low_pct, high_pct):
        if not 0.0 <= pct <= 100.0:
            raise ValueError(f"percentile {pct} outside [0, 100]")
    long = percentiles(
        scored,
        score_names(k),
        [low_pct / 100.0, high_pct / 100.0],
        group_cols,
        largest_group=largest_group,
    )
    return long.select(
        *group_cols,
        F.substring_index(F.col("key"), "_", -1).cast("int").alias("member"),
        F.col("values")[0].alias("low_cut"),
        F.col("values")[1].alias("high_cut"),
    )


def _wide_cuts(cuts: DataFrame, k: int, group_cols: Sequence[str]) -> DataFrame:
    aggs = []
    for m in range(k):
        aggs.append(F.max(F.when(F.col("member") == m, F.col("low_cut"))).alias(f"_low_{m}"))
        aggs.append(F.max(F.when(F.col("member") == m, F.col("high_cut"))).alias(f"_high_{m}"))
    return cuts.groupBy(*group_cols).agg(*aggs)


def vote_columns(
    k: int, lows: Sequence[Column], highs: Sequence[Column], voting: str = UNANIMOUS
) -> dict[str, Column]:
    """``low_votes``, ``high_votes`` and the two decisions for a voting rule."""
    names = score_names(k)
    low_votes = sum(
        (F.when(F.col(n) < lo, 1).otherwise(0) for n, lo in zip(names, lows)), F.lit(0)
    )
    high_votes = sum(
        (F.when(F.col(n) > hi, 1).otherwise(0) for n, hi in zip(names, highs)), F.lit(0)
    )
    if voting == UNANIMOUS:
        need = k
    elif voting == MAJORITY:
        need = k // 2 + 1
    else:
        raise ValueError(f"unknown voting strategy {voting!r}")
    return {
        "low_votes": low_votes.cast("int"),
        "high_votes": high_votes.cast("int"),
        "win_low": low_votes >= need,
        "win_high": high_votes >= need,
    }


def votes(
    unlabeled_scored: DataFrame,
    k: int,
    low_pct: float,
    high_pct: float,
    voting: str = UNANIMOUS,
    group_cols: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add vote counts and decisions to scored unlabelled rows.

    Global cut-offs (2K numbers) are inlined as literals; per-group cut-offs
    are a table joined on the group columns, broadcast when it is small.
    """
    cuts = score_cutoffs(unlabeled_scored, k, low_pct, high_pct, group_cols, largest_group)
    return votes_from_cuts(unlabeled_scored, cuts, k, voting, group_cols)


def votes_from_cuts(
    unlabeled_scored: DataFrame,
    cuts: DataFrame,
    k: int,
    voting: str = UNANIMOUS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Votes against cut-offs given as (group_cols, member, low_cut, high_cut)."""
    if not group_cols:
        rows = {r["member"]: r for r in cuts.collect()}
        if not rows:
            lows = highs = [F.lit(None).cast("double")] * k
        else:
            lows = [F.lit(float(rows[m]["low_cut"])) for m in range(k)]
            highs = [F.lit(float(rows[m]["high_cut"])) for m in range(k)]
        frame = unlabeled_scored
    else:
        # Written first, so that its size is known: a small table goes to the
        # scored rows, which then need no shuffle on a group that holds most of them.
        spark = unlabeled_scored.sparkSession
        wide, path = _wide_cuts(cuts, k, group_cols), f"{run_dir(spark, 'cutoffs')}/cuts"
        wide.write.parquet(path)
        wide = spark.read.schema(wide.schema).parquet(path)
        frame = join_groups(unlabeled_scored, wide, group_cols, wide.count(), 16 * k + 64, "left")
        lows = [F.col(f"_low_{m}") for m in range(k)]
        highs = [F.col(f"_high_{m}") for m in range(k)]
    cols = vote_columns(k, lows, highs, voting)
    out = frame.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.drop(*[f"_low_{m}" for m in range(k)], *[f"_high_{m}" for m in range(k)])


def pseudo_label(
    rows: DataFrame,
    ensemble: GaussianEnsemble,
    features: Sequence[str],
    label_col: str,
    keep_cols: Sequence[str],
    low_pct: float,
    high_pct: float,
    voting: str = UNANIMOUS,
    alpha: float = 1.0,
    alpha_negative: float | None = None,
    group_cols: Sequence[str] = (),
    on_conflict: str = "both",
    unlabeled_count: int | None = None,
    persist_scores: bool = True,
    cached: list | None = None,
) -> DataFrame:
    """Ground truth plus pseudo-labelled rows.

    ``rows`` holds ``label_col`` (1 / 0 / -1), the filled ``features`` and
    whatever of ``keep_cols`` and ``group_cols`` should be carried to the
    output. Returns ``keep_cols``, ``group_cols``, ``label``, ``alpha`` and
    ``is_pseudolabel``. The unlabelled scores are persisted (unless the
    caller already persisted ``rows``) so that the cut-offs and the votes
    read them once; pass a list as ``cached`` to receive the persisted frame
    and release it once the result is written.
    """
    if on_conflict not in ("both", "drop"):
        raise ValueError("on_conflict must be 'both' or 'drop'")
    if low_pct > high_pct and on_conflict == "both":
        warnings.warn(
            "the low percentile exceeds the high one: a row can win both votes and is "
            "then emitted with both labels",
            stacklevel=2,
        )
    alpha_negative = alpha if alpha_negative is None else alpha_negative
    carry = list(dict.fromkeys([*keep_cols, *group_cols]))
    lab = F.col(label_col)

    truth = rows.where(lab.isin(POSITIVE, NEGATIVE)).select(
        *carry,
        lab.cast("int").alias("label"),
        F.lit(1.0).alias("alpha"),
        F.lit(0).cast("bigint").alias("is_pseudolabel"),
    )
    unlabeled = rows.where(lab == UNLABELED).select(*carry, *features)
    scored = with_scores(unlabeled, ensemble, features).drop(*[f for f in features if f not in carry])
    if persist_scores:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        if cached is not None:
            cached.append(scored)
    voted = votes(
        scored, ensemble.k, low_pct, high_pct, voting, group_cols, largest_group=unlabeled_count
    )
    return emit_labels(truth, voted, carry, alpha, alpha_negative, on_conflict)


def emit_labels(
    truth: DataFrame,
    voted: DataFrame,
    carry: Sequence[str],
    alpha: float,
    alpha_negative: float,
    on_conflict: str = "both",
) -> DataFrame:
    """Ground-truth rows plus one row per won vote (two for a row winning both)."""
    win_low, win_high = F.col("win_low"), F.col("win_high")
    if on_conflict == "drop":
        win_low, win_high = win_low & ~win_high, win_high & ~win_low
    pos = F.struct(F.lit(POSITIVE).alias("label"), F.lit(float(alpha)).alias("alpha"))
    neg = F.struct(F.lit(NEGATIVE).alias("label"), F.lit(float(alpha_negative)).alias("alpha"))
    emitted = F.filter(F.array(F.when(win_low, pos), F.when(win_high, neg)), lambda e: e.isNotNull())
    pseudo = voted.select(*carry, F.inline(emitted)).select(
        *carry,
        F.col("label").cast("int").alias("label"),
        F.col("alpha"),
        F.lit(1).cast("bigint").alias("is_pseudolabel"),
    )
    return truth.unionByName(pseudo)


def labeling_summary(labelled: DataFrame) -> DataFrame:
    """Rows and total weight per (label, is_pseudolabel) after labelling."""
    return labelled.groupBy("label", "is_pseudolabel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("alpha").alias("alpha_sum")
    )
