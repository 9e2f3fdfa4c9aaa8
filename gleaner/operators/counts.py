"""Row and label counts, and the percentile thresholds derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.labels import NEGATIVE, POSITIVE


def count_rows(df: DataFrame, predicates: Mapping[str, Column | str | None]) -> DataFrame:
    """One row per named predicate with the number of rows satisfying it.

    All counts come from one scan; a null predicate result counts as false,
    and ``None`` means no predicate (every row).
    """
    aggs = []
    for name, pred in predicates.items():
        if pred is None:
            aggs.append(F.count(F.lit(1)).alias(name))
        else:
            cond = F.expr(pred) if isinstance(pred, str) else pred
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    wide = df.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(n).alias("predicate"), F.col(f"`{n}`").alias("n")) for n in predicates]
    )
    return wide.select(F.inline(entries))


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Positive, negative and unlabelled counts of a normalised label (one row)."""
    lab = F.col(label_col)
    return df.agg(
        F.count_if(lab == POSITIVE).alias("positive"),
        F.count_if(lab == NEGATIVE).alias("negative"),
        F.count_if(~lab.isin(POSITIVE, NEGATIVE) | lab.isNull()).alias("unlabeled"),
    )


def raw_label_counts(df: DataFrame, label_col: str, spellings: Sequence[str]) -> DataFrame:
    """Count of each known spelling (0 when absent) plus one row with a null
    ``raw_label`` counting every other value, empty and null included."""
    lab = F.col(label_col)
    aggs = [F.count_if(lab == s).alias(f"_s{i}") for i, s in enumerate(spellings)]
    aggs.append(F.count_if(lab.isNull() | ~lab.isin(*spellings)).alias("_other"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(s).cast("string").alias("raw_label"), F.col(f"_s{i}").alias("n"))
        for i, s in enumerate(spellings)
    ]
    entries.append(F.struct(F.lit(None).cast("string").alias("raw_label"), F.col("_other").alias("n")))
    return wide.select(F.inline(F.array(*entries)))


def thresholds_from_counts(
    positive: int,
    negative: int,
    positive_threshold: float | None = None,
    negative_threshold: float | None = None,
) -> tuple[float | None, float | None]:
    """Fill the thresholds the caller left unset: 100·P/(P+N) and 100 minus that.

    With no labelled rows the derived values are None.
    """
    labelled = positive + negative
    derived = None if labelled == 0 else 100.0 * positive / labelled
    pos = positive_threshold if positive_threshold is not None else derived
    neg = negative_threshold
    if neg is None:
        neg = None if derived is None else 100.0 - derived
    return pos, neg


def label_thresholds(df: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: ``positive_threshold`` = 100·P/(P+N), ``negative_threshold`` = 100 − that."""
    counts = label_counts(df, label_col)
    labelled = F.col("positive") + F.col("negative")
    pos = F.try_divide(F.col("positive") * F.lit(100.0), labelled.cast("double"))
    return counts.select(pos.alias("positive_threshold"), (F.lit(100.0) - pos).alias("negative_threshold"))
