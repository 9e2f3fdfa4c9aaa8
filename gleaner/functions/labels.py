"""Label normalisation: user spellings to 1 (anomalous), 0 (normal), -1 (unlabelled).

Null is always unlabelled, whatever the source type. Matching is exact: no
trimming or case folding, so ``' normal '`` or ``'Anomalous'`` stay unlabelled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = 1
NEGATIVE = 0
UNLABELED = -1


def _as_list(values) -> list:
    if values is None:
        return []
    if isinstance(values, (str, bytes, int, float, bool)):
        return [values]
    return list(values)


def label_from_spellings(
    col: Column | str,
    positive: object | Iterable = POSITIVE,
    negative: object | Iterable = NEGATIVE,
) -> Column:
    """1 where ``col`` equals a positive spelling, 0 for a negative one, else -1.

    Each of ``positive`` and ``negative`` is one value or a list of values;
    the unlabelled spelling needs no entry because every other value,
    including null and the empty string, maps to -1.
    """
    c = F.col(col) if isinstance(col, str) else col
    pos = _as_list(positive)
    neg = _as_list(negative)
    overlap = {repr(v) for v in pos} & {repr(v) for v in neg}
    if overlap:
        raise ValueError(f"label spellings used for both classes: {sorted(overlap)}")
    out = F.when(c.isin(*pos), F.lit(POSITIVE))
    out = out.when(c.isin(*neg), F.lit(NEGATIVE))
    return out.otherwise(F.lit(UNLABELED)).cast("int")


def int_label(col: Column | str) -> Column:
    """Normalise an integer label that already uses 1 / 0 / -1; null becomes -1."""
    return label_from_spellings(col, POSITIVE, NEGATIVE)
