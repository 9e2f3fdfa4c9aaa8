"""Feature value expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_value(col: Column | str, fill: float = 0.0) -> Column:
    """A feature as double with null and NaN replaced by ``fill``.

    Integers and decimals are cast straight to double (no 32-bit narrowing).
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(float(fill))), F.lit(float(fill)))


def filled_features(names: Sequence[str], fill: float = 0.0) -> list[Column]:
    """``feature_value`` for each name, keeping the names."""
    return [feature_value(n, fill).alias(n) for n in names]
