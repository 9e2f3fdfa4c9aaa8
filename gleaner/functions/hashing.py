"""Seeded row hash used for every random choice (shards, splits, masks, order).

``h(purpose, id)`` is the first 8 hex digits of ``md5('{seed}:{purpose}:{id}')``
read as an unsigned 32-bit integer. It depends only on the row id, so results
do not change with partitioning, retries or executor loss, and a different
purpose gives an independent stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def row_hash(purpose: str, id_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit hash of ``seed``, ``purpose`` and the row id, as a bigint."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    key = F.concat(F.lit(f"{seed}:{purpose}:"), ident.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
