"""Rows that may have one of many keys, found without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import join_small

# 32 MB of bits, whatever the number of keys.
FILTER_BITS = 1 << 28
BITMAP_BITS = 32_768


def rows_with_likely_keys(rows: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``keys``, and a few others.

    Every key sets the bit that its hash names; the bits, a table of at most
    ``bits`` / 8 bytes, go to all tasks. So only rows that are likely to meet a key
    are left for the shuffle of an exact join. With ``bits`` / 4 keys about a fifth
    of the other rows pass. Null keys match nothing.
    """
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(bits)) + 1
    bitmaps = (
        keys.where(F.col(key).isNotNull())
        .select(place.alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    same = F.col(key).isNotNull() & (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set
    return join_small(rows, bitmaps, same, -(-bits // BITMAP_BITS), BITMAP_BITS // 8, "left_semi")
