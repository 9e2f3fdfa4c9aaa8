"""Exact-size random samples, splits, permutations and batch numbers.

Randomness is the seeded row hash ``h(purpose, id)`` (32 bits), with the id
breaking ties, so every result is repeatable and independent of
partitioning.

* ``smallest_k_bound`` finds the k-th smallest (h, id) with two small
  histogram aggregates (65,536 buckets of the high, then the low 16 bits of
  h) and one tiny collect of the rows sharing the boundary hash. A sample of
  exactly k rows is then a plain filter: no global sort, no window over all
  rows, no join back.
* ``hash_positions`` gives every row its rank by (h, id): bucket counts are
  prefix-summed in a small table and rows are ranked only within their
  bucket; ids repeated very often are numbered per input partition.
* ``ordered_positions`` does the same for an arbitrary order via range
  partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gleaner.functions.hashing import row_hash
from gleaner.session import join_small

BUCKET_BITS = 16


def smallest_k_bound(df: DataFrame, h: Column, ident: Column, k: int):
    """The k-th smallest (h, id) among the rows of ``df`` (1-based), or None
    when k <= 0; ``'all'`` when the frame has at most k rows."""
    if k <= 0:
        return None
    keys = df.select(h.alias("h"), ident.alias("id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        high = keys.groupBy(F.shiftright(F.col("h"), BUCKET_BITS).alias("b")).count().collect()
        total = sum(r["count"] for r in high)
        if total <= k:
            return "all"
        bucket, need = _locate(sorted((r["b"], r["count"]) for r in high), k)
        rows = keys.where(F.shiftright(F.col("h"), BUCKET_BITS) == bucket)
        low = rows.groupBy("h").count().collect()
        hval, need = _locate(sorted((r["h"], r["count"]) for r in low), need)
        rows = keys.where(F.col("h") == hval)
        # Copies of one id share its hash: count them instead of collecting
        # them, so a hot id never brings its rows to the driver.
        ids = rows.groupBy("h", "id").count().collect()
        key, _ = _locate(sorted(((r["h"], r["id"]), r["count"]) for r in ids), need)
        return key
    finally:
        keys.unpersist()


def smallest_k_bounds(df: DataFrame, group: Column, h: Column, ident: Column, sizes: Sequence[int]) -> dict:
    """For every group and each k of ``sizes``, the k-th smallest (h, id): {(group, k): bound}.

    A group of at most k rows has the bound ``'all'``. All groups and sizes share one
    histogram of hash buckets; only rows of the buckets that hold a bound are ranked.
    """
    keys = df.select(group.alias("g"), h.alias("h"), ident.alias("id")).where("g IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bucket = F.shiftright("h", BUCKET_BITS).alias("b")
        high = keys.groupBy("g", bucket).agg(F.count(F.lit(1)).alias("n"))
        high = high.withColumn("upto", F.sum("n").over(Window.partitionBy("g").orderBy("b")))
        wanted = high.withColumn("k", F.explode(F.array(*[F.lit(k).cast("long") for k in sizes])))
        places = wanted.where("k <= upto AND k > upto - n").select("g", "b", "k", (F.col("k") - F.col("upto") + F.col("n")).alias("need"))
        # At most one row per group and size.
        rank = F.row_number().over(Window.partitionBy("g", "k").orderBy("h", "id"))
        near = keys.withColumn("b", bucket).join(F.broadcast(places), ["g", "b"]).withColumn("rank", rank).where("rank = need")
        found = {(r["g"], r["k"]): (r["h"], r["id"]) for r in near.collect()}
        groups = [r["g"] for r in keys.select("g").distinct().collect()]
        return {(g, k): found.get((g, k), "all") for g in groups for k in sizes}
    finally:
        keys.unpersist()


def _locate(counts: Sequence[tuple], k: int):
    """The key holding the k-th item and the rank of that item within it."""
    acc = 0
    for key, c in counts:
        if acc + c >= k:
            return key, k - acc
        acc += c
    raise ValueError("k exceeds the number of rows")


def within_bound(h: Column, ident: Column, bound) -> Column:
    """True for rows whose (h, id) is at most ``bound``."""
    if bound is None:
        return F.lit(False)
    if bound == "all":
        return F.lit(True)
    bh, bid = bound
    return (h < F.lit(bh)) | ((h == F.lit(bh)) & (ident <= F.lit(bid)))


def flag_smallest(
    df: DataFrame,
    purpose: str,
    id_col: str,
    k: int,
    among: Column | None = None,
    flag: str = "selected",
    seed: int = 42,
) -> DataFrame:
    """Add boolean ``flag``: true for exactly the k rows (of those satisfying
    ``among``) with the smallest (h(purpose, id), id)."""
    h = row_hash(purpose, F.col(id_col), seed)
    pool = df if among is None else df.where(among)
    bound = smallest_k_bound(pool, h, F.col(id_col), k)
    chosen = within_bound(h, F.col(id_col), bound)
    if among is not None:
        chosen = F.coalesce(among, F.lit(False)) & chosen
    return df.withColumn(flag, chosen)


def hash_positions(
    df: DataFrame, purpose: str, id_col: str, position: str = "position", seed: int = 42, bucket_rows: int = 1_000_000
) -> DataFrame:
    """Add the 1-based rank of each row by (h(purpose, id), id).

    Rows are shuffled once, by 65,536 hash buckets, and ranked within them.
    Only if a bucket exceeds ``bucket_rows``, as it does when many rows share
    one id, are the rows ranked by their keys instead, as follows.

    Distinct keys are counted (map-side combined, so a hot id is one row per
    partition before the shuffle), prefix-summed within 65,536 hash buckets,
    and each row finds its start by a join on its key. Copies of one id tie
    and take consecutive positions: when ids repeat, the rows are first
    checkpointed with the partition they were read from, and the copies are
    numbered per (id, partition), so a hot id is spread over as many tasks as
    the input has partitions and never gathered into one.
    """
    # Rows without an id hash to -1: they rank first and keep a bucket, so
    # the equi-join with the bucket offsets never drops them.
    h = F.coalesce(row_hash(purpose, F.col(id_col), seed), F.lit(-1).cast("bigint"))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), BUCKET_BITS))
    fullest = keyed.groupBy("_b").count().agg(F.max("count")).first()[0] or 0
    if fullest <= bucket_rows:
        return _ranked(keyed, "_b", [F.col("_h"), F.col(id_col)], position, 1 << BUCKET_BITS).drop("_h", "_b")
    key = ["_b", "_h", id_col]
    largest = keyed.groupBy(*key).count().agg(F.max("count")).first()[0]
    if largest is not None and largest > 1:
        # The partition id is a positional salt: fix it once in a reliable
        # checkpoint so that every later read sees the same value.
        keyed = (
            keyed.withColumn("_p", F.spark_partition_id())
            .withColumn("_m", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
        key = [*key, "_p"]
    starts = _key_starts(keyed, key, id_col)
    joined = _join_null_safe(keyed, starts, key)
    if "_p" in key:
        local = F.row_number().over(Window.partitionBy(*key).orderBy("_m"))
    else:
        local = F.lit(1)
    ranked = joined.withColumn(position, (F.col("_start") + local).cast("bigint"))
    return ranked.drop("_h", "_b", "_p", "_m", "_start")


def _key_starts(keyed: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """For each distinct key, the number of rows ordered before it."""
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
    bucket_sizes = groups.groupBy("_b").agg(F.sum("_c").alias("_c"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select("_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    earlier = Window.partitionBy("_b").orderBy(*key[1:]).rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select(*key, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_s"))
    # At most 2^16 buckets: the offsets table has a fixed size bound.
    return join_small(starts, offsets, "_b", 1 << BUCKET_BITS, 16).select(
        *key, (F.col("_off") + F.col("_s")).alias("_start")
    )


def _join_null_safe(rows: DataFrame, starts: DataFrame, key: list[str]) -> DataFrame:
    """Join on ``key`` treating nulls as equal, so rows without an id keep
    their place."""
    starts = starts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)], "_start")
    on = [rows[c].eqNullSafe(starts[f"_k{i}"]) for i, c in enumerate(key)]
    return rows.join(starts, on).drop(*[f"_k{i}" for i in range(len(key))])


def _ranked(keyed: DataFrame, bucket: str, order: list[Column], position: str, buckets: int) -> DataFrame:
    counts = keyed.groupBy(bucket).agg(F.count(F.lit(1)).alias("_c"))
    prefix = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_c").over(prefix), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    ranked = join_small(keyed.withColumn("_r", local), offsets, bucket, buckets, 16)
    return ranked.withColumn(position, (F.col("_off") + F.col("_r")).cast("bigint")).drop("_r", "_off")


def ordered_positions(
    df: DataFrame, order_cols: Sequence[str], position: str = "position", rows_per_range: int = 1_000_000
) -> DataFrame:
    """Add the 1-based rank of each row by ``order_cols`` (ascending, unique).

    Rows are range-partitioned on the order, each range is counted and ranked
    on its own, and the small table of range counts (one row per million
    input rows) gives the offsets. The order must be unique (an id column):
    range partitioning cannot split one repeated value over several tasks.
    """
    total = df.count()
    parts = max(1, math.ceil(total / rows_per_range))
    if parts == 1:
        keyed = df.withColumn("_b", F.lit(0))
    else:
        # Counts and ranks must see the same ranges, so the range that a row is
        # in is fixed once in a reliable checkpoint.
        keyed = df.repartitionByRange(parts, *order_cols).withColumn("_b", F.spark_partition_id()).checkpoint(eager=True)
    return _ranked(keyed, "_b", [F.col(c) for c in order_cols], position, parts).drop("_b")


def limit_rows(df: DataFrame, n: int | None, order_cols: Sequence[str] = ()) -> DataFrame:
    """At most n rows, the first n by ``order_cols`` for a repeatable result;
    0 or None means no limit."""
    if not n:
        return df
    if order_cols:
        return df.orderBy(*order_cols).limit(int(n))
    return df.limit(int(n))
