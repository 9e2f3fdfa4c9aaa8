"""Exact, linearly interpolated percentiles per group.

The value at fraction f of n sorted values is the one at position (n-1)*f,
interpolated between its two neighbours (NumPy's default "linear" rule).

Two routes give the same numbers:

* groups of at most ``max_exact_group`` rows use Spark's ``percentile``
  aggregate, which holds one group's distinct values in one task;
* larger groups are bracketed: ``percentile_approx`` gives two values around
  each target rank, one pass counts the rows below the bracket, and only the
  few values inside it are ranked exactly. Where each group has its own
  fractions, the bracket lies between two of GRID_STEPS evenly spaced quantiles.

Ranking a whole group (range-partitioned on (group, value), counted per
partition, prefix-summed on the driver, picked in one streaming pass) is the
fallback. Null is a group like any other on every route.

No route sorts a whole group in one task, so a group holding a third of all
rows is as safe as a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gleaner.session import join_groups, run_dir, ship_package

MAX_EXACT_GROUP = 1_000_000
ROWS_PER_RANGE_PARTITION = 1_000_000
BRACKET_ACCURACY = 100_000
GRID_STEPS = 256


def _long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(v).alias("key"), F.col(v).cast("double").alias("v")) for v in value_cols]
    )
    return df.select(*group_cols, F.inline(entries)).where(F.col("v").isNotNull())


def percentiles(
    df: DataFrame,
    value_cols: Sequence[str],
    fractions: Sequence[float],
    group_cols: Sequence[str] = (),
    max_exact_group: int = MAX_EXACT_GROUP,
    largest_group: int | None = None,
) -> DataFrame:
    """Exact percentiles of each value column per group.

    Returns one row per group and value column: ``group_cols``, ``key`` (the
    value column's name), ``n`` and ``values`` (an array aligned with
    ``fractions``). Nulls are ignored; a group with no values gets no row.
    ``largest_group`` may give a known bound on group sizes to skip a count.
    """
    fractions = [float(f) for f in fractions]
    for f in fractions:
        if not 0.0 <= f <= 1.0:
            raise ValueError(f"fraction {f} outside [0, 1]")
    group_cols = list(group_cols)
    if largest_group is None:
        largest_group = _largest_group(df, group_cols, value_cols)
    if largest_group <= max_exact_group:
        return _by_aggregate(df, value_cols, fractions, group_cols)
    return _by_bracket(df, value_cols, fractions, group_cols)


def _largest_group(df: DataFrame, group_cols, value_cols) -> int:
    counts = [F.count(v).alias(f"_n{i}") for i, v in enumerate(value_cols)]
    per = df.groupBy(*group_cols).agg(*counts)
    row = per.agg(F.max(F.greatest(*[F.col(f"_n{i}") for i in range(len(value_cols))], F.lit(0)))).first()
    return int(row[0] or 0)


def _by_aggregate(df, value_cols, fractions, group_cols) -> DataFrame:
    frac = F.array(*[F.lit(f) for f in fractions])
    aggs = []
    for i, v in enumerate(value_cols):
        aggs.append(F.count(v).alias(f"_n{i}"))
        aggs.append(F.percentile(F.col(v).cast("double"), frac).alias(f"_p{i}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(v).alias("key"),
                F.col(f"_n{i}").alias("n"),
                F.col(f"_p{i}").alias("values"),
            )
            for i, v in enumerate(value_cols)
        ]
    )
    out = wide.select(*group_cols, F.inline(entries))
    return out.where(F.col("n") > 0)


def percentiles_per_group(
    df: DataFrame, value_cols: Sequence[str], group_fractions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """As ``percentiles`` where each group has its own fractions.

    ``group_fractions`` holds ``group_cols`` and the array ``fractions``, equally long
    in every row; groups without a row there get none here. Nothing is collected, so
    there may be any number of groups.
    """
    width = group_fractions.select(F.max(F.size("fractions"))).first()[0] or 0
    return _by_bracket(df, value_cols, [None] * width, list(group_cols), own=group_fractions)


def _ranks_of(fractions, n):
    """(fraction index, low rank, high rank, weight) for linear interpolation."""
    out = []
    for fi, f in enumerate(fractions):
        pos = (n - 1) * f
        lo = int(math.floor(pos))
        out.append((fi, lo, min(lo + 1, n - 1), pos - lo))
    return out


def _values_at_ranks(long: DataFrame, keys: list[str], ranks_for) -> tuple[dict, dict]:
    """Values at given 0-based ranks of ``v`` within each key.

    ``ranks_for(key, n)`` names the ranks wanted for a key with n values.
    Rows are range-partitioned on (key, v), each partition's chunk per key
    is counted, the small chunk table is prefix-summed on the driver and one
    streaming pass picks the rows. Returns ({key: n}, {(key, rank): value}).
    """
    total = long.count()
    parts = max(1, math.ceil(total / ROWS_PER_RANGE_PARTITION))
    ranged = (
        long.repartitionByRange(parts, *keys, "v")
        .sortWithinPartitions(*keys, "v")
        .withColumn("_pid", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        chunks = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("c")).collect()
        by_key: dict[tuple, list] = {}
        for r in chunks:
            by_key.setdefault(tuple(r[k] for k in keys), []).append((r["_pid"], r["c"]))
        wanted: dict[tuple, int] = {}
        sizes = {}
        for key, items in by_key.items():
            items.sort()
            n = sum(c for _, c in items)
            sizes[key] = n
            starts, acc = [], 0
            for pid, c in items:
                starts.append((pid, acc, c))
                acc += c
            for rank in ranks_for(key, n):
                for pid, start, c in starts:
                    if start <= rank < start + c:
                        wanted[(pid, *key, rank - start)] = rank
        values = {}
        for r in _pick_ranks(ranged, keys, wanted):
            values[(tuple(r[k] for k in keys), int(r["rank"]))] = float(r["v"])
    finally:
        ranged.unpersist()
    return sizes, values


def _result(df, group_cols, rows) -> DataFrame:
    schema = T.StructType(
        [f for f in df.select(*group_cols).schema.fields]
        + [
            T.StructField("key", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("values", T.ArrayType(T.DoubleType())),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def _by_bracket(df, value_cols, fractions, group_cols, accuracy: int = BRACKET_ACCURACY, own: DataFrame | None = None) -> DataFrame:
    """Exact percentiles of large groups without sorting them.

    ``percentile_approx`` (rank error at most n / accuracy) brackets each target
    rank between two values a <= b. One aggregate counts the rows below each a,
    and only the values from a to b, about 6 n / accuracy of them, are counted
    by value and ranked. Columns stay side by side throughout, so no row is
    copied per column. A bracket that misses its rank falls back to ranking the
    whole group.

    With ``own``, a table of each group's fractions, the quantiles are a fixed grid,
    because their ranks must be constants, and the bracket takes one step of it more
    on both sides than needed, far beyond the rank error.
    """
    spark = df.sparkSession
    work = run_dir(spark, "percentiles")
    eps = 3.0 / accuracy
    cuts = [(i, j) for i in range(len(value_cols)) for j in range(len(fractions))]
    rows = df.select(*group_cols, *[F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(value_cols)])

    if own is None:
        probes = F.array(*[F.lit(min(1.0, max(0.0, f + d))) for f in fractions for d in (-eps, eps)])
    else:
        probes = F.array(*[F.lit(step / GRID_STEPS) for step in range(GRID_STEPS + 1)])
    aggs = []
    for i in range(len(value_cols)):
        v = F.col(f"_v{i}")
        aggs += [F.min(v).alias(f"_low{i}"), F.max(v).alias(f"_high{i}"), F.percentile_approx(v, probes, accuracy).alias(f"_q{i}"), F.count(v).alias(f"_size{i}")]
    ends = []
    for i, j in cuts:
        if own is None:
            first, last = F.lit(fractions[j] <= eps), F.lit(fractions[j] >= 1 - eps)
            below, above = F.col(f"_q{i}")[2 * j], F.col(f"_q{i}")[2 * j + 1]
        else:
            step = F.floor(F.get("fractions", F.lit(j)) * GRID_STEPS).cast("int")
            first, last = step < 2, step > GRID_STEPS - 3
            below, above = F.get(f"_q{i}", step - 1), F.get(f"_q{i}", step + 2)
        # In a small group the next rank may lie beyond the next quantile.
        small = F.col(f"_size{i}") < (4 / eps if own is None else 4 * GRID_STEPS)
        ends.append(F.when(small | first, F.col(f"_low{i}")).otherwise(below).alias(f"_a{i}_{j}"))
        ends.append(F.when(small | last, F.col(f"_high{i}")).otherwise(above).alias(f"_b{i}_{j}"))
    brackets = rows.groupBy(*group_cols).agg(*aggs)
    if own is not None:
        brackets = join_groups(brackets, own.select(*group_cols, "fractions"), group_cols)
        ends += [F.get("fractions", F.lit(j)).alias(f"_f{j}") for j in range(len(fractions))]
    brackets = brackets.select(*group_cols, *ends)
    brackets.write.parquet(f"{work}/brackets")
    brackets = spark.read.schema(brackets.schema).parquet(f"{work}/brackets")
    if group_cols:
        rows = join_groups(rows, brackets, group_cols, brackets.count(), 16 * len(cuts) + 64)
    else:
        only = brackets.first()
        rows = rows.select("*", *[F.lit(only[c]).cast("double").alias(c) for c in brackets.columns])

    def v(i):
        return F.col(f"_v{i}")

    def fraction(j):
        return F.lit(fractions[j]) if own is None else F.col(f"_f{j}")

    below = rows.groupBy(*group_cols, *[f"_f{j}" for j in range(len(fractions)) if own is not None]).agg(
        *[F.count(v(i)).alias(f"_n{i}") for i in range(len(value_cols))],
        *[F.count_if(v(i) < F.col(f"_a{i}_{j}")).alias(f"_c{i}_{j}") for i, j in cuts],
    )
    below = below.select(
        *group_cols,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(value_cols[i]).alias("key"),
                        F.lit(j).alias("cut"),
                        F.col(f"_n{i}").alias("n"),
                        F.col(f"_c{i}_{j}").alias("below"),
                        ((F.col(f"_n{i}") - 1) * fraction(j)).alias("at"),
                    )
                    for i, j in cuts
                ]
            )
        ),
    ).where("n > 0")
    inside = [
        F.when(
            v(i).between(F.col(f"_a{i}_{j}"), F.col(f"_b{i}_{j}")),
            F.struct(F.lit(value_cols[i]).alias("key"), F.lit(j).alias("cut"), v(i).alias("v")),
        )
        for i, j in cuts
    ]
    inner = rows.select(*group_cols, F.inline(F.array_compact(F.array(*inside))))
    inner = inner.groupBy(*group_cols, "key", "cut", "v").agg(F.count(F.lit(1)).alias("c"))
    upto = F.sum("c").over(Window.partitionBy(*group_cols, "key", "cut").orderBy("v"))
    keys = [*group_cols, "key", "cut"]
    ranked = join_groups(below, inner.withColumn("upto", upto), keys, how="left")

    def value_at(rank):
        local = rank - F.col("below")
        return F.max(F.when((local >= F.col("upto") - F.col("c")) & (local < F.col("upto")), F.col("v")))

    low = F.floor("at")
    found = ranked.groupBy(*keys, "n", "at").agg(
        value_at(low).alias("lo"), value_at(F.least(low + 1, F.col("n") - 1)).alias("hi")
    )
    value = F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("at") - F.floor("at"))
    result = found.groupBy(*group_cols, "key", "n").agg(
        F.array(*[F.max(F.when(F.col("cut") == j, value)) for j in range(len(fractions))]).alias("values")
    )
    result.write.parquet(f"{work}/result")
    result = spark.read.schema(result.schema).parquet(f"{work}/result")
    missed = result.where(F.exists("values", lambda x: x.isNull())).select(*group_cols, "key")
    count = missed.count()
    if not count:
        return result
    if own is not None:
        raise RuntimeError(f"the quantiles of {count} groups are further off than their accuracy allows")
    ship_package(spark)
    long = join_groups(_long(df, group_cols, value_cols), missed, [*group_cols, "key"], count, 64)
    whole = _result(df, group_cols, _by_ranges_long(long, [*group_cols, "key"], fractions))
    return result.where(~F.exists("values", lambda x: x.isNull())).unionByName(whole)


def _by_ranges_long(long: DataFrame, keys: list[str], fractions) -> list[tuple]:
    sizes, values = _values_at_ranks(long, keys, lambda k, n: [r for _, lo, hi, _ in _ranks_of(fractions, n) for r in (lo, hi)])
    rows = []
    for key, n in sizes.items():
        vals = []
        for _, lo, hi, w in _ranks_of(fractions, n):
            a, b = values[(key, lo)], values[(key, hi)]
            vals.append(a + (b - a) * w)
        rows.append((*key, n, vals))
    return rows


def _pick_ranks(ranged: DataFrame, keys: list[str], wanted: dict) -> list:
    """Stream each sorted partition and keep the rows at the wanted local ranks.

    Rows arrive sorted by key, so each key is one contiguous block per Arrow
    batch; the work per batch is vectorised over blocks, not rows.
    """
    schema = T.StructType(
        [f for f in ranged.select(*keys).schema.fields]
        + [T.StructField("rank", T.LongType()), T.StructField("v", T.DoubleType())]
    )
    targets: dict[tuple, list[tuple[int, int]]] = {}
    for (pid, *key_and_local), rank in wanted.items():
        *key, local = key_and_local
        targets.setdefault((pid, *key), []).append((local, rank))

    def pick(batches):
        seen: dict[tuple, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            firsts = pdf[keys].drop_duplicates()
            starts = list(firsts.index) + [len(pdf)]
            values = pdf["v"].to_numpy()
            rows = []
            for b, key in enumerate(firsts.itertuples(index=False, name=None)):
                lo, hi = starts[b], starts[b + 1]
                before = seen.get(key, 0)
                seen[key] = before + (hi - lo)
                for local, rank in targets.get((pid, *key), ()):
                    if before <= local < before + (hi - lo):
                        rows.append((*key, rank, float(values[lo + local - before])))
            if rows:
                yield pd.DataFrame(rows, columns=[*keys, "rank", "v"])

    frame = ranged.select(*keys, "v", "_pid")
    return frame.mapInPandas(pick, schema).collect()
