"""Chosen statistics of any table in two scans, however many columns it has.

The first scan takes moments and, for exact medians, two approximate quantiles that
enclose each. The second one turns every row into small (column, value) entries and counts
them: values for distinct counts and vocabularies, and only those values between the two
quantiles for medians. Rows themselves are never copied or shuffled.

Distinct counts are exact. Spark's 64-bit hash maps different values of one type of up to
eight bytes to different numbers, so their hash stands for them; others are kept as text,
or by their SHA-256 where they are long.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.operators.percentiles import BRACKET_ACCURACY, percentiles
from gleaner.session import run_dir

MOMENTS = ("mean", "variance", "min", "max")
STATISTICS = (*MOMENTS, "median", "cardinality", "vocabulary")
RESULT = "column_name string, statistic string, number double, text string"

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMBERS = (*INTEGERS, T.FloatType, T.DoubleType, T.DecimalType)
NESTED = (T.StructType, T.ArrayType, T.MapType)
LONG_TEXT = 64
VALUE, INSIDE, BELOW = 0, 1, 2


@dataclass
class ProfileRequest:
    """What to find out about one table: its rows under ``where`` (SQL, or all), and either
    statistics for every column of a fitting type or the columns for each statistic."""

    table: str
    rows: DataFrame
    statistics: Sequence[str] | dict[str, Sequence[str]]
    where: str | None = None
    top: int = 3


def fits(statistic: str, kind: T.DataType) -> bool:
    if statistic == "cardinality":
        return not isinstance(kind, NESTED)
    if statistic == "vocabulary":
        return isinstance(kind, (T.StringType, T.BooleanType, *INTEGERS))
    return isinstance(kind, NUMBERS)


def present(name: str, kind: T.DataType, nan_is_value: bool = False) -> Column:
    """The column with NaN as null, unless it counts, and -0.0 as 0.0."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0).cast(kind)
        return value if nan_is_value else F.when(~F.isnan(value), value)
    return value


def value_entry(place: int, name: str, kind: T.DataType, as_text: bool, nan_is_value: bool = False) -> Column:
    """(column, kind, hash, number, text) for the value of one column, null for a null."""
    value = present(name, kind, nan_is_value)
    short = isinstance(kind, (T.BooleanType, *INTEGERS, T.FloatType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType))
    if short or (isinstance(kind, T.DecimalType) and kind.precision <= 18):
        hashed, text = (F.lit(0).cast("long"), value.cast("string")) if as_text else (F.xxhash64(value), F.lit(None).cast("string"))
    else:
        if isinstance(kind, NESTED):
            value = F.to_json(value, {"ignoreNullFields": "false"})
        text = F.hex(value) if isinstance(kind, T.BinaryType) else value.cast("string")
        hashed = F.lit(0).cast("long")
        if not as_text:
            is_long = F.length(text) > LONG_TEXT
            hashed, text = is_long.cast("long"), F.when(is_long, F.sha2(text, 256)).otherwise(text)
    return F.when(value.isNotNull(), entry(place, VALUE, hashed=hashed, text=text))


def entry(place: int, kind: Column | int, hashed=None, number=None, text=None) -> Column:
    fields = (F.lit(place).alias("column"), F.lit(kind).alias("kind"), (F.lit(0).cast("long") if hashed is None else hashed).alias("hash"))
    return F.struct(*fields, F.lit(number).cast("double").alias("number"), F.lit(text).cast("string").alias("text"))


def count_entries(rows: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """How often each entry occurs; equal ones are counted before they are shuffled."""
    long = rows.select(F.inline(F.array(*entries))).where("column IS NOT NULL")
    return long.groupBy("column", "kind", "hash", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """column_name and n_distinct, the exact number of distinct non-null values; NaN is
    one, and values of nested columns are compared whole."""
    entries = [value_entry(i, c, rows.schema[c].dataType, as_text=False, nan_is_value=True) for i, c in enumerate(names)]
    every = rows.sparkSession.createDataFrame(list(enumerate(names)), "column int, column_name string")
    if not entries:
        return every.select("column_name", F.lit(0).cast("long").alias("n_distinct"))
    counts = count_entries(rows, entries).groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return every.join(counts, "column", "left").select("column_name", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def profile_columns(request: ProfileRequest) -> DataFrame:
    """column_name, statistic, number, text: one row per column and statistic.

    mean, variance (of the sample), min, max and median (interpolated) hold for numbers;
    cardinality for all but nested columns; vocabulary for text, boolean and integer
    columns, as ``top_1`` and on with the value in ``text`` and its count in ``number``,
    ties by smaller text. Null and NaN are left out. A statistic without values is null,
    a cardinality 0.
    """
    rows = request.rows if request.where is None else request.rows.where(request.where)
    spark, kinds = rows.sparkSession, {f.name: f.dataType for f in rows.schema.fields}
    unknown = set(request.statistics) - set(STATISTICS)
    if unknown:
        raise ValueError(f"unknown statistics: {', '.join(sorted(unknown))}")
    chosen = request.statistics if isinstance(request.statistics, dict) else dict.fromkeys(request.statistics, list(kinds))
    chosen = {statistic: [c for c in names if fits(statistic, kinds[c])] for statistic, names in chosen.items()}
    numbers = sorted({c for s in (*MOMENTS, "median") for c in chosen.get(s, ())}, key=list(kinds).index)
    medians, places = chosen.get("median", []), {c: i for i, c in enumerate(kinds)}

    facts = first_scan(rows, numbers, medians, kinds)
    found = [(c, s, facts[c][s], None) for s in MOMENTS for c in chosen.get(s, ())]
    entries = []
    for c in medians:
        low, high, value = *facts[c]["bracket"], present(c, kinds[c]).cast("double")
        if low is not None:
            entries.append(F.when(value.between(low, high), entry(places[c], INSIDE, number=value)).when(value < low, entry(places[c], BELOW)))
    words, counted = chosen.get("vocabulary", []), chosen.get("cardinality", [])
    entries += [value_entry(places[c], c, kinds[c], as_text=c in words) for c in kinds if c in words or c in counted]
    if not entries:
        return spark.createDataFrame([*found, *[(c, "median", None, None) for c in medians]], RESULT)
    path = f"{run_dir(spark, 'statistics')}/entries"
    count_entries(rows, entries).write.parquet(path)
    tally = spark.read.parquet(path)

    found += [(c, "median", value, None) for c, value in exact_medians(rows, tally, medians, places, kinds, facts).items()]
    distinct = {r["column"]: r["n"] for r in tally.where(f"kind = {VALUE}").groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    found += [(c, "cardinality", float(distinct.get(places[c], 0)), None) for c in counted]
    result = spark.createDataFrame(found, RESULT)
    if not words:
        return result
    names = spark.createDataFrame([(places[c], c) for c in words], "column int, column_name string")
    rank = F.expr("row_number() OVER (PARTITION BY column ORDER BY n DESC, text)")
    top = tally.where(f"kind = {VALUE}").join(names, "column").withColumn("rank", rank).where(F.col("rank") <= request.top)
    return result.unionByName(
        top.select("column_name", F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("statistic"), F.col("n").cast("double").alias("number"), "text")
    )


def first_scan(rows: DataFrame, numbers: Sequence[str], medians: Sequence[str], kinds: dict) -> dict[str, dict]:
    """Moments of each column, and two values that enclose its median."""
    if not numbers:
        return {}
    eps = 3 / BRACKET_ACCURACY
    aggregates = []
    for i, c in enumerate(numbers):
        value = present(c, kinds[c]).cast("double")
        takes = {"n": F.count, "mean": F.avg, "variance": F.var_samp, "min": F.min, "max": F.max}
        aggregates += [take(value).alias(f"{name}_{i}") for name, take in takes.items()]
        if c in medians:
            probes = F.array(F.lit(0.5 - eps), F.lit(0.5 + eps))
            aggregates.append(F.percentile_approx(value, probes, BRACKET_ACCURACY).alias(f"near_{i}"))
    row = rows.agg(*aggregates).first()
    facts = {c: {name: row[f"{name}_{i}"] for name in ("n", *MOMENTS)} for i, c in enumerate(numbers)}
    for i, c in enumerate(numbers):
        if c in medians:
            # In a small column the next rank may lie beyond the next quantile.
            small = facts[c]["n"] < 4 / eps
            facts[c]["bracket"] = (facts[c]["min"], facts[c]["max"]) if small else tuple(row[f"near_{i}"])
    return facts


def exact_medians(rows, tally, medians, places, kinds, facts) -> dict[str, float | None]:
    """Medians by rank among the counted values between the two quantiles."""
    if not medians:
        return {}
    # The number of values below comes first: a null sorts before all numbers.
    upto = F.expr("sum(n) OVER (PARTITION BY column ORDER BY number)")
    ranked = tally.where(f"kind IN ({INSIDE}, {BELOW})").withColumn("upto", upto).where("number IS NOT NULL")
    wanted = []
    for c in medians:
        at = (facts[c]["n"] - 1) / 2
        if at >= 0:
            wanted += [(places[c], math.floor(at)), (places[c], math.ceil(at))]
    if not wanted:
        return dict.fromkeys(medians)
    ranks = rows.sparkSession.createDataFrame(sorted(set(wanted)), "column int, rank long")
    hits = ranked.join(F.broadcast(ranks), "column").where("rank >= upto - n AND rank < upto").select("column", "rank", "number").collect()
    values = {(r["column"], r["rank"]): r["number"] for r in hits}
    out, missed = {}, []
    for c in medians:
        at = (facts[c]["n"] - 1) / 2
        low, high = (values.get((places[c], r)) for r in (math.floor(at), math.ceil(at)))
        out[c] = None if low is None or high is None else low + (high - low) / 2
        if at >= 0 and out[c] is None:
            missed.append(c)
    if missed:
        # The quantiles were further off than their accuracy says.
        clean = rows.select(*[present(c, kinds[c]).cast("double").alias(c) for c in missed])
        out |= {r["key"]: r["values"][0] for r in percentiles(clean, missed, [0.5]).collect()}
    return out


def profile_tables(spark: SparkSession, requests: Sequence[ProfileRequest]) -> DataFrame:
    """The profiles of several tables with their ``table`` as table_name."""
    out = spark.createDataFrame([], f"table_name string, {RESULT}")
    for request in requests:
        out = out.unionByName(profile_columns(request).withColumn("table_name", F.lit(request.table)))
    return out
