"""Row-wise preparation: selection, predicates, types, nulls, timestamps, scaling and encoding.

All of these are projections or filters (built-in expressions, whole-stage
code generation); the fitted ones (min-max scaling, one-hot categories)
first compute a small summary with one aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gleaner.functions.features import feature_value
from gleaner.operators.profile import INTEGER_TYPES, TIME_TYPES

NULL_PLACEHOLDER = "__NULL_PLACEHOLDER__"
INFREQUENT = "infrequent"
SPLIT_NAMES = ("TRAIN", "VALIDATE", "TEST")
FEATURE_TYPES = (T.BooleanType, T.DecimalType, T.DoubleType, T.FloatType, T.StringType, *INTEGER_TYPES, *TIME_TYPES)


# ------------------------------------------------------------------ selection
def feature_roles(df: DataFrame, ignored: Sequence[str] = ()) -> list[tuple[str, int, str]]:
    """(column, position, role) for the columns left after dropping ``ignored``
    (unknown names are harmless). Scalars usable as features get role
    'feature', structs, arrays and maps 'rejected'."""
    skip = set(ignored)
    out = []
    for i, f in enumerate(c for c in df.schema.fields if c.name not in skip):
        role = "feature" if isinstance(f.dataType, FEATURE_TYPES) else "rejected"
        out.append((f.name, i, role))
    return out


def select_features(df: DataFrame, ignored: Sequence[str] = ()) -> DataFrame:
    """Drop the ignored columns and reject any remaining unsupported type."""
    kept = df.drop(*[c for c in ignored if c in df.columns])
    bad = [name for name, _, role in feature_roles(kept) if role == "rejected"]
    if bad:
        raise TypeError(f"unsupported feature types: {bad}")
    return kept


def where_all(df: DataFrame, clauses: Sequence[str], conjunction: str = "AND") -> DataFrame:
    """Keep rows satisfying every SQL clause (or any, with ``OR``); each clause
    is parenthesised and a null result counts as false. No clauses keep all."""
    if not clauses:
        return df
    conds = [F.expr(f"({c})") for c in clauses]
    combined = conds[0]
    for c in conds[1:]:
        combined = (combined & c) if conjunction.upper() == "AND" else (combined | c)
    # A filter already drops null results; no wrapper, so Parquet gets the predicates.
    return df.where(combined)


def filter_labels(df: DataFrame, label_col: str, values=None, exclude: bool = False) -> DataFrame:
    """Keep (or with ``exclude`` drop) rows whose normalised label is one of
    ``values``; ``None`` keeps every row."""
    if values is None:
        return df
    vals = values if isinstance(values, (list, tuple, set)) else [values]
    cond = F.col(label_col).isin(*vals)
    return df.where(~cond if exclude else cond)


def clean_name(name: str) -> str:
    """Every character other than a letter, digit or underscore becomes '_'."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def clean_column_names(names: Sequence[str]) -> list[tuple[int, str, str]]:
    """(position, old, new) for the columns kept: a name repeating an earlier
    one (before or after cleaning) is dropped."""
    seen: set[str] = set()
    out = []
    for i, name in enumerate(names):
        new = clean_name(name)
        if new in seen or name in seen:
            continue
        seen.add(new)
        out.append((i, name, new))
    return out


# ---------------------------------------------------------------- types, nulls
def fill_value(df: DataFrame, name: str) -> Column:
    """Null (and NaN) replacement by type: 0 for numbers, false for booleans,
    a placeholder for text."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
    if isinstance(dt, T.DecimalType):
        return F.coalesce(c.cast("double"), F.lit(0.0))
    if isinstance(dt, INTEGER_TYPES):
        return F.coalesce(c, F.lit(0).cast(dt))
    if isinstance(dt, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dt, (T.StringType,)):
        return F.coalesce(c, F.lit(NULL_PLACEHOLDER))
    if isinstance(dt, TIME_TYPES):
        return F.coalesce(c.cast("string"), F.lit(NULL_PLACEHOLDER))
    raise TypeError(f"no null fill for {name}: {dt.simpleString()}")


def was_null(df: DataFrame, name: str) -> Column:
    """True where the raw value is null, or NaN for floating-point columns."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_mask(df: DataFrame, names: Sequence[str], nested: bool = False) -> list[Column]:
    """``{c}_values`` and ``{c}_was_null`` per column, or one struct per column."""
    out = []
    for n in names:
        if nested:
            out.append(F.struct(fill_value(df, n).alias("values"), was_null(df, n).alias("was_null")).alias(n))
        else:
            out += [fill_value(df, n).alias(f"{n}_values"), was_null(df, n).alias(f"{n}_was_null")]
    return out


def parse_timestamp(col: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ, as written whatever the session's
    time zone; a 'T' separator is accepted; invalid text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"), text).try_cast("timestamp_ntz")


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if "timestamp" in f.name and isinstance(f.dataType, T.StringType)]


def format_timestamp(col: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' text, fractions of a second dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def assemble(names: Sequence[str]) -> Column:
    """Features as one array<double> in the given order; null and NaN kept."""
    return F.array(*[F.col(n).cast("double") for n in names])


# ------------------------------------------------------------------- scaling
def min_max_bounds(df: DataFrame, names: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column over non-null, non-NaN values (one aggregate)."""
    aggs = []
    for n in names:
        v = F.when(~F.isnan(F.col(n).cast("double")), F.col(n).cast("double"))
        aggs += [F.min(v).alias(f"{n}__min"), F.max(v).alias(f"{n}__max")]
    row = df.agg(*aggs).first()
    return {n: (row[f"{n}__min"], row[f"{n}__max"]) for n in names}


def min_max_scaled(name: str, lo: float | None, hi: float | None) -> Column:
    """(x − min)/(max − min) clipped to [0, 1]; a constant column gives 0;
    null and NaN stay null."""
    x = F.col(name).cast("double")
    valid = F.when(~F.isnan(x), x)
    if lo is None or hi is None:
        return F.lit(None).cast("double").alias(name)
    if hi == lo:
        return F.when(valid.isNotNull(), F.lit(0.0)).alias(name)
    scaled = (valid - F.lit(float(lo))) / F.lit(float(hi - lo))
    # least/greatest skip nulls, so the clip applies only to valid values
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), scaled))
    return F.when(valid.isNotNull(), clipped).alias(name)


def min_max_scaled_filled(name: str, lo: float | None, hi: float | None) -> Column:
    """``name`` scaled to [0, 1] by fitted bounds, null and NaN taken as 0 before
    scaling; 0 where the bounds are equal or missing."""
    if lo is None or hi is None or lo == hi:
        return F.lit(0.0)
    scaled = (feature_value(name) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), scaled))


# ------------------------------------------------------------------ encoding
def binary_indicator(df: DataFrame, name: str, out: str | None = None) -> Column:
    """1 where the value equals the column's larger value, else 0 (null gives 0)."""
    top = df.agg(F.max(F.col(name))).first()[0]
    return F.coalesce((F.col(name) == F.lit(top)).cast("int"), F.lit(0)).alias(out or f"{name}_bin")


def category_value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))


def fit_categories(
    df: DataFrame,
    names: Sequence[str],
    min_frequency: float = 0.05,
    max_categories: int | None = 5,
    include_dropped: bool = False,
) -> DataFrame:
    """Category list per column: (column_name, position, value, output_column).

    A value is rare when its count is below ``min_frequency * n``. When the
    frequent values plus the rare bucket exceed ``max_categories``, only the
    ``max_categories - 1`` most frequent stay (ties by smaller value). Kept
    values are sorted, the rare bucket ``infrequent`` goes last, and the
    first is dropped; ``position`` numbers the remaining output columns from 0
    (with ``include_dropped`` the dropped category is kept at position -1). One unpivot, one aggregate; windows see only
    frequent values, at most ``1 / min_frequency`` of a column.
    """
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), category_value(n).alias("value")) for n in names])
    counts = df.select(F.inline(entries)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("column_name").agg(F.sum("c").alias("_n"), F.count(F.lit(1)).alias("_values"))
    # One row per column: the table is as small as the list of names.
    frequent = counts.join(F.broadcast(totals), "column_name").where(F.col("c") >= F.lit(min_frequency) * F.col("_n"))
    sizes = totals.join(frequent.groupBy("column_name").agg(F.count(F.lit(1)).alias("_f")), "column_name", "left")
    n_frequent = F.coalesce("_f", F.lit(0))
    has_rare = F.col("_values") > n_frequent
    capped = F.lit(False) if max_categories is None else n_frequent + has_rare.cast("int") > max_categories
    sizes = sizes.select("column_name", capped.alias("_capped"), (has_rare | capped).alias("_has_bucket"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("c").desc(), F.col("value")))
    kept = frequent.withColumn("_rank", rank).join(F.broadcast(sizes), "column_name")
    if max_categories is not None:
        kept = kept.where(~F.col("_capped") | (F.col("_rank") <= max_categories - 1))
    kept = kept.select("column_name", "value", F.lit(0).alias("_last"))
    bucket = sizes.where("_has_bucket").select("column_name", F.lit(INFREQUENT).alias("value"), F.lit(1).alias("_last"))
    cats = kept.unionByName(bucket)
    order = Window.partitionBy("column_name").orderBy("_last", "value")
    cats = cats.withColumn("_pos", F.row_number().over(order) - 2)
    if not include_dropped:
        cats = cats.where(F.col("_pos") >= 0)
    return cats.select(
        "column_name",
        F.col("_pos").cast("int").alias("position"),
        "value",
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("output_column"),
    )


def one_hot_columns(categories: Sequence[tuple[str, int, str, str]], all_kept: dict[str, set]) -> list[Column]:
    """0/1 columns from fitted categories: a value equal to a kept category
    gets that column; any other value (unseen or rare) gets the rare bucket."""
    out = []
    for name, _pos, value, output in categories:
        v = category_value(name)
        if value == INFREQUENT:
            kept = all_kept.get(name, set())
            hit = ~v.isin(*kept) if kept else F.lit(True)
        else:
            hit = v == F.lit(value)
        out.append(hit.cast("double").alias(output))
    return out
