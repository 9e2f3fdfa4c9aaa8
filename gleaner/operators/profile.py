"""Column profiles: numeric, quantile, log and discrete statistics.

Every statistic family is one fused aggregate over all requested columns,
reshaped to one row per column with ``inline``; the number of scans does not
grow with the number of columns. Floating-point NaN is excluded like null,
repeated rows count each time, and strings are compared as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gleaner.operators.percentiles import percentiles
from gleaner.operators.statistics import distinct_values

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
DISCRETE_TYPES = (T.StringType, T.BooleanType, T.BinaryType, *INTEGER_TYPES)
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
MIN_LOG_VALUE = 1e-4


def numeric_value(df: DataFrame, name: str) -> Column:
    """The column as double, with NaN turned into null so aggregates skip it."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def _longform(wide: DataFrame, names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                *[F.col(f"{key}__{i}").alias(key) for key in fields],
            )
            for i, n in enumerate(names)
        ]
    )
    return wide.select(F.inline(entries))


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample variance, min, max and range of each column (NaN excluded)."""
    aggs = []
    for i, c in enumerate(cols):
        v = numeric_value(df, c)
        aggs += [
            F.count(v).alias(f"n__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.var_samp(v).alias(f"variance__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
    wide = df.agg(*aggs)
    out = _longform(wide, cols, dict.fromkeys(["n", "mean", "variance", "min", "max"]))
    return out.withColumn("range", F.col("max") - F.col("min"))


def _clean_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[numeric_value(df, c).alias(c) for c in cols])


def quantile_profile(
    df: DataFrame, cols: Sequence[str], number_of_quantiles: int = 4
) -> DataFrame:
    """Exact interpolated quantiles at ``i / number_of_quantiles`` (n+1 boundaries)."""
    fractions = [i / number_of_quantiles for i in range(number_of_quantiles + 1)]
    long = percentiles(_clean_numeric(df, cols), cols, fractions)
    entries = F.array(
        *[F.struct(F.lit(f).alias("fraction"), F.col("values")[i].alias("value")) for i, f in enumerate(fractions)]
    )
    return long.select(F.col("key").alias("column_name"), F.inline(entries))


def quantile_profile_approx(
    df: DataFrame,
    cols: Sequence[str],
    fractions: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles; each is an actual value whose rank is within
    ``n / accuracy`` of the target rank (Spark's ``percentile_approx``)."""
    frac = F.array(*[F.lit(float(f)) for f in fractions])
    clean = _clean_numeric(df, cols)
    wide = clean.agg(
        *[F.percentile_approx(c, frac, accuracy).alias(f"values__{i}") for i, c in enumerate(cols)]
    )
    long = _longform(wide, cols, {"values": None})
    entries = F.array(
        *[F.struct(F.lit(float(f)).alias("fraction"), F.col("values")[i].alias("value")) for i, f in enumerate(fractions)]
    )
    return long.select("column_name", F.inline(entries)).where(F.col("value").isNotNull())


def log_profile(df: DataFrame, cols: Sequence[str], min_log_value: float = MIN_LOG_VALUE) -> DataFrame:
    """shift = ``min_log_value − least(0, min x)``; mean and sample variance of
    ``ln(x + shift)`` over non-null, non-NaN values.

    The minima are a one-row aggregate read back first; the second scan uses
    them as literals.
    """
    clean = _clean_numeric(df, cols)
    mins = clean.agg(*[F.min(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shifts = [min_log_value - min(0.0, mins[f"m{i}"]) if mins[f"m{i}"] is not None else None for i in range(len(cols))]
    aggs = []
    for i, c in enumerate(cols):
        shift = F.lit(shifts[i]).cast("double")
        lg = F.log(F.col(c) + shift)
        aggs += [
            shift.alias(f"shift__{i}"),
            F.count(c).alias(f"n__{i}"),
            F.avg(lg).alias(f"log_mean__{i}"),
            F.var_samp(lg).alias(f"log_variance__{i}"),
        ]
    wide = clean.agg(*aggs)
    return _longform(wide, cols, dict.fromkeys(["shift", "n", "log_mean", "log_variance"]))


def approx_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"estimate__{i}") for i, c in enumerate(cols)])
    return _longform(wide, cols, {"estimate": None})


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (whole values for structs and
    arrays; NaN is one value)."""
    return distinct_values(df, list(cols if cols is not None else df.columns))


def _as_text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value as text, n) for every non-null value of each column.

    One unpivot and one aggregate; partial aggregation collapses hot values
    before the shuffle.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols]
    )
    long = df.select(F.inline(entries)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def top_k_vocabulary(df: DataFrame, cols: Sequence[str], k: int = 5000, ties_by_number: bool = False) -> DataFrame:
    """The k most frequent non-null values per column, ties by smaller text, or
    by smaller number in integer columns with ``ties_by_number``.

    The ``rank <= k`` filter lets Spark limit each group per partition before
    the final shuffle, so a long-tailed column never ships all its values to
    one task.
    """
    counts = value_counts(df, cols)
    numbers = [f.name for f in df.schema.fields if ties_by_number and isinstance(f.dataType, INTEGER_TYPES)]
    number = F.when(F.col("column_name").isin(numbers), F.col("value").try_cast("bigint"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), number.asc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("column_name", "rank", "value", "n")


def column_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column as text, with its count."""
    top = top_k_vocabulary(df, cols, 1)
    return top.select("column_name", F.col("value").alias("mode"), "n")


def top_k_vocabulary_approx(df: DataFrame, col: str, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-k non-null values of one column with estimated counts, from
    a mergeable frequent-items sketch (one pass, no shuffle of values)."""
    sketch = df.where(F.col(f"`{col}`").isNotNull()).select(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").cast("string").alias("value"), F.col("count").cast("bigint").alias("n")
    )


def normalization_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min and max (mode 'minmax') and mean and sample variance (mode 'standard')."""
    prof = numeric_profile(df, cols)
    entries = F.array(
        F.struct(F.lit("minmax").alias("mode"), F.col("min").alias("a"), F.col("max").alias("b")),
        F.struct(F.lit("standard").alias("mode"), F.col("mean").alias("a"), F.col("variance").alias("b")),
    )
    return prof.select("column_name", F.inline(entries))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_discrete_type(dt: T.DataType) -> bool:
    return isinstance(dt, DISCRETE_TYPES)


def column_roles(df: DataFrame, cols: Sequence[str] | None = None, categorical_cutoff: int = 20) -> DataFrame:
    """numeric / string / discrete / categorical / binary flags per column.

    categorical: a string column with at most ``categorical_cutoff`` distinct
    non-null values; binary: exactly two distinct non-null values.
    """
    cols = list(cols if cols is not None else df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    distinct = {r["column_name"]: r["n_distinct"] for r in distinct_counts(df, cols).collect()}
    rows = []
    for c in cols:
        dt = types[c]
        is_string = isinstance(dt, T.StringType)
        n = distinct[c]
        rows.append(
            (
                c,
                is_numeric_type(dt),
                is_string,
                is_string or isinstance(dt, (T.BooleanType, *INTEGER_TYPES, *TIME_TYPES)),
                is_string and n <= categorical_cutoff,
                n == 2,
            )
        )
    schema = "column_name string, is_numeric boolean, is_string boolean, is_discrete boolean, is_categorical boolean, is_binary boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def uninformative_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns holding 0, 1 or as many distinct non-null values as there are rows."""
    long = distinct_values(df, cols).crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias("n_rows"))))
    dropped = F.col("n_distinct").isin(0, 1) | (F.col("n_distinct") == F.col("n_rows"))
    return long.select("column_name", "n_distinct", "n_rows", dropped.alias("dropped"))
