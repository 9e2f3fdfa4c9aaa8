"""Profiling queries over the raw ``observations`` and prepared ``points`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.operators import counts, profile, statistics
from gleaner.session import run_dir, save_table

NUMERIC_COLUMNS = ["amount", "latency_ms", "balance_delta", "item_count", "retry_count"]
DISCRETE_COLUMNS = ["channel", "country", "device", "flagged"]
POINT_FEATURES = [f"f{i:02d}" for i in range(1, 11)]
APRIL = "timestamp_ntz'2026-04-01 00:00:00'"
LABEL_SPELLINGS = ["anomalous", "normal", "unknown"]


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/observations.parquet")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/points.parquet")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, and rows flagged with a positive amount, in one scan."""
    obs = _observations(spark, data_dir)
    return counts.count_rows(
        obs,
        {"all": None, "flagged_positive": F.col("flagged").eqNullSafe(True) & (F.col("amount") > 0)},
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and unlabelled points."""
    return counts.label_counts(_points(spark, data_dir))


def raw_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each known raw label spelling before normalising."""
    return counts.raw_label_counts(_observations(spark, data_dir), "label", LABEL_SPELLINGS)


def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile thresholds from the labelled share of the points."""
    return counts.label_thresholds(_points(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(_observations(spark, data_dir), NUMERIC_COLUMNS)


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantile_profile(_observations(spark, data_dir), NUMERIC_COLUMNS, 4)


def quantile_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantile_profile_approx(_observations(spark, data_dir), NUMERIC_COLUMNS)


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.log_profile(_observations(spark, data_dir), NUMERIC_COLUMNS)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_cardinality(
        _observations(spark, data_dir), [*DISCRETE_COLUMNS, "account_id"]
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(_observations(spark, data_dir))


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_mode(_observations(spark, data_dir), DISCRETE_COLUMNS)


def top_k_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_k_vocabulary(_observations(spark, data_dir), DISCRETE_COLUMNS, 5000)


def top_k_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_k_vocabulary_approx(_observations(spark, data_dir), "device", 100)


def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.normalization_stats(_points(spark, data_dir), POINT_FEATURES)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _observations(spark, data_dir)
    return profile.column_roles(obs, [c for c in obs.columns if c != "label"])


def drop_uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which scalar columns carry no information (0, 1 or all-distinct values)."""
    obs = _observations(spark, data_dir)
    scalar = [
        f.name
        for f in obs.schema.fields
        if f.name not in ("obs_id", "label")
        and not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
    ]
    return profile.uninformative_columns(obs, scalar)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every column of the rows loaded before 2026-04-01.

    Numeric columns: mean, variance, min, max, median, log_shift, log_mean,
    log_variance. Discrete columns (the integer ones included): cardinality,
    mode (text = value, number = count) and the top-5 vocabulary as
    ``top_1 .. top_5`` (text = value, number = count). A fixed number of
    scans, whatever the number of columns.
    """
    obs = _observations(spark, data_dir).where(f"loaded_at < {APRIL}")
    discrete = [*DISCRETE_COLUMNS, "item_count", "retry_count"]
    chosen = dict.fromkeys((*statistics.MOMENTS, "median"), NUMERIC_COLUMNS) | dict.fromkeys(("cardinality", "vocabulary"), discrete)
    found = statistics.profile_columns(statistics.ProfileRequest("observations", obs, chosen, top=5))
    mode = found.where("statistic = 'top_1'").withColumn("statistic", F.lit("mode"))
    logs = profile.log_profile(obs, NUMERIC_COLUMNS).select(
        "column_name",
        F.expr("stack(3, 'log_shift', shift, 'log_mean', log_mean, 'log_variance', log_variance) AS (statistic, number)"),
        F.lit(None).cast("string").alias("text"),
    )
    return found.unionByName(mode).unionByName(logs)


def profile_chosen_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three tables profiled in one run, each under its own predicate and only by the
    statistics asked for."""
    wanted = [
        ("points", "segment = 'retail'", ("mean", "variance", "median")),
        ("wide_points", "label IN (0, 1)", ("cardinality", "min", "max")),
        ("observations", f"loaded_at >= {APRIL}", ("cardinality", "vocabulary")),
    ]
    requests = [
        statistics.ProfileRequest(name, spark.read.parquet(f"{data_dir}/{name}.parquet"), chosen, where)
        for name, where, chosen in wanted
    ]
    return statistics.profile_tables(spark, requests)


PROFILE_SCHEMA = (
    "column_name string, position int, role string, n_values bigint, mean double, "
    "variance double, min double, max double, n_distinct bigint, mode string"
)


def profile_rows(obs: DataFrame) -> DataFrame:
    """One row per top-level column with its role and statistics.

    Roles: 'both' for integers (numeric and discrete), 'numeric' for decimals
    and doubles, 'discrete' for strings and booleans, 'unsupported' for
    structs, arrays and timestamps (null statistics).
    """
    fields = obs.schema.fields
    roles = {}
    for f in fields:
        dt = f.dataType
        if isinstance(dt, profile.INTEGER_TYPES):
            roles[f.name] = "both"
        elif isinstance(dt, (T.DecimalType, T.DoubleType, T.FloatType)):
            roles[f.name] = "numeric"
        elif isinstance(dt, (T.StringType, T.BooleanType)):
            roles[f.name] = "discrete"
        else:
            roles[f.name] = "unsupported"
    numeric = [c for c, r in roles.items() if r in ("numeric", "both")]
    discrete = [c for c, r in roles.items() if r in ("discrete", "both")]
    num = profile.numeric_profile(obs, numeric)
    distinct = profile.distinct_counts(obs, discrete)
    mode = profile.column_mode(obs, discrete)
    positions = obs.sparkSession.createDataFrame(
        [(f.name, i, roles[f.name]) for i, f in enumerate(fields)],
        "column_name string, position int, role string",
    )
    out = (
        positions.join(num.drop("range"), "column_name", "left")
        .join(distinct, "column_name", "left")
        .join(mode.select("column_name", "mode"), "column_name", "left")
    )
    return out.select(
        "column_name",
        "position",
        "role",
        F.col("n").alias("n_values"),
        "mean",
        "variance",
        "min",
        "max",
        "n_distinct",
        "mode",
    ).orderBy("position")


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the observations; write it as a table and as
    JSON, and return the table after checking the JSON reads back equal."""
    obs = _observations(spark, data_dir)
    folder = run_dir(spark, "profile_table")
    table = save_table(profile_rows(obs), "observation_profile", f"{folder}/table")
    table.write.mode("overwrite").json(f"{folder}/json")
    restored = spark.read.schema(PROFILE_SCHEMA).json(f"{folder}/json")
    if restored.exceptAll(table).count() or table.exceptAll(restored).count():
        raise RuntimeError("profile JSON does not read back equal")
    return table


def _typed(value: F.Column, dt: T.DataType) -> F.Column:
    """Cast a vocabulary value back from text to its column's own type."""
    if isinstance(dt, T.BooleanType):
        return value.cast("boolean")
    if isinstance(dt, profile.INTEGER_TYPES):
        return value.cast("bigint")
    return value


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 vocabularies of channel, flagged and item_count saved as JSON
    lines, each value in its own JSON type, then read back as variants so the
    type (string, boolean or integer) is restored with the value."""
    obs = _observations(spark, data_dir)
    cols = ["channel", "flagged", "item_count"]
    top = profile.top_k_vocabulary(obs, cols, 5, ties_by_number=True)
    lines = None
    for c in cols:
        typed = _typed(F.col("value"), obs.schema[c].dataType)
        part = top.where(F.col("column_name") == c).select(
            F.to_json(F.struct("column_name", "rank", typed.alias("value"), "n")).alias("value")
        )
        lines = part if lines is None else lines.unionByName(part)
    folder = run_dir(spark, "profile_json")
    lines.write.mode("overwrite").text(f"{folder}/vocabulary")
    back = spark.read.text(f"{folder}/vocabulary").select(F.expr("parse_json(value)").alias("v"))
    kind = F.lower(F.expr("schema_of_variant(variant_get(v, '$.value'))"))
    return back.select(
        F.expr("variant_get(v, '$.column_name', 'string')").alias("column_name"),
        F.expr("variant_get(v, '$.rank', 'int')").alias("rank"),
        F.expr("variant_get(v, '$.value', 'string')").alias("value"),
        F.when(kind == "bigint", F.lit("integer")).otherwise(kind).alias("value_type"),
        F.expr("variant_get(v, '$.n', 'bigint')").alias("n"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what several of the queries above return; the tests compare them.
# NaN is tested through its text form because DuckDB may skip NaN rows when an
# isnan filter is pushed into a Parquet scan.


def _union_per_column(template: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


_CLEAN = "(SELECT CAST({c} AS DOUBLE) AS v FROM observations WHERE {c} IS NOT NULL AND NOT (CAST(CAST({c} AS DOUBLE) AS VARCHAR) = 'nan'))"

COUNT_ROWS_SQL = """
SELECT 'all' AS predicate, count(*) AS n FROM observations
UNION ALL
SELECT 'flagged_positive', count(*) FROM observations WHERE flagged AND amount > 0
"""

LABEL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = 0) AS negative,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS unlabeled
FROM points
"""

RAW_LABEL_COUNTS_SQL = """
SELECT s AS raw_label, (SELECT count(*) FROM observations WHERE label = s) AS n
FROM (VALUES ('anomalous'), ('normal'), ('unknown')) AS t(s)
UNION ALL
SELECT NULL, count(*) FROM observations
WHERE label IS NULL OR label NOT IN ('anomalous', 'normal', 'unknown')
"""

LABEL_THRESHOLDS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM points)
SELECT 100.0 * p / nullif(p + n, 0) AS positive_threshold,
       100.0 - 100.0 * p / nullif(p + n, 0) AS negative_threshold
FROM c
"""

NUMERIC_PROFILE_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance, "
    "min(v) AS min, max(v) AS max, max(v) - min(v) AS range FROM " + _CLEAN,
    NUMERIC_COLUMNS,
)

QUANTILE_PROFILE_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS fraction, "
    "unnest(quantile_cont(v, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value FROM " + _CLEAN,
    NUMERIC_COLUMNS,
)

LOG_PROFILE_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, s AS shift, count(v) AS n, avg(ln(v + s)) AS log_mean, "
    "var_samp(ln(v + s)) AS log_variance FROM (SELECT v, 0.0001 - least(0, min(v) OVER ()) AS s FROM "
    + _CLEAN + ") GROUP BY s",
    NUMERIC_COLUMNS,
)

DISTINCT_COUNTS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM observations",
    ["obs_id", "account_id", "event_timestamp", "loaded_at", "channel", "country", "device", "amount",
     "latency_ms", "balance_delta", "item_count", "retry_count", "flagged", "schema_version", "origin",
     "tags", "note", "split", "label"],
)

TOP_K_VOCABULARY_SQL = """
WITH v AS (
""" + _union_per_column(
    "SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM observations WHERE {c} IS NOT NULL",
    DISCRETE_COLUMNS,
) + """
), c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n
FROM c QUALIFY rank <= 5000
"""

COLUMN_MODE_SQL = (
    "SELECT column_name, value AS mode, n FROM (" + TOP_K_VOCABULARY_SQL + ") WHERE rank = 1"
)

NORMALIZATION_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'minmax' AS mode, min(v) AS a, max(v) AS b FROM "
    f"(SELECT {c} AS v FROM points WHERE {c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) = 'nan'))\n"
    f"UNION ALL SELECT '{c}', 'standard', avg(v), var_samp(v) FROM "
    f"(SELECT {c} AS v FROM points WHERE {c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) = 'nan'))"
    for c in POINT_FEATURES
)

DROP_UNINFORMATIVE_COLUMNS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(*) AS n_rows, "
    "count(DISTINCT {c}) IN (0, 1) OR count(DISTINCT {c}) = count(*) AS dropped FROM observations",
    ["account_id", "event_timestamp", "loaded_at", "channel", "country", "device", "amount", "latency_ms",
     "balance_delta", "item_count", "retry_count", "flagged", "schema_version", "note", "split"],
)
