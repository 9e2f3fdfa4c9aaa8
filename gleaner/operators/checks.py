"""Pre-fit checks, reported as rows of (check, severity, passed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR = "error"
WARNING = "warning"
SIZE_WARNING_ROWS = 1000

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("severity", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


class TrainingTableError(ValueError):
    """The training table cannot be used to fit an ensemble."""


def training_table_checks(
    rows: int, positive: int, negative: int, k: int, batch_size: int | None = None
) -> list[tuple[str, str, bool]]:
    """Checks on the class counts of a training table.

    ``batch_size`` defaults to the row count (the whole table is one batch).
    """
    batch = rows if batch_size is None else batch_size
    return [
        ("not_empty", ERROR, rows > 0),
        ("enough_rows", ERROR, rows >= k),
        ("has_labels", ERROR, positive + negative > 0),
        ("batch_size", ERROR, 1 <= batch <= rows),
        ("size", WARNING, rows >= SIZE_WARNING_ROWS),
    ]


def enforce(checks: list[tuple[str, str, bool]]) -> list[str]:
    """Raise on a failed error check; return the names of failed warnings."""
    failed = [name for name, sev, ok in checks if sev == ERROR and not ok]
    if failed:
        raise TrainingTableError(f"training table failed checks: {', '.join(failed)}")
    return [name for name, sev, ok in checks if sev == WARNING and not ok]


def checks_frame(spark: SparkSession, checks: list[tuple[str, str, bool]]) -> DataFrame:
    return spark.createDataFrame(checks, CHECK_SCHEMA)


def label_column_checks(df: DataFrame, label_col: str) -> list[tuple[str, bool]]:
    """The label column exists, is boolean or numeric, and has 2 or 3 distinct values."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    exists = label_col in fields
    numeric = exists and isinstance(
        fields[label_col],
        (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    )
    distinct_ok = False
    if exists:
        n = df.agg(F.count_distinct(F.col(label_col))).first()[0]
        distinct_ok = n in (2, 3)
    return [("exists", exists), ("numeric_type", bool(numeric)), ("distinct_2_or_3", distinct_ok)]
