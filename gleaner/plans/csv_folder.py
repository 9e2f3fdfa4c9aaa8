"""Jobs over a folder of landed headed CSV files.

``incoming/`` files carry ``x1..x6,y`` (label last: '1', '0', '-1' or
empty); ``legacy/`` files carry an index column first and the label last and
are read by position. Row ids are ``file_name:line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.features import feature_value
from gleaner.functions.labels import NEGATIVE, POSITIVE, int_label, label_from_spellings
from gleaner.plans.labeling import POINT_FEATURES, label_rows
from gleaner.session import run_dir, save_table
from gleaner.sources import csv

FEATURES = [f"x{i}" for i in range(1, 7)]
COLUMNS = [*FEATURES, "y"]


def incoming_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = csv.csv_lines(spark, root, "incoming")
    csv.check_headers(lines, COLUMNS)
    return lines


def parsed_incoming(spark: SparkSession, root: str) -> csv.ParsedCsv:
    parsed = csv.parse_headed(incoming_lines(spark, root), COLUMNS, FEATURES, "y")
    rows = parsed.rows.withColumn("y", label_from_spellings(F.coalesce(F.col("y"), F.lit("")), "1", "0"))
    return csv.ParsedCsv(rows, parsed.bad, parsed.header)


def scan_csv_folder(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Accepted lines of the incoming files with normalised labels; rejected
    lines (file, line number, text) are written to ``rejected_path``."""
    parsed = parsed_incoming(spark, root)
    if rejected_path:
        parsed.bad.write.mode("overwrite").parquet(rejected_path)
    good = parsed.rows.where(~F.col("is_bad"))
    return good.select("file_name", "line_no", *FEATURES, F.col("y").cast("int").alias("y"))


def scan_positional_folder(spark: SparkSession, root: str) -> DataFrame:
    """Legacy files read by position: index dropped, six features, label last."""
    lines = csv.csv_lines(spark, root, "legacy")
    return csv.positional_rows(lines, 6, index_first=True)


def csv_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class counts over every data line (bad features included) and the
    thresholds derived from them."""
    rows = parsed_incoming(spark, root).rows
    c = rows.agg(
        F.count_if(F.col("y") == POSITIVE).alias("positive"),
        F.count_if(F.col("y") == NEGATIVE).alias("negative"),
        F.count_if(~F.col("y").isin(POSITIVE, NEGATIVE)).alias("unlabeled"),
    )
    labelled = (F.col("positive") + F.col("negative")).cast("double")
    pos = F.try_divide(F.col("positive") * F.lit(100.0), labelled)
    return c.select("positive", "negative", "unlabeled", pos.alias("positive_threshold"), (F.lit(100.0) - pos).alias("negative_threshold"))


def label_csv_folder(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Quarantine bad lines, pseudo-label the good ones (five one-Gaussian
    members, shared normal rows, thresholds from the labelled share,
    unanimous strict votes) and write headed CSV output.

    Returns the emitted rows (file, line, features, weight, flag, label) as
    written to a table beside the CSV output.
    """
    parsed = parsed_incoming(spark, root)
    parsed.bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = parsed.rows.where(~F.col("is_bad")).withColumn(
        "row_id", F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    )
    run = label_rows(
        good,
        hash_id=F.col("row_id"),
        keep_cols=["file_name", "line_no", *FEATURES],
        features=FEATURES,
        label_col="y",
    )
    out = run.labelled.select(
        "file_name", "line_no", *FEATURES, "alpha", "is_pseudolabel", F.col("label").cast("int").alias("y")
    )
    table = save_table(out, "labelled_csv_rows", f"{out_dir}/rows")
    run.release()
    table.select(*FEATURES, "alpha", "is_pseudolabel", "y").write.mode("overwrite").option("header", True).csv(
        f"{out_dir}/csv"
    )
    return table


def label_quoted_folder(
    spark: SparkSession,
    root: str,
    out_dir: str,
    *,
    id_col: str,
    label_col: str,
    features: Sequence[str],
    keep: Sequence[str] = (),
    positive="1",
    negative="0",
) -> DataFrame:
    """Pseudo-label CSV files with any header and quoted fields.

    Columns are found by name. Rows with a feature that is empty or not a number
    are quarantined as read; the others are labelled like a table. The result is
    written as headed CSV with all fields quoted, and returned as a table of
    ``id_col`` (a number), ``keep``, label, alpha and is_pseudolabel.
    """
    names = {f: f"_f{i}" for i, f in enumerate(features)}
    text = csv.read_quoted(spark, root, [id_col, *features, *keep, label_col])
    numbers = [F.col(f"`{f}`").try_cast("double").alias(n) for f, n in names.items()]
    rows = text.select("*", *numbers, F.col(f"`{id_col}`").cast("bigint").alias("_id"))
    bad = F.lit(False)
    for n in names.values():
        bad = bad | F.col(n).isNull() | F.isnan(n)
    rows.where(bad).select(*[f"`{c}`" for c in text.columns]).write.options(**csv.QUOTED).csv(f"{out_dir}/quarantine")
    good = rows.where(~bad).withColumn("_label", label_from_spellings(F.col(f"`{label_col}`"), positive, negative))
    run = label_rows(
        good, hash_id=F.col("_id"), keep_cols=["_id", *keep], features=list(names.values()), label_col="_label"
    )
    out = run.labelled.select(
        F.col("_id").alias(id_col), *keep, F.col("label").cast("int").alias("label"), "alpha", "is_pseudolabel"
    )
    table = save_table(out, "labelled_quoted_rows", f"{out_dir}/rows")
    run.release()
    table.write.options(**csv.QUOTED, quoteAll=True).csv(f"{out_dir}/csv")
    return table


LOAD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("y", T.StringType())]
)


def load_feed(spark: SparkSession, root: str, table: str, path: str, mode: str) -> DataFrame:
    """Load every non-blank data line of the incoming files into ``table``
    under a fixed schema: bad numbers become null and the row is kept; the
    label stays text (empty as null). ``truncate`` replaces the table's rows,
    ``append`` adds to them."""
    if mode not in ("truncate", "append"):
        raise ValueError("mode must be 'truncate' or 'append'")
    rows = csv.parse_headed(incoming_lines(spark, root), COLUMNS, FEATURES, "y").rows
    data = rows.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_SCHEMA.fields])
    return save_table(data, table, path, mode="overwrite" if mode == "truncate" else "append")


def label_positional_folders(spark: SparkSession, layouts: dict[int, csv.CsvLayout]) -> DataFrame:
    """Label files of several layouts together, read by position alone: the rows of all of
    them are one table to the ensemble. Returns point_id (the index), layout, label, alpha
    and is_pseudolabel."""
    parts = [csv.read_positional(spark, layout, POINT_FEATURES).withColumn("layout", F.lit(number)) for number, layout in layouts.items()]
    rows = reduce(DataFrame.unionByName, parts).select(
        F.col("row_index").cast("long").alias("point_id"),
        "layout",
        int_label(F.col("label").try_cast("int")).alias("label"),
        *[feature_value(f).alias(f) for f in POINT_FEATURES],
    )
    run = label_rows(rows, hash_id=F.col("point_id"), keep_cols=["point_id", "layout"], features=POINT_FEATURES)
    path = f"{run_dir(spark, 'positional_labels')}/labelled"
    written = save_table(run.labelled, "positional_labelled", path)
    run.release()
    return written.select("point_id", "layout", "label", "alpha", "is_pseudolabel")
