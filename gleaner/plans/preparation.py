"""Selection, cleaning, sampling and encoding queries over the raw and prepared tables."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.labels import NEGATIVE, POSITIVE, UNLABELED, int_label, label_from_spellings
from gleaner.operators import checks, sampling, transform
from gleaner.operators.counts import label_counts

POINT_FEATURES = [f"f{i:02d}" for i in range(1, 11)]
OBS_NUMERIC = ["amount", "latency_ms", "balance_delta", "item_count", "retry_count"]


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/observations.parquet")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/points.parquet")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/holdout.parquet")


def _exact(fraction: float) -> Fraction:
    """A decimal fraction as an exact rational, so sample sizes do not depend
    on binary rounding (0.2 · 230 is exactly 46)."""
    return Fraction(repr(float(fraction)))


def _copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse identical rows, counting them in ``copies``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------------------ selection
def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns left after dropping the ignored ones, with their feature role."""
    obs = _obs(spark, data_dir)
    ignored = ["obs_id", "note", "tags", "origin", "split", "label", "no_such_column"]
    rows = transform.feature_roles(obs, ignored)
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def filter_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows meeting three SQL clauses joined by AND, counted per obs_id."""
    clauses = ["amount > 100", "channel = 'web' OR channel = 'app'", "item_count IS NOT NULL"]
    kept = transform.where_all(_obs(spark, data_dir), clauses)
    return _copies(kept.select("obs_id"), ["obs_id"])


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four label filters over the points: keep [1], exclude [1], keep [0, 1], keep all."""
    pts = _points(spark, data_dir).select("point_id", int_label("label").alias("label"))
    runs = [
        ("keep_1", [POSITIVE], False),
        ("exclude_1", [POSITIVE], True),
        ("keep_0_1", [NEGATIVE, POSITIVE], False),
        ("keep_all", None, False),
    ]
    out = None
    for name, values, exclude in runs:
        part = transform.filter_labels(pts, "label", values, exclude).select(
            F.lit(name).alias("run"), "point_id", "label"
        )
        out = part if out is None else out.unionByName(part)
    return out


def filter_split_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact split name (TRAIN, VALIDATE, TEST), counted per obs_id."""
    obs = _obs(spark, data_dir).where(F.col("split").isin(*transform.SPLIT_NAMES))
    return _copies(obs.select("split", "obs_id"), ["split", "obs_id"])


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout outcomes '+ve' / '-ve' to 1 / 0; everything else -1."""
    ho = _holdout(spark, data_dir)
    return ho.select("holdout_id", label_from_spellings("outcome", "+ve", "-ve").alias("label"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return pts.select("point_id", transform.assemble(POINT_FEATURES).alias("features"), "label")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns as doubles without narrowing; booleans and strings kept."""
    obs = _obs(spark, data_dir)
    cols = [F.col(c).cast("double").alias(c) for c in OBS_NUMERIC]
    typed = obs.select("obs_id", *cols, "flagged", "channel", "country")
    return _copies(typed, typed.columns)


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names of the observation columns with ``origin`` flattened and
    a repeated ``amount`` appended."""
    obs = _obs(spark, data_dir)
    names = []
    for f in obs.schema.fields:
        if f.name == "origin":
            names += [f"origin.{sub.name}" for sub in f.dataType.fields]
        else:
            names.append(f.name)
    names.append("amount")
    rows = transform.clean_column_names(names)
    return spark.createDataFrame(rows, "position int, old_name string, new_name string")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    cols = ["amount", "latency_ms", "balance_delta", "item_count", "flagged", "channel", "country", "device", "event_timestamp"]
    filled = obs.select("obs_id", *[transform.fill_value(obs, c).alias(c) for c in cols])
    return _copies(filled, filled.columns)


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    masked = obs.select("obs_id", *transform.null_mask(obs, ["latency_ms", "channel"]))
    return _copies(masked, masked.columns)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text column named like a timestamp parsed to TIMESTAMP_NTZ."""
    obs = _obs(spark, data_dir)
    cols = transform.timestamp_columns(obs)
    parsed = obs.select("obs_id", *[transform.parse_timestamp(c).alias(c.replace("_timestamp", "_time")) for c in cols])
    return _copies(parsed, parsed.columns)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return pts.select(
        "point_id",
        transform.format_timestamp("measured_at").alias("measured_text"),
        transform.format_timestamp("ingested_at").alias("ingested_text"),
    )


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    enc = obs.select("obs_id", transform.binary_indicator(obs, "flagged", "flagged_bin"))
    return enc.distinct()


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    bounds = transform.min_max_bounds(pts, POINT_FEATURES)
    return pts.select("point_id", *[transform.min_max_scaled(c, *bounds[c]) for c in POINT_FEATURES], "label")


def one_hot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted categories of channel and country (5% rare cut, at most 5 categories)."""
    return transform.fit_categories(_obs(spark, data_dir), ["channel", "country"], 0.05, 5)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the encoded channel and country columns per obs_id."""
    obs = _obs(spark, data_dir)
    fitted = transform.fit_categories(obs, ["channel", "country"], 0.05, 5, include_dropped=True)
    every = [tuple(r) for r in fitted.orderBy("column_name", "position").collect()]
    kept: dict[str, set] = {}
    for name, _pos, value, _out in every:
        if value != transform.INFREQUENT:
            kept.setdefault(name, set()).add(value)
    cats = [c for c in every if c[1] >= 0]
    cols = transform.one_hot_columns(cats, kept)
    wide = obs.select("obs_id", *cols).distinct()
    entries = F.array(*[F.struct(F.lit(c[3]).alias("output_column"), F.col(f"`{c[3]}`").alias("value")) for c in cats])
    return wide.select("obs_id", F.inline(entries))


# ------------------------------------------------------------------ sources
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations as labelling input: ignored columns dropped, a predicate,
    labels normalised and only labelled rows kept."""
    obs = spark.read.parquet(f"{data_dir}/observations.parquet")
    ignored = ["note", "tags", "origin", "device"]
    kept = obs.drop(*[c for c in ignored if c in obs.columns])
    kept = transform.where_all(kept, ["retry_count <= 3"])
    # By its raw spellings, so that the filter reaches the Parquet scan.
    kept = kept.where(F.col("label").isin("anomalous", "normal"))
    return kept.withColumn("label", label_from_spellings("label", "anomalous", "normal"))


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelling input given as a SQL query over a registered view."""
    _points(spark, data_dir).createOrReplaceTempView("points")
    return spark.sql(
        "SELECT point_id, " + ", ".join(POINT_FEATURES) + ", label FROM points "
        "WHERE segment = 'retail' AND batch_no < 2000"
    )


def external_test_rows(holdout: DataFrame) -> DataFrame:
    """Labelled holdout rows ('+ve' 1, '-ve' 0); fails if a class is missing."""
    rows = holdout.select(
        "holdout_id", *POINT_FEATURES, label_from_spellings("outcome", "+ve", "-ve").alias("label")
    ).where(F.col("label") != UNLABELED)
    counts = label_counts(rows).first()
    if counts["positive"] == 0 or counts["negative"] == 0:
        raise ValueError("the test source must hold both classes")
    return rows


def external_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_test_rows(_holdout(spark, data_dir))


# ------------------------------------------------------------------ sampling
def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 points with the smallest ids."""
    pts = _points(spark, data_dir).select("point_id", "label")
    return sampling.limit_rows(pts, 1000, ["point_id"])


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 10000) -> DataFrame:
    """Batches of 10,000 points in id order; 'keep' and 'drop' (the last
    partial batch dropped) runs."""
    pts = _points(spark, data_dir).select("point_id")
    ranked = sampling.ordered_positions(pts, ["point_id"], "rank")
    batched = ranked.select("point_id", ((F.col("rank") - 1) / batch_size).cast("bigint").alias("batch_id"))
    whole = F.col("batch_id") < pts.count() // batch_size
    runs = F.when(whole, F.array(F.lit("keep"), F.lit("drop"))).otherwise(F.array(F.lit("keep")))
    return batched.select(F.explode(runs).alias("run"), "point_id", "batch_id")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir).select("point_id")
    return sampling.hash_positions(pts, "shuffle", "point_id", "position")


def _labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).select("point_id", int_label("label").alias("label"))


def pnu_split(rows: DataFrame, id_col: str, positive: int, negative: int, fraction: float) -> DataFrame:
    """Add ``is_test``: exactly floor(f·(P+N)) labelled rows by (h('split', id), id)."""
    k = math.floor(_exact(fraction) * (positive + negative))
    return sampling.flag_smallest(
        rows, "split", id_col, k, among=F.col("label").isin(POSITIVE, NEGATIVE), flag="is_test"
    )


def pu_split(rows: DataFrame, id_col: str, positive: int, fraction: float) -> DataFrame:
    """Add ``is_test``: every normal row plus floor(f·P) anomalous rows."""
    k = math.floor(_exact(fraction) * positive)
    flagged = sampling.flag_smallest(
        rows, "split", id_col, k, among=F.col("label") == POSITIVE, flag="is_test"
    )
    return flagged.withColumn("is_test", F.col("is_test") | (F.col("label") == NEGATIVE))


def split_pnu(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_points(spark, data_dir)
    c = label_counts(rows).first()
    return pnu_split(rows, "point_id", c["positive"], c["negative"], 0.2)


def split_pu(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_points(spark, data_dir)
    c = label_counts(rows).first()
    return pu_split(rows, "point_id", c["positive"], 0.3)


def random_split(rows: DataFrame, id_col: str, fraction: float) -> DataFrame:
    """Add ``is_test`` for exactly ceil(f·n) rows; 0 < f <= 0.5."""
    if not 0.0 < fraction <= 0.5:
        raise ValueError("test fraction must lie in (0, 0.5]")
    n = rows.count()
    k = math.ceil(_exact(fraction) * n)
    return sampling.flag_smallest(rows, "random_split", id_col, k, flag="is_test")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_split(_points(spark, data_dir).select("point_id"), "point_id", 0.2)


def masked_labels(rows: DataFrame, id_col: str, fraction: float) -> DataFrame:
    """Set min(n, floor(f·n) + 1) random labels to -1 (``masked`` true)."""
    n = rows.count()
    k = min(n, math.floor(_exact(fraction) * n) + 1)
    flagged = sampling.flag_smallest(rows, "mask", id_col, k, flag="masked")
    return flagged.withColumn("label", F.when(F.col("masked"), F.lit(UNLABELED)).otherwise(F.col("label")))


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _points(spark, data_dir).where(F.col("label").isNotNull()).select("point_id", "label")
    return masked_labels(rows, "point_id", 0.98).select("point_id", "label", "masked")


# ------------------------------------------------------------------ checks
def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-fit checks for five members with the whole table as one batch."""
    c = label_counts(_labelled_points(spark, data_dir)).first()
    rows = c["positive"] + c["negative"] + c["unlabeled"]
    found = checks.training_table_checks(rows, c["positive"], c["negative"], 5, rows)
    return checks.checks_frame(spark, found)


def check_label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label column checks for points.label and holdout.outcome."""
    out = []
    for table, frame, col in (
        ("points", _points(spark, data_dir), "label"),
        ("holdout", _holdout(spark, data_dir), "outcome"),
    ):
        for name, passed in checks.label_column_checks(frame, col):
            out.append((table, name, passed))
    return spark.createDataFrame(out, "table_name string, check string, passed boolean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names). NaN is
# tested through its text form because DuckDB may skip NaN rows when an isnan
# filter is pushed into a Parquet scan.


def _h(purpose: str, ident: str) -> str:
    """The seeded row hash in DuckDB: md5('42:purpose:id'), first 8 hex digits."""
    return f"('0x' || substr(md5('42:{purpose}:' || CAST({ident} AS VARCHAR)), 1, 8))::BIGINT"


_LABEL = "CASE WHEN label IN (0, 1) THEN label ELSE -1 END"

FILTER_WHERE_SQL = """
SELECT obs_id, count(*) AS copies FROM observations
WHERE amount > 100 AND (channel = 'web' OR channel = 'app') AND item_count IS NOT NULL
GROUP BY obs_id
"""

FILTER_LABELS_SQL = f"""
WITH p AS (SELECT point_id, {_LABEL} AS label FROM points)
SELECT 'keep_1' AS run, point_id, label FROM p WHERE label = 1
UNION ALL SELECT 'exclude_1', point_id, label FROM p WHERE label <> 1
UNION ALL SELECT 'keep_0_1', point_id, label FROM p WHERE label IN (0, 1)
UNION ALL SELECT 'keep_all', point_id, label FROM p
"""

FILTER_SPLIT_COLUMN_SQL = """
SELECT split, obs_id, count(*) AS copies FROM observations
WHERE split IN ('TRAIN', 'VALIDATE', 'TEST') GROUP BY split, obs_id
"""

NORMALIZE_LABELS_SQL = """
SELECT holdout_id, CASE WHEN outcome = '+ve' THEN 1 WHEN outcome = '-ve' THEN 0 ELSE -1 END AS label
FROM holdout
"""

COERCE_TYPES_SQL = """
SELECT obs_id, CAST(amount AS DOUBLE) AS amount, latency_ms, balance_delta,
       CAST(item_count AS DOUBLE) AS item_count, CAST(retry_count AS DOUBLE) AS retry_count,
       flagged, channel, country, count(*) AS copies
FROM observations GROUP BY ALL
"""

FILL_NULLS_SQL = """
SELECT obs_id,
       coalesce(CAST(amount AS DOUBLE), 0.0) AS amount,
       CASE WHEN latency_ms IS NULL OR (CAST(latency_ms AS VARCHAR) = 'nan') THEN 0.0 ELSE latency_ms END AS latency_ms,
       CASE WHEN balance_delta IS NULL OR (CAST(balance_delta AS VARCHAR) = 'nan') THEN 0.0 ELSE balance_delta END AS balance_delta,
       coalesce(item_count, 0) AS item_count, coalesce(flagged, false) AS flagged,
       coalesce(channel, '__NULL_PLACEHOLDER__') AS channel, coalesce(country, '__NULL_PLACEHOLDER__') AS country,
       coalesce(device, '__NULL_PLACEHOLDER__') AS device,
       coalesce(event_timestamp, '__NULL_PLACEHOLDER__') AS event_timestamp,
       count(*) AS copies
FROM observations GROUP BY ALL
"""

NULL_MASK_SQL = """
SELECT obs_id,
       CASE WHEN latency_ms IS NULL OR (CAST(latency_ms AS VARCHAR) = 'nan') THEN 0.0 ELSE latency_ms END AS latency_ms_values,
       latency_ms IS NULL OR (CAST(latency_ms AS VARCHAR) = 'nan') AS latency_ms_was_null,
       coalesce(channel, '__NULL_PLACEHOLDER__') AS channel_values, channel IS NULL AS channel_was_null,
       count(*) AS copies
FROM observations GROUP BY ALL
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT point_id, strftime(measured_at, '%Y-%m-%d %H:%M:%S') AS measured_text,
       strftime(ingested_at, '%Y-%m-%d %H:%M:%S') AS ingested_text
FROM points
"""

MIN_MAX_SCALE_SQL = "WITH b AS (SELECT " + ", ".join(
    f"min({c}) FILTER (WHERE NOT (CAST({c} AS VARCHAR) = 'nan')) AS lo_{c}, max({c}) FILTER (WHERE NOT (CAST({c} AS VARCHAR) = 'nan')) AS hi_{c}"
    for c in POINT_FEATURES
) + " FROM points)\nSELECT point_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR (CAST({c} AS VARCHAR) = 'nan') THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
    f"ELSE least(1.0, greatest(0.0, ({c} - lo_{c}) / (hi_{c} - lo_{c}))) END AS {c}"
    for c in POINT_FEATURES
) + ", label FROM points, b"

SCAN_QUERY_SQL = (
    "SELECT point_id, " + ", ".join(POINT_FEATURES) + ", label FROM points "
    "WHERE segment = 'retail' AND batch_no < 2000"
)

EXTERNAL_TEST_SET_SQL = (
    "SELECT holdout_id, " + ", ".join(POINT_FEATURES)
    + ", CASE WHEN outcome = '+ve' THEN 1 ELSE 0 END AS label FROM holdout WHERE outcome IN ('+ve', '-ve')"
)

LIMIT_ROWS_SQL = "SELECT point_id, label FROM points ORDER BY point_id LIMIT 1000"

ASSIGN_BATCHES_SQL = """
WITH r AS (SELECT point_id, (row_number() OVER (ORDER BY point_id) - 1) // 10000 AS batch_id FROM points),
     full_batches AS (SELECT count(*) // 10000 AS f FROM points)
SELECT 'keep' AS run, point_id, batch_id FROM r
UNION ALL SELECT 'drop', point_id, batch_id FROM r, full_batches WHERE batch_id < f
"""

SHUFFLE_ROWS_SQL = f"""
SELECT point_id, row_number() OVER (ORDER BY {_h('shuffle', 'point_id')}, point_id) AS position FROM points
"""

SPLIT_PNU_SQL = f"""
WITH p AS (SELECT point_id, {_LABEL} AS label, {_h('split', 'point_id')} AS h FROM points),
     k AS (SELECT CAST(floor(0.2 * count(*)) AS BIGINT) AS k FROM p WHERE label IN (0, 1)),
     r AS (SELECT point_id, row_number() OVER (ORDER BY h, point_id) AS rn FROM p WHERE label IN (0, 1))
SELECT p.point_id, p.label, coalesce(r.rn <= k.k, false) AS is_test
FROM p LEFT JOIN r USING (point_id), k
"""

SPLIT_PU_SQL = f"""
WITH p AS (SELECT point_id, {_LABEL} AS label, {_h('split', 'point_id')} AS h FROM points),
     k AS (SELECT CAST(floor(0.3 * count(*)) AS BIGINT) AS k FROM p WHERE label = 1),
     r AS (SELECT point_id, row_number() OVER (ORDER BY h, point_id) AS rn FROM p WHERE label = 1)
SELECT p.point_id, p.label, coalesce(r.rn <= k.k, false) OR p.label = 0 AS is_test
FROM p LEFT JOIN r USING (point_id), k
"""

SPLIT_RANDOM_SQL = f"""
WITH r AS (SELECT point_id, row_number() OVER (ORDER BY {_h('random_split', 'point_id')}, point_id) AS rn FROM points),
     k AS (SELECT CAST(ceil(0.2 * count(*)) AS BIGINT) AS k FROM points)
SELECT point_id, rn <= k.k AS is_test FROM r, k
"""

MASK_LABELS_SQL = f"""
WITH p AS (SELECT point_id, label FROM points WHERE label IS NOT NULL),
     k AS (SELECT least(count(*), CAST(floor(0.98 * count(*)) AS BIGINT) + 1) AS k FROM p),
     r AS (SELECT point_id, label, row_number() OVER (ORDER BY {_h('mask', 'point_id')}, point_id) AS rn FROM p)
SELECT point_id, CASE WHEN rn <= k.k THEN -1 ELSE label END AS label, rn <= k.k AS masked FROM r, k
"""

CHECK_TRAINING_TABLE_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label IN (0, 1)) AS labelled FROM points)
SELECT 'not_empty' AS "check", 'error' AS severity, n > 0 AS passed FROM c
UNION ALL SELECT 'enough_rows', 'error', n >= 5 FROM c
UNION ALL SELECT 'has_labels', 'error', labelled > 0 FROM c
UNION ALL SELECT 'batch_size', 'error', n >= 1 FROM c
UNION ALL SELECT 'size', 'warning', n >= 1000 FROM c
"""

SCAN_TABLE_SQL = """
SELECT obs_id, account_id, event_timestamp, loaded_at, channel, country, amount, latency_ms, balance_delta,
       item_count, retry_count, flagged, schema_version, split,
       CASE WHEN label = 'anomalous' THEN 1 WHEN label = 'normal' THEN 0 ELSE -1 END AS label
FROM observations WHERE retry_count <= 3 AND label IN ('anomalous', 'normal')
"""

PARSE_TIMESTAMPS_SQL = """
SELECT obs_id,
       try_strptime(regexp_replace(trim(event_timestamp), '^(\\d{4}-\\d{2}-\\d{2})T', '\\1 '), '%Y-%m-%d %H:%M:%S') AS event_time,
       count(*) AS copies
FROM observations GROUP BY ALL
"""

BINARY_ENCODE_SQL = """
SELECT DISTINCT obs_id,
       CASE WHEN flagged = (SELECT max(flagged) FROM observations) THEN 1 ELSE 0 END AS flagged_bin
FROM observations
"""

_CATEGORIES_SQL = """
v AS (
  SELECT 'channel' AS column_name, coalesce(channel, '__NULL_PLACEHOLDER__') AS value FROM observations
  UNION ALL SELECT 'country', coalesce(country, '__NULL_PLACEHOLDER__') FROM observations
),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
f AS (SELECT *, n >= 0.05 * sum(n) OVER (PARTITION BY column_name) AS frequent FROM c),
s AS (SELECT column_name, count(*) FILTER (WHERE frequent) AS nf, bool_or(NOT frequent) AS has_rare FROM f GROUP BY column_name),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name, frequent ORDER BY n DESC, value) AS fr FROM f),
k AS (
  SELECT r.column_name, r.value, 0 AS last FROM r JOIN s USING (column_name)
  WHERE r.frequent AND (s.nf + CAST(s.has_rare AS INTEGER) <= 5 OR r.fr <= 4)
  UNION ALL
  SELECT column_name, 'infrequent', 1 FROM s WHERE has_rare OR s.nf + CAST(s.has_rare AS INTEGER) > 5
),
o AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY last, value) - 2 AS position FROM k)
"""

ONE_HOT_FIT_SQL = "WITH " + _CATEGORIES_SQL + """
SELECT column_name, CAST(position AS INTEGER) AS position, value, column_name || '_' || value AS output_column
FROM o WHERE position >= 0
"""

ONE_HOT_ENCODE_SQL = "WITH " + _CATEGORIES_SQL + """,
rows AS (
  SELECT DISTINCT obs_id, 'channel' AS column_name, coalesce(channel, '__NULL_PLACEHOLDER__') AS rv FROM observations
  UNION ALL
  SELECT DISTINCT obs_id, 'country', coalesce(country, '__NULL_PLACEHOLDER__') FROM observations
)
SELECT rows.obs_id, o.column_name || '_' || o.value AS output_column,
       CASE
         WHEN o.value <> 'infrequent' THEN CASE WHEN rows.rv = o.value THEN 1.0 ELSE 0.0 END
         WHEN rows.rv IN (SELECT value FROM o AS kept WHERE kept.column_name = o.column_name AND kept.last = 0) THEN 0.0
         ELSE 1.0
       END AS value
FROM rows JOIN o ON rows.column_name = o.column_name
WHERE o.position >= 0
"""
