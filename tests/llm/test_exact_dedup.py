"""Groups of equal texts against reference SQL and a plain grouping."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from gleaner.llm import exact_dedup
from tests.oracle import rows_of

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def plain(rows):
    groups = defaultdict(list)
    normal = [(i, re.sub("[\x20\x09-\x0d]+", " ", t or "")) for i, t in rows]
    for i, t in normal:
        groups[t].append(i)
    out = []
    for i, t in normal:
        keep = min((x for x in groups[t] if x is not None), default=None)
        out.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return out


def test_matches_reference_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_dir}/documents.parquet')")
    got = exact_dedup.exact_copies_of_documents(spark, sf_dir).select(COLUMNS)
    assert rows_of(got.collect()) == rows_of(con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())


# Made-up texts: white space variants, nulls, repeats of a row and of an id.
ROWS = [
    (5, "a b"), (3, "a\t\n b"), (9, "a b"), (4, ""), (2, None), (8, " "), (8, " "), (7, "A b"), (None, "a b"),
    (None, "only here"), (11, "x" * 200_000), (10, "x" * 200_000), (12, "x" * 200_000 + "y"), (3, "other"),
]


@pytest.mark.parametrize("digest", ["full", "weak"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_odd_rows_and_digest_clashes(spark, digest, broadcast_bytes):
    docs = spark.createDataFrame([(i, t, "x", b"d") for i, t in ROWS], "doc_id long, text string, file string, digest binary")
    weak = lambda text: F.encode(F.length(text).cast("string"), "utf-8")
    got = exact_dedup.exact_copies(
        docs, digest=exact_dedup.sha256 if digest == "full" else weak, broadcast_bytes=broadcast_bytes
    )
    assert rows_of(got.select(COLUMNS).collect()) == rows_of(plain(ROWS))


def test_empty_table(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def delivered(spark, folder, rows, number, digest):
    """Write rows as the files of a delivery and group them with all earlier ones."""
    path = f"{folder}/landing zone/{number}"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.mode("ignore").parquet(path)
    return exact_dedup.copies_in_delivery(spark.read.parquet(path), f"{folder}/register", number, digest=digest)


@pytest.mark.parametrize("digest", ["full", "weak"])
def test_deliveries_equal_one_table(spark, tmp_path, digest):
    # Made-up texts; the weak digest is their length, so that different ones clash.
    digest = exact_dedup.sha256 if digest == "full" else lambda text: F.encode(F.length(text).cast("string"), "utf-8")
    parts = [
        [(1, "a b"), (2, "c d"), (3, "a\tb"), (4, "alone"), (5, None)],
        [(11, "a  b"), (12, "e f"), (13, "new text"), (14, "new text"), (None, "c d")],
        [(21, "e f"), (22, "c d"), (23, "g h"), (24, ""), (25, "ALONE")],
    ]
    for number, rows in enumerate(parts):
        so_far = [row for part in parts[: number + 1] for row in part]
        ids = {row[0] for row in rows}
        want = [row for row in plain(so_far) if row[0] in ids]
        for _ in range(2):  # A delivery given again is not counted twice.
            got = delivered(spark, tmp_path, rows, number, digest).select(COLUMNS)
            assert rows_of(got.collect()) == rows_of(want)


def test_kept_documents_stay_when_smaller_ids_follow(spark, tmp_path):
    delivered(spark, tmp_path, [(9, "a b"), (8, "a b")], 0, exact_dedup.sha256)
    got = delivered(spark, tmp_path, [(3, "a b"), (8, "a b"), (2, "c")], 1, exact_dedup.sha256)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()) == [(2, 2, 1, True), (3, 8, 4, False), (8, 8, 4, False)]


def test_earlier_rows_that_are_in_no_file_are_refused(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    exact_dedup.copies_in_delivery(docs, f"{tmp_path}/register", 0)
    with pytest.raises(ValueError, match="did not come from files"):
        exact_dedup.copies_in_delivery(docs, f"{tmp_path}/register", 1)
