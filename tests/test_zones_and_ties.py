"""Timestamps do not depend on the session's zone; ties and removals are exact."""

from pyspark.sql import functions as F

from gleaner.operators import profile, transform
from gleaner.plans import training


def test_timestamps_stay_as_written_where_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-03-08 02:30:00", "2026-03-08T02:30:00", "0000-00-00 00:00:00", "31/02/2026", "2026-02-30 00:00:00", None]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(transform.parse_timestamp("t").alias("t"))
        got = rows.select(transform.format_timestamp("t"), F.hour("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("2026-03-08 02:30:00", 2)] * 2 + [(None, None)] * 4


def test_equal_counts_are_ordered_by_number(spark):
    rows = spark.createDataFrame([(9,), (10,), (9,), (10,), (2,)], "n bigint")
    by_number = profile.top_k_vocabulary(rows, ["n"], 3, ties_by_number=True).orderBy("rank").collect()
    assert [r.value for r in by_number] == ["9", "10", "2"]
    assert [r.value for r in profile.top_k_vocabulary(rows, ["n"], 3).orderBy("rank").collect()] == ["10", "9", "2"]


def test_rows_left_out_of_the_typed_table_are_counted(spark, small_dir):
    kept = training.write_typed_table(spark, small_dir).count()
    properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES typed_points").collect()}
    total = spark.read.parquet(f"{small_dir}/points.parquet").count()
    assert int(properties["rows_without_label"]) == total - kept
