import pandas as pd
import pytest
from pyspark.sql import functions as F

from gleaner.functions.hashing import row_hash
from gleaner.operators import sampling


def _rows(spark):
    # One id holds a third of the rows, spread over every partition; one row
    # has no id; the rest are unique.
    hot = [(7, float(i)) for i in range(300)]
    unique = [(1000 + i, float(i)) for i in range(599)]
    return spark.createDataFrame(hot + unique + [(None, -1.0)], "id long, x double").repartition(8)


# Below 300 rows a bucket, the hot id is ranked by keys; above, by buckets.
routes = pytest.mark.parametrize("bucket_rows", [100, 1_000_000])


@routes
def test_hash_positions_number_every_copy_once(spark, bucket_rows):
    df = _rows(spark)
    got = sampling.hash_positions(df, "shuffle", "id", "position", bucket_rows=bucket_rows)
    got = got.withColumn("_h", row_hash("shuffle", F.col("id"))).toPandas()
    assert len(got) == df.count()
    assert sorted(got["position"]) == list(range(1, len(got) + 1))
    # Brute force: each (hash, id) group holds the next run of positions.
    expected = got[["_h", "id"]].copy()
    expected["_h"] = expected["_h"].fillna(-1)
    expected["id"] = expected["id"].fillna(-1)
    expected = expected.sort_values(["_h", "id"], kind="stable").reset_index()
    expected["want"] = range(1, len(expected) + 1)
    spans = expected.groupby(["_h", "id"])["want"].agg(["min", "max"])
    got_spans = (
        got.assign(_h=got["_h"].fillna(-1), id=got["id"].fillna(-1)).groupby(["_h", "id"])["position"].agg(["min", "max"])
    )
    pd.testing.assert_frame_equal(spans.sort_index(), got_spans.sort_index(), check_dtype=False)


@routes
def test_hash_positions_do_not_depend_on_partitioning(spark, bucket_rows):
    df = _rows(spark)
    one = sampling.hash_positions(df.coalesce(1), "shuffle", "id", "position", bucket_rows=bucket_rows)
    many = sampling.hash_positions(df.repartition(5), "shuffle", "id", "position", bucket_rows=bucket_rows)
    unique = F.col("id") != 7
    a = sorted(map(tuple, one.where(unique).select("id", "position").collect()))
    b = sorted(map(tuple, many.where(unique).select("id", "position").collect()))
    assert a == b


def test_hot_id_is_numbered_by_many_tasks(spark):
    # Adaptive execution would merge these few rows into one partition and
    # hide how the work is split, so merging is off for this check.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = _rows(spark)
        got = sampling.hash_positions(df, "shuffle", "id", "position", bucket_rows=100)
        tasks = got.where(F.col("id") == 7).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set(key, before)
    assert tasks > 1


def test_unique_ids_are_shuffled_once(spark):
    ranked = sampling.hash_positions(spark.range(1000), "shuffle", "id", "position")
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 2 and plan.count("Join") == 1
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 1001))
