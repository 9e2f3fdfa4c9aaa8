"""The filter passes every row with a key and few others."""

import pytest
from pyspark.sql import functions as F

from gleaner.llm.key_filter import rows_with_likely_keys


@pytest.mark.parametrize("kind", ["long", "binary"])
def test_no_row_with_a_key_is_lost(spark, kind):
    key = F.col("id") if kind == "long" else F.unhex(F.sha2(F.col("id").cast("string"), 256))
    rows = spark.range(20_000).withColumn("key", key)
    keys = rows.where("id % 10 = 0").select("key").unionByName(spark.createDataFrame([(None,)], f"key {kind}"))
    rows = rows.unionByName(spark.createDataFrame([(-1, None)], f"id long, key {kind}"))
    passed = {r.id for r in rows_with_likely_keys(rows, keys, "key", bits=1 << 16).select("id").collect()}
    assert passed >= set(range(0, 20_000, 10))
    assert -1 not in passed
    assert len(passed) < 2_000 + 1_200


def test_without_keys_nothing_passes(spark):
    assert rows_with_likely_keys(spark.range(10), spark.range(0), "id").count() == 0
