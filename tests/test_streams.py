"""Streams lose and repeat nothing, however files are named and spread over triggers."""

import pytest

from gleaner.operators import sampling


def csv_text(shift):
    # Made-up measurements, a third of them labelled.
    rows = [",".join(f"{(i * k + shift) % 17 / 17}" for k in range(3, 9)) + f",{('1', '0', '')[i % 3]}" for i in range(90)]
    return "x1,x2,x3,x4,x5,x6,y\n" + "\n".join(rows)


def test_positions_over_many_ranges_with_other_columns_in_use(spark):
    rows = spark.range(0, 40_000, 1, 7).selectExpr("(id * 7919) % 40000 AS id", "id % 13 AS other", "repeat('x', 20) AS text")
    got = sampling.ordered_positions(rows, ["id"], rows_per_range=3000)
    assert got.where("position != id + 1 OR other IS NULL OR text IS NULL").count() == 0
    assert got.select("position").distinct().count() == 40_000
