"""Nearest neighbours against reference SQL and a full comparison."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from gleaner.llm import neighbours


def plain(rows, asks, k):
    good = {i: np.array(v, dtype=float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = []
    for q in filter(asks, good):
        found = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


def same(got, want):
    got, want = sorted(map(tuple, got)), sorted(want)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12, atol=1e-15)


def test_matches_reference_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf_dir}/embeddings.parquet')")
    got = neighbours.nearest_embeddings(spark, sf_dir)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    same(got.collect(), con.sql(neighbours.NEAREST_SQL).fetchall())


def test_many_blocks_ties_and_odd_vectors(spark, monkeypatch):
    for name, rows in (("QUERY_ROWS", 40), ("CANDIDATE_ROWS", 100), ("TILE_ROWS", 32), ("TILE_QUERIES", 8)):
        monkeypatch.setattr(neighbours, name, rows)
    draw = np.random.default_rng(1)
    table = draw.normal(size=(600, 9)).round(1)
    table[100:300] = table[0]  # one vector makes up a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += [(601, None), (602, []), (603, [0.0] * 9), (604, [1.0] * 8 + [None]), (605, [float("nan")] * 9), (606, [float("inf")] * 9)]
    rows += [(607, [1.0, 2.0]), (609, [3.0, -1.0]), (None, [1.0] * 9), (5, table[5].tolist())]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, block int")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 3 == 0, k=7)
    same(got.collect(), plain(rows, lambda i: i % 3 == 0, 7))
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") % 3 == 0).count() == 0
