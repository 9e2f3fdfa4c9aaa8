"""Chosen statistics against pandas and reference SQL."""

import datetime
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from gleaner.operators import statistics
from gleaner.operators.statistics import ProfileRequest
from gleaner.plans import profiling


def plain(frame, chosen, top):
    """Statistics of columns of pandas objects, NaN and None left out."""
    out = {}
    for name in frame:
        values = [v for v in frame[name] if v is not None and v == v]
        number = all(isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) for v in values)
        if number:
            x = np.array([float(v) for v in values])
            for s, f in (("mean", np.mean), ("min", np.min), ("max", np.max), ("median", np.median)):
                out[name, s] = float(f(x)) if len(x) else None
            out[name, "variance"] = float(x.var(ddof=1)) if len(x) > 1 else None
        out[name, "cardinality"] = float(len(set(values)))
        if all(isinstance(v, (str, int)) for v in values):
            texts = pd.Series([str(v).lower() if isinstance(v, bool) else str(v) for v in values]).value_counts()
            for i, (text, n) in enumerate(sorted(texts.items(), key=lambda x: (-x[1], x[0]))[:top]):
                out[name, f"top_{i + 1}"] = (float(n), text)
    return {k: v for k, v in out.items() if k[1].startswith("top_") and "vocabulary" in chosen or k[1] in chosen}


def test_any_table(spark):
    draw = np.random.default_rng(4)
    rows = [
        (i, float(draw.choice([0.0, -0.0, float("nan"), draw.random()])), "x" * 100 + "ab"[i % 2] if i % 9 else None, bool(i % 3), Decimal(i % 7) / 4, ["t"] * (i % 2))
        for i in range(900)
    ]
    frame = spark.createDataFrame(rows, "`my id` long, x double, t string, b boolean, d decimal(9,2), tags array<string>")
    got = statistics.profile_columns(ProfileRequest("t", frame, statistics.STATISTICS, "`my id` < 800", top=2)).collect()
    want = plain(pd.DataFrame(rows[:800], columns=frame.columns, dtype=object).drop(columns="tags"), statistics.STATISTICS, 2)
    assert {(r.column_name, r.statistic) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        value = want[r.column_name, r.statistic]
        assert (r.number, r.text) == value if isinstance(value, tuple) else r.number == pytest.approx(value, rel=1e-12)
    empty = statistics.profile_columns(ProfileRequest("t", frame.limit(0), ("mean", "median", "cardinality"))).collect()
    assert all(r.number == (0.0 if r.statistic == "cardinality" else None) for r in empty) and len(empty) == 11


def test_median_between_quantiles(spark):
    """More rows than are ranked whole, a third of them equal."""
    rows = spark.range(200_000).selectExpr("IF(id % 3 = 0, 0.5D, rand(7)) AS v", "id * 3 AS w").cache()
    got = {r.column_name: r.number for r in statistics.profile_columns(ProfileRequest("t", rows, ("median",))).collect()}
    values = rows.toPandas()
    assert got == {"v": np.median(values.v), "w": np.median(values.w)}


def test_five_hundred_columns(spark):
    rows = spark.range(50).selectExpr(*[f"id % {i + 1} AS c{i}" for i in range(500)])
    got = {r.column_name: r.n_distinct for r in statistics.distinct_values(rows, rows.columns).collect()}
    assert got == {f"c{i}": min(50, i + 1) for i in range(500)}


def test_nested_values_and_dates_are_told_apart(spark):
    day = datetime.date(2026, 1, 1)
    rows = [((None, "a"), [None], b"x", day), (("a", None), [], b"y", day), (("a", None), [""], b"x", None), (None, ["", ""], None, None)]
    frame = spark.createDataFrame(rows, "s struct<p: string, q: string>, a array<string>, b binary, d date")
    assert [r.n_distinct for r in statistics.distinct_values(frame, frame.columns).orderBy("column_name").collect()] == [4, 2, 1, 2]


def test_three_tables_in_one_run(spark, sf_dir):
    got = {(r.table_name, r.column_name, r.statistic): (r.number, r.text) for r in profiling.profile_chosen_statistics_job(spark, sf_dir).collect()}
    con = duckdb.connect()
    read = lambda name: f"read_parquet('{sf_dir}/{name}.parquet')"
    for c in ("f03", "point_id"):
        value = f"CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN CAST({c} AS DOUBLE) END"
        want = con.sql(f"SELECT avg(v), var_samp(v), median(v) FROM (SELECT {value} AS v FROM {read('points')} WHERE segment = 'retail')").fetchall()[0]
        assert [got["points", c, s][0] for s in ("mean", "variance", "median")] == pytest.approx(want, rel=1e-9)
    distinct = con.sql(f"SELECT count(DISTINCT device), count(DISTINCT amount), count(DISTINCT loaded_at) FROM {read('observations')} WHERE loaded_at >= '2026-04-01'").fetchall()[0]
    assert tuple(got["observations", c, "cardinality"][0] for c in ("device", "amount", "loaded_at")) == distinct
    assert ("observations", "tags", "cardinality") not in got and ("observations", "flagged", "top_2") in got
