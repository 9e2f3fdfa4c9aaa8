"""Run DuckDB reference SQL over the same Parquet tables and compare results."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["observations", "points", "holdout", "feed_lines", "mixture_params", "documents", "pages"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
