"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks of bounded size, and every query
block meets every candidate block once. There the vectors, rounded to eight-bit
integers, are multiplied tile by tile as matrices. The rounding errors of two
vectors bound how far their product is from the true one, so only candidates
whose upper bound reaches the k-th best lower bound are multiplied again in
double precision. Heaps merge the tiles of a block; the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.session import ship_package

QUERY_ROWS = 4096
CANDIDATE_ROWS = 8192
TILE_ROWS = 2048
TILE_QUERIES = 256

NEIGHBOURS = 20
QUERY_STEP = 20  # vectors whose id is divisible by this are queries

NEAREST_SQL = """
WITH good AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM good q JOIN good c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20
"""


class Rounded:
    """Vectors as eight-bit integers times a step each, with what is lost."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.step[:, None]).astype(np.int8)
        # Sums of products of such integers are exact in single precision up to
        # 1,040 dimensions, where its matrix product is many times faster.
        self.codes = codes.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)
        self.lost = np.linalg.norm(vectors - codes * self.step[:, None], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)


def tile_nearest(ids, vectors, rounded, start, query_ids, queries, rounded_queries, first, k):
    """For some queries, the k nearest of one tile: lists of (-score, id), in order."""
    own, some = slice(start, start + TILE_ROWS), slice(first, first + TILE_QUERIES)
    product = (rounded_queries.codes[some] @ rounded.codes[own].T).astype(np.float64)
    product *= rounded_queries.step[some, None] * rounded.step[None, own]
    error = rounded_queries.length[some, None] + rounded_queries.lost[some, None]
    error = error * rounded.lost[None, own] + rounded_queries.lost[some, None] * rounded.length[None, own]
    error *= 1 + 1e-6
    same = query_ids[some, None] == ids[None, own]
    lower = np.where(same, -np.inf, product - error)
    place = max(0, lower.shape[1] - k)
    least = np.partition(lower, place, axis=1)[:, place]
    survives = (product + error >= least[:, None]) & ~same
    found = []
    for query, row in zip(queries[some], survives):
        left = start + np.flatnonzero(row)
        # Row by row, so that equal vectors get equal scores wherever they are.
        scores = -(vectors[left] * query).sum(axis=1)
        order = np.lexsort((ids[left], scores))[:k]
        found.append(list(zip(scores[order].tolist(), ids[left][order].tolist())))
    return found


def block_nearest(query_ids, queries, ids, vectors, k) -> pd.DataFrame:
    """The k nearest of a block of candidates for every query of a block."""
    rounded, rounded_queries = Rounded(vectors), Rounded(queries)
    rows = []
    for first in range(0, len(queries), TILE_QUERIES):
        tiles = [
            tile_nearest(ids, vectors, rounded, start, query_ids, queries, rounded_queries, first, k)
            for start in range(0, len(vectors), TILE_ROWS)
        ]
        for query_id, *found in zip(query_ids[first : first + TILE_QUERIES], *tiles):
            rows += [(query_id, i, -score) for score, i in heapq.nsmallest(k, heapq.merge(*found))]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def takes_part(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Returns query_id, rank (from 1), vec_id, score, nearest first and ties to
    the smaller id; ``is_query`` is a condition on ``id_col``. Every row but
    those with the query's own id is a candidate, and with fewer than ``k``
    candidates all are returned. Rows with a null id, and vectors that are
    null, empty, zero or hold a null or non-finite component, take no part.
    Only vectors of equal length are compared. A row that repeats counts once.
    Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")
    )
    rows = rows.where(takes_part(F.col("vector")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    candidate_blocks = -(-total // CANDIDATE_ROWS) or 1
    query_blocks = -(-asking // QUERY_ROWS) or 1

    size = F.size("vector").alias("size")
    queries = rows.where("asks").select(
        size,
        F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block"),
        F.explode(F.expr(f"sequence(0L, {candidate_blocks - 1}L)")).alias("block"),
        "id",
        "vector",
    )
    candidates = rows.select(
        size,
        F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"),
        F.pmod(F.xxhash64("id"), F.lit(candidate_blocks)).alias("block"),
        "id",
        "vector",
    )

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asked, offered = asked.drop_duplicates("id"), offered.drop_duplicates("id")
        return block_nearest(
            asked["id"].to_numpy(), np.stack(asked["vector"]), offered["id"].to_numpy(), np.stack(offered["vector"]), k
        )

    cell = ["size", "query_block", "block"]
    found = (
        queries.groupBy(cell)
        .cogroup(candidates.groupBy(cell))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STEP == 0)
