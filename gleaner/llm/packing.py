"""Packing documents into training sequences of several permitted lengths.

Documents longer than the largest sequence are cut into pieces. Pieces are dealt
at random into groups of bounded size, and each group is packed by itself. A
sequence begins with the longest piece that is left and takes, again and again,
the piece that fits its room best. This is tried at every permitted length; the
sequence gets the length that costs least per position in use, after shrinking
to the smallest one that holds its contents. So pieces of just over half a
length share a longer sequence, unless enough short ones are left to fill up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.text import whole_text
from gleaner.session import run_dir, ship_package

SEQUENCE_BYTES = (4096, 8192, 16384)
GROUP_ROWS = 50_000
# Attention makes long sequences dearer: at this length a position costs twice
# as much as in a very short sequence.
DOUBLE_COST_LENGTH = 65_536


def sequence_cost(length: int) -> float:
    return length * (1 + length / DOUBLE_COST_LENGTH)


def best_fit(lengths: Sequence[int], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, start in the sequence and sequence length of every piece.
    ``lengths`` come longest first, and none exceeds the largest of ``sizes``."""
    sizes = sorted(sizes)
    count = len(lengths)
    order = [-length for length in lengths]
    following = list(range(count + 1))  # a free piece leads to itself, a packed one towards the next free one

    def free(i: int) -> int:
        while following[i] != i:
            following[i] = following[following[i]]
            i = following[i]
        return i

    def shrunk(used: int) -> int:
        return sizes[bisect_left(sizes, used)]

    def fill(first: int, size: int) -> tuple[list[int], int]:
        """Pieces of a sequence that begins with ``first``, and the positions they use."""
        at, pieces, used = first, [first], lengths[first]
        while used < size:
            at = free(max(at + 1, bisect_left(order, used - size)))
            if at == count or not lengths[at]:
                break
            pieces.append(at)
            used += lengths[at]
        return pieces, used

    # Pieces without a length take no room: they stay at the start of the first sequence.
    place, start = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    final: list[int] = []
    first = free(0)
    while first < count and lengths[first]:
        tries = [fill(first, size) for size in reversed(sizes) if size >= lengths[first]]
        pieces, used = min(tries, key=lambda found: sequence_cost(shrunk(found[1])) / found[1])
        at = 0
        for i in pieces:
            place[i], start[i] = len(final), at
            at += lengths[i]
            following[i] = i + 1
        final.append(shrunk(used))
        first = free(first)
    return place, start, np.array(final or sizes[:1], dtype=np.int64)[place]


def pack_sequences(
    docs: DataFrame, length: Column, id_col: str = "doc_id", sizes: Sequence[int] = SEQUENCE_BYTES
) -> DataFrame:
    """Assign every document, whole or in pieces, to sequences.

    ``length`` is the number of positions a document takes. One row per piece:
    ``id_col``, piece (from 0), first (its first position in the document),
    length, sequence_id, sequence_length, start (its first position there).

    A null, zero or negative length takes no room and gives one piece of length
    0. Rows that repeat an id are packed one by one, and so are rows with a null
    id. An empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    largest = max(sizes)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("whole"))
    last = F.greatest(F.ceil(F.col("whole") / largest) - 1, F.lit(0)).cast("long")
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    first = F.col("piece") * largest
    pieces = pieces.select("id", "piece", first.alias("first"), F.least(F.col("whole") - first, F.lit(largest)).alias("length"))
    work = f"{run_dir(spark, 'packing')}/pieces"
    pieces.write.parquet(work)
    pieces = spark.read.schema(pieces.schema).parquet(work)
    groups = -(-pieces.count() // GROUP_ROWS) or 1

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        number, start, size = best_fit(group["length"].tolist(), sizes)
        # Group and number share one 64-bit id.
        return group.drop(columns="group").assign(sequence_id=(int(key[0]) << 32) + number, sequence_length=size, start=start)

    id_type = dict(pieces.dtypes)["id"]
    packed = (
        pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "length"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(
            pack,
            f"id {id_type}, piece long, first long, length long, sequence_id long, sequence_length long, start long",
        )
    )
    return packed.withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences for a byte-level model: every document takes its bytes and an end mark."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_sequences(docs, F.octet_length(whole_text(F.col("text"))) + 1)
