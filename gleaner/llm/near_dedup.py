"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature holds 65 symbols of
eight bits; two sets agree in each with the probability of their Jaccard
similarity. The signature is cut into 13 chunks of five symbols. Two signatures
that differ in at most 25 symbols have a chunk with one difference at most, so
listing each chunk with one symbol left out, in turn, puts every such pair
under a common key. At a similarity of 0.8, one pair in ten thousand differs in
more than 25 symbols; pairs of higher similarity are safer still.

No step writes out the pairs of a group. Documents with equal sets are one node.
The nodes under a key are compared by signature, and only one link per node, to
the smallest id it is joined with, is kept; the components of these links are
clusters outside which no node has a possible partner. Within a cluster the full
shingle sets are compared, and again one link per node is kept. Large keys and clusters are dealt into
blocks of bounded size, and every two blocks meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.components import connected_components
from gleaner.llm.key_filter import rows_with_likely_keys
from gleaner.llm.shingles import shingle_set, signature
from gleaner.llm.text import whole_text
from gleaner.session import BROADCAST_LIMIT_BYTES, join_small, run_dir, ship_package

CHUNKS = 13
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# With two differences in every chunk, a pair has 26 at least.
MAX_DIFFERENCES = 2 * CHUNKS - 1

BLOCK_ROWS = 1000  # signatures
BLOCK_SHINGLES = 200_000
SAMPLES = "id long, n_shingles long, digest binary, signature binary"


def sample_sets(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest and signature of every document's shingle set."""

    @F.pandas_udf("n_shingles long, digest binary, signature binary")
    def sample(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                shingles = shingle_set(text, width)
                if len(shingles):
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((len(shingles), digest, signature(shingles, SYMBOLS).tobytes()))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return docs.select("id", sample("text").alias("s")).select("id", "s.*")


def chunk_keys(nodes: DataFrame) -> DataFrame:
    """Every chunk of a signature with one symbol left out, as a hashed key."""
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK_SYMBOLS):
            first = chunk * CHUNK_SYMBOLS + 1
            rest = F.concat(
                F.substring("signature", first, out),
                F.substring("signature", first + out + 1, CHUNK_SYMBOLS - 1 - out),
            )
            keys.append(F.xxhash64(F.lit(chunk * CHUNK_SYMBOLS + out), rest))
    return nodes.select("id", F.explode(F.array(*keys)).alias("key"))


def joined(count: int, partners) -> np.ndarray:
    """Component of each of 0..count-1 under a relation. ``partners(i, others)``
    says which of ``others`` are related to i; nodes that are joined already are
    not compared."""
    root = np.arange(count)
    for i in range(count - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        for j in others[partners(i, others)] if len(others) else ():
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
    return root


def stars(ids: list[int], roots: np.ndarray) -> list[tuple[int, int]]:
    """Links from the members of each component to its smallest id. Blocks that
    share members then mostly report the same links."""
    least: dict[int, int] = {}
    for i, root in zip(ids, roots.tolist()):
        least[root] = min(i, least.get(root, i))
    return [(i, least[root]) for i, root in zip(ids, roots.tolist()) if i != least[root]]


def close_signatures(rows: list[tuple]) -> np.ndarray:
    """Components of rows (id, signature) that differ in few enough symbols."""
    table = np.frombuffer(b"".join(row[1] for row in rows), dtype=np.uint8).reshape(len(rows), -1)
    return joined(len(rows), lambda i, others: (table[others] != table[i]).sum(axis=1) <= MAX_DIFFERENCES)


def similar_texts(rows: list[tuple], width: int, percent: int) -> np.ndarray:
    """Components of rows (id, text) whose full shingle sets reach the similarity."""
    sets = [shingle_set(text, width) for _, text in rows]
    sizes = np.array([len(shingles) for shingles in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(len(distinct), dtype=np.int64)

    def partners(i: int, others: np.ndarray) -> np.ndarray:
        own = place[starts[i] : starts[i] + sizes[i]]
        mine[own] = 1
        common = np.add.reduceat(mine[place], starts)[others]
        mine[own] = 0
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    return joined(len(rows), partners)


def joined_in_blocks(rows: DataFrame, group: str, blocks: Column, value: str, compare) -> DataFrame:
    """Apply ``compare`` to all rows of each group: links a, b.

    ``rows`` has ``group``, id and ``value``. A group's rows are dealt into
    ``blocks`` blocks; every two of them, and each with itself, form one cell,
    and cells are read one after the other.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        links: list[tuple] = []
        for _, cell in groupby(every, key=lambda row: row[:3]):
            members = [row[3:] for row in cell]
            if len(members) > 1:
                links += stars([member[0] for member in members], compare(members))
            if len(links) > 10_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"])

    cell = [group, "low", "high"]
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("own", F.pmod(F.hash("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", value)
        .repartition(*cell)
        .sortWithinPartitions(*cell)
        .mapInPandas(link, "a long, b long")
    )


def find_clusters(nodes: DataFrame, work_dir: str) -> DataFrame:
    """Nodes that have a possible partner, by cluster: id, component."""
    spark = nodes.sparkSession
    keys = chunk_keys(nodes)
    keys.groupBy("key").count().where("count > 1").write.parquet(f"{work_dir}/keys")
    shared = spark.read.schema("key long, count long").parquet(f"{work_dir}/keys")
    rows = keys.join(shared, "key").join(nodes.select("id", "signature"), "id")
    close = joined_in_blocks(rows, "key", F.ceil(F.col("count") / BLOCK_ROWS), "signature", close_signatures)
    return connected_components(close, f"{work_dir}/clusters")


def find_links(clusters: DataFrame, nodes: DataFrame, docs: DataFrame, work_dir: str, width: int, percent: int) -> DataFrame:
    """Components of the nodes with a similar partner: id, component."""
    spark = nodes.sparkSession
    sized = clusters.join(nodes.select("id", "n_shingles"), "id")
    sizes = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    sizes.write.parquet(f"{work_dir}/cluster-sizes")
    sizes = spark.read.schema("component long, parts long").parquet(f"{work_dir}/cluster-sizes")
    clusters.join(sizes, "component").write.parquet(f"{work_dir}/members")
    members = spark.read.schema("component long, id long, parts long").parquet(f"{work_dir}/members")
    count = members.count()
    if count * 48 > BROADCAST_LIMIT_BYTES:
        # Texts without a possible partner are left out before the shuffle.
        docs = rows_with_likely_keys(docs, members, "id")
    texts = join_small(docs, members, "id", count, 48)
    similar = joined_in_blocks(texts, "component", F.col("parts"), "text", lambda rows: similar_texts(rows, width, percent))
    return connected_components(similar, f"{work_dir}/links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by similar texts.

    Words are runs of anything but white space, A-Z lower-cased. Two documents
    are linked when ``100 * common >= percent * union`` for their sets of
    ``width``-word shingles; a text with fewer words has one shingle of all its
    words. One row per input row: ``id_col``, n_shingles, component_id (smallest
    id reachable over links, itself included), kept (it is that id).

    Null, empty and blank texts have no shingles and no links. Rows that repeat
    an id are taken for one document. A row with a null id joins the group of an
    equal shingle set if there is one and is never kept there; otherwise its
    component_id is null and it is kept. Other columns are not read.

    ``percent`` must be 80 at least: the signatures find lower similarities only
    in part.
    """
    if percent < 80:
        raise ValueError("percent must be 80 at least")
    spark = docs.sparkSession
    ship_package(spark)
    work_dir = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(F.col(f"`{text_col}`")).alias("text"))
    sample_sets(docs, width).write.parquet(f"{work_dir}/samples")
    samples = spark.read.schema(SAMPLES).parquet(f"{work_dir}/samples")
    # Documents with equal sets form one node, named by the smallest id.
    nodes = samples.where("id is not null and digest is not null").groupBy("digest")
    nodes = nodes.agg(F.min(F.struct("id", "n_shingles", "signature")).alias("first")).select("digest", "first.*")
    nodes.write.parquet(f"{work_dir}/nodes")
    nodes = spark.read.schema("digest binary, " + SAMPLES.replace("digest binary, ", "")).parquet(f"{work_dir}/nodes")

    clusters = find_clusters(nodes, work_dir)
    links = find_links(clusters, nodes, docs, work_dir, width, percent)
    groups = nodes.select("digest", "id").join(links, "id", "left")
    groups.select("digest", F.coalesce("component", "id").alias("component")).write.parquet(f"{work_dir}/groups")
    groups = spark.read.schema("digest binary, component long").parquet(f"{work_dir}/groups")
    component = F.coalesce("component", "id")
    return samples.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four in five of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2, percent=80)
