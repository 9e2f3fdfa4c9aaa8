"""Exact de-duplication of documents by a keyed stream without expiry.

Every document is reduced to a digest of its normalised text. The digests land
in a folder that a stateful stream reads: its state, kept on disk by RocksDB and
never expired, holds for each digest the document that is kept, the file it is in,
and the number of rows. The state can be kept for later deliveries. Wherever a digest was hit more than
once, the full texts behind it are compared, so that two different texts with
one digest never count as copies.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.key_filter import rows_with_likely_keys
from gleaner.llm.text import SPACE_RUN, whole_text
from gleaner.session import BROADCAST_LIMIT_BYTES, join_small, run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Stores with few keys would otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

PRINTS = "delivery int, id long, file string, digest binary, sha binary"
GROUPS = "digest binary, keep struct<delivery: int, no_id: boolean, id: long, file: string>, group_size long"

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def normal_text(text: Column) -> Column:
    """The whole text with every run of white space as one space; null is empty."""
    return F.regexp_replace(whole_text(text), SPACE_RUN, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def kept_row() -> Column:
    """Aggregate: the first delivery's row with the smallest id; rows without an id come last."""
    return F.min(F.struct("delivery", F.col("id").isNull().alias("no_id"), "id", "file"))


def stream_groups(spark: SparkSession, register: str, delivery: int) -> DataFrame:
    """Run the keyed stream over digests that landed since its last run: the groups of
    this delivery's digests, with everything delivered before."""
    session = spark.newSession()
    partitions = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}
    for name, value in (STATE_STORE | partitions).items():
        session.conf.set(name, value)
    groups = (
        session.readStream.schema(PRINTS)
        .parquet(f"{register}/prints/*")
        .groupBy("digest")
        .agg(kept_row().alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    out = f"{register}/groups/{delivery}"

    # Without a limit per trigger all new digests form one micro-batch, so each
    # digest is reported once, with its final state.
    query = (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", f"{register}/state")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(out))
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(GROUPS).parquet(out)


def rows_hit(rows: DataFrame, hits: DataFrame, count: int, broadcast_bytes: int) -> DataFrame:
    """Rows whose digest is among ``count`` hits. Beyond ``broadcast_bytes`` of hits, a
    filter of fixed size goes to the rows instead, and lets a few others pass."""
    if count * 64 <= broadcast_bytes:
        return join_small(rows, hits.select("digest"), "digest", count, 64, "left_semi")
    return rows_with_likely_keys(rows, hits, "digest")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` was completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest=sha256,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Group documents with equal normalised text.

    One row per input row: ``id_col``, keep_id (smallest id of the group),
    group_size (rows), kept (id equals keep_id), text_sha256, keep_file (the
    file that holds the kept document, empty when the input is not files).
    Texts are equal when identical after each run of white space became one
    space; null counts as empty, and all empty texts are one group.

    Rows that repeat an id count in group_size and share one decision. Rows
    with a null id count as well; they are kept only if the whole group has no
    id. An empty table gives an empty result. Other columns are not read.

    ``digest`` maps the normalised text to the binary state key. With a weak
    digest, texts that share it are still told apart by their full bytes.
    """
    register = run_dir(docs.sparkSession, "exact-copies")
    return copies_in_delivery(docs, register, 0, id_col, text_col, digest, broadcast_bytes)


def copies_in_delivery(
    docs: DataFrame,
    register: str,
    delivery: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest=sha256,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
    read: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Group the documents of one delivery with each other and with all delivered before.

    ``register`` is a folder on shared storage that belongs to this function; it holds
    the stream's state and the digests, never texts. Deliveries are numbered from 0 in
    rising order. One that failed is given again, with its number, before the next; one
    that is given again after it succeeded is not counted twice.

    The result is that of ``exact_copies`` for the rows of ``docs``, with group_size
    counting earlier deliveries too. A document that was kept stays: keep_id is the
    smallest id of the first delivery that held the text, and later copies are not
    kept, whatever their ids.

    Earlier texts are read only from files that hold the kept document of a text that
    occurs again, by ``read(*paths)`` (Parquet unless given). So from delivery 1 on, all
    documents must have come straight from files that are still there.
    """
    spark = docs.sparkSession
    read = read or spark.read.parquet

    def texts_of(rows: DataFrame) -> DataFrame:
        return rows.select(
            F.col(f"`{id_col}`").cast("long").alias("id"),
            F.input_file_name().alias("file"),
            normal_text(F.col(f"`{text_col}`")).alias("text"),
        ).withColumn("digest", digest(F.col("text")))

    def texts_in(places: DataFrame) -> DataFrame | None:
        """Texts of the files that the column file of ``places`` names."""
        files = sorted(row["file"] for row in places.select("file").distinct().collect())
        if "" in files:
            raise ValueError("an earlier delivery did not come from files, so its texts cannot be compared")
        return texts_of(read(*map(unquote, files))) if files else None

    texts = texts_of(docs)
    landed = f"{register}/prints/{delivery}"
    if not is_written(spark, landed):
        prints = texts.select(F.lit(delivery).alias("delivery"), "id", "file", "digest", sha256(F.col("text")).alias("sha"))
        prints.write.mode("overwrite").parquet(landed)
    prints = spark.read.schema(PRINTS).parquet(landed)

    repeated = stream_groups(spark, register, delivery).where("group_size > 1")
    hits = repeated.count()
    compared = rows_hit(texts, repeated, hits, broadcast_bytes).select("digest", "text")
    before = repeated.where(F.col("keep.delivery") < delivery)
    earlier = texts_in(before.select("keep.file")) if delivery else None
    if earlier is not None:
        compared = compared.unionByName(rows_hit(earlier, before, hits, broadcast_bytes).select("digest", "text"))
    # Copies are folded before the shuffle, by grouping on the full text.
    several = compared.distinct().groupBy("digest").count().where("count > 1")
    several.select("digest", F.lit(delivery).alias("delivery")).write.mode("overwrite").parquet(f"{register}/differing/{delivery}")
    differing = spark.read.schema("digest binary, delivery int").parquet(f"{register}/differing/*")
    differing = differing.where(F.col("delivery") <= delivery).select("digest").distinct()
    clashes = differing.count()

    alone = F.struct(F.lit(delivery).alias("delivery"), F.col("id").isNull().alias("no_id"), "id", "file")
    found = prints.join(repeated, "digest", "left").select(
        "id", "digest", F.coalesce("keep", alone).alias("keep"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "sha"
    )
    if clashes:
        shared = join_small(texts, differing, "digest", clashes, 64, "left_semi").withColumn("delivery", F.lit(delivery))
        every = shared
        if delivery:
            places = spark.read.schema(PRINTS).parquet(f"{register}/prints/*").where(F.col("delivery") < delivery)
            places = join_small(places, differing, "digest", clashes, 64, "left_semi").select("digest", "id", "file", "delivery").distinct()
            earlier = texts_in(places)
            if earlier is not None:
                same = earlier["digest"].eqNullSafe(places["digest"]) & earlier["id"].eqNullSafe(places["id"]) & (earlier["file"] == places["file"])
                every = every.unionByName(earlier.join(places, same).select(earlier["*"], places["delivery"]))
        by_text = every.groupBy("digest", "text").agg(kept_row().alias("keep"), F.count(F.lit(1)).alias("group_size"))
        told_apart = shared.select("id", "digest", "text").join(by_text, ["digest", "text"])
        told_apart = told_apart.select("id", "digest", "keep", "group_size", sha256(F.col("text")).alias("sha"))
        found = found.join(differing, "digest", "left_anti").unionByName(told_apart)
    return found.select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("keep.delivery") == delivery)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        F.col("keep.file").alias("keep_file"),
    )


def whole_row(docs: DataFrame) -> Column:
    """All columns, whatever their names, as the struct ``row``."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row for every id that ``decisions`` keeps.

    ``decisions`` has ``id_col`` and the boolean column kept, one row per row of
    ``docs``. Rows with the same id must be the same document. Rows without an id
    cannot be told apart and stay.
    """
    ids = decisions.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept"))
    dropped = ids.where("not _kept").select(id_col)
    repeated = ids.where("_kept and _rows > 1").select(id_col)
    kept = join_small(docs, dropped, id_col, dropped.count(), 16, "left_anti")
    count = repeated.count()
    if count:
        once = join_small(kept, repeated, id_col, count, 16, "left_semi").dropDuplicates([id_col])
        kept = join_small(kept, repeated, id_col, count, 16, "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_copies(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that ``find(docs, id_col)`` reports, see ``keep_rows``.

    Only rows with the same id and the same normalised text are one document. If
    an id repeats, every document gets a number in the order of the ids, and
    copies are found by these numbers, so different texts with one id all count.
    """
    # Rows travel as one struct, so that their column names never meet those used here.
    staged = docs.select(whole_row(docs), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    if staged.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty():
        return keep_rows(staged, find(staged, "id"), "id").select("row.*")
    spark = docs.sparkSession
    work_dir = run_dir(spark, "numbered")
    staged = staged.withColumn("digest", sha256(normal_text(F.col("text"))))
    numbers = staged.where("id IS NOT NULL").select("id", "digest").distinct().repartitionByRange("id", "digest").sortWithinPartitions("id", "digest")
    numbers = numbers.withColumn("number", F.monotonically_increasing_id())
    numbers.write.parquet(f"{work_dir}/numbers")
    numbers = spark.read.schema(numbers.schema).parquet(f"{work_dir}/numbers")
    numbered = staged.join(numbers, ["id", "digest"], "left").select("row", "number")
    numbered.write.parquet(f"{work_dir}/docs")
    numbered = spark.read.schema(numbered.schema).parquet(f"{work_dir}/docs").withColumn("text", F.col("row").getField(text_col))
    return keep_rows(numbered, find(numbered, "number"), "number").select("row.*")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("keep_file")
