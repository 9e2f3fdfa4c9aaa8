"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.

Whole texts are read, however long. Further columns of any name pass all stages but the
last unchanged, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.exact_dedup import drop_copies, exact_copies, whole_row
from gleaner.llm.near_dedup import near_duplicates
from gleaner.llm.packing import pack_sequences
from gleaner.llm.quality import KEEP_SCORE, fit_document_quality, score_quality
from gleaner.llm.text import whole_text
from gleaner.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``sf_dir``.
    Repeated rows, null ids and null texts are scored like any other row."""
    model = fit_document_quality(docs, sf_dir)
    scored = score_quality(docs.select(whole_row(docs), "text"), model, score_col="score")
    return scored.where(F.col("score") >= KEEP_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of all that have the same text. Empty and null
    texts are one group; repeated rows are kept once, rows without an id all stay, and
    so do different texts with one id."""
    return drop_copies(docs, exact_copies)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing four in five of their five-word
    shingles. Texts without words stay; repeated rows are kept once, rows without an id stay.
    Different texts with one id are compared like any others."""
    return drop_copies(docs, near_duplicates)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences, by their bytes and an end mark each;
    an empty or null text takes the end mark alone."""
    return pack_sequences(docs, F.octet_length(whole_text(F.col("text"))) + 1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed sequences."""
    work_dir = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{number}")
    return docs
