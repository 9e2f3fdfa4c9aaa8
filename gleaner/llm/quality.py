"""A quality classifier on learned vectors of word and character n-grams.

Every word, every pair of neighbouring words and every run of three or four bytes is
hashed to one of 65,536 learned vectors. A document is the average of its vectors, and a softmax layer
turns that into the probability of good quality. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled
documents; scoring covers every whole text. Because both steps are linear, a
trained model scores with one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.shingles import word_hashes
from gleaner.llm.text import whole_text
from gleaner.session import ship_package

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
NGRAMS = (3, 4)
VECTOR_SIZE = 8

TRAINING_DOCUMENTS = 6000  # largest number of labelled documents that training reads
EPOCHS = 12
VECTOR_STEP = 40.0  # steps of the vectors relative to those of the layer
LEARNING_RATE = 1.0
KEEP_SCORE = 0.3
SEED = 11


def features(text: str) -> list[np.ndarray]:
    """Buckets of a whole text, repeats included, one array per kind of feature:
    words, pairs of neighbouring words, and byte n-grams of each size. Kinds that a text
    is too short for are left out; an empty text has one bucket."""
    words = word_hashes(text)
    data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
    kinds = [(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32) for hashes in (words, pairs)]
    factors = np.random.default_rng(SEED).integers(1, 2**31, (len(NGRAMS), max(NGRAMS)), dtype=np.uint32) * 2 + 1
    for row, size in zip(factors, NGRAMS):
        total = np.full(max(0, len(data) - size + 1), size, dtype=np.uint32)
        for i in range(size if len(total) else 0):
            total += data[i : len(total) + i] * row[i]
        kinds.append((total * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return [kind for kind in kinds if len(kind)] or [np.zeros(1, dtype=np.uint32)]


def shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares; all kinds weigh the same."""
    kinds = features(text)
    weights = np.concatenate([np.full(len(kind), 1 / len(kind) / len(kinds)) for kind in kinds])
    found, place = np.unique(np.concatenate(kinds), return_inverse=True)
    return found, np.bincount(place, weights).astype(np.float32)


class QualityModel:
    """One weight per bucket; the score is the logistic of their average."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)

    def score(self, text: str) -> float:
        total = np.mean([self.weights[kind].mean(dtype=np.float64) for kind in features(text)])
        return float(1 / (1 + np.exp(-total)))


def learn(
    samples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = LEARNING_RATE
) -> tuple[np.ndarray, np.ndarray]:
    """Fit vectors and softmax layer to (distinct buckets, their shares, label)."""
    draw = np.random.default_rng(SEED)
    vectors = draw.uniform(-1 / VECTOR_SIZE, 1 / VECTOR_SIZE, (BUCKETS, VECTOR_SIZE)).astype(np.float32)
    layer = np.zeros((VECTOR_SIZE, 2), dtype=np.float32)
    step, steps = 0, epochs * max(len(samples), 1)
    for _ in range(epochs):
        for i in draw.permutation(len(samples)):
            found, weights, label = samples[i]
            hidden = weights @ vectors[found]
            logits = hidden @ layer
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            error *= rate * (1 - step / steps)
            to_hidden = layer @ error
            layer -= np.outer(hidden, error)
            vectors[found] -= np.outer(weights * VECTOR_STEP, to_hidden)
            step += 1
    return vectors, layer


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = LEARNING_RATE) -> QualityModel:
    """A model that gives what the softmax gives for a document's average vector."""
    vectors, layer = learn(samples, epochs, rate)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents, drawn by a hash of
    the id. Rows without an id or label are ignored, several labels of one id
    count by majority, and without any labelled document all scores are 0.5."""
    ship_package(docs.sparkSession)
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_documents)

    @F.pandas_udf("found binary, shares binary")
    def sample(texts: pd.Series) -> pd.DataFrame:
        rows = [[part.tobytes() for part in shares(text)] for text in texts]
        return pd.DataFrame(rows, columns=["found", "shares"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(F.col(f"`{text_col}`")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", sample("text").alias("s")).select("id", "label", "s.*")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = [
            (np.frombuffer(found, dtype=np.uint32), np.frombuffer(weights, dtype=np.float32), label)
            for batch in batches
            for found, weights, label in zip(batch["found"], batch["shares"], batch["label"])
        ]
        yield pd.DataFrame({"weights": [train(samples).weights.tobytes()]})

    # The sample is bounded, so one task trains on it; the order of steps follows the ids.
    ordered = rows.repartition(1).sortWithinPartitions("id", "found", "shares")
    trained = ordered.mapInPandas(fit, "weights binary").first()
    # Without rows there may be no task at all.
    return QualityModel(np.frombuffer(trained["weights"], dtype=np.float32)) if trained else train([])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1, for every whole text. A null text
    counts as empty, and empty texts share one score. A column that already has
    that name is replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(text) for text in batch], dtype="float64")

    return docs.withColumn(score_col, score(whole_text(F.col(f"`{text_col}`"))))


def held_out(id_column: Column) -> Column:
    """One id in five, by checksum, is left out of training."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def fit_document_quality(docs: DataFrame, data_dir: str) -> QualityModel:
    """A model from the labels of all documents that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(docs.select("doc_id", "text"), fit_document_quality(docs, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
