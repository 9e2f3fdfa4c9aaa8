"""Token counts by byte-pair merging, without making tokens.

A piece vocabulary ranks every piece that a merge may form. A word starts as a
linked list of characters; a heap yields the adjacent pair with the lowest
rank, leftmost first, and each merge shortens the list by one. The number of
tokens is the number of first symbols less the merges, and characters that no
piece covers count one token per UTF-8 byte. No piece holds a space after
another character, so words are counted apart and their counts reused.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.text import whole_text
from gleaner.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 400_000
CACHED_LENGTH = 60


class WordCounts(dict):
    """Tokens per word; ``start`` is put before each word."""

    def __init__(self, ranks: dict[str, float], start: str):
        self.ranks = ranks
        self.start = start

    def __missing__(self, word: str) -> int:
        count = count_merged(self.start + word, self.ranks)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def count_merged(text: str, ranks: dict[str, float]) -> int:
    """Symbols left of ``text`` after all merges, in tokens."""
    symbols: list[str | None] = list(text)
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [
        (ranks[pair], i, pair) for i in range(end - 1) if (pair := text[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    count = end
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = after[left]
        # A pair is stale once either side has taken part in another merge.
        if symbols[left] is None or right == end or symbols[left] + symbols[right] != piece:
            continue
        symbols[left], symbols[right] = piece, None
        after[left] = following = after[right]
        count -= 1
        if following < end:
            before[following] = left
            if (pair := piece + symbols[following]) in ranks:
                heapq.heappush(heap, (ranks[pair], left, pair))
        if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in ranks:
            heapq.heappush(heap, (ranks[pair], previous, pair))
    for symbol in symbols:
        if symbol is not None and len(symbol) == 1 and symbol not in ranks:
            count += len(symbol.encode()) - 1
    return count


class TokenCounter:
    """Counts the tokens of whole texts under one piece vocabulary."""

    def __init__(self, ranks: dict[str, float]):
        self.spaced = WordCounts(ranks, SPACE)
        self.bare = WordCounts(ranks, "")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks):
            raise ValueError("the vocabulary merges across words")
        # Lines can be counted apart when no piece holds a line feed.
        self.by_line = not any("\n" in piece for piece in ranks)

    @classmethod
    def load(cls, model_path: str) -> TokenCounter:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        return cls({model.id_to_piece(i): -model.get_score(i) for i in ids})

    def count(self, text: str) -> int:
        if not text:
            return 0
        lines = text.replace(SPACE, " ").split("\n") if self.by_line else [text.replace(SPACE, " ")]
        total = len(lines) - 1
        spaced = self.spaced.__getitem__
        lines[0] = " " + lines[0]  # a text begins with a space of its own
        for line in lines:
            if "  " in line:
                for run in re.findall(" *[^ ]+| +$", line):
                    total += self.spaced[run[1:].replace(" ", SPACE)] if run[0] == " " else self.bare[run]
            elif line:
                first, *rest = line.split(" ")
                total += sum(map(spaced, rest))
                if first:
                    total += self.bare[first]
        return total


@lru_cache(maxsize=2)
def counter(model_path: str) -> TokenCounter:
    return TokenCounter.load(model_path)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Size of every whole text: ``id_col``, n_bytes, n_tokens, over_limit.

    Counts are those of the piece model at ``model_path`` without begin, end or
    added tokens; control strings in a text are ordinary text. A null or empty
    text has no bytes and no tokens. Every input row gives one row, with
    repeated rows and null ids as they are; other columns are not read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model_path).count
        for batch in texts:
            yield pd.Series([count(text) for text in batch], dtype="int64")

    text = whole_text(F.col(f"`{text_col}`"))
    return docs.select(
        F.col(f"`{id_col}`").alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, MODEL_FILE))
