"""Conversations as training text, with a mask over what the model should learn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. The three marks are
tokens of their own, so text next to a mark never shares a token with it.
Inside roles and texts, ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``,
and so on), which can be undone and never forms a mark or another control token.

A conversation is rendered whole and encoded once. The loss mask
comes from the token offsets: the spans of the assistant's texts are sorted, and
a binary search finds the span that a token may fall into.

Only conversations of more than PART_CHARS characters are cut, between turns: a range
partitioning by conversation and turn deals them to several tasks, and since every turn
begins with a mark, the parts encode to the same tokens as the whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import join_groups, run_dir, ship_package

VOCABULARY_FILE = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
PART_CHARS = 1_000_000

PARTS = "conv_id long, first_turn long, part long, formatted string, token_ids array<int>, loss_mask array<boolean>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, as they were before formatting."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.split(TEXT)
        turns.append((unescape(role), unescape(text.removesuffix(END))))
    return turns


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The vocabulary with the three marks as further special tokens."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.add_special_tokens([TURN, TEXT, END])
    return loaded


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans in it that the model should learn."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def encode(formatted: str, spans: list[tuple[int, int]], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the text, and which of them lie in a span."""
    encoding = tokenizer(path).encode(formatted, add_special_tokens=False)
    ids = np.array(encoding.ids, dtype=np.int32)
    if not spans:
        return ids, np.zeros(len(ids), dtype=bool)
    offsets = np.array(encoding.offsets)
    starts, ends = np.array(spans).T
    span = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    return ids, (span >= 0) & (offsets[:, 0] < ends[span])


def format_conversations(
    rows: DataFrame,
    vocabulary_path: str,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Training text, token ids and loss mask of every conversation.

    Turns are ordered by ``turn_col`` (nulls first), equal ones by role and
    text; repeated rows are turns of their own. A null role or text is empty.
    Rows with a null conversation id form one conversation. The parts of a
    conversation follow each other by first_turn and part; all but very long ones have one. An
    empty table gives no rows. Other columns are not read.
    """
    ship_package(rows.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns, size, part, conversation, first = [], 0, 0, None, None
        frame = lambda done: pd.DataFrame(done, columns=["conv_id", "first_turn", "part", "formatted", "token_ids", "loss_mask"])

        def written() -> tuple:
            formatted, spans = render(turns)
            return conversation, first, part, formatted, *encode(formatted, spans, vocabulary_path)

        for batch in batches:
            # The last conversation may go on in the next batch.
            done = []
            for conv, turn, role, text in batch.itertuples(index=False, name=None):
                conv, turn = (None if pd.isna(x) else int(x) for x in (conv, turn))
                if turns and (conv != conversation or size >= PART_CHARS):
                    done.append(written())
                    turns, size, part = [], 0, part + 1
                if not turns:
                    conversation, first = conv, turn
                turns.append((role, text))
                size += len(text)
            yield frame(done)
        if turns:
            yield frame([written()])

    turns = rows.select(
        F.col(f"`{conv_col}`").cast("long").alias("conv"),
        F.col(f"`{turn_col}`").cast("long").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))],
    )
    order = ["conv", "turn", "role", "text"]
    sizes = turns.groupBy("conv").agg(F.sum(F.length("text")).alias("chars"))
    path = f"{run_dir(rows.sparkSession, 'conversations')}/long"
    sizes.where(F.col("chars") > PART_CHARS).select("conv").write.parquet(path)
    long = rows.sparkSession.read.schema("conv long").parquet(path)
    count = long.count()
    if not count:
        return turns.repartition("conv").sortWithinPartitions(*order).mapInPandas(write, PARTS)
    whole, cut = (join_groups(turns, long, ["conv"], count, 16, how) for how in ("left_anti", "left_semi"))
    whole = whole.repartition("conv").sortWithinPartitions(*order).mapInPandas(write, PARTS)
    return whole.unionByName(cut.repartitionByRange("conv", "turn").sortWithinPartitions(*order).mapInPandas(write, PARTS))


def learned_texts(token_ids, loss_mask, path: str) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.r_[False, np.asarray(loss_mask, dtype=bool), False].astype(np.int8)))
    decode = tokenizer(path).decode
    return [
        unescape(decode(token_ids[start:end].tolist(), skip_special_tokens=False))
        for start, end in zip(edges[::2], edges[1::2])
    ]


def conversation_digests(parts: DataFrame, vocabulary_path: str) -> DataFrame:
    """Read formatted conversations back and summarise each in one row.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (all text under the loss mask, decoded from its
    tokens), formatted_chars. Parts are read in order and never held together.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv, formatted, ids, mask in batch.itertuples(index=False, name=None):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or current[0] != conv:
                    if current:
                        done.append(summary(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for text in learned_texts(ids, mask, vocabulary_path):
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(formatted)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([summary(current)], columns=columns)

    columns = [column.split()[0] for column in DIGESTS.split(", ")]
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn", "part")
        .select("conv_id", "formatted", "token_ids", "loss_mask")
        .mapInPandas(digest, DIGESTS)
    )


def summary(current: list) -> tuple:
    return tuple(value.hexdigest() if hasattr(value, "hexdigest") else value for value in current)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
