"""Formatted conversations read back exactly, whatever the texts hold."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm import chat
from tests.oracle import rows_of

pytest.importorskip("tokenizers")
if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), chat.VOCABULARY_FILE)):
    pytest.skip("TOKENIZER_DIR names no tokenizers", allow_module_level=True)
PATH = chat.vocabulary_path()
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain(rows):
    """Digests straight from the turns; formatted_chars is left out."""
    by = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for row in sorted(rows, key=key):
        by.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    out = []
    for conv, turns in by.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        out.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)))
    return out


# Made-up chat turns around the marks and their escapes.
texts = st.lists(st.sampled_from(["<", "|", "\\", "<|", "<|end|>", "<|turn|>", "<|endoftext|>", "|>", "\n", " ", "é", "\U0001f600", "ok"]), max_size=12)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|text|>"]), texts.map("".join)), max_size=5))
def test_any_turns_come_back(turns):
    formatted, spans = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    ids, mask = chat.encode(formatted, spans, PATH)
    assert chat.tokenizer(PATH).decode(ids.tolist(), skip_special_tokens=False) == formatted
    assert chat.learned_texts(ids, mask, PATH) == [text for role, text in turns if role == "assistant" and text]


def test_whole_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    got = chat.conversation_digests(chat.format_conversations(rows, PATH), PATH)
    want = plain([tuple(r) for r in rows.select("conv_id", "turn", "role", "text").collect()])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        # Arrow batches end inside conversations and cut none.
        assert chat.format_conversations(rows, PATH).count() == len(want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows_of(got.drop("formatted_chars").collect()) == rows_of(want)


def test_one_long_conversation_in_parts_and_odd_rows(spark, monkeypatch):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i} " + "long " * (i % 90)) for i in range(6000)]  # made-up turns
    rows += [(2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x"), (3, 1, "assistant", ""), (None, 0, "user", "a")]
    rows += [(4, 0, "assistant", "w " * 600_000), (4, 1, "assistant", "after")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, part int")
    parts = chat.format_conversations(frame, PATH).cache()
    assert parts.where("conv_id = 1").count() > 1
    assert parts.where("conv_id IS NULL OR conv_id IN (2, 3)").count() == 3
    got = chat.conversation_digests(parts, PATH).drop("formatted_chars").collect()
    assert rows_of(got) == rows_of(plain(rows))
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0), PATH), PATH).count() == 0
