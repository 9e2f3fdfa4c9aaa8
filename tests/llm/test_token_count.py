"""Token counts against the piece model's own library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm import token_count

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_count.MODEL_FILE)
if not os.path.exists(MODEL):
    pytest.skip("TOKENIZER_DIR names no tokenizers", allow_module_level=True)

library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
counter = token_count.TokenCounter.load(MODEL)

# Made-up texts around spaces, line feeds, control strings and rare characters.
ODD = [
    "", " ", "  ", " a", "a ", "a  b", "\n", "\n\n a\n", "a \n b", "▁", "a▁▁b", "<s>[INST] x </s><unk>",
    "<0x0A>", "\x00", "\t\r\n", "éè 你好\U0001f600\U0001f600", " " * 1000, "ab" * 20_000, "the the\nthe", "é",
]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(text):
    assert counter.count(text) == len(library.encode(text))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n▁theanir.,<s>0"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(text):
    assert counter.count(text) == len(library.encode(text))


def test_whole_table(spark, sf_dir):
    got = {r.doc_id: tuple(r)[1:] for r in token_count.document_token_counts(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for i, text in docs:
        n = len(library.encode(text or "", num_threads=1))
        assert got[i] == (len((text or "").encode()), n, n > token_count.CONTEXT_TOKENS)


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 7), (1, None, 7), (None, "a b", 8), (2, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_count.count_tokens(docs, MODEL, limit=1).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 0, 0, False), (1, 0, 0, False), (None, 3, 2, True), (2, 0, 0, False)], key=repr
    )
    assert token_count.count_tokens(docs.limit(0), MODEL).count() == 0
