"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm import word_bpe

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), word_bpe.VOCABULARY_FILE)
if not os.path.exists(PATH):
    pytest.skip("TOKENIZER_DIR names no tokenizers", allow_module_level=True)

library = tokenizers.Tokenizer.from_file(PATH)
encoder = word_bpe.TextEncoder(PATH)


def expected(text):
    ids = library.encode(text, add_special_tokens=False).ids
    return len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)


# Letters that only newer Unicode versions know may differ between the libraries.
letters = st.characters(exclude_categories=["Cs", "Cn"], max_codepoint=0x2FFF)

# Made-up texts: added tokens inside a text, signs, digits, composed letters, long words.
ODD = [
    "", " ", "Don't WE'LL the  the\n", "<|endoftext|>", "a<|startoftext|>B <|ENDOFTEXT|> <|endoftext|", "ΟΔΟΣ Σ İstanbul ſ ǅ",
    "é é ﬁ Å", "123 4½ ²", "!!! ?!... --- </w>", "你好 안녕 \U0001f600\U0001f600", "\x00\x1c\x85  x",
    "un" * 3000, "thethethe" * 50, "internationalisation internationally internation",
]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(text):
    assert list(encoder.encode([text])) == [expected(text)]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("theanirosTHE 's.,1"), letters), max_size=60))
def test_any_text(text):
    assert list(encoder.encode([text])) == [expected(text)]


def test_whole_table(spark, sf_dir):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in word_bpe.encode_documents(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for i, text in docs:
        n, ids, decoded = expected(text or "")
        assert got[i] == (n, digest(ids), digest(decoded))


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 7), (1, None, 7), (None, "the", 8), (2, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = word_bpe.encode_texts(docs, PATH).collect()
    want = [(i, *expected(text or "")) for i, text, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert word_bpe.encode_texts(docs.limit(0), PATH).count() == 0
