"""Encoding and decoding with a word-level byte-pair vocabulary.

Words that begin alike are encoded once: the distinct words of a batch go into
a trie, and a depth-first walk carries, for every prefix, the last token of its
encoding. That token is the only one that ends the prefix and may follow the
encoding of the rest, so each step looks at one suffix after another and a
word's tokens are read off by stepping back from its end.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.cache import RecentResults
from gleaner.llm.text import whole_text
from gleaner.session import ship_package

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"

CACHED_WORDS = 300_000
CACHED_PAIRS = 1_000_000
TRIE_WORDS = 20_000
CHUNK_CHARS = 1_000_000

SPACES = regex.compile(r"\p{White_Space}+")
# str.split() takes these for white space, the vocabulary's pattern does not.
OTHER_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is visible Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


BYTE_CHARACTERS = byte_characters()


class WordEncoder:
    """Token ids and token texts of words, from a vocabulary and its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.longest = max(map(len, vocabulary))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = RecentResults(CACHED_WORDS)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a few symbols, best rank first, leftmost first."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            body = token[: -len(WORD_END)]
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def may_follow(self, left: str, token: str) -> bool:
        """Whether ``left`` and then ``token`` is how the merges leave them."""
        found = self.pairs.get((left, token))
        if found is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            whole = self.merged([*self.symbols(left), *self.symbols(token)])
            found = self.pairs[left, token] = whole == ([left, token] if left else [token])
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words through one trie and remember the results."""
        trie: dict = {}
        for word in words:
            letters = word if word.isascii() and word.isprintable() else "".join([BYTE_CHARACTERS[b] for b in word.encode()])
            node = trie
            for letter in letters[:-1]:
                node = node.setdefault(letter, {})
            node[letters[-1] + WORD_END] = word
        vocabulary, pairs, longest = self.vocabulary, self.pairs, self.longest
        # last[i]: the last token of the first i letters on the path walked.
        path, last = "", [""]
        walk = [(0, letter, below) for letter, below in trie.items()]
        while walk:
            depth, letter, below = walk.pop()
            path = path[:depth] + letter
            del last[depth + 1 :]
            for start in range(max(0, len(path) - longest), depth + 1):
                token = path[start:]
                if token in vocabulary:
                    fits = pairs.get((last[start], token))
                    if fits or fits is None and self.may_follow(last[start], token):
                        break
            last.append(token)
            if isinstance(below, dict):
                depth += 1
                walk += [(depth, letter, further) for letter, further in below.items()]
            else:
                tokens, at = [token], start
                while at:
                    tokens.append(last[at])
                    at -= len(last[at])
                tokens.reverse()
                self.words[below] = (len(tokens), " ".join([str(vocabulary[t]) for t in tokens]), " ".join(tokens))

    def learn_new(self, words: set[str]) -> None:
        self.words.make_room(len(words))
        new = sorted(self.words.missing(words))  # words that begin alike share a trie
        for at in range(0, len(new), TRIE_WORDS):
            self.learn(new[at : at + TRIE_WORDS])


class TextEncoder:
    """Encodes texts as the vocabulary file says. Spaces separate words in every
    case, so what lies between two spaces is normalised, split and encoded once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.encoder = WordEncoder(model["vocab"], [tuple(pair) for pair in model["merges"]])
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"^\s", r"^\p{White_Space}")).findall
        # Added tokens are found in the raw text, before any other step.
        self.added = {t["content"]: (1, str(t["id"]), t["content"]) for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.known = RecentResults(CACHED_WORDS)
        self.letters_only = not any(token.isalpha() for token in self.added)

    def split(self, piece: str) -> list[str]:
        """Words and added tokens of a piece without spaces."""
        if self.letters_only and piece.isascii() and piece.isalpha():
            return [piece.lower()]
        parts = self.added_pattern.split(piece) if any(token in piece for token in self.added) else [piece]
        words = []
        for i, part in enumerate(parts):
            if i % 2:
                words.append(part)
            else:
                # Letter by letter: a final sigma is lower-cased like any other.
                words += self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def learn_new(self, pieces: set[str]) -> None:
        self.known.make_room(len(pieces))
        new = {piece: self.split(piece) for piece in self.known.missing(pieces)}
        self.encoder.learn_new({word for words in new.values() for word in words if word not in self.added})
        for piece, words in new.items():
            self.known[piece] = joined([self.added.get(word) or self.encoder.words[word] for word in words])

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Number of tokens, decimal ids and decoded text, both joined by spaces."""
        split = [SPACES.split(text) if OTHER_SEPARATORS.search(text) else text.split() for text in texts]
        self.learn_new({piece for pieces in split for piece in pieces})
        known = self.known.__getitem__
        return [joined(list(map(known, pieces))) for pieces in split]


def joined(found: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if len(found) == 1:
        return found[0]
    found = [f for f in found if f[0]]
    return sum([f[0] for f in found]), " ".join([f[1] for f in found]), " ".join([f[2] for f in found])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Groups of texts with about ``CHUNK_CHARS`` characters, one text at least."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again: ``id_col``, n_tokens,
    token_ids (decimal, joined by spaces), decoded (token texts, joined by
    spaces, as a vocabulary without a decoder gives them).

    No begin or end tokens are added; the strings of added tokens inside a text
    become those tokens. Null and empty texts have no tokens. Every input row
    gives one row; repeated rows and null ids stay as they are, and other
    columns are not read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_tokens long, token_ids string, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary_path)
        for batch in batches:
            for group in chunks(batch):
                yield pd.DataFrame(encoder.encode(group), columns=["n_tokens", "token_ids", "decoded"])

    found = docs.select(F.col(f"`{id_col}`").alias(id_col), encoded(whole_text(F.col(f"`{text_col}`"))).alias("_encoded"))
    return found.select(f"`{id_col}`", "_encoded.*")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, os.path.join(folder, VOCABULARY_FILE)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
