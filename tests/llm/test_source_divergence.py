"""Differences between sources against a plain sum over all terms."""

import re
from collections import Counter, defaultdict

import pytest

from gleaner.llm import source_divergence as divergence
from tests.oracle import rows_of

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain(rows, least=10, top=10):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, whole = shares(groups[lang, source]), shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for l, other in groups:
            if l == lang and other != source:
                theirs = shares(groups[lang, other])
                pairs.append((other, sum(f(own[t], theirs[t]) for t in kept)))
        terms = [(t, f(own[t], whole[t])) for t in kept if groups[lang, source][t] and own[t] > whole[t]]
        for part, items, last in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:last])]
    return out


@pytest.mark.parametrize("held", [divergence.HELD_TERMS, 50])
def test_whole_table(spark, small_dir, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text")
    got = divergence.document_source_divergence(spark, small_dir)
    assert rows_of(got.collect()) == rows_of(plain([tuple(r) for r in docs.collect()]))


# Made-up words; the sources differ in how often they use them.
ROWS = [("xx", f"s{i % 4}", "the Cat sat " + "dog " * (i % 7) + ("Éclair " * i if i % 3 else "")) for i in range(60)]
ROWS += [("xx", f"s{i % 3}", " ".join(f"w{'abcdefghij'[j % 10] * (1 + j // 10)}" for j in range(i, i + 80))) for i in range(40)]
ROWS += [("yy", "lone", "the the"), ("zz", None, None), ("zz", "", "5 6 7"), ("zz", "b", "rare"), (None, "c", "a" * 300_000), ("xx", "mute", "")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, source string, text string, uses int")
    assert rows_of(divergence.source_divergence(docs).collect()) == rows_of(plain(ROWS))
    got = divergence.source_divergence(docs.repartition(5), min_documents=1, top_terms=3)
    assert rows_of(got.collect()) == rows_of(plain(ROWS, 1, 3))
    assert divergence.source_divergence(docs.limit(0)).count() == 0
