"""Groups of near-duplicates against a comparison of all pairs."""

import random
import re

import pytest

from gleaner.llm import near_dedup
from gleaner.llm.components import connected_components
from tests.oracle import rows_of


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def plain(rows, width, percent=80):
    """Every pair that has a shingle in common is compared."""
    sets, seen = {}, {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
        for s in sets[i]:
            seen.setdefault(s, []).append(i)
    links = []
    for i, own in sets.items():
        common = {}
        for s in own:
            for j in seen[s]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        links += [(i, j) for j, n in common.items() if 100 * n >= percent * (len(own) + len(sets[j]) - n)]
    of = components(sets, links)
    return [(i, len(sets[i]), of[i], of[i] == i) for i in sets]


def test_matches_all_pairs(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    got = near_dedup.near_duplicate_documents(spark, sf_dir)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert rows_of(got.collect()) == rows_of(plain([tuple(r) for r in docs], 2))


def test_one_large_group_with_members_that_do_not_all_match(spark, monkeypatch):
    # Made-up texts: each copy changes some words of one text, so many pairs of
    # copies fall below the similarity although the group hangs together.
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 100)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 10_000)
    draw = random.Random(3)
    base = [f"w{draw.randrange(10_000)}" for _ in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(draw.randrange(1, 9)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10_000)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000 + i, " ".join(f"y{draw.randrange(10_000)}" for _ in range(50))) for i in range(100)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert rows_of(got.collect()) == rows_of(plain(rows, 2))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_odd_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(near_dedup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    text = " ".join(map(str, range(40)))
    rows = [(4, text), (4, text), (9, text.upper() + " "), (None, text), (None, "alone here"), (5, None), (6, ""), (7, " \n"),
            (8, "One"), (3, "one"), (10, "z " * 50_000), (2, "z  z")]
    docs = spark.createDataFrame([(*r, 1, b"x") for r in rows], "doc_id long, text string, n_shingles int, digest binary")
    got = near_dedup.near_duplicates(docs, width=5).collect()
    want = [(4, 36, 4, True), (4, 36, 4, True), (9, 36, 4, False), (None, 36, 4, False), (None, 1, None, True), (5, 0, 5, True),
            (6, 0, 6, True), (7, 0, 7, True), (8, 1, 3, False), (3, 1, 3, True), (10, 1, 10, True), (2, 1, 2, True)]
    assert rows_of(got) == rows_of(want)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_similarities_below_the_signatures_are_refused(spark):
    with pytest.raises(ValueError):
        near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=70)


def test_components_of_long_chains_and_stars(spark, tmp_path):
    draw = random.Random(5)
    names = draw.sample(range(10_000), 600)
    links = [(names[i], names[i + 1]) for i in range(200)] + [(names[300], n) for n in names[301:500]] + [(1, 1), (None, 2)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "work"))
    linked = [l for l in links if None not in l and l[0] != l[1]]
    assert {tuple(r) for r in got.collect()} == set(components({x for l in linked for x in l}, linked).items())
