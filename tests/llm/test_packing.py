"""Packed sequences against a plain best fit, and what must hold of any packing."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gleaner.llm import packing


def plain(lengths, sizes):
    """Fill one sequence after the other, looking at every piece that is left."""
    left, out, number = [i for i, length in enumerate(lengths) if length], {}, 0
    while left:
        options = []
        for size in sorted(sizes, reverse=True):
            taken, used = [], 0
            for i in left:
                if used + lengths[i] <= size:
                    taken.append(i)
                    used += lengths[i]
                elif not taken:
                    break
            if taken:
                final = min(s for s in sizes if s >= used)
                options.append((packing.sequence_cost(final) / used, len(options), taken, final))
        _, _, taken, final = min(options)
        for n, i in enumerate(taken):
            out[i] = (number, sum(lengths[j] for j in taken[:n]), final)
        left = [i for i in left if i not in out]
        number += 1
    return [out.get(i, (0, 0, out[0][2] if out else min(sizes))) for i in range(len(lengths))]


@pytest.mark.parametrize("seed", range(20))
def test_matches_plain_best_fit(seed):
    draw = random.Random(seed)
    lengths = sorted((draw.choice([0, 1, 5, draw.randrange(100), 100]) for _ in range(300)), reverse=True)
    got = zip(*(column.tolist() for column in packing.best_fit(lengths, (25, 50, 100))))
    assert list(got) == plain(lengths, (25, 50, 100))


def cost_per_position(lengths):
    number, _, size = packing.best_fit(lengths, packing.SEQUENCE_BYTES)
    return sum(packing.sequence_cost(n) for n in dict(zip(number.tolist(), size.tolist())).values()) / sum(lengths)


def test_pieces_over_half_a_length_share_longer_sequences():
    """Alone in 4,096 positions each, they would cost 2.07 per position."""
    assert cost_per_position([2100] * 700) < 1.4
    assert cost_per_position([2100] * 700 + [900] * 7) < 1.4
    size = packing.best_fit([2100] * 8, packing.SEQUENCE_BYTES)[2]
    assert size.tolist() == [16384] * 7 + [4096]
    # With short pieces enough, the cheap short sequences are full.
    assert set(packing.best_fit([2100] * 50 + [1996] * 50, packing.SEQUENCE_BYTES)[2].tolist()) == {4096}


def check(rows, lengths, sizes):
    """Every position of every document once, and no two pieces in one place."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.first, row.length))
        sequences[row.sequence_id, row.sequence_length].append((row.start, row.length))
    for doc, parts in pieces.items():
        at = 0
        for first, length in sorted(parts):
            assert first == at
            at += length
        assert at == lengths[doc]
    assert pieces.keys() == lengths.keys()
    for (_, size), parts in sequences.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert size == min(s for s in sizes if s >= at)
    return sum(lengths.values()) / sum(size for _, size in sequences)


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    got = packing.pack_documents(spark, sf_dir).collect()
    assert check(got, {i: len((text or "").encode()) + 1 for i, text in docs}, packing.SEQUENCE_BYTES) > 0.97


def test_odd_lengths_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    lengths = {i: i % 37 for i in range(300)} | {400: None, 401: -5, 402: 10_000}
    docs = spark.createDataFrame([(i, n, "x") for i, n in lengths.items()], "doc_id long, length int, group string")
    got = packing.pack_sequences(docs, F.col("length"), sizes=(30, 60)).collect()
    check(got, {i: max(n or 0, 0) for i, n in lengths.items()}, (30, 60))
    repeated = spark.createDataFrame([(1, 5), (1, 5), (None, 5)], "doc_id long, length int")
    assert sorted(r.start for r in packing.pack_sequences(repeated, F.col("length")).collect()) == [0, 5, 10]
    assert packing.pack_sequences(docs.limit(0), F.col("length")).count() == 0
