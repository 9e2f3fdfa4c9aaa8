"""Repaired conversations against a search over all edits."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm import turn_repair
from tests.oracle import rows_of

SPACE = " \t\n\v\f\r"
EMPTY = hashlib.sha256().hexdigest()


def faults_of(turns):
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return out


def cheapest(turns):
    """(cost, initials, repaired turns) by working back from the end, one turn at a time.
    ``legal`` follows the repaired initials by the pattern itself."""
    faults = faults_of(turns)
    legal = lambda roles: re.fullmatch("s?(ua)*u?", roles)
    best = {"": (0, "", [])}

    def settle(table):
        # One or two empty turns may be added anywhere.
        for _ in range(3):
            for roles, (cost, edits, out) in list(table.items()):
                for role in ("user", "assistant"):
                    offer(table, roles, role, cost + 5, edits + "I", out + [(role, "")])
        return table

    def offer(table, roles, role, cost, edits, out):
        grown = roles + role[:1]
        if role and legal(grown):
            # Only the last role and whether there is any matters from here on.
            grown = grown[:1] if len(grown) == 1 else {"u": "u", "a": "ua", "s": "s"}[grown[-1]]
            if grown not in table or (cost, edits) < table[grown][:2]:
                table[grown] = (cost, edits, out)

    best = settle(best)
    for turn, fault in zip(turns, faults):
        after = {}
        for roles, (cost, edits, out) in best.items():
            if roles not in after or (cost + 2, edits + "D") < after[roles][:2]:
                after[roles] = (cost + 2, edits + "D", out)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                offer(after, roles, turn[0], cost + extra, edits + "K", out + [turn])
                for role in ("user", "assistant"):
                    offer(after, roles, role, cost + extra + 1, edits + "R", out + [(role, turn[1])])
        best = settle(after)
    return min(value for roles, value in best.items() if roles in ("", "ua"))


def plain(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, found in convs.items():
        found.sort(key=lambda r: r[:2])
        turns, numbers = [r[2:] for r in found], {r[1] for r in found if r[0]}
        cost, audit, repaired = cheapest(turns)
        faults = faults_of(turns)
        initials = [role[:1] for role, _ in turns]
        out.append((
            conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        ))
    return out


turns = st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from(["", " ", "Yes.", "No", "Why?", "And then"])), max_size=9)


@settings(max_examples=500, deadline=None)
@given(turns)
def test_agenda_finds_the_cheapest_edits(turns):
    initials, faults = [role[:1] for role, _ in turns], faults_of(turns)
    ways = turn_repair.ways_through(initials, faults, begins=True, ends=True)
    assert min(way[2:4] for way in ways) == cheapest(turns)[:2]


SCHEMA = "conv_id long, turn int, role string, text string, place string, edits int"
COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@pytest.mark.parametrize("block", [turn_repair.BLOCK_TURNS, 4])
def test_made_up_conversations(spark, monkeypatch, block):
    """Invented turns; small blocks cut most conversations into several."""
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", None])
            rows.append((conv, turn * draw.choice([1, 1, 2]) * 100 + turn, role, f"Turn {draw.randrange(9)}" + draw.choice([".", "!", "", " "])))
    rows += [(None, 0, "user", "Hm?"), (None, None, "assistant", None), (2**60 + 1, None, "user", "A."), (2**60 + 1, 4, "user", "A.")]
    rows += [(99, i, ("user", "assistant")[i % 2], "Same." if i % 3 else f"Part {i}.") for i in range(60)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = turn_repair.repair_report(frame).select(COLUMNS).collect()
    assert rows_of(got) == rows_of(plain(rows))


def test_empty_table(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
