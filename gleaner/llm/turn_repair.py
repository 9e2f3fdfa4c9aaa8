"""Damaged conversations repaired with the cheapest edits.

A sound conversation is a system turn, or none, and then pairs of a user's and an
assistant's turn; none at all is sound too. Turns can be kept, given another role,
deleted, or inserted empty, each at a cost.

Repairing is a search for the lightest derivation. An item says that the first i turns
are dealt with and what role the repaired text ends with; an edit derives one item from
another. Items leave an agenda in order of cost, then of their edits as text, and are
final when they do: an edit never makes a derivation lighter, and it keeps the order of
two derivations of one item. The conversation is done when an item that may end it is.

Conversations of any length are spread over tasks. Turns are numbered in order and cut
into blocks of at most BLOCK_TURNS. A block derives every way through it, from each role
that may come before to each that may come after; these ways are then edits of a longer
kind, over which the same agenda finds the way through the whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.session import run_dir, ship_package

BLOCK_TURNS = 1024
RENAME, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

# What the repaired turns end with: nothing yet, a system turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = {NOTHING, ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\v\f\r"

WAYS = "array<struct<before:int,after:int,cost:long,edits:string,roles:string>>"
BLOCKS = (
    "conv string, first_row long, blank long, duplicate long, truncated long, illegal long, "
    f"first_initial string, last_initial string, low long, high long, distinct long, ways {WAYS}"
)
SUMMARY = "gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string"
PLANS = f"conv string, first_row long, edits string, roles string, summary struct<{SUMMARY}>"


def lightest(start: dict, derive: Callable, goals: Callable[[dict], bool]) -> dict:
    """Final items by falling lightness: {item: (cost, edits, roles)}.

    ``start`` holds items with their values, ``derive(item)`` gives (item, cost, edits,
    roles) for each deduction from it. Stops when ``goals`` holds of the final items.
    """
    agenda = [(*value, item) for item, value in start.items()]
    heapq.heapify(agenda)
    final: dict = {}
    while agenda and not goals(final):
        cost, edits, roles, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, edits, roles)
        for further, more, edit, role in derive(item):
            if further not in final:
                heapq.heappush(agenda, (cost + more, edits + edit, roles + role, further))
    return final


def turn_edits(initials: list[str], faults: list) -> Callable:
    """Deductions from (turns done, last role): K(eep), R(ename), D(elete), I(nsert)."""

    def derive(item: tuple[int, int]) -> Iterator[tuple]:
        done, last = item
        for role in "ua":
            if (last, role) in NEXT:
                yield (done, NEXT[last, role]), INSERT, "I", role
        if done == len(initials):
            return
        yield (done + 1, last), DELETE, "D", "-"
        if faults[done] in (BLANK, DUPLICATE):
            return
        extra = KEEP_TRUNCATED if faults[done] == TRUNCATED else 0
        if (last, initials[done]) in NEXT:
            yield (done + 1, NEXT[last, initials[done]]), extra, "K", initials[done]
        for role in "ua":
            if (last, role) in NEXT:
                yield (done + 1, NEXT[last, role]), RENAME + extra, "R", role

    return derive


def ways_through(initials: list[str], faults: list, begins: bool, ends: bool) -> list[tuple]:
    """Lightest edits from each role before these turns to each after them. Of turns that
    begin a conversation nothing comes before; those that end one may only end soundly."""
    derive, whole, out = turn_edits(initials, faults), len(initials), []
    for before in [NOTHING] if begins else [NOTHING, SYSTEM, USER, ASSISTANT]:
        enough = (lambda final: any((whole, end) in final for end in SOUND_ENDS)) if begins and ends else (lambda final: False)
        final = lightest({(0, before): (0, "", "")}, derive, enough)
        out += [(before, after, *final[whole, after]) for after in range(4) if (whole, after) in final and (after in SOUND_ENDS or not ends)]
    return out


def derive_blocks(turns: pd.DataFrame) -> pd.DataFrame:
    """One row for every conversation in a block of numbered turns."""
    turns = turns.sort_values("row_no")
    codes = pd.Series(pd.factorize(turns["conv"])[0], index=turns.index)
    parts, out = [part for _, part in turns.groupby(codes.ne(codes.shift()).cumsum())], []
    for place, part in enumerate(parts):
        initials, faults = part["initial"].tolist(), part["fault"].tolist()
        numbers = part.loc[part["has_turn"], "turn"]
        # Only the first and the last may go on in another block.
        ways = ways_through(initials, faults, begins=place > 0, ends=place < len(parts) - 1)
        pairs = [a + b for a, b in zip(initials, initials[1:])]
        out.append((
            part["conv"].iloc[0], part["row_no"].iloc[0], *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
            sum(pair not in LEGAL_PAIRS for pair in pairs), initials[0], initials[-1],
            *((numbers.min(), numbers.max(), numbers.nunique()) if len(numbers) else (0, 0, 0)), ways,
        ))
    return pd.DataFrame(out, columns=[c.split()[0] for c in BLOCKS.split(", ")])


@dataclass
class Course:
    """The blocks of one conversation so far, and the lightest way to each last role."""

    conv: str | None
    live: dict
    paths: dict
    counts: list
    last_initial: str = ""
    low: int = 0
    high: int = 0
    distinct: int = 0

    @classmethod
    def new(cls, conv) -> Course:
        return cls(conv, {NOTHING: (0, "", "")}, {NOTHING: None}, [0, 0, 0, 0])

    def add(self, block) -> None:
        steps = {(way["before"], way["after"]): way for way in block.ways}

        def derive(item):
            where, last = item
            if where:
                return
            for (before, after), way in steps.items():
                if before == last:
                    # The role before tells later which way was taken.
                    yield (1, after), way["cost"], way["edits"], str(before)

        final = lightest({(0, last): value for last, value in self.live.items()}, derive, lambda final: False)
        ends = {last: value for (where, last), value in final.items() if where}
        # What all ways begin with no longer tells them apart.
        shared = len(os.path.commonprefix([edits for _, edits, _ in ends.values()]))
        paths = {}
        for last, (cost, edits, taken) in ends.items():
            way = steps[int(taken[-1]), last]
            paths[last] = (self.paths[int(taken[-1])], block.first_row, way["edits"], way["roles"])
        self.live = {last: (cost, edits[shared:], "") for last, (cost, edits, _) in ends.items()}
        self.paths = paths
        for i, count in enumerate((block.blank, block.duplicate, block.truncated, block.illegal)):
            self.counts[i] += count
        if self.last_initial:
            self.counts[3] += self.last_initial + block.first_initial not in LEGAL_PAIRS
        self.last_initial = block.last_initial
        if block.distinct:
            self.low = self.low if self.distinct else block.low
            self.distinct += block.distinct - (self.distinct > 0 and self.high == block.low)
            self.high = block.high

    def rows(self) -> Iterator[tuple]:
        """The plan of each block; the first one carries the summary."""
        (cost, _, _), last = min((self.live[last], last) for last in SOUND_ENDS if last in self.live)
        path, plans = self.paths[last], []
        while path:
            path, *plan = path
            plans.append(plan)
        plans.reverse()
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        summary = (int(gaps), *map(int, self.counts), int(cost), "".join(edits for _, edits, _ in plans))
        for place, plan in enumerate(plans):
            yield (self.conv, *plan, None if place else summary)


def join_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks sorted by conversation and row, joined to whole conversations."""
    course, columns = None, ["conv", "first_row", "edits", "roles", "summary"]
    frame = lambda rows: pd.DataFrame(rows, columns=columns)
    for batch in batches:
        done = []
        for block in batch.itertuples(index=False):
            if course is None or course.conv != block.conv:
                if course:
                    done += course.rows()
                course = Course.new(block.conv)
            course.add(block)
        yield frame(done)
    if course:
        yield frame(list(course.rows()))


def saved(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fault(text: Column, first: Column) -> Column:
    """The first fault of a turn: no text, said before in the same role, or cut off."""
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(~text.rlike(NOT_SPACE), BLANK).when(~first, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)


@dataclass
class Repaired:
    """``summaries``: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
    ``turns``: conv_id, row_no and place (their order), edit, role, text."""

    summaries: DataFrame
    turns: DataFrame


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repaired:
    """Repair every conversation with the cheapest edits; of equal ones, those whose
    initials come first as text.

    Turns are taken by ``turn_col``, nulls first; equal ones in a fixed order in which
    equal rows are neighbours. Roles count by their first letter. A null role or text is
    one space, so such a turn has no known role or is blank. Rows with a null conversation
    id form one conversation. Repeated rows are duplicates. An empty table gives no rows.
    Other columns are not read.
    """
    spark = rows.sparkSession
    ship_package(spark)
    work, id_type = run_dir(spark, "repair"), rows.schema[conv_col].dataType
    turns = rows.select(
        F.col(f"`{conv_col}`").cast("string").alias("conv"),
        F.col(f"`{turn_col}`").cast("long").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))],
    ).withColumn("tie", F.xxhash64("role", "text"))
    order = ["conv", "turn", "tie", "role", "text"]
    # Range partitions follow each other, and so do the numbers given in them. Their
    # borders are drawn by short columns alone.
    numbered = turns.repartitionByRange("conv", "turn", "tie").sortWithinPartitions(*order).drop("tie")
    numbered = saved(numbered.withColumn("row_no", F.monotonically_increasing_id()), f"{work}/turns")

    said = numbered.groupBy("conv", "role", F.sha2("text", 256).alias("digest")).agg(F.min("row_no").alias("row_no"))
    marked = numbered.join(said.select("row_no", F.lit(True).alias("first")), "row_no", "left")
    light = marked.select(
        "conv", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("has_turn"), "row_no", F.substring("role", 1, 1).alias("initial"), fault(F.col("text"), F.coalesce("first", F.lit(False))).alias("fault")
    )
    blocks = light.groupBy(F.expr(f"row_no div {BLOCK_TURNS}").alias("block")).applyInPandas(derive_blocks, BLOCKS)
    plans = blocks.repartition("conv").sortWithinPartitions("conv", "first_row").mapInPandas(join_blocks, PLANS)
    plans = saved(plans, f"{work}/plans")

    # Insertions go with the turn after them, or the last one of their block.
    edits = plans.select("conv", "first_row", "edits", F.posexplode(F.split("edits", "")).alias("place", "edit"), "roles")
    before = F.length(F.replace(F.substring(F.col("edits"), F.lit(1), F.col("place")), F.lit("I"), F.lit("")))
    last = F.length(F.replace("edits", F.lit("I"), F.lit(""))) - 1
    edits = edits.where("edit IN ('K', 'R', 'I')").select(
        (F.col("first_row") + F.least(before, last)).alias("row_no"), "place", "edit",
        F.when(F.substring(F.col("roles"), F.col("place") + 1, F.lit(1)) == "u", "user").otherwise("assistant").alias("new_role"),
    )
    result = numbered.join(edits, "row_no").select(
        F.col("conv").cast(id_type).alias("conv_id"), "row_no", "place", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return Repaired(plans.where("summary IS NOT NULL").select(F.col("conv").cast(id_type).alias("conv_id"), "summary.*"), result)


def repaired_digests(turns: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, of ``role:text`` with a line feed between turns.
    Turns are read in order and never held together."""

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        frame = lambda rows: pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
        for batch in batches:
            done = []
            for conv, role, text in batch.itertuples(index=False, name=None):
                if current is None or current[0] != conv:
                    if current:
                        done.append((current[0], current[1].hexdigest()))
                    current = (conv, hashlib.sha256())
                else:
                    current[1].update(b"\n")
                current[1].update(f"{role}:{text}".encode())
            yield frame(done)
        if current:
            yield frame([(current[0], current[1].hexdigest())])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "row_no", "place")
    digests = ordered.select(F.col("conv_id").cast("string"), "role", "text").mapInPandas(digest, "conv_id string, repaired_sha256 string")
    return digests.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(rows: DataFrame) -> DataFrame:
    """Summary of each conversation with the digest of its repaired text."""
    repaired = repair_conversations(rows)
    digests = repaired_digests(repaired.turns).withColumnRenamed("conv_id", "id")
    joined = repaired.summaries.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.na.fill(hashlib.sha256().hexdigest(), ["repaired_sha256"])
