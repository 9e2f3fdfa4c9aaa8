"""Licence and copyright marks in documents, found by ordered signature rules.

Texts are reduced to lower-case words. One pass collects the keywords that a text
holds; only rules with such a keyword look at the text at all. Every match is an
interval of words. A match that lies inside one of an equal or stronger kind is
dropped, so "gnu lesser general public license" is not also reported as GPL, while
matches that only overlap both stay.

All of it is one projection over the table: nothing is shuffled, and a text's
result depends on that text alone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.license_rules import KINDS, RULES
from gleaner.llm.text import lower_ascii, whole_text

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are always reported, at every place where they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_KEYWORDS = {"cc by": "cc", "general public license": "public", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

RULE_TYPE = "array<struct<place:int,keyword:string,kind:int,label:string,pattern:string>>"


def numbered(pattern: str) -> str:
    """The pattern for text in which every word carries its number, as in ``7:mit 8:license``."""
    return "[0-9]+:" + pattern.replace(" ", " [0-9]+:") + "(?![^ ])"


def rule_table() -> list[dict]:
    """All rules in order; phrases come as rules of kind -1."""
    kinds = list(KINDS)
    rules = [(PHRASE_KEYWORDS[phrase], -1, label, phrase) for phrase, label in PHRASES.items()]
    for line in RULES.strip().splitlines():
        keyword, kind, label, pattern = line.split(maxsplit=3)
        rules.append((keyword, kinds.index(kind), label, pattern))
    return [
        {"place": place, "keyword": keyword, "kind": kind, "label": label, "pattern": numbered(pattern)}
        for place, (keyword, kind, label, pattern) in enumerate(rules)
    ]


def find_matches(text: Column, rules: Column) -> Column:
    """Array of (start, back, kind, place, label) for all matches; ``start`` is the number
    of the first word, from 0, and ``back`` the last one's, negated to sort long matches first."""

    def of_rule(rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
            lambda match: F.struct(
                F.substring_index(match, ":", 1).cast("int").alias("start"),
                (-F.substring_index(F.substring_index(match, " ", -1), ":", 1).cast("int")).alias("back"),
                rule["kind"].alias("kind"),
                rule["place"].alias("place"),
                rule["label"].alias("label"),
            ),
        )

    return F.flatten(F.transform(rules, of_rule))


# Matches sorted by start, longest first, meet those that may contain them before
# themselves: ``reach`` is how far matches of each kind or a stronger one extend.
RESOLVE = """
aggregate(
    array_sort(filter(matches, m -> m.kind >= 0)),
    named_struct('reach', array_repeat(-1, {kinds}), 'labels', cast(array() as array<string>), 'kind', {kinds}),
    (found, m) -> if(
        found.reach[m.kind] >= -m.back,
        found,
        named_struct(
            'reach', transform(found.reach, (r, kind) -> if(kind >= m.kind, greatest(r, -m.back), r)),
            'labels', array_union(found.labels, array(m.label)),
            'kind', least(found.kind, m.kind)
        )
    )
)
"""


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to every row what licence marks its text holds.

    n_words; n_base, first_word and last_word (places of the fixed phrases, their
    smallest and largest start, else null); base_labels (theirs) and labels (with
    those of the signatures), sorted and joined by commas; score, the confidence of
    the strongest signature, 0.5 with a phrase alone, 0 without any.

    Every row stays, repeated ones included. Null and empty texts have no words and
    no labels; whole texts are read, however long. An empty table gives no rows.
    Columns of ``docs`` with a name of a result column are replaced.
    """
    rules = F.from_json(F.lit(json.dumps(rule_table())), RULE_TYPE)
    keywords = sorted({rule["keyword"] for rule in rule_table()})
    held = F.array_distinct(F.regexp_extract_all("words", F.lit(f"(?<![^ ])({'|'.join(keywords)})(?![^ ])"), F.lit(1)))
    # The row travels as one struct, so that its names never meet those used here.
    results = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in results]).alias("row")
    words = F.trim(F.regexp_replace(lower_ascii(whole_text(F.col(f"`{text_col}`"))), NOT_WORD, " "))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    tagged = F.array_join(F.transform(F.split("words", " "), lambda word, at: F.concat(at.cast("string"), F.lit(":"), word)), " ")
    gated = F.filter(rules, lambda rule: F.array_contains(F.col("held"), rule["keyword"]))
    staged = (
        docs.select(row, words.alias("words"))
        .select("row", "words", F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"), held.alias("held"))
        .select("row", "n_words", "held", F.when(F.size("held") > 0, tagged).otherwise("").alias("words"))
        .select("row", "n_words", find_matches(F.col("words"), gated).alias("matches"))
        .select("row", "n_words", F.filter("matches", lambda match: match["kind"] < 0).alias("base"), F.expr(RESOLVE.format(kinds=len(KINDS))).alias("found"))
    )
    starts, base_labels = F.col("base.start"), F.array_distinct("base.label")
    scores = F.array(*[F.lit(score) for score in KINDS.values()], F.when(F.size("base") > 0, PHRASE_SCORE).otherwise(0.0))
    return staged.select(
        "row.*",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.col("found.labels"))), ",").alias("labels"),
        F.get(scores, F.col("found.kind")).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence marks of all documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
