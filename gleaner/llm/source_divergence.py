"""How far the sources of a language differ in their use of words.

Per language, only terms of enough documents are kept. A source uses a term with a
smoothed share p of a billion; two shares p and q differ by
``(p - q)^2 / (p + q)``, rounded down. Two sources differ by the sum over all kept
terms, whether they use them or not.

A share depends on the source and on the term's count there alone, so terms with one
count are handled together. Kept terms are numbered, and 64 of them share one word of
bits: per source and count, the terms with that count. For two sources, ``a & b`` and
its number of bits give how many terms have one count here and another there. Terms
that a source lacks follow by complement: all kept terms less those counted. Nothing
is stored for a count of zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gleaner.llm.text import whole_text
from gleaner.session import run_dir, ship_package

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000

# A-Z are lower-cased, other ASCII characters but a-z part terms, all others belong to them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTS = "lang string, source string, term binary, uses long, documents long"


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses of each term, and documents with it, per language and source. Each source
    also gives a row without a term, so that one without words is known too."""
    names = ["lang", "source", "term", "uses", "documents"]
    held: dict = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> pd.DataFrame:
        out = [(*key, term, n, documents[term]) for key, (uses, documents) in held.items() for term, n in uses.items()]
        out += [(*key, None, 0, 0) for key in held]
        held.clear()
        return pd.DataFrame(out, columns=names)

    for batch in batches:
        for lang, source, text in batch.itertuples(index=False, name=None):
            terms = text.translate(LETTERS).split()
            uses, documents = held[lang, source]
            uses.update(terms)
            documents.update(set(terms))
            if len(uses) > HELD_TERMS:
                yield rows()
        if sum(len(uses) for uses, _ in held.values()) > HELD_TERMS:
            yield rows()
    yield rows()


def saved(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def share(uses: Column, total: Column, kept: Column) -> Column:
    """Smoothed share in parts of SHARE_UNIT, exact at any size: a decimal holds the product."""
    return 1 + F.call_function("div", F.lit(SHARE_UNIT).cast("decimal(10,0)") * (uses + 2).cast("decimal(20,0)"), (total + 2 * kept).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Differences between sources of one language, and the terms behind them.

    Returns lang, source, part, item, value, rank. Part ``pair`` has a row for every
    other source of the language (item) with the difference from it, part ``term`` the
    ``top_terms`` terms that the source uses more than its language as a whole. Ranks
    go by falling value, ties by item.

    A null language, source or text counts as an empty one; repeated rows count each.
    A source without terms, or whose language keeps none, still has its pairs. An
    empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = run_dir(spark, "divergence")
    texts = docs.select(
        whole_text(F.col(f"`{lang_col}`")).alias("lang"),
        whole_text(F.col(f"`{source_col}`")).alias("source"),
        whole_text(F.col(f"`{text_col}`")).cast("binary").alias("text"),
    )
    counts = texts.mapInPandas(count_terms, COUNTS).groupBy("lang", "source", F.col("term").cast("string").alias("term"))
    counts = saved(counts.agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")), f"{work}/counts")

    # Frequent terms first, so that most words of bits hold terms of few different counts.
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).select("lang", "term", "all_uses")
    kept = kept.repartitionByRange("lang", F.desc("all_uses"), "term").sortWithinPartitions("lang", F.desc("all_uses"), "term")
    kept = saved(kept.withColumn("number", F.monotonically_increasing_id()), f"{work}/terms")
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all_uses").alias("all_total"))

    uses = saved(counts.where("uses > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "number", "uses", "all_uses"), f"{work}/uses")
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.na.fill(0, ["total", "kept", "all_total"])
    # Without kept terms there is nothing to share; any number will do.
    none = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.greatest("kept", F.lit(1)))).otherwise(1)
    groups = saved(groups.withColumn("none", none), f"{work}/groups")

    pairs = pair_differences(uses, groups)
    terms = uses.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        share(F.col("uses"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("all_uses"), F.col("all_total"), F.col("kept")).alias("q"),
    )
    terms = terms.where("p > q").select("lang", "source", "part", "item", difference(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return terms.select("*", rank).where(F.col("rank") <= top_terms).unionByName(pairs.select("*", rank))


def pair_differences(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pair`` rows, without ranks.

    With f for the difference and 0 for the share of a term that is not used, the sum
    over all kept terms is::

        kept * f(0, 0) + sum over a's terms of f(p, 0) - f(0, 0) + the same for b's terms
        + sum over common terms of f(p, q) - f(p, 0) - f(0, q) + f(0, 0)
    """
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("number", F.lit(64)).cast("int")))
    levels = (
        uses.groupBy("lang", "source", F.shiftright("number", 6).alias("block"), "uses")
        .agg(bits.alias("bits"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "block", "none", share(F.col("uses"), F.col("total"), F.col("kept")).alias("p"), "bits")
    )
    one, other = (levels.select("lang", "block", *[F.col(c).alias(f"{c}_{s}") for c in ("source", "none", "p", "bits")]) for s in "ab")
    p, q, no_p, no_q = (F.col(c) for c in ("p_a", "p_b", "none_a", "none_b"))
    extra = difference(p, q) - difference(p, no_q) - difference(no_p, q) + difference(no_p, no_q)
    common = (
        one.join(other, ["lang", "block"])
        .where("source_a < source_b")
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))) * extra).alias("common"))
    )

    used = levels.groupBy("lang", "source", "none", "p").agg(F.sum(F.bit_count("bits")).alias("n"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("none_b"))
    single = (
        used.join(others, "lang")
        .where("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * (difference(F.col("p"), no_q) - difference(F.col("none"), no_q))).alias("single"))
    )

    pairs = groups.select("lang", "source", "kept", "none").join(others, "lang").where("source != item")
    mirrored = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("single").alias("mirrored"))
    both = common.select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "common")
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "common"))
    key = ["lang", "source", "item"]
    summed = pairs.join(single, key, "left").join(mirrored, key, "left").join(both, key, "left")
    value = F.col("kept") * difference(F.col("none"), no_q)
    for part in ("single", "mirrored", "common"):
        value = value + F.coalesce(F.col(part), F.lit(0))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents in ``data_dir``."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
