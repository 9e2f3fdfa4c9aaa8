"""Allow and block rules for web addresses, matched by a sort-merge range join.

A host is turned into a canonical key by reversing its labels
(``www.example.org`` becomes ``org, example, www``), so that a host rule and
all its subdomains form one contiguous interval of the sorted keys. Rules and
pages are sorted together once; the sweep over that order carries a stack with
the innermost rule seen at each nesting depth. For a page, the stack entries
whose key is still a prefix of the page's key are the rules in force, and the
longest one whose path also fits decides.

Pages are spread over the sweeps by a hash of the row, so a host that holds a
third of all pages is shared by all tasks; each sweep gets a copy of the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.text import lower_ascii

# (verdict, host, path): the rule holds for the host and all its subdomains
# where the address path starts with the rule's path.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

RULE_SCHEMA = "verdict string, host string, path string"

# Separates host labels in the sort key. It sorts before every other
# character, which keeps the subdomains of a host next to it.
LABEL_END = "\u0000"

SITE_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id,
        CASE WHEN url LIKE '%://%' THEN translate(regexp_extract(
            substr(url, strpos(url, '://') + 3), '^[^/?#]*', 0),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS host,
        CASE WHEN url LIKE '%://%' THEN regexp_extract(
            substr(url, strpos(url, '://') + 3), '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), fits AS (
    SELECT p.page_id, rule_host || rule_path AS rule, verdict,
        row_number() OVER (PARTITION BY p.page_id ORDER BY length(rule_host || rule_path) DESC) AS place
    FROM parts p JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host))
        AND starts_with(path, rule_path)
)
SELECT p.page_id, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN fits f ON p.page_id = f.page_id AND f.place = 1
"""


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of an address; both are empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def sort_key(host: Column) -> Column:
    """The host's labels in reverse order, each closed by ``LABEL_END``."""
    labels = F.split(F.translate(host, LABEL_END, "\u0001"), r"\.")
    return F.concat(F.array_join(F.reverse(labels), LABEL_END), F.lit(LABEL_END))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Judge every row's address: ``id_col``, host, path, rule, verdict.

    ``rules`` has the columns verdict, host and path (path begins with ``/``).
    A rule fits its host and all subdomains where the address path starts with
    the rule's path; of several the one with the longest host and path wins,
    then the larger text. Where none fits, ``rule`` is null and ``verdict`` is
    ``default``. Hosts and paths compare by character, A-Z of hosts lower-cased.

    Every input row gives one row, repeated rows and null ids included. A null
    address or one without ``://`` has an empty host and path. Rules with a
    null field are ignored; without rules every row gets the default. Other
    columns are not read, whatever their names.
    """
    spark = pages.sparkSession
    sweeps = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sites = (
        rules.dropna(subset=["verdict", "host", "path"])
        .select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .groupBy("host")
        .agg(F.collect_set(F.struct("path", "verdict")).alias("paths"))
        .select(
            sort_key(F.col("host")).alias("key"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.struct("host", "paths").alias("site"),
        )
    )
    deepest = sites.agg(F.max("depth")).first()[0] or 0

    url = F.col(f"`{url_col}`").cast("string")
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"),
        lower_ascii(url_part(url, 1)).alias("host"),
        url_part(url, 2).alias("path"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), url), F.lit(sweeps)).alias("sweep"),
    ).withColumn("key", sort_key(F.col("host")))
    marks = sites.withColumn("sweep", F.explode(F.expr(f"sequence(0L, {sweeps - 1}L)")))

    # Rules sort before pages of the same host, so a page always sees them.
    order = Window.partitionBy("sweep").orderBy("key", F.col("depth").isNull())
    seen = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = F.array(
        *[F.last(F.when(F.col("depth") == d, F.col("site")), ignorenulls=True).over(seen) for d in range(1, deepest + 1)]
    )
    if not deepest:
        stack = F.lit(None).cast("array<struct<host:string,paths:array<struct<path:string,verdict:string>>>>")
    swept = (
        rows.unionByName(marks, allowMissingColumns=True)
        .withColumn("stack", stack)
        .where(F.col("depth").isNull())
    )
    in_force = F.filter(
        "stack",
        lambda site: site.isNotNull()
        & ((F.col("host") == site["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), site["host"]))),
    )
    fitting = F.flatten(
        F.transform(
            in_force,
            lambda site: F.transform(
                F.filter(site["paths"], lambda rule: F.startswith(F.col("path"), rule["path"])),
                lambda rule: F.struct(
                    F.length(F.concat(site["host"], rule["path"])).alias("length"),
                    F.concat(site["host"], rule["path"]).alias("rule"),
                    rule["verdict"].alias("verdict"),
                ),
            ),
        )
    )
    return swept.withColumn("best", F.array_max(fitting)).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_page_urls(spark: SparkSession, data_dir: str, rules: Sequence[tuple] = tuple(SITE_RULES)) -> DataFrame:
    """Verdict of the site rules for every page's address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return apply_url_rules(pages, spark.createDataFrame(list(rules), RULE_SCHEMA))
