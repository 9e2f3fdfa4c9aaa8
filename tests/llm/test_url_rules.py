"""Address rules against reference SQL and a plain check of every rule."""

import pytest

from gleaner.llm import url_rules
from tests.oracle import rows_of


def plain(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, default)


def test_matches_reference_sql(spark, sf_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf_dir}/pages.parquet')")
    got = url_rules.judge_page_urls(spark, sf_dir)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert rows_of(got.collect()) == rows_of(con.sql(url_rules.SITE_RULES_SQL).fetchall())


RULES = [
    ("block", "org", "/"),
    ("allow", "example.org", "/"),
    ("block", "a.example.org", "/x/"),
    ("allow", "a.example.org", "/x/y"),
    ("block", "example.com", "/"),
    ("block", "z.b.example.org", "/"),
]
URLS = [
    "http://example.org/x/y", "https://a.example.org/x/z", "https://c.a.example.org/x/yy?q#f", "HTTP://A.EXAMPLE.ORG/X/",
    "http://aexample.org/", "http://example.org.com/", "http://b.example.org/", "http://y.z.b.example.org/1", "http://example.com",
    "http://example.com?x=/", "http://example.com#/", "ftp://x://y/z", "no address", "", None, "http://", "http://ex\u00e4mple.org/\u00df",
    "http://a.example.org/x/y/" + "p" * 50_000, "http://com/", "http://.example.com/", "http://example.com./", "http://a\nb.org/c\nd",
]


def test_nested_rules_match_a_plain_check(spark):
    # Made-up addresses, each twice: repeated rows keep their own result.
    pages = spark.createDataFrame([(i % len(URLS), u, "x", 1) for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, depth int")
    got = url_rules.apply_url_rules(pages, spark.createDataFrame(RULES, url_rules.RULE_SCHEMA)).collect()
    want = [(i % len(URLS), *plain(u, RULES)) for i, u in enumerate(URLS * 2)]
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("rules", [[], [(None, "org", "/"), ("block", None, "/")]])
def test_without_rules_every_row_gets_the_default(spark, rules):
    pages = spark.createDataFrame([(None, "http://a.org/"), (1, None)], "page_id long, url string")
    got = url_rules.apply_url_rules(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA), default="block").collect()
    assert rows_of(got) == rows_of([(None, "a.org", "/", None, "block"), (1, "", "", None, "block")])


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.apply_url_rules(pages, spark.createDataFrame(RULES, url_rules.RULE_SCHEMA)).count() == 0
