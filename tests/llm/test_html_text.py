"""Main texts of pages with known content."""

import html
import re

import pytest

from gleaner.llm import html_text

LONG = "A paragraph of the story that goes on for a good while, with commas, and ends here."
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12)) + "</ul>"

# Made-up pages without an article element: the ratio alone decides.
PLAIN = f"""<html><head><title>T</title><style>p {{}}</style></head><body><div><a>Home</a> <a>News</a> <a>Sport</a></div>{MENU}
<div><h2>The title of the story</h2><p>{LONG}</p><p>{LONG}</p><p>Short.</p><p>{LONG} &lt;&amp;&gt;</p></div>
{MENU}<div><a>Terms</a> <a>Privacy</a> <a>Contact</a></div></body></html>"""


def test_ratio_finds_content_without_any_hints():
    assert html_text.main_text(PLAIN) == f"The title of the story {LONG} {LONG} Short. {LONG} <&>"


@pytest.mark.parametrize(
    "around",
    [
        "<nav>{}</nav>", "<footer>{}</footer>", "<aside>{}</aside>", "<div class='top-ad'>{}</div>", "<form>{}</form>",
        "<div id=comments><article>{}</article></div>", "<div class='cookie-notice'><div>{}</div>{}</div>", "<script>'{}'</script>",
        "<header>{}</header>", "<!-- {} -->", "<section class='Comments'><p>{}</section>",
    ],
)
def test_what_stands_apart_is_left_out(around):
    apart = around.replace("{}", LONG)
    inside = "" if "header" in around else apart
    page = f"<body>{apart}<article><h1>Title</h1><p>One <b>bold</b>\n word{inside}<p>Two<br>lines</article>{apart}"
    assert html_text.main_text(page) == "Title One bold word Two lines"


@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "with-comments", "left-sidebar-layout", "widget page"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_layout_wrappers_do_not_hide_the_story(names, tag):
    comments = f"<div class='comments'><article><p>{LONG}</p></article></div>"
    page = f"<body>{MENU}<div class='{names}'><{tag}><p>{LONG}</p><p>{LONG}</p></{tag}><div class=sidebar>{LONG}</div>{comments}</div></body>"
    assert html_text.main_text(page) == f"{LONG} {LONG}"


def test_comments_longer_than_the_story_stay_out():
    comments = "<div id=comments>" + f"<article><p>{LONG}</p></article>" * 9 + "</div>"
    for story in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>"):
        assert html_text.main_text(f"<body>{story}{comments}</body>") == LONG
        assert html_text.main_text(f"<body><div class=with-comments>{story}{comments}</div></body>") == LONG


def test_story_outside_the_only_article_element():
    card = "<article><a href='/x'><b>More</b></a> <a href='/y'><i>news</i></a></article>"
    page = f"<body>{MENU}<div><h1>The title of the story</h1>{f'<p>{LONG}</p>' * 5}</div>{MENU}{card}{MENU}</body>"
    assert html_text.main_text(page) == " ".join(["The title of the story"] + [LONG] * 5)


@pytest.mark.parametrize("lines", [[LONG * 40, *["Yes."] * 12, LONG * 5, "No."], [LONG * 60, *[LONG] * 100]])
def test_short_lines_of_an_article_stay(lines):
    page = f"<body>{MENU}<article>{''.join(f'<p>{line}</p>' for line in lines)}</article>{MENU}</body>"
    assert html_text.main_text(page) == " ".join(lines)


@pytest.mark.parametrize(
    "part", ["<h2 id='cookies'>{}</h2>", "<p id='share-capital'>{}</p>", "<p class='notice'>{}</p>", "<section id='social-policy'><h2>{}</h2></section>", "<div id='share-price'>{}</div>"]
)
def test_names_of_an_article_s_own_text_do_not_hide_it(part):
    page = f"<body>{MENU}<article><p>{LONG}</p>{part.format('Of interest')}<p>{LONG}</p><div id=comments>{LONG}</div></article>{MENU}</body>"
    assert html_text.main_text(page) == f"{LONG} Of interest {LONG}"


def test_ratios_decide_on_an_article_element():
    """An element called main that holds most of the page's text, nearly all of it in links."""
    links = "".join(f"<li><a href='/{i}'><b>Topic</b> <i>{i}</i></a></li>" for i in range(150))
    page = f"<body><main><ul>{links}</ul></main><div>{f'<p>{LONG}</p>' * 6}</div></body>"
    assert html_text.main_text(page) == " ".join([LONG] * 6)


@pytest.mark.parametrize("page,text", [("", ""), ("plain text", "plain text"), ("<p", ""), ("<nav>x", ""), ("<p>a &eacute;&#x41;&nbsp; b", "a éA b"), ("a < b", "a < b")])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_whole_table(spark, sf_dir):
    """The pages hold one article each; a pattern reads it independently."""
    got = html_text.page_texts(spark, sf_dir)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    got = {r.page_id: r for r in got.collect()}
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html or "", re.S)
        text = re.sub(r"<[^>]*>", " ", article[1]) if article else ""
        text = " ".join(html.unescape(text).split())
        assert got[page.page_id][1:] == (page.url, text, len(text))


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, None, 7), (1, None, None, 7), (None, "u", "<p>x</p>", 8)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, None, "", 0), (1, None, "", 0), (None, "u", "x", 1)], key=repr)
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
