"""The main text of web pages, found by how much text stands on each tag.

The standard library's parser streams a page's events into lines, one for each
block element. A line's ratio is its characters per tag. Ratios are smoothed
with a Gaussian over neighbouring lines and compared with the page's threshold,
their standard deviation, which clusters the lines into content and the rest; the
smoothing keeps short paragraphs between long ones. Elements that name their
purpose take part in the weighing: menus, footers, forms, adverts, notices and
comments have a ratio of zero and are never text, lines of an article element
weigh more than others, and an article that is mostly content is kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.text import whole_text
from gleaner.session import ship_package

# Elements that begin a new line of text.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Elements whose content is never main text.
APART = set(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template textarea "
    "title video".split()
)
# Words in a class, id or role that say the same of any element.
APART_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted related respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus", "respond"}
# A name such as has-sidebar or no-comments tells of the layout, not of the element: it is one word here.
WORDS = re.compile("(?:has|no|with|without)[-_]+[a-z]+|[a-z]+")
ARTICLE = {"article", "main"}
# In an article, names on these describe the text rather than a part of the page.
TEXT_TAGS = set("a b blockquote cite code dd dt em figcaption figure h1 h2 h3 h4 h5 h6 i img li p pre q span strong table td th tr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

ARTICLE_WEIGHT = 2  # of a line in an article or main element, against any other line
SMOOTHING = 1.5  # standard deviation, in lines
REACH = 4


class Region:
    """An open or closed element that says what its content is: an article, or one named like a menu or advert."""

    def __init__(self, tag: str, parent: int, comments: bool = False):
        self.tag, self.parent, self.comments = tag, parent, comments
        self.depth = 1
        self.number = -1  # among the named elements
        self.title = False
        self.chars = 0


class PageLines(HTMLParser):
    """Collects the lines of one page: text, tags, whether apart, outermost article, innermost named element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool, Region | None, int]] = []
        self.pieces: list[str] = []
        self.tags = 0
        self.apart, self.apart_depth = "", 0
        self.named: list[Region] = []  # in page order
        self.open: list[Region] = []
        self.articles: list[Region] = []  # the open ones
        self.within = -1  # number of the innermost open named element
        self.own_article = False  # an article has text outside all named elements

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            article = self.articles[0] if self.articles else None
            self.lines.append((text, self.tags, bool(self.apart), article, self.within))
            if not self.apart and self.within < 0:
                self.own_article |= any(region.tag == "article" for region in self.articles)
        self.pieces, self.tags = [], 0

    def begin(self, tag: str, attrs: list) -> Region | None:
        """The region that the element begins, if any."""
        if tag in ARTICLE:
            return None if any(region.tag == tag for region in self.articles) else Region(tag, -1)
        if tag in ("html", "body"):
            return None
        if self.articles and tag in TEXT_TAGS:
            return None
        names = {name: WORDS.findall(value.lower()) for name, value in attrs if value and name in ("class", "id", "role")}
        if self.articles and not (tag == "div" and APART_NAMES.issuperset(names.get("id", ()))):
            # In an article, ids come from headings: only one made of such words alone counts.
            names.pop("id", None)
        words = APART_NAMES.intersection(word for found in names.values() for word in found)
        return Region(tag, self.within, not COMMENT_NAMES.isdisjoint(words)) if words else None

    def close_region(self, at: int) -> None:
        """Ends an open region and the named elements left open in it."""
        self.open[at:] = [region for region in self.open[at + 1 :] if region.tag in ARTICLE]
        self.settle()

    def settle(self) -> None:
        self.articles = [region for region in self.open if region.tag in ARTICLE]
        named = next((region for region in reversed(self.open) if region.tag not in ARTICLE), None)
        self.within = named.number if named else -1

    def innermost(self, tag: str) -> int:
        return next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), -1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag in ARTICLE:
            # An article does not lie in a menu or header: that one was left open.
            if self.apart in ("nav", "header", "menu"):
                self.apart = ""
            if self.open and self.open[-1].tag == "ul":
                self.close_region(len(self.open) - 1)
        if self.apart:
            self.apart_depth += tag == self.apart
        elif tag in APART or tag == "header" and not self.articles:
            self.end_line()
            self.apart, self.apart_depth = tag, 1
        elif region := self.begin(tag, attrs):
            self.end_line()
            if tag not in ARTICLE:
                region.number = len(self.named)
                self.named.append(region)
            self.open.append(region)
            self.settle()
        elif (at := self.innermost(tag)) >= 0:
            self.open[at].depth += 1
        if tag == "h1" and not self.apart and self.within >= 0:
            self.named[self.within].title = True

    def handle_endtag(self, tag: str) -> None:
        at = -1 if self.apart else self.innermost(tag)
        if tag in BLOCKS or tag == self.apart or at >= 0:
            self.end_line()
        self.tags += 1
        if tag == self.apart:
            self.apart_depth -= 1
            if not self.apart_depth:
                self.apart = ""
        elif at >= 0:
            self.open[at].depth -= 1
            if not self.open[at].depth:
                self.close_region(at)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def set_apart(self) -> list[bool]:
        """Whether each line stands apart, by its element or by the name of one around it.

        Layout wrappers are often named after what they hold besides the story. So a
        name does not count on an element with half of the page's text or more, if
        the page's title is in it or no article lies outside the named elements.
        Comments can be longer than the story: for them only the title counts."""
        total = 0
        for text, _, apart, _, within in self.lines:
            if not apart:
                total += len(text)
                if within >= 0:
                    self.named[within].chars += len(text)
        for region in reversed(self.named):
            if region.parent >= 0:
                self.named[region.parent].chars += region.chars
                self.named[region.parent].title |= region.title
        stands: list[bool] = []
        for region in self.named:
            wrapper = region.chars * 2 >= total and (region.title or not region.comments and not self.own_article)
            stands.append(not wrapper or region.parent >= 0 and stands[region.parent])
        return [apart or within >= 0 and stands[within] for _, _, apart, _, within in self.lines]


def smoothed(ratios: np.ndarray, articles: list) -> np.ndarray:
    """Ratios with a Gaussian over neighbouring lines. Lines on both sides of an article's
    border are no neighbours."""
    weights = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SMOOTHING) ** 2)
    borders = [i for i in range(1, len(articles)) if articles[i] is not articles[i - 1]]
    return np.concatenate([np.convolve(np.pad(part, REACH), weights / weights.sum(), "valid") for part in np.split(ratios, borders)])


def clusters(smooth: np.ndarray, ratios: np.ndarray, threshold: float) -> np.ndarray:
    """Runs of lines above the threshold. Smoothing also lifts the last menu entry
    before a story and the first one after it, so runs end at lines that have some
    text themselves."""
    content = smooth >= threshold
    for order in (range(len(content)), range(len(content) - 1, -1, -1)):
        inside = False
        for i in order:
            inside = bool(content[i]) and (inside or ratios[i] * 4 >= threshold)
            content[i] = inside
    return content


def main_text(html: str) -> str:
    """Text of the page's content lines, in page order, joined by one space."""
    page = PageLines()
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("<[a-zA-Z/!]", html[last : last + 2]):
        html = html[:last]  # the page breaks off inside a tag
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    apart = page.set_apart()
    ratios = np.array([0.0 if out else len(line[0]) / max(line[1], 1) for line, out in zip(lines, apart)])
    smooth = smoothed(ratios, [line[3] for line in lines])
    content = clusters(smooth * [ARTICLE_WEIGHT if line[3] else 1 for line in lines], ratios, min(smooth.std(), smooth.max()))
    # An article is one text: with half of it in content lines, its short lines are content too.
    size, found = Counter(), Counter()
    for (text, _, _, article, _), take, out in zip(lines, content, apart):
        if not out:
            size[article] += len(text)
            found[article] += len(text) * bool(take)
    whole = {article for article in size if article and 2 * found[article] >= size[article]}
    content = [take or line[3] in whole for line, take in zip(lines, content)]
    return " ".join([line[0] for line, take, out in zip(lines, content, apart) if take and not out])


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every whole page: ``id_col``, ``url_col``, text, n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space; nothing is cut off. Markup may be
    broken or unfinished. A null or empty page has an empty text. Every input
    row gives one row, with repeated rows, null ids and null addresses as they
    are; other columns are not read.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.select(
        F.col(f"`{id_col}`").alias(id_col), F.col(f"`{url_col}`").alias(url_col), extract(whole_text(F.col(f"`{html_col}`"))).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
