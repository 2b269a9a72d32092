"""Extract the main text of web pages.

The standard library's streaming parser turns a page into blocks, the lines of
its text. Each line has a text-to-tag ratio: characters per tag around them.
The ratios are smoothed with a Gaussian along the page and split into two
clusters by a threshold; the lines over it are content. Each article element is
a region and so is the text outside them; the one with most content is the main
text. Menus, adverts, forms, comments and
the like, told by element, role or class, weigh nothing and are left out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import map_texts, read_table

# Elements without content of their own, which never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others begin and end a line.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that never hold main text.
BOILERPLATE = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu".split()
)
# Words in an element's class, id or role that mark it as no part of the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall sidebar complementary "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar comment comments disqus replies respond "
    "discussion share sharing social related recommended recommendations teaser widget footer contentinfo copyright "
    "search login".split()
)
# Elements whose text belongs to the content next to it, however short it is.
RUNNING = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre dt dd figcaption".split())
COMMENT_NAMES = frozenset("comment comments reply replies".split())
# These are left out only outside an article, where they belong to the page.
PAGE_HEADER = frozenset(["header", "masthead", "topbar"])
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_NAME_PARTS = re.compile(r"[a-z]+")


class PageLines(HTMLParser):
    """Lines of a page: text without boilerplate (may be empty), tags met, the article, and whether it is running text.

    The article is 0 outside of any, and negative if it stands in a block that a name marks as boilerplate.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.left_out = False
        self.tags = self.articles = 0
        # Open elements: name, article, and whether a name (1) or an element (2) marks them as boilerplate.
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.count: dict[str, int] = {}

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.left_out:
            block = next((name for name, _, _ in reversed(self.open) if name not in INLINE), "")
            self.lines.append((text, self.tags, self.open[-1][1], block in RUNNING))
            self.tags = 0
        self.parts, self.left_out = [], False

    def _boilerplate(self, tag: str, attrs: list, article: int) -> int:
        if tag in BOILERPLATE or (tag == "header" and not article):
            return 2
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or (name, value) == ("aria-hidden", "true"):
                return 2
            if name == "style" and "display:none" in value.replace(" ", ""):
                return 2
            if name in ("class", "id", "role") and tag not in ("html", "body", "main"):
                words = set(_NAME_PARTS.findall(value))
                if tag == "article":
                    words &= COMMENT_NAMES
                if words & BOILERPLATE_NAMES or (not article and words & PAGE_HEADER):
                    return 1
        return 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self._close(tag)
        outer, article, skipped = self.open[-1]
        own = self._boilerplate(tag, attrs, article)
        if tag in ("article", "main") and skipped < 2 and not own and (skipped or not article or outer == "main"):
            self.articles += 1
            article, skipped = -self.articles if skipped or article < 0 else self.articles, 0
        self.open.append((tag, article, max(skipped, own)))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if self.count.get(tag):
            self._close(tag)

    def _close(self, tag: str) -> None:
        name = None
        while name != tag:
            name = self.open.pop()[0]
            self.count[name] -= 1

    def handle_data(self, data: str) -> None:
        if self.open[-1][2]:
            self.left_out = True
        else:
            self.parts.append(data)


def content_lines(lines: list[tuple[str, int, int, bool]]) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed text-to-tag ratios."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _, _ in lines])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTHING / SMOOTHING.sum(), "valid")
    threshold, before = smooth.mean(), None
    while threshold != before:
        high, before = smooth >= threshold, threshold
        if high.any() and not high.all():
            threshold = max(threshold, (smooth[high].mean() + smooth[~high].mean()) / 2)
    return (smooth >= threshold) & (ratio > 0)


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not any(text for text, *_ in page.lines):
        return ""
    content = content_lines(page.lines)
    size: dict[int, int] = {}
    for (text, _, article, _), chosen in zip(page.lines, content, strict=True):
        size[article] = size.get(article, 0) + len(text) * bool(chosen)
    # Articles in boilerplate blocks count only if nothing else has content; of equal regions an article wins.
    best = max(size, key=lambda a: (size[a] > 0, a >= 0, size[a], a != 0, -abs(a)))
    if best:
        return "\n".join(text for text, _, article, _ in page.lines if article == best and text)
    # Outside articles the text runs from the first content line to the last, and on over running text next to them.
    at = [i for i in np.flatnonzero(content).tolist() if page.lines[i][2] == 0]
    if not at:
        return ""
    first, last = at[0], at[-1]

    def runs_on(i: int) -> bool:
        return 0 <= i < len(page.lines) and bool(page.lines[i][0]) and page.lines[i][2] == 0 and page.lines[i][3]

    while runs_on(first - 1):
        first -= 1
    while runs_on(last + 1):
        last += 1
    return "\n".join(text for text, _, article, _ in page.lines[first : last + 1] if article == 0 and text)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The key and address with ``text`` and ``n_chars`` (code points), one row per input row.

    A NULL or empty page, and one without main text, gives an empty text.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(h.as_py()) for h in batch.column(2)]
        return {"key": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    kind = pages.schema[key].dataType.simpleString()
    out = map_texts(pages.select(key, url, html), f"key {kind}, url string, text string, n_chars long", run)
    return out.select(F.col("key").alias(key), F.col("url").alias(url), "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page, with its address."""
    return extract_text(read_table(spark, data_dir, "pages"))
