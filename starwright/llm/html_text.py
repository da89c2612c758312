"""Main text of web pages, found by comparing the pages of a site.

Pages of one host are merged into a style tree: elements with the same names on the way from the body are
one branch. A branch matters as far as its layout and its texts vary from page to page, both measured by
entropy. Branches that look and read the same everywhere (menus, notices, footers) are cut from each page.
Elements whose name or class says what they are need no comparison, so pages of rare hosts come out too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, checkpointed
from starwright.operators.joins import bounded_broadcast

# A branch that varies less than this is boilerplate, if enough pages have it to tell.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 8
# The weight of content over layout falls with every further layout a branch has.
LAYOUT_DECAY = 0.9

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements that never hold an article's text.
_DROPPED = set("head script style template noscript iframe object svg canvas form button select textarea nav aside "
               "dialog menu noembed noframes audio video datalist".split())
# Site parts around an article; inside one they belong to it.
_OUTER = {"header", "footer"}
_LANDMARKS = {"article", "main"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
# Words in a class, id or role that name what an element is for.
_PART_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs cookie cookies consent "
                  "gdpr menu modal nav navbar navigation newsletter notice notices notification pagination pager popup "
                  "promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_OUTER_WORDS = {"header", "footer", "masthead"}
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
# An open element of these kinds ends where one of the same kind begins.
_CLOSED_BY_NEXT = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr"},
                   "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}
_PARAGRAPH = {"p"}
_SCOPES = set("table ul ol dl html body article section div".split())
_NO_SCOPES: set[str] = set()
# Elements that lay out others; headings and paragraphs belong to the one in which they stand.
_LAYOUT = _SCOPES | {"main", "section", "aside", "header", "footer", "blockquote", "figure"}
DEEPEST = 500
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMBER = re.compile(r"\d{3,}")  # as in "post-4711", which tells pages apart, not branches


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: "_Element | None"
    words: frozenset = frozenset()
    style: str = ""
    depth: int = 0
    hidden: bool = False
    in_comments: bool = False
    landmark: bool = False  # is an article or holds one
    inside: bool = False  # is an article or stands in one
    cut: bool = False  # is a known site part or stands in one
    branch: int = 0  # of the nearest layout element: the styles on the way to it
    children: list[str] = field(default_factory=list)


class Page:
    """The elements of a page, parents first, and its text blocks with the element in which each stands."""

    def __init__(self, html: str | None):
        self.blocks: list[tuple[_Element, str]] = []
        self.elements: list[_Element] = [_Element("html", None)]
        self._text: list[str] = []
        self._at = self._block = self.elements[0]
        html, start = html or "", 0
        while start < len(html):
            token = _TOKEN.search(html, start)
            self._text.append(html[start:token.start() if token else len(html)])
            if token is None:
                break
            start = token.end()
            if token[2] is None:
                continue
            name = token[2].lower()
            if token[1]:
                self._close(name)
                continue
            self._open(name, token[3])
            if name in _RAW:
                end = re.compile(f"</{re.escape(name)}", re.I).search(html, start)
                start = end.start() if end else len(html)
        self._end_block()
        self._judge()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        if text:
            self.blocks.append((self._block, text))
        self._text = []

    def _leave(self, element: _Element) -> None:
        """Continue behind ``element``, which ends all elements inside it."""
        inner, only_inline = self._at, True
        while True:
            only_inline = only_inline and inner.name in _INLINE
            if inner is element:
                break
            inner = inner.parent
        if not only_inline:
            self._end_block()
        self._at = block = element.parent
        while block.name in _INLINE:
            block = block.parent
        self._block = block

    def _find(self, names: set[str], scopes: set[str]) -> _Element | None:
        e = self._at
        while e.parent is not None and e.name not in names:
            if e.name in scopes:
                return None
            e = e.parent
        return e if e.parent is not None else None

    def _close(self, name: str) -> None:
        found = self._find({name}, _NO_SCOPES if name in _SCOPES else _SCOPES)
        if found is not None:
            self._leave(found)

    def _open(self, name: str, attributes: str) -> None:
        if name in _VOID or name == "html":
            if name == "br":
                self._text.append(" ")
            elif name == "hr":
                self._end_block()
            return
        if name not in _INLINE:
            ended = self._find(_CLOSED_BY_NEXT.get(name, _PARAGRAPH), _SCOPES)
            if ended is not None:
                self._leave(ended)
            self._end_block()
        while self._at.depth >= DEEPEST:  # deeper elements stand beside each other, as in browsers
            self._leave(self._at)
        element = _Element(name, self._at, style=name, depth=self._at.depth + 1, in_comments=self._at.in_comments)
        if attributes and not attributes.isspace():
            named = [(kind.lower(), value.strip("\"'")) for kind, value in _NAMES.findall(attributes)]
            element.words = frozenset(w.lower() for _, value in named for w in _WORD.findall(value))
            element.style = " ".join([name, *(_LONG_NUMBER.sub("#", value) for kind, value in named if kind != "id")])
            element.hidden = _HIDDEN.search(attributes) is not None
            element.in_comments |= bool(element.words & _COMMENT_WORDS)
        self.elements.append(element)
        self._at.children.append(element.style)
        self._at = element
        if name not in _INLINE:
            self._block = element

    def _judge(self) -> None:
        """Tell site parts by name and class, from the outermost element to the innermost."""
        for e in reversed(self.elements):
            if e.name in _LANDMARKS and not e.in_comments:
                e.landmark = True
            if e.landmark and e.parent is not None:
                e.parent.landmark = True
        for e in self.elements[1:]:
            e.inside = e.parent.inside or e.name in _LANDMARKS and not e.in_comments
            e.cut = e.parent.cut or e.hidden or e.in_comments or e.name in _DROPPED
            if not e.landmark:  # a class like "with-sidebar" tells of the page, not of the element around it
                e.cut = e.cut or bool(e.words & _PART_WORDS) or not e.inside and (
                    e.name in _OUTER or bool(e.words & _OUTER_WORDS))
            e.branch = e.parent.branch
            if e.name in _LAYOUT:
                e.branch = xxhash.xxh3_64_intdigest(e.style, e.branch % (1 << 64)) - (1 << 63)

    def content(self) -> Iterator[tuple[_Element, str]]:
        """Blocks outside known site parts; where the page marks its article, only those in it."""
        marked = self.elements[0].landmark
        for element, text in self.blocks:
            if not element.cut and (element.inside or not marked):
                yield element, text


def _site(url: str = "url") -> Column:
    """The host of a URL; pages without one are a site of their own."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _observations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page, each branch with its layout and the different texts in it."""
    for frame in frames:
        rows = []
        for site, html in zip(frame["site"], frame["html"], strict=True):
            seen = set()
            for element, text in Page(html).content():
                item = _number(text)
                while element.parent is not None and (element.branch, False, item) not in seen:
                    if element.name in _LAYOUT:
                        seen.add((element.branch, False, item))
                        seen.add((element.branch, True, _number(" ".join(element.children))))
                    element = element.parent
            rows += [(site, *x) for x in seen]
        yield pd.DataFrame(rows, columns=["site", "branch", "is_layout", "item"])


def branch_importance(pages: DataFrame) -> DataFrame:
    """``site, branch, pages, importance`` for every branch of the style trees of ``pages(site, html)``.

    With ``m`` pages, the layout part is the entropy to base ``m`` of the branch's layouts. The content part is
    one less the mean entropy of its texts over the pages. With ``l`` layouts, content weighs ``0.9**l``.
    """
    seen = pages.select("site", "html").mapInPandas(_observations, "site string, branch bigint, is_layout boolean, item bigint")
    # A text on one page has no entropy, one on all pages has 1.
    items = seen.groupBy("site", "branch", "is_layout", "item").agg(F.count("*").cast("double").alias("n"))
    logs = F.col("n") * F.log("n")
    layout = F.col("is_layout")
    sums = items.groupBy("site", "branch").agg(
        F.sum(F.when(layout, F.col("n"))).alias("pages"), F.sum(F.when(layout, logs)).alias("layout_logs"),
        F.count_if(layout).alias("layouts"), F.avg(F.when(~layout, F.log("n"))).alias("text_logs"))
    spread = F.greatest(F.log("pages"), F.lit(1e-9))
    by_layout = (F.log("pages") - F.col("layout_logs") / F.col("pages")) / spread
    by_text = 1 - F.col("text_logs") / spread
    weight = F.pow(F.lit(LAYOUT_DECAY), F.col("layouts"))
    return sums.select("site", "branch", "pages", ((1 - weight) * by_layout + weight * by_text).alias("importance"))


def main_text(html: str | None, boilerplate: set[int]) -> str:
    """Blocks of the page's article in page order, without the branches in ``boilerplate``.

    If nothing would be left, the site has only copies of one page, and the branches stay.
    """
    page = Page(html)
    blocks = list(page.content())
    if boilerplate:
        gone: set[int] = set()
        for e in page.elements[1:]:  # parents come first
            if id(e.parent) in gone or e.name in _LAYOUT and not e.landmark and e.branch in boilerplate:
                gone.add(id(e))
        blocks = [x for x in blocks if id(x[0]) not in gone] or blocks
    return "\n".join(text for _, text in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments go. Blocks are joined by line
    ends in page order; inside a block, white space becomes one space and character references are decoded.

    A null page is empty and has an empty text. Pages without a host are compared with each other. Repeated
    rows and ids stay separate pages. Other columns are ignored; an empty table gives an empty result.
    """
    bound_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", _site().alias("site"))
    low = (branch_importance(rows).filter((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
           .groupBy("site").agg(F.collect_list("branch").alias("boilerplate")))
    # One row per site that has such branches; many of them are joined by an exchange instead.
    low = bounded_broadcast(checkpointed(low).withColumnRenamed("site", "of"), max_rows=100_000)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html, set() if low is None else set(low))
                     for html, low in zip(frame["html"], frame["boilerplate"], strict=True)]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return (rows.join(low, F.col("site") == F.col("of"), "left").select("page_id", "url", "html", "boilerplate")
            .mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint"))
