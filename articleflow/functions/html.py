"""Reading anchors and meta tags from stored HTML pages.

Stored pages are HTML, not XML, so Spark's XPath functions cannot read them.
The one piece of Python on the executors is a thin reader over the standard
library's ``html.parser``: it lists elements and their decoded attributes and
text.  Selection, ranking and fallback rules stay in Spark expressions.

Both readers run Arrow-batched (``mapInPandas`` / ``pandas_udf``), never row at
a time, and this module is shipped to the Python workers by value so that
executors do not need the package installed.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Story-link selectors, highest priority first: the card wrapper's test id,
# the card link class, and any link to a story path.
SUMMARY_TESTID = "SummaryItemWrapper"
SUMMARY_CLASS = "summary-item__href"
STORY_PATH = "/story/"

_ASCII_WS = re.compile(r"[ \t\n\r\f]+")
_CLASS_SPLIT = re.compile(r"[ \t\n\r\f]+")


def _attrs(attrs: list[tuple[str, str | None]]) -> dict[str, str | None]:
    """First value of each (lower-cased) attribute name, as browsers keep it."""
    out: dict[str, str | None] = {}
    for k, v in attrs:
        if k not in out:
            out[k] = v
    return out


class _PageReader(HTMLParser):
    """Collects anchors (with text) and meta tags in document order."""

    def __init__(self, want_anchors: bool, want_metas: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.want_anchors = want_anchors
        self.want_metas = want_metas
        self.anchors: list[dict] = []
        self.metas: list[tuple[str | None, str | None, str | None]] = []
        self._open: dict | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a" and self.want_anchors:
            a = _attrs(attrs)
            self._open = {"attrs": a, "text": []}
            self.anchors.append(self._open)
        elif tag == "meta" and self.want_metas:
            a = _attrs(attrs)
            self.metas.append((a.get("name"), a.get("property"), a.get("content")))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self._open = None

    def handle_endtag(self, tag):
        if tag == "a":
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self._open["text"].append(data)


# Elements that end an open paragraph where they start or end.
_BLOCKS = frozenset(
    "address article aside blockquote body details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table td ul".split()
)


class _TextReader(HTMLParser):
    """Collects the texts of ``<h1>`` and ``<p>`` elements, of the first ``<article>`` only if ``article``."""

    def __init__(self, article: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.article, self.depth, self.found, self.inside = article, 0, False, not article
        self.texts: dict[str, list[list[str]]] = {"h1": [], "p": []}
        self.open: dict[str, list[str]] = {}

    def handle_starttag(self, tag, attrs):
        if tag == "article" and self.article and not self.found:
            self.depth += 1
            self.inside = True
        if tag in _BLOCKS:
            self.open.pop("p", None)
        if tag in self.texts and self.inside:
            self.open[tag] = []
            self.texts[tag].append(self.open[tag])

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self.open.pop("p", None)
        self.open.pop(tag, None)
        if tag == "article" and self.depth:
            self.depth -= 1
            if not self.depth:
                self.found, self.inside = True, False

    def handle_data(self, data):
        for text in self.open.values():
            text.append(data)


def page_texts(html: str | None, article: bool = False) -> tuple[str, list[str]] | None:
    """The first headline ('' if none) and the non-empty paragraphs of a page.

    With ``article``, only those of its first ``<article>``; None if it has none.  Text is
    read as that of anchors: entities decoded, ASCII whitespace collapsed, ends trimmed.
    """
    if html is None:
        return None
    reader = _TextReader(article)
    reader.feed(html)
    reader.close()
    if article and not (reader.found or reader.depth):
        return None
    heads, paragraphs = ([_ASCII_WS.sub(" ", "".join(t)).strip(" ") for t in reader.texts[tag]] for tag in ("h1", "p"))
    return (heads or [""])[0], [p for p in paragraphs if p]


def selector_rank(attrs: dict[str, str | None]) -> int | None:
    """1 for the card wrapper test id, 2 for the card link class, 3 for a story path."""
    if attrs.get("data-testid") == SUMMARY_TESTID:
        return 1
    cls = attrs.get("class")
    if cls is not None and SUMMARY_CLASS in _CLASS_SPLIT.split(cls):
        return 2
    href = attrs.get("href")
    if href is not None and STORY_PATH in href:
        return 3
    return None


def page_anchors(html: str | None, page_url: str | None) -> list[tuple]:
    """``(dom_pos, selector_rank, href, url, text)`` for every ``<a>`` of a page.

    ``href`` is the decoded attribute, ``url`` it resolved against the page,
    fragment kept; ``text`` is the visible text with ASCII whitespace runs
    collapsed and the ends trimmed.
    """
    if html is None:
        return []
    reader = _PageReader(want_anchors=True, want_metas=False)
    reader.feed(html)
    reader.close()
    out = []
    for i, a in enumerate(reader.anchors, start=1):
        attrs = a["attrs"]
        href = attrs.get("href")
        url = urljoin(page_url or "", href) if href is not None else None
        text = _ASCII_WS.sub(" ", "".join(a["text"])).strip(" ")
        out.append((i, selector_rank(attrs), href, url, text))
    return out


def page_metas(html: str | None) -> list[tuple]:
    """``(name, property, content)`` of every ``<meta>`` in document order."""
    if html is None:
        return []
    reader = _PageReader(want_anchors=False, want_metas=True)
    reader.feed(html)
    reader.close()
    return reader.metas


ANCHOR_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType(), True),
        StructField("page_rank", IntegerType(), True),
        StructField("dom_pos", IntegerType(), True),
        StructField("selector_rank", IntegerType(), True),
        StructField("href", StringType(), True),
        StructField("url", StringType(), True),
        StructField("text", StringType(), True),
    ]
)

META_TYPE = ArrayType(
    StructType(
        [
            StructField("name", StringType(), True),
            StructField("property", StringType(), True),
            StructField("content", StringType(), True),
        ]
    )
)


def _anchor_batches(batches):
    cols = [f.name for f in ANCHOR_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for crawl_id, page_rank, page_url, html in zip(
            pdf["crawl_id"], pdf["page_rank"], pdf["page_url"], pdf["html"]
        ):
            for dom_pos, rank, href, url, text in page_anchors(html, page_url):
                rows.append((crawl_id, page_rank, dom_pos, rank, href, url, text))
        out = pd.DataFrame(rows, columns=cols)
        yield out.astype({"crawl_id": "Int64", "page_rank": "Int32", "dom_pos": "Int32", "selector_rank": "Int32"})


def extract_anchors(pages):
    """Anchors of listing pages ``(crawl_id, page_rank, page_url, html)``, one row each."""
    return pages.select("crawl_id", "page_rank", "page_url", "html").mapInPandas(_anchor_batches, ANCHOR_SCHEMA)


@F.pandas_udf(META_TYPE)
def meta_tags(html: pd.Series) -> pd.Series:
    """Array of ``{name, property, content}`` meta tags of each page."""
    return html.map(lambda h: [{"name": n, "property": p, "content": c} for n, p, c in page_metas(h)])


@F.pandas_udf(StructType([StructField("headline", StringType()), StructField("paragraphs", ArrayType(StringType()))]))
def article_text(html: pd.Series) -> pd.DataFrame:
    """Headline and paragraphs of each page's first article; nulls if it has none."""
    return pd.DataFrame([page_texts(h, article=True) or (None, None) for h in html], columns=["headline", "paragraphs"])


@F.pandas_udf(ArrayType(StringType()))
def paragraph_texts(html: pd.Series) -> pd.Series:
    """The non-empty paragraphs of each page."""
    return html.map(lambda h: (page_texts(h) or ("", []))[1], na_action=None)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
