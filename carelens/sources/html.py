"""Records from raw web pages: hyperlinks and text of classed elements.

Pages are parsed where they are stored: ``mapInPandas`` runs the stdlib
``html.parser`` over each Arrow batch of pages, so parsing scales with the
number of partitions and no page passes through the driver.  Text inside
script, style and comments is ignored; entities are decoded by the parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements that never have content or an end tag.
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                 "param", "source", "track", "wbr", "keygen"}
RAW_TEXT = {"script", "style"}
_SPACE = re.compile(r"\s+")


def collapse(text: str) -> str:
    return _SPACE.sub(" ", text).strip()


# A start tag that ends an open element of these kinds.
IMPLIED_END = {"li": {"li"}, "option": {"option"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"},
               "tr": {"tr", "td", "th"}}


class ElementText(HTMLParser):
    """Collect selected elements and their text, in document order."""

    def __init__(self, wanted):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.stack: list[tuple[str, int | None]] = []
        self.found: list[dict] = []
        self.raw_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT:
            self.raw_depth += 1
            return
        closes = IMPLIED_END.get(tag)
        while closes and self.stack and self.stack[-1][0] in closes:
            self.stack.pop()
        record = self.wanted(tag, dict(attrs))
        if tag in VOID_ELEMENTS:
            if record is not None:
                self.found.append({**record, "parts": []})
            return
        index = None
        if record is not None:
            index = len(self.found)
            self.found.append({**record, "parts": []})
        self.stack.append((tag, index))

    def handle_startendtag(self, tag, attrs):
        record = None if tag in RAW_TEXT else self.wanted(tag, dict(attrs))
        if record is not None:
            self.found.append({**record, "parts": []})

    def handle_endtag(self, tag):
        if tag in RAW_TEXT:
            self.raw_depth = max(0, self.raw_depth - 1)
            return
        if any(t == tag for t, _ in self.stack):
            while self.stack:
                t, _ = self.stack.pop()
                if t == tag:
                    break

    def handle_data(self, data):
        if self.raw_depth:
            return
        for _, index in self.stack:
            if index is not None:
                self.found[index]["parts"].append(data)

    def results(self) -> list[dict]:
        return [{**r, "text": collapse("".join(r.pop("parts")))} for r in self.found]


def page_links(url: str | None, html: str | None, limit: int = 10) -> list[tuple[int, str, str]]:
    """(position, absolute link, anchor text) of the first ``limit`` links."""
    if not html:
        return []

    def wanted(tag, attrs):
        if tag != "a":
            return None
        href = attrs.get("href")
        if href is None or not href.strip():
            return None
        return {"href": href.strip()}

    parser = ElementText(wanted)
    parser.feed(html)
    parser.close()
    links = parser.results()[:limit]
    return [(i + 1, absolute(url or "", r["href"]), r["text"]) for i, r in enumerate(links)]


def absolute(url: str, href: str) -> str:
    """``href`` resolved against the page; as written if it isn't a valid reference."""
    try:
        return urljoin(url, href)
    except ValueError:
        return href


def page_class_text(html: str | None, class_name: str, limit: int = 10) -> list[tuple[int, str]]:
    """(position, text) of the first ``limit`` elements carrying ``class_name``."""
    if not html:
        return []

    def wanted(tag, attrs):
        classes = (attrs.get("class") or "").split()
        return {} if class_name in classes else None

    parser = ElementText(wanted)
    parser.feed(html)
    parser.close()
    return [(i + 1, r["text"]) for i, r in enumerate(parser.results()[:limit])]


LINK_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()),
                            T.StructField("position", T.IntegerType()),
                            T.StructField("link", T.StringType()),
                            T.StructField("anchor_text", T.StringType())])
CLASS_TEXT_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()),
                                  T.StructField("position", T.IntegerType()),
                                  T.StructField("text", T.StringType())])


def html_links(pages: DataFrame, limit: int = 10) -> DataFrame:
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(pid, pos, link, text)
                    for pid, url, html in zip(b["page_id"], b["url"], b["html"])
                    for pos, link, text in page_links(url, html, limit)]
            yield pd.DataFrame(rows, columns=["page_id", "position", "link", "anchor_text"])
    return pages.select("page_id", "url", "html").mapInPandas(extract, LINK_SCHEMA)


def html_class_text(pages: DataFrame, class_name: str = "ad", limit: int = 10) -> DataFrame:
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(pid, pos, text)
                    for pid, html in zip(b["page_id"], b["html"])
                    for pos, text in page_class_text(html, class_name, limit)]
            yield pd.DataFrame(rows, columns=["page_id", "position", "text"])
    return pages.select("page_id", "html").mapInPandas(extract, CLASS_TEXT_SCHEMA)
