"""One pass over fetched HTML that extracts everything the catalog needs.

The parse runs in Python (the standard library's tolerant ``html.parser``)
inside ``mapInArrow``: Spark partitions the pages, each task parses its Arrow
batches, and every later step works on the extracted columns with built-in
expressions. Only ``page_id`` and ``html`` cross into Python.

Rules: an element's text is all its descendant text with entities decoded,
untrimmed. A text element counts only once it is closed (by its end tag or an
enclosing one); an element cut off by a truncated page is absent. Attribute
values must match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folio.session import ship_package

# (output field, tag, attribute, value) for fields taken from the first complete match.
FIRST_FIELDS = [
    ("title", "h1", "itemprop", "name"),
    ("rating", "span", "itemprop", "ratingValue"),
    ("author_name", "a", "itemprop", "author"),
    ("pub_date", "span", "itemprop", "datePublished"),
    ("publisher_name", "a", "itemprop", "publisher"),
    ("page_count", "span", "itemprop", "numberOfPages"),
]
# (output field, tag, attribute, value) for fields taken from every complete match, in order.
ALL_FIELDS = [
    ("isbns", "dd", "itemprop", "isbn"),
    ("subjects", "a", "data-ol-link-track", "BookOverview|SubjectClick"),
]
LINK_SELECTOR = ("a", "class", "results")
COVER_BOX = ("div", "class", "illustration edition-cover")

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

PARSED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name, *_ in FIRST_FIELDS]
    + [T.StructField(name, T.ArrayType(T.StringType())) for name, *_ in ALL_FIELDS]
    + [T.StructField("cover_src", T.StringType()),
       T.StructField("links", T.ArrayType(T.StringType()))]
)


class _Capture:
    __slots__ = ("field", "order", "parts")

    def __init__(self, field: str, order: int):
        self.field = field
        self.order = order
        self.parts: list[str] = []


class PageParser(HTMLParser):
    """Collects the selected elements of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, list[_Capture]]] = []
        self.open: list[_Capture] = []
        self.done: dict[str, list[tuple[int, str]]] = {}
        self.links: list[str] = []
        self.cover_src: str | None = None
        self._cover_depth: int | None = None
        self._cover_seen = False
        self._image_seen = False
        self._order = 0

    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        if (tag, "class", attr.get("class")) == LINK_SELECTOR and attr.get("href") is not None:
            self.links.append(attr["href"])
        if tag == "img" and self._cover_depth is not None and not self._image_seen:
            self._image_seen = True
            self.cover_src = attr.get("src")
        if tag in VOID_TAGS:
            return
        caps = []
        for field, sel_tag, key, value in FIRST_FIELDS + ALL_FIELDS:
            if tag == sel_tag and attr.get(key) == value:
                self._order += 1
                cap = _Capture(field, self._order)
                caps.append(cap)
                self.open.append(cap)
        if (not self._cover_seen and (tag, "class", attr.get("class")) == COVER_BOX):
            self._cover_seen = True
            self._cover_depth = len(self.stack)
        self.stack.append((tag, caps))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                break
        else:
            return
        while len(self.stack) > i:
            _, caps = self.stack.pop()
            for cap in caps:
                self.open.remove(cap)
                self.done.setdefault(cap.field, []).append((cap.order, "".join(cap.parts)))
            if self._cover_depth is not None and len(self.stack) <= self._cover_depth:
                self._cover_depth = None

    def handle_data(self, data):
        for cap in self.open:
            cap.parts.append(data)

    def result(self) -> dict:
        out = {}
        for name, *_ in FIRST_FIELDS:
            found = sorted(self.done.get(name, []))
            out[name] = found[0][1] if found else None
        for name, *_ in ALL_FIELDS:
            out[name] = [text for _, text in sorted(self.done.get(name, []))]
        out["cover_src"] = self.cover_src
        out["links"] = self.links
        return out


def parse_page(html: str | None) -> dict:
    """Extract the selected fields of one page; empty or NULL html gives NULL fields."""
    parser = PageParser()
    if html:
        try:
            parser.feed(html)
            parser.close()
        except Exception:
            # A parse error keeps whatever was complete before it.
            pass
    return parser.result()


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = pa.schema(
        [pa.field("page_id", pa.int64())]
        + [pa.field(name, pa.string()) for name, *_ in FIRST_FIELDS]
        + [pa.field(name, pa.list_(pa.string())) for name, *_ in ALL_FIELDS]
        + [pa.field("cover_src", pa.string()), pa.field("links", pa.list_(pa.string()))])
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        rows = [parse_page(h) for h in pages]
        columns = {"page_id": ids}
        for field in arrow_schema.names[1:]:
            columns[field] = [r[field] for r in rows]
        yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id, html`` -> one row of extracted fields per page (see ``PARSED_SCHEMA``)."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInArrow(_parse_batches, PARSED_SCHEMA)
