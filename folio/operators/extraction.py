"""Extraction jobs over tables of fetched pages: links, fields, ISBNs, subjects, covers.

Pages are parsed once (``folio.operators.html``); these functions select and
reshape the parsed columns with built-in expressions and join them to the
other fetched tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import SENTINEL, VERIFY_MARKER, list_literal
from folio.functions.values import FRENCH_ISBN_PREFIXES, clean_isbn, is_french_isbn
from folio.operators.html import FIRST_FIELDS, parse_pages
from folio.operators.numbering import number_rows

# Site the relative result links of listing pages point into.
DEFAULT_BASE_URL = "https://books.example.org"
COVER_SCHEME = "https:"

RAW_FIELDS = ["title", "rating", "page_count", "pub_date", "isbn_10", "isbn_13", "isbn_default",
              "isbn_verified", "subjects", "publisher_name", "author_name", "image"]


def book_pages(web_pages: DataFrame) -> DataFrame:
    """Fetched book pages that answered 200."""
    return web_pages.filter((F.col("kind") == "book") & (F.col("status") == 200))


def listing_pages(web_pages: DataFrame) -> DataFrame:
    return web_pages.filter((F.col("kind") == "listing") & (F.col("status") == 200))


def parsed_book_pages(web_pages: DataFrame) -> DataFrame:
    """Parsed fields of every 200 book page (one parse per page)."""
    return parse_pages(book_pages(web_pages).select("page_id", "html"))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
              ) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``, as a grouped max of a struct.

    Partial aggregation keeps one candidate per key in every map task, so a key
    fetched very many times costs no shuffle volume.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols]))
    return df.groupBy(*keys).agg(packed.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in list(order) + list(value_cols)])


def result_links(web_pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every result link of every fetched listing: ``listing_page_id, position, url``."""
    parsed = parse_pages(listing_pages(web_pages).select("page_id", "html"))
    links = parsed.select(F.col("page_id").alias("listing_page_id"),
                          F.posexplode("links").alias("_pos", "href"))
    return links.select("listing_page_id", (F.col("_pos") + 1).cast("int").alias("position"),
                        F.concat(F.lit(base_url), F.col("href")).alias("url"))


def urls_to_refetch(web_pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Known urls that were never fetched with success, by ``kind`` and ``url``.

    Known are all urls ever asked for and, as books, all targets of result
    links. ``attempts`` counts the fetches, ``last_status`` and
    ``last_fetched_at`` tell of the latest one, ``links`` counts result links.
    """
    tried = web_pages.groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("_last"),
        F.max(F.col("status") == 200).alias("_fetched"))
    linked = (result_links(web_pages, base_url).where("url is not null")
              .groupBy("url").agg(F.count(F.lit(1)).alias("links"))
              .select(F.lit("book").alias("kind"), "url", "links"))
    none = F.lit(0).cast("long")
    return (tried.join(linked, ["kind", "url"], "full")
            .where(~F.coalesce("_fetched", F.lit(False)))
            .select("kind", "url", F.coalesce("attempts", none).alias("attempts"),
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at"),
                    F.coalesce("links", none).alias("links")))


def crawl_listing_links(web_pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every result link of every listing, in page order, paired with its fetched book page.

    ``listing_page_id, position, url, page_id``; repeated links all stay; a link
    whose url has no 200 book fetch is dropped; the latest such fetch wins.
    """
    links = result_links(web_pages, base_url)
    targets = latest_by(book_pages(web_pages), ["url"], ["fetched_at", "page_id"], [])
    return links.join(targets.select("url", "page_id"), "url").select(
        "listing_page_id", "position", "url", "page_id")


def extract_book_fields(parsed: DataFrame) -> DataFrame:
    """Title, rating, author, date, publisher and page-count text per page."""
    return parsed.select("page_id", *[name for name, *_ in FIRST_FIELDS])


def pick_isbns(isbns: Column, prefixes: Sequence[str] = FRENCH_ISBN_PREFIXES,
               keep_default_10: bool = False) -> dict[str, Column]:
    """The last French ISBN-10, last French ISBN-13 and last non-French ISBN-13.

    ``keep_default_10`` falls back to the last non-French ISBN-10 when there is
    no non-French ISBN-13.
    """
    cleaned = F.transform(isbns, clean_isbn)

    def last(pred) -> Column:
        return F.try_element_at(F.filter(cleaned, pred), F.lit(-1))

    def french(x: Column) -> Column:
        return is_french_isbn(x, prefixes)

    out = {
        "isbn_10": last(lambda x: french(x) & (F.length(x) == 10)),
        "isbn_13": last(lambda x: french(x) & (F.length(x) == 13)),
        "isbn_default": last(lambda x: ~french(x) & (F.length(x) == 13)),
    }
    if keep_default_10:
        out["isbn_default"] = F.coalesce(out["isbn_default"],
                                         last(lambda x: ~french(x) & (F.length(x) == 10)))
    return out


def extract_isbns(parsed: DataFrame, prefixes: Sequence[str] = FRENCH_ISBN_PREFIXES,
                  keep_default_10: bool = False) -> DataFrame:
    picked = pick_isbns(F.col("isbns"), prefixes, keep_default_10)
    return parsed.select("page_id", *[c.alias(name) for name, c in picked.items()])


def extract_subjects(parsed: DataFrame) -> DataFrame:
    """All subject link texts per page, in order; an empty array when there are none."""
    return parsed.select("page_id", F.coalesce(F.col("subjects"), F.array().cast("array<string>"))
                         .alias("subjects"))


def attach_covers(parsed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Cover url of each page and the downloaded image as base64 text (no line breaks)."""
    covers = latest_by(fetches.filter(F.col("service") == "cover"), ["query"],
                       ["fetched_at", "fetch_id"], ["status", "content"])
    pages = parsed.select("page_id", F.when(F.col("cover_src").isNotNull(),
                                            F.concat(F.lit(COVER_SCHEME), F.col("cover_src")))
                          .alias("cover_url"))
    joined = pages.join(covers, pages["cover_url"] == covers["query"], "left")
    ok = (F.col("status") == 200) & F.col("content").isNotNull() & (F.length("content") > 0)
    image = F.when(ok, F.regexp_replace(F.base64("content"), r"[\r\n]", ""))
    return joined.select("page_id", "cover_url", image.alias("image"))


def assemble_raw_records(fields: DataFrame) -> DataFrame:
    """Twelve text fields in the raw batch format, sentinels for missing values.

    ``fields`` has ``seq`` and the extracted columns, ``subjects`` as an array.
    """
    cols = [F.col("seq")]
    for name in RAW_FIELDS:
        if name == "isbn_verified":
            cols.append(F.lit(VERIFY_MARKER).alias(name))
        elif name == "subjects":
            cols.append(F.coalesce(list_literal(F.col("subjects")), F.lit(SENTINEL)).alias(name))
        else:
            cols.append(F.coalesce(F.col(name).cast("string"), F.lit(SENTINEL)).alias(name))
    return fields.select(*cols)


def crawl_order(links: DataFrame) -> DataFrame:
    """``page_id, seq``: each linked page once, numbered from 0 by its first link.

    Links are ordered by listing page and position; the numbering is a window
    over one row per page, ordered globally.
    """
    first = links.groupBy("page_id").agg(
        F.min(F.struct("listing_page_id", "position")).alias("_first"))
    return number_rows(first.select("page_id", F.col("_first.listing_page_id").alias("_l"),
                                    F.col("_first.position").alias("_p")),
                       ["_l", "_p"], "seq", start=0).select("page_id", "seq")

