"""Extraction: fetched pages and lookup responses become one raw batch.

Listing links give the crawl order; each linked book page is parsed once;
missing ISBNs, authors, page counts and subjects are filled from the lookup
responses; covers are attached; the fields are written in the raw batch's
twelve-text-column format. One record per crawled link, so a book linked
twice appears twice, as a crawler would have fetched it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import extraction as X
from folio.operators import lookups as L
from folio.operators.html import parse_pages
from folio.operators.numbering import number_rows
from folio.session import materialize


def scrape(web_pages: DataFrame, fetches: DataFrame, translations: DataFrame,
           base_url: str = X.DEFAULT_BASE_URL, corrected: bool = False) -> DataFrame:
    """Raw records ``seq`` + twelve text fields for every crawled link.

    ``corrected`` routes looked-up ISBNs by length, keeps a non-French
    ISBN-10 as the default ISBN, and keeps only the first looked-up author.
    """
    # Listings are parsed once; the links feed both the pages to parse and the order.
    links = materialize(X.crawl_listing_links(web_pages, base_url), "links")
    # The page parse is the costly step, so only pages a link resolves to are parsed:
    # repeated fetches of one url (a hot page can be a large share of all fetches)
    # are skipped before Python sees them. Its result feeds five branches.
    targets = links.select("page_id").distinct()
    linked = X.book_pages(web_pages).join(targets, "page_id", "left_semi")
    parsed = materialize(parse_pages(linked.select("page_id", "html")), "parsed-pages")
    fields = X.extract_book_fields(parsed)
    isbns = X.extract_isbns(parsed, keep_default_10=corrected)
    volumes = L.volume_metadata(fetches)
    candidates = L.isbn_candidates(fetches)
    resolved = L.resolve_isbn(fields, isbns, candidates, volumes, translations,
                              route_by_length=corrected)
    authors = L.fill_author(fields, volumes, first_only=corrected)
    pages = L.fill_page_count(fields, volumes)
    subjects = L.fill_subjects(fields, X.extract_subjects(parsed), volumes)
    covers = X.attach_covers(parsed, fetches)
    record = (fields.select("page_id", "title", "rating", "pub_date", "publisher_name")
              .join(resolved.select("page_id", "isbn_10", "isbn_13"), "page_id", "left")
              .join(isbns.select("page_id", "isbn_default"), "page_id", "left")
              .join(authors.select("page_id", "author_name"), "page_id", "left")
              .join(pages, "page_id", "left")
              .join(subjects, "page_id", "left")
              .join(covers.select("page_id", "image"), "page_id", "left"))
    ordered = number_rows(links.select("listing_page_id", "position", "page_id"),
                          ["listing_page_id", "position"], "seq", start=0)
    return X.assemble_raw_records(ordered.join(record, "page_id").withColumn(
        "page_count", F.col("page_count").cast("string")))
