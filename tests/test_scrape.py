"""From fetched pages to a raw batch, with every fallback. Pages, books and answers are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

from folio.operators import extraction as X
from folio.operators import lookups as L
from folio.plans.scrape import scrape
from folio.sources.store import export_cover_documents

T0 = dt.datetime(2025, 1, 6)
PAGES = "page_id long, kind string, url string, status int, html string, fetched_at timestamp"
FETCHES = ("fetch_id long, service string, query string, max_results int, status int, "
           "body string, content binary, fetched_at timestamp")

LISTING = """<a class="results" href="/b/full">1</a><a class="results" href="/b/gaps">2</a>
<a class="results" href="/b/lost">3</a><a class="results" href="/b/full">4</a>"""
FULL = """<h1 itemprop="name">Livre entier</h1><span itemprop="ratingValue">4.2 (31 ratings)</span>
<a itemprop="author">Jean Exemple</a><span itemprop="datePublished">1999</span>
<a itemprop="publisher">Maison</a><span itemprop="numberOfPages">320</span>
<dd itemprop="isbn">2070360024</dd>
<a data-ol-link-track="BookOverview|SubjectClick">Fiction</a>
<div class="illustration edition-cover"><img src="//covers.example.org/1.jpg"></div>"""
GAPS = '<h1 itemprop="name">Livre troué</h1><a itemprop="author"></a>'


def test_scrape_fills_gaps_from_lookups_and_keeps_repeated_links(spark):
    pages = spark.createDataFrame([
        (1, "listing", "https://example.org/list", 200, LISTING, T0),
        (2, "book", "https://example.org/b/full", 200, FULL, T0),
        (3, "book", "https://example.org/b/gaps", 200, GAPS, T0),
        (4, "book", "https://example.org/b/lost", 500, None, T0)], PAGES)
    found = json.dumps({"items": [{"volumeInfo": {
        "pageCount": 210, "authors": ["B", "C"], "categories": ["Histoire"],
        "industryIdentifiers": [{"type": "ISBN_13", "identifier": "9782070360024"}]}}]})
    fetches = spark.createDataFrame([
        (1, "volumes", "intitle:Livre troué", 15, 200, found, None, T0),
        (2, "cover", X.COVER_SCHEME + "//covers.example.org/1.jpg", None, 200, None,
         bytearray(b"hello"), T0)], FETCHES)
    translations = spark.createDataFrame([], "source_text string, target_text string")
    rows = scrape(pages, fetches, translations, "https://example.org").orderBy("seq").collect()
    got = [(r.seq, r.title, r.author_name, r.page_count, r.isbn_10, r.isbn_13, r.subjects,
            r.publisher_name, r.image) for r in rows]
    full = ("Livre entier", "Jean Exemple", "320", "2070360024", "indisponible", "['Fiction']",
            "Maison", "aGVsbG8=")
    assert [g[1:] for g in got] == [
        full,
        ("Livre troué", "['B', 'C']", "210", "indisponible", "9782070360024", "['Histoire']",
         "indisponible", "indisponible"),
        full]
    assert [g[0] for g in got] == [0, 1, 2]


def test_subjects_come_from_the_page_then_from_the_lookup(spark):
    fields = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "page_id long, title string")
    subjects = spark.createDataFrame([(1, ["Fiction"]), (2, []), (3, [])],
                                     "page_id long, subjects array<string>")
    body = json.dumps({"items": [{"volumeInfo": {"categories": ["Histoire", "Art"]}}]})
    volumes = L.volume_metadata(spark.createDataFrame(
        [(i, "volumes", f"intitle:{t}", 15, 200, body, None, T0) for i, t in ((1, "A"), (2, "B"))],
        FETCHES))
    got = {r.page_id: r.subjects for r in L.fill_subjects(fields, subjects, volumes).collect()}
    assert got[1] == ["Fiction"] and got[2][0] == "Histoire" and got[3] is None


def test_pages_are_ordered_by_their_first_link(spark):
    links = spark.createDataFrame([(2, 0, 7), (1, 1, 8), (1, 0, 9), (1, 2, 7)],
                                  "listing_page_id long, position int, page_id long")
    assert dict(map(tuple, X.crawl_order(links).collect())) == {9: 0, 8: 1, 7: 2}


def test_covers_are_exported_as_documents(spark, scratch):
    covers = spark.createDataFrame([(1, "aGVsbG8="), (2, "indisponible"), (3, None)],
                                   "book_id long, image string")
    back = export_cover_documents(covers, os.path.join(scratch, "covers"))
    assert sorted(map(tuple, back.collect())) == [
        (1, "aGVsbG8="), (2, "indisponible"), (3, None)]
