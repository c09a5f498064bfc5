"""Page parsing and extraction on small pages written here (made-up books and urls)."""

from __future__ import annotations

import base64
import datetime as dt

from pyspark.sql import functions as F

from folio.operators import extraction as X
from folio.operators.html import parse_page, parse_pages

BOOK = """<html><body>
<h1 itemprop="name">Le <i>Petit</i> Prince &amp; moi </h1>
<h1 itemprop="name">Second heading</h1>
<span itemprop="ratingValue">4.2 (31 ratings)</span>
<a itemprop="author" href="/a/1"></a>
<span itemprop="datePublished">12 juin 2001</span>
<dl><dd itemprop="isbn">2-07-036002-4</dd><dd itemprop="isbn"> 978-2-07-036002-4 </dd>
<dd itemprop="isbn">9780140274004</dd><dd itemprop="isbn">2070999999</dd></dl>
<a data-ol-link-track="BookOverview|SubjectClick" href="/s/1">Fiction</a>
<a data-ol-link-track="BookOverview|SubjectClick" href="/s/2">Guerre mondiale, 1939-1945</a>
<div class="illustration edition-cover"><img src="//covers.example.org/b/1.jpg"><img src="//x/2.jpg"></div>
</body></html>"""


def test_first_match_text_with_descendants_and_entities():
    got = parse_page(BOOK)
    assert got["title"] == "Le Petit Prince & moi "
    assert got["rating"] == "4.2 (31 ratings)"
    assert got["pub_date"] == "12 juin 2001"


def test_absent_and_empty_elements_differ():
    got = parse_page(BOOK)
    assert got["author_name"] == ""  # present but empty
    assert got["publisher_name"] is None  # absent
    assert got["page_count"] is None


def test_all_matches_in_page_order():
    got = parse_page(BOOK)
    assert got["subjects"] == ["Fiction", "Guerre mondiale, 1939-1945"]
    assert got["isbns"] == ["2-07-036002-4", " 978-2-07-036002-4 ", "9780140274004", "2070999999"]
    assert got["cover_src"] == "//covers.example.org/b/1.jpg"


def test_bad_pages_do_not_fail():
    assert parse_page(None)["title"] is None
    assert parse_page("")["subjects"] in (None, [])
    truncated = parse_page('<h1 itemprop="name">Cut sho')
    assert truncated["rating"] is None


def test_isbns_pick_the_last_of_each_kind(spark):
    pages = spark.createDataFrame([(1, BOOK)], "page_id long, html string")
    row = X.extract_isbns(parse_pages(pages)).first()
    assert row.isbn_10 == "2070999999"
    assert row.isbn_13 == "9782070360024"
    assert row.isbn_default == "9780140274004"


def test_listing_links_pair_with_latest_fetched_page(spark):
    t0 = dt.datetime(2025, 1, 6)
    listing = '<a class="results" href="/b/1">x</a><a class="results" href="/b/2">y</a>' \
              '<a class="results" href="/b/1">again</a><a class="other" href="/b/3">z</a>'
    base = X.DEFAULT_BASE_URL
    pages = spark.createDataFrame([
        (1, "listing", base + "/l?page=1", 200, listing, t0),
        (2, "book", base + "/b/1", 200, BOOK, t0),
        (3, "book", base + "/b/1", 200, BOOK, t0 + dt.timedelta(hours=1)),
        (4, "book", base + "/b/2", 500, "", t0),
    ], "page_id long, kind string, url string, status int, html string, fetched_at timestamp")
    got = sorted(tuple(r) for r in X.crawl_listing_links(pages).collect())
    assert got == [(1, 1, base + "/b/1", 3), (1, 3, base + "/b/1", 3)]


def test_covers_are_base64_of_the_latest_download(spark):
    t0 = dt.datetime(2025, 1, 6)
    pages = spark.createDataFrame([(1, BOOK), (2, "<p>no cover</p>")], "page_id long, html string")
    content = bytes(range(256)) * 2
    fetches = spark.createDataFrame([
        (1, "cover", "https://covers.example.org/b/1.jpg", None, 200, None, b"old", t0),
        (2, "cover", "https://covers.example.org/b/1.jpg", None, 200, None, content,
         t0 + dt.timedelta(hours=1)),
    ], "fetch_id long, service string, query string, max_results int, status int, body string, "
       "content binary, fetched_at timestamp")
    got = {r.page_id: r for r in X.attach_covers(parse_pages(pages), fetches).collect()}
    assert got[1].image == base64.b64encode(content).decode()
    assert got[1].cover_url == "https://covers.example.org/b/1.jpg"
    assert got[2].image is None and got[2].cover_url is None


def test_raw_records_use_sentinels_and_list_text(spark):
    fields = spark.createDataFrame(
        [(0, "Titre", None, ["A", "B's"], "2"), (1, None, "3.5", None, None)],
        "seq long, title string, rating string, subjects array<string>, page_count string")
    for name in X.RAW_FIELDS:
        if name not in fields.columns and name != "isbn_verified":
            fields = fields.withColumn(name, F.lit(None).cast("string"))
    rows = {r.seq: r for r in X.assemble_raw_records(fields).collect()}
    assert rows[0].subjects == "['A', \"B's\"]" and rows[0].rating == "indisponible"
    assert rows[1].title == "indisponible" and rows[1].subjects == "indisponible"
    assert rows[0].isbn_verified == "ISBN pas encore vérifié"
