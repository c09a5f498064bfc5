"""Lookup responses and fallbacks, on fetches written here (made-up titles, ISBNs and bodies)."""

from __future__ import annotations

import datetime as dt
import json

from folio.operators import lookups as L

FETCH_SCHEMA = ("fetch_id long, service string, query string, max_results int, status int, "
                "body string, content binary, fetched_at timestamp")
T0 = dt.datetime(2025, 1, 6)


def fetch(fid, service, query, body, status=200, max_results=None, hours=0):
    return (fid, service, query, max_results, status, body, None, T0 + dt.timedelta(hours=hours))


def volumes(*items):
    return json.dumps({"items": [{"volumeInfo": v} for v in items]})


def test_isbn_candidates_first_french_of_latest_answer(spark):
    rows = [
        fetch(1, "isbn", "Le+Livre", "<r><isbn>9780000000001</isbn></r>", hours=0),
        fetch(2, "isbn", "Le+Livre",
              "<r><w><isbn>978-0-00-000000-2</isbn></w><isbn>978 2 07 036002 4</isbn>"
              "<isbn>2070360024</isbn></r>", hours=1),
        fetch(3, "isbn", "Broken", "<r><isbn>9782", hours=0),
        fetch(4, "isbn", "Failed", "<r><isbn>9782070360024</isbn></r>", status=503),
    ]
    got = dict(L.isbn_candidates(spark.createDataFrame(rows, FETCH_SCHEMA)).collect())
    assert got == {"Le+Livre": "9782070360024", "Broken": None, "Failed": None}


def test_volume_metadata_takes_values_independently(spark):
    body = volumes(
        {"title": "First", "pageCount": "3", "authors": ["A"], "industryIdentifiers": [
            {"type": "ISBN_13", "identifier": "9782070360024"}]},
        {"title": "Second", "pageCount": "250", "authors": [], "categories": ["Fiction"]},
        {"pageCount": "180", "industryIdentifiers": [{"type": "ISBN_10", "identifier": "2070360024"},
                                                     {"type": "ISBN_13", "identifier": "9780140274004"}]},
        {"pageCount": "999", "authors": ["Late"]})
    rows = [fetch(1, "volumes", "intitle:X", body, max_results=3),
            fetch(2, "volumes", "intitle:Y", json.dumps({"kind": "none"}), max_results=15),
            fetch(3, "volumes", "intitle:Z", '{"items": [', max_results=15)]
    got = {r.query: r for r in L.volume_metadata(spark.createDataFrame(rows, FETCH_SCHEMA)).collect()}
    x = got["intitle:X"]
    assert (x.title, x.page_count, x.isbn, x.authors, x.categories) == (
        "First", 180, "2070360024", ["A"], ["Fiction"])
    for q in ("intitle:Y", "intitle:Z"):
        r = got[q]
        assert (r.title, r.page_count, r.isbn, r.authors, r.categories) == (None,) * 5


def test_fallbacks_in_order(spark):
    fields = spark.createDataFrame(
        [(1, "Sur la page", "", "320"), (2, "Cherche", None, "3"), (3, "Rien", "", "beaucoup"),
         (4, "Englisch", "", None)],
        "page_id long, title string, author_name string, page_count string")
    isbns = spark.createDataFrame([(1, "2070360024", None), (2, None, None), (3, None, None),
                                   (4, None, None)], "page_id long, isbn_10 string, isbn_13 string")
    fetches = spark.createDataFrame([
        fetch(1, "isbn", "Cherche", "<r><isbn>2-07-036002-4</isbn></r>"),
        fetch(2, "volumes", "intitle:Rien", volumes({"pageCount": "210", "authors": ["B", "C"],
                                                     "industryIdentifiers": [
                                                         {"identifier": "2070999999"}]}),
              max_results=15),
        fetch(3, "volumes", "intitle:Anglais", volumes({"industryIdentifiers": [
            {"identifier": "9782000000001"}]}), max_results=3),
    ], FETCH_SCHEMA)
    translations = spark.createDataFrame([("Englisch", "Anglais")], "source_text string, target_text string")
    cands, vols = L.isbn_candidates(fetches), L.volume_metadata(fetches)
    got = {r.page_id: r for r in L.resolve_isbn(fields, isbns, cands, vols, translations).collect()}
    assert (got[1].source, got[1].isbn_10) == ("page", "2070360024")
    assert (got[2].source, got[2].isbn_10, got[2].isbn_13) == ("isbn_service", "2070360024", None)
    assert (got[3].source, got[3].isbn_13) == ("volumes", "2070999999")  # always ISBN-13 by default
    assert (got[4].source, got[4].isbn_13) == ("volumes_translated", "9782000000001")
    routed = {r.page_id: r for r in L.resolve_isbn(fields, isbns, cands, vols, translations,
                                                   route_by_length=True).collect()}
    assert (routed[3].isbn_10, routed[3].isbn_13) == ("2070999999", None)

    authors = {r.page_id: r.author_name for r in L.fill_author(fields, vols).collect()}
    assert authors == {1: None, 2: None, 3: "['B', 'C']", 4: None}
    first = {r.page_id: r.author_name for r in L.fill_author(fields, vols, first_only=True).collect()}
    assert first[3] == "B"
    pages = {r.page_id: r.page_count for r in L.fill_page_count(fields, vols).collect()}
    assert pages == {1: 320, 2: None, 3: 210, 4: None}


def test_pending_lookups_skip_answered_queries(spark):
    fields = spark.createDataFrame([(1, "Deja fait"), (2, "A faire")], "page_id long, title string")
    isbns = spark.createDataFrame([(1, None, None), (2, None, None)],
                                  "page_id long, isbn_10 string, isbn_13 string")
    fetches = spark.createDataFrame([
        fetch(1, "isbn", "Deja+fait", "<r/>"),
        fetch(2, "volumes", "intitle:Deja fait", "{}", max_results=15),
        fetch(3, "volumes", "intitle:A faire", "{}", max_results=15, status=500),
    ], FETCH_SCHEMA)
    got = sorted(tuple(r) for r in L.pending_lookups(fields, isbns, fetches).collect())
    assert got == [("isbn", "A+faire", None), ("volumes", "intitle:A faire", 15)]
