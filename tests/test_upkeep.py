"""Upkeep of the stored catalog, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from folio.catalog import SCHEMAS
from folio.operators import cleaning, extraction, upkeep
from folio.plans.ingest import IngestOptions, clean_fields
from tests.rows import raw_frame, stored_catalog


def _books(spark, *rows):
    """Books from (id, title, pages, rating, isbn_10, isbn_13, isbn_default)."""
    return spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3]), *r[4:], False, None)
                                  for r in rows], SCHEMAS["books"])


@pytest.fixture()
def catalog(spark):
    books = _books(spark, (1, "l'etranger", None, "4.2", "2070360024", "9782070360024", None),
                   (1, "l'etranger", None, "4.2", "2070360024", "9782070360024", None),
                   (2, "second", 90, "4.2", "2070360025", None, ""),
                   (3, "lonely", 5, None, "080442957X.0", None, None),
                   (4, "copy", 5, "1.0", None, "9782070360024", None))
    return stored_catalog(spark).with_tables(
        books=books,
        subjects=spark.createDataFrame([(1, "None"), (5, "Fiction"), (6, " fiçtion "), (7, None),
                                        (8, None)], SCHEMAS["subjects"]),
        book_subjects=spark.createDataFrame(
            [(1, 5), (1, 5), (1, 6), (1, 7), (2, 5), (2, 6), (3, 5), (4, 1), (99, 6), (2, 77)],
            SCHEMAS["book_subjects"]),
        authors=spark.createDataFrame([(1, "None"), (2, "Zoé"), (3, "Albert")], SCHEMAS["authors"]),
        book_authors=spark.createDataFrame([(1, 2), (1, 3), (2, 1)], SCHEMAS["book_authors"]),
        covers=spark.createDataFrame([(1, "aGVsbG8="), (2, "indisponible")], SCHEMAS["covers"]))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pairs_of_subjects_count_each_book_once(catalog):
    assert _rows(upkeep.subject_cooccurrence(catalog)) == [
        (5, 6, "Fiction", " fiçtion ", 2), (5, 7, "Fiction", None, 1), (6, 7, " fiçtion ", None, 1)]


def test_isbns_are_checked_and_shared_numbers_found(catalog):
    found = upkeep.verify_isbns(catalog).select("book_id", "valid", "invalid", "shared",
                                                "isbn_verified")
    assert _rows(found) == [(1, 1, 0, 1, False), (2, 0, 2, 0, False), (3, 1, 0, 0, True),
                            (4, 1, 0, 1, False)]


def test_members_that_differ_in_case_accents_and_blanks_merge(catalog):
    merges = upkeep.member_merges(catalog)
    assert _rows(merges) == [("subjects", 6, 5, 3)]
    merged = upkeep.merge_members(catalog, merges)
    assert _rows(merged.book_subjects) == [(1, 5), (1, 7), (2, 5), (2, 77), (3, 5), (4, 1), (99, 5)]
    assert merged.subjects.count() == 4
    assert upkeep.member_merges(merged).isEmpty()


def test_documents_hold_sorted_names_and_the_cover(catalog):
    rows = {r.book_id: r for r in upkeep.book_documents(catalog).collect()}
    assert len(rows) == 4
    assert (rows[1].authors, rows[1].subjects, rows[1].image) == (
        ["Albert", "Zoé"], [" fiçtion ", "Fiction"], "aGVsbG8=")
    assert (rows[2].authors, rows[2].publishers, rows[2].image) == ([], [], None)


def test_gaps_are_filled_from_the_newest_scrape_and_stored_values_stay(spark, catalog):
    cleaned = clean_fields(raw_frame(spark).drop("image", "subjects"), IngestOptions())
    rows = {r.book_id: r for r in upkeep.refresh_books(catalog, cleaned).collect()}
    assert (rows[1].page_count, rows[1].pub_year, rows[1].filled) == (320, 2001, 2)
    assert (rows[2].page_count, rows[2].isbn_13, rows[2].isbn_default) == (90, "9782070360024", "")
    assert (rows[3].page_count, rows[3].filled) == (5, 0)


def test_best_books_by_rating_then_number_of_ratings(spark, catalog):
    raw = spark.createDataFrame(
        [(1, "Second", "3.93 (1,204 ratings) (edition)"), (2, "SECOND", "4.0 (new) (9 notes)"),
         (3, "L'Étranger", "4.2 (31 ratings)"), (4, None, "1 (5)")],
        "seq long, title string, rating string")
    found = upkeep.top_rated_by_subject(catalog, raw).where("subject_id in (1, 5)")
    assert _rows(found.select("subject_id", "rank", "book_id", "rating_count")) == [
        (1, 1, 4, 0), (5, 1, 2, 1204), (5, 2, 1, 31)]


def test_subjects_without_translation_are_counted(spark):
    fragments = spark.createDataFrame([(1, 0, "'Été'"), (1, 1, " 'ete' "), (2, 0, "'Histoire'"),
                                       (2, 1, "indisponible"), (3, 0, "")],
                                      "seq long, pos int, fragment string")
    known = spark.createDataFrame([("histoire", "Histoire")],
                                  "source_text string, target_text string")
    assert _rows(cleaning.untranslated_subjects(fragments, known)) == [("ete", 2)]


def test_lost_urls_are_those_never_fetched_with_success(spark):
    at = [dt.datetime(2025, 1, 6, hour) for hour in range(4)]
    listing = '<a class="results" href="/a">A</a><a class="results" href="/b">B</a>'
    pages = spark.createDataFrame(
        [(1, "listing", "http://x/l", 200, listing, at[0]), (2, "book", "http://x/a", 500, "", at[1]),
         (3, "book", "http://x/a", 404, "", at[2]), (4, "listing", "http://x/m", 503, "", at[3])],
        "page_id long, kind string, url string, status int, html string, fetched_at timestamp")
    assert _rows(extraction.urls_to_refetch(pages, "http://x")) == [
        ("book", "http://x/a", 2, 404, at[2], 1), ("book", "http://x/b", 0, None, None, 1),
        ("listing", "http://x/m", 1, 503, at[3], 0)]
