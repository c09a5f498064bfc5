"""Catalog queries and integrity jobs on a small catalog built here (made-up books and names)."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from folio.catalog import SCHEMAS, Catalog
from folio.operators import integrity as I
from folio.operators import queries as Q


def catalog(spark):
    rows = {
        "books": [(1, "a", 100, None, None, None, None, False, 2001),
                  (2, "b", None, None, None, None, None, False, 2160),
                  (2, "b", None, None, None, None, None, False, 2160),  # a whole row stored twice
                  (3, "a", None, None, "2070360024.0", None, None, False, None),  # title repeated
                  (0, "zero", None, None, None, None, None, False, None)],
        "authors": [(1, "None"), (2, "Émile Zola"), (3, "emile zola"), (4, None)],
        "publishers": [(1, "None"), (2, "Gallimard ")],
        "subjects": [(1, "None"), (2, "roman"), (3, "")],
        "book_authors": [(1, 2), (2, 3), (3, 1), (9, 2)],  # 9 is an orphan book
        "book_publishers": [(1, 2), (2, 2)],
        "book_subjects": [(1, 2), (1, 2), (2, 3), (3, 77)],  # a repeated link, an orphan member
        "covers": [(1, base64.b64encode(b"img").decode()), (2, "indisponible"), (3, "!!")],
    }
    return Catalog(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS})


def test_name_match_ignores_case_and_accents(spark):
    got = Q.books_by_member(catalog(spark), "authors", name="EMILE ZOLA").collect()
    assert sorted(tuple(r) for r in got) == [(1, "a"), (2, "b"), (2, "b")]
    assert Q.books_by_member(catalog(spark), "authors", name="").count() == 4  # orphan link gives nothing
    assert Q.books_by_member(catalog(spark), "publishers", name="gallimard").count() == 0


def test_subject_listing_repeats_a_book_per_link(spark):
    got = [tuple(r) for r in Q.books_by_member(catalog(spark), "subjects").collect()]
    assert got == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]


def test_lists_are_ordered_by_id_and_limited(spark):
    assert [r.book_id for r in Q.list_books(catalog(spark), limit=2).collect()] == [0, 1]
    assert [r.book_id for r in Q.list_books(catalog(spark), book_id=0).collect()] == [0]
    assert [r.author_id for r in Q.list_members(catalog(spark), "authors").collect()] == [1, 2, 3, 4]


def test_covers_decode_and_skip_unknown_ids(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (42,)], "book_id long")
    got = {r.book_id: r for r in Q.covers_for_books(catalog(spark), ids).collect()}
    assert set(got) == {1, 2, 3}
    assert bytes(got[1].image_bytes) == b"img"
    assert got[2].image_bytes is None and got[3].image_bytes is None


def test_audits_find_planted_violations(spark):
    cat = catalog(spark)
    keys = {(r.table_name, r.rule) for r in I.check_keys(cat).collect()}
    assert ("books", "duplicate_key") in {(t, r) for t, r in keys} or any(
        t == "books" and "key" in r for t, r in keys)
    assert any(t == "books" and "title" in r for t, r in keys)
    domains = {(r.table_name, r.id) for r in I.check_domains(cat).collect()}
    assert ("books", 2) in domains
    orphans = {(r.bridge, r.side) for r in I.check_foreign_keys(cat).collect()}
    assert ("book_authors", "book") in orphans and ("book_subjects", "member") in orphans
    audit = I.catalog_audit(cat)
    assert audit.filter("passed").count() == 0


def test_delete_cascades_to_bridges_and_covers_but_not_members(spark):
    cat = catalog(spark)
    kept, counts = I.delete_books(cat, spark.createDataFrame([(2,)], "book_id long"))
    assert kept.books.filter("book_id = 2").count() == 0
    assert kept.covers.filter("book_id = 2").count() == 0
    assert kept.book_authors.filter("book_id = 2").count() == 0
    assert kept.authors.count() == cat.authors.count()
    removed = dict((r.table_name, r.removed) for r in counts.collect())
    assert removed["books"] == 2 and removed["covers"] == 1


def test_rekey_moves_bridges_and_covers(spark):
    cat = catalog(spark)
    mapping = spark.createDataFrame([(3, 1)], "book_id long, new_id long")
    moved = I.rekey_books(cat, mapping)
    assert moved.book_authors.filter("book_id = 3").count() == 0
    assert moved.covers.filter("book_id = 1").count() == 2
    assert any(r.rule for r in I.check_keys(moved).filter(F.col("table_name") == "covers").collect())


def test_member_changes_blocked_while_linked(spark):
    requests = spark.createDataFrame([("authors", 2), ("authors", 4), ("subjects", 3)],
                                     "dimension string, member_id long")
    got = {(r.dimension, r.member_id): r.blocked
           for r in I.check_member_changes(catalog(spark), requests).collect()}
    assert got == {("authors", 2): True, ("authors", 4): False, ("subjects", 3): True}


def test_duplicate_titles_and_author_stats_against_plain_python(spark):
    cat = catalog(spark).with_tables(books=catalog(spark).books.withColumn(
        "batch_id", F.col("book_id") * 10))
    books = [tuple(r) for r in cat.books.select("book_id", "title", "batch_id").collect()]
    by_title = {}
    for book_id, title, batch in books:
        by_title.setdefault(title, set()).add((book_id, batch))
    want = {(t, len({i for i, _ in v}), min(i for i, _ in v), max(i for i, _ in v),
             min(b for _, b in v), max(b for _, b in v))
            for t, v in by_title.items() if len({i for i, _ in v}) > 1}
    assert {tuple(r) for r in Q.duplicate_titles(cat).collect()} == want

    stored = {i: b for i, _, b in books}
    links = {tuple(r) for r in cat.book_authors.collect() if r.book_id in stored}
    subjects = [tuple(r) for r in cat.book_subjects.collect()]
    want = set()
    for author_id, name in cat.authors.collect():
        mine = {b for b, a in links if a == author_id}
        subj = {s for b, s in subjects if b in mine}
        batches = [stored[b] for b in mine]
        want.add((author_id, name, len(mine), len(subj),
                  min(batches) if batches else None, max(batches) if batches else None))
    assert {tuple(r) for r in Q.author_catalog_stats(cat).collect()} == want
