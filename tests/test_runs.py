"""Consecutive runs with rejected batches, the hourly refresh, and other scripts (made-up rows)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from folio.catalog import SCHEMAS, Catalog, conform
from folio.functions.text import LATIN_LETTERS, transliterate
from folio.operators.upkeep import books_with_names
from folio.plans.backfill import hourly_refresh, ingest_runs
from folio.plans.ingest import IngestOptions, ingest
from folio.sources.store import layered_catalog, read_appended

from .rows import NA, RAW_SCHEMA, _row, raw_frame, stored_catalog, translations

TOO_LONG = ("20703600245", None, None)  # eleven characters, against the rule for ISBN-10


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_a_rejected_batch_leaves_no_trace(spark, scratch):
    raw = raw_frame(spark).union(frame(spark, [
        # Batch 11 is rejected, so "second" is new in batch 12, and "late" in batch 14.
        _row(20, 11, "Faulty", isbns=TOO_LONG), _row(21, 11, "Late", author="New Author"),
        _row(22, 13, "Faulty", isbns=TOO_LONG), _row(23, 13, "Other"),
        _row(24, 14, "Late", author="Zoé Zèbre"), _row(25, 14, "Faulty"),
        # Known by now: its long ISBN is never loaded, so the batch stands.
        _row(26, 15, "Faulty", isbns=TOO_LONG), _row(27, 16, None)]))
    base, tr = stored_catalog(spark), translations(spark)
    _, log = ingest_runs(raw, base, tr, scratch)
    expected = sorted(map(tuple, log.collect()))
    assert [r[:4] for r in expected] == [
        (10, False, 6, 2), (11, True, 6, 0), (12, False, 3, 3), (13, True, 2, 0), (14, False, 2, 2),
        (15, False, 1, 0), (16, False, 1, 0)]
    # As if the rejected batches had never come; many batches equal single ones (see test_ingest).
    delta = ingest(raw.where("batch_id not in (11, 13)"), base, tr)
    for table in SCHEMAS:
        cols = [f.name for f in SCHEMAS[table].fields]
        found = read_appended(spark, scratch, table).select(*cols).collect()
        assert (sorted(map(tuple, found), key=str)
                == sorted(map(tuple, getattr(delta, table).select(*cols).collect()), key=str)), table
    again, same = ingest_runs(raw, base, tr, scratch)
    assert again is None and sorted(map(tuple, same.collect())) == expected


def test_hourly_refreshes_continue_from_each_other(spark, scratch):
    raw, base, tr = raw_frame(spark), stored_catalog(spark), translations(spark)
    folders = [os.path.join(scratch, name) for name in ("catalog", "archive", "staged")]
    reports = [hourly_refresh(spark, raw.where(F.col("batch_id") == batch), base, tr, *folders).first()
               for batch in (10, 11, 11)]
    assert [(r.batch_id, r.new_books, r.audit_passed, r.loaded) for r in reports] == [
        (10, 2, True, True), (11, 2, True, True), (11, 2, True, True)]
    titles = [r.title for r in layered_catalog(spark, base, folders[0]).books.collect()]
    assert sorted(titles) == ["l'etranger", "nouveau livre", "second", "stored title", "troisieme"]
    archived = spark.read.parquet(os.path.join(folders[1], "raw")).groupBy("batch_id").count()
    assert sorted(map(tuple, archived.collect())) == [(10, 6), (11, 4)]


def test_titles_in_two_scripts_are_one_book_and_empty_subjects_go(spark):
    letters = frame(spark, [_row(1, 1, "Θέατρο Йогурт Ёлка ж")]).select(
        transliterate(F.col("title"), LATIN_LETTERS)).first()[0]
    assert letters == "Theatro Iogurt Elka ж"
    raw = frame(spark, [
        _row(1, 20, "ТЕАТР", author="Лев", publisher=NA, subjects="['Роман', '東京', '!']"),
        _row(2, 21, "Teatr", author="Lev"), _row(3, 21, "Αλβα", author="Lev", subjects="['東京']"),
        _row(4, 21, "б" * 300, author=NA)])
    options = IngestOptions(letters=LATIN_LETTERS, drop_empty_subjects=True)
    base = stored_catalog(spark)
    delta = ingest(raw, base, translations(spark), options)
    both = Catalog(**{t: conform(getattr(base, t), t).unionByName(conform(getattr(delta, t), t))
                      for t in SCHEMAS})
    found = {r.title: tuple(r)[2:] for r in books_with_names(both).collect()}
    assert found == {"stored title": ("Known Author", "Gallimard ", ["fiction"]),
                     "teatr": ("Lev", "None", ["roman"]), "alba": ("Lev", "Gallimard ", []),
                     "b" * 255: ("None", "Gallimard ", ["roman"])}
    assert delta.subjects.where("subject_name = ''").isEmpty()
    plain = ingest(raw, base, translations(spark))
    assert not plain.subjects.where("subject_name = ''").isEmpty() and plain.books.count() == 4
