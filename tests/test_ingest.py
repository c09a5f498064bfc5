"""Ingestion: many batches at once equal the batches one after another; ids are repeatable."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.catalog import SCHEMAS, Catalog, conform, init_catalog
from folio.plans.ingest import CORRECTED, ingest

from .rows import raw_frame, stored_catalog, translations

TABLES = list(SCHEMAS)


def table_rows(delta, table):
    cols = [f.name for f in SCHEMAS[table].fields]
    extra = ["author_id", "publisher_id"] if table == "books" else []
    return sorted(tuple(r) for r in getattr(delta, table).select(*cols, *extra).collect())


def one_after_another(spark, raw, catalog, tr, options=None):
    """Ingest each batch against the catalog the earlier batches left (the plain loop)."""
    out = {t: [] for t in TABLES}
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    for b in batches:
        kwargs = {} if options is None else {"options": options}
        delta = ingest(raw.filter(F.col("batch_id") == b), catalog, tr, **kwargs)
        for t in TABLES:
            out[t] += table_rows(delta, t)
        catalog = Catalog(**{t: conform(getattr(catalog, t), t).unionByName(
            conform(getattr(delta, t), t)) for t in TABLES})
    return {t: sorted(v) for t, v in out.items()}


def test_many_batches_equal_one_after_another(spark):
    raw, tr = raw_frame(spark), translations(spark)
    for base in (stored_catalog(spark), init_catalog(spark)):
        together = ingest(raw, base, tr)
        loop = one_after_another(spark, raw, base, tr)
        for t in TABLES:
            assert table_rows(together, t) == loop[t], t


def test_corrected_options_also_compose(spark):
    raw, tr, base = raw_frame(spark), translations(spark), stored_catalog(spark)
    together = ingest(raw, base, tr, CORRECTED)
    loop = one_after_another(spark, raw, base, tr, CORRECTED)
    for t in TABLES:
        assert table_rows(together, t) == loop[t], t


def test_ids_follow_the_stored_maximum_with_gaps(spark):
    delta = ingest(raw_frame(spark), stored_catalog(spark), translations(spark))
    books = {r.title: r for r in delta.books.collect()}
    # batch 10 numbers l'etranger 41, stored title 42 (dropped as known), nouveau livre 43
    assert books["l'etranger"].book_id == 41
    assert "stored title" not in books
    assert books["nouveau livre"].book_id == 43
    assert books["nouveau livre"].author_id == 1 and books["nouveau livre"].publisher_id == 1
    assert books["nouveau livre"].page_count == 3 and books["nouveau livre"].pub_year is None
    # batch 11: l'etranger is known by then but still takes id 44; then second 45, troisieme 46
    assert books["second"].book_id == 45 and books["troisieme"].book_id == 46
    assert books["l'etranger"].author_id == 8  # stored author keeps its id
    assert books["troisieme"].author_id == books["quatrieme"].author_id == 9  # first new author
    assert books["  padded  "].author_id == 8  # the author is trimmed, the title is not
    assert len(books) == 6


def test_replay_changes_nothing_and_partitioning_does_not_matter(spark):
    raw, tr, base = raw_frame(spark), translations(spark), stored_catalog(spark)
    first = ingest(raw, base, tr)
    again = ingest(raw.repartition(7, "seq").unionByName(raw), base, tr)
    for t in TABLES:
        assert table_rows(first, t) == table_rows(again, t), t


def test_untitled_rows_are_quarantined(spark):
    delta = ingest(raw_frame(spark), stored_catalog(spark), translations(spark))
    assert sorted(tuple(r) for r in delta.quarantine.select("seq", "reason").collect()) == [
        (3, "null"), (9, "empty")]


def test_subject_links_and_members(spark):
    delta = ingest(raw_frame(spark), stored_catalog(spark), translations(spark))
    members = delta.subjects.select("batch_id", "subject_name", "subject_id").collect()
    names = {r.subject_name: r.subject_id for r in members}
    # new names are numbered after the stored maximum, batch by batch, in code-point order
    in_order = sorted(members, key=lambda r: (r.batch_id, r.subject_name))
    assert [r.subject_id for r in in_order] == list(range(7, 7 + len(members)))
    assert "criminalite" in names and "guerre mondiale" in names
    assert "fiction" not in names and "indisponible" not in names  # stored members keep their ids
    corrected = ingest(raw_frame(spark), stored_catalog(spark), translations(spark), CORRECTED)
    books = dict(corrected.books.select("title", "book_id").collect())
    links = {r.subject_id for r in corrected.book_subjects.filter(
        F.col("book_id") == books["quatrieme"]).collect()}
    assert 1 in links  # the sentinel subject links to the unknown member


def test_stage_writes_audited_deltas_and_nothing_when_empty(spark, scratch):
    import os

    from folio.plans.ingest import ingest_and_stage
    from folio.sources.store import LOAD_ORDER, path_exists, read_appended

    raw, tr, base = raw_frame(spark), translations(spark), stored_catalog(spark)
    delta, problems = ingest_and_stage(raw, base, tr, os.path.join(scratch, "ok"))
    assert problems.count() == 0
    for t in LOAD_ORDER:
        assert read_appended(spark, os.path.join(scratch, "ok"), t).count() == getattr(delta, t).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "ok", "quarantine"))
    assert sorted(r.seq for r in quarantined.collect()) == [3, 9]

    # every title already stored: no new book, nothing written
    known = raw.filter(F.col("seq") == 5)
    empty, _ = ingest_and_stage(known, base, tr, os.path.join(scratch, "empty"))
    assert empty.books.count() == 0
    assert not path_exists(spark, os.path.join(scratch, "empty"))

    # an ISBN-10 text of eleven characters breaks a domain rule: nothing written
    from .rows import RAW_SCHEMA, _row
    bad = spark.createDataFrame([_row(50, 20, "Trop long", isbns=("20703600245", None, None))],
                                RAW_SCHEMA)
    _, failed = ingest_and_stage(bad, base, tr, os.path.join(scratch, "bad"))
    assert failed.count() > 0
    assert not path_exists(spark, os.path.join(scratch, "bad"))


def test_an_upper_case_sentinel_is_a_title_and_no_isbn_is_lost(spark):
    """Made-up rows: a book titled INDISPONIBLE, and ten-character values in the ISBN-13 column."""
    from .rows import NA, RAW_SCHEMA, _row
    short = "2070360024"
    rows = [_row(1, 20, "INDISPONIBLE"), _row(2, 20, "a", isbns=(NA, short, NA)),
            _row(3, 20, "b", isbns=("2070000001", short, NA)),
            _row(4, 20, "c", isbns=("2070000001", short, "x"), subjects=str([f"s{c}" for c in
                                                                          "abcdefghijklm"]))]
    delta = ingest(spark.createDataFrame(rows, RAW_SCHEMA), stored_catalog(spark),
                   translations(spark), CORRECTED)
    books = {r.title: r for r in delta.books.collect()}
    assert set(books) == {"indisponible", "a", "b", "c"}
    found = {t: (r.isbn_10, r.isbn_13, r.isbn_default) for t, r in books.items()}
    assert found["a"] == (short, None, None)
    assert found["b"] == ("2070000001", None, short)
    assert found["c"] == ("2070000001", short, "x")
    assert delta.book_subjects.where(f"book_id = {books['c'].book_id}").count() == 13


def test_subjects_are_spelled_once(spark, capsys):
    delta = ingest(raw_frame(spark), stored_catalog(spark), translations(spark))
    for table in (delta.subjects, delta.book_subjects):
        table.explain()
    assert "Generate" not in capsys.readouterr().out
