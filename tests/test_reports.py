"""Reports on raw batches and highest ids, with expected values written by hand (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from folio.catalog import init_catalog
from folio.operators import quality
from folio.operators.keys import max_ids

from .rows import MARK, NA, RAW_SCHEMA, stored_catalog

FULL = dict(title="a", rating="4", page_count="1", pub_date="2001", isbn_10="2", isbn_13=NA,
            isbn_default=None, subjects="[]", publisher_name="", author_name="None", image="x")


def row(seq, batch, **changes):
    now = dt.datetime(2025, 1, 6)
    values = FULL | changes
    order = ["title", "rating", "page_count", "pub_date", "isbn_10", "isbn_13", "isbn_default"]
    return (seq, batch, now, now, *(values[c] for c in order), MARK,
            *(values[c] for c in ["subjects", "publisher_name", "author_name", "image"]))


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_values_are_counted_with_sentinels_and_copies_once(spark):
    raw = frame(spark, [row(1, 1), row(1, 1), row(2, 1, title=None, isbn_13=None, image=NA),
                        row(3, 2, title="", rating=None)])
    counts = quality.column_counts(quality.present_flags(raw).dropDuplicates(["seq"]))
    assert sorted(map(tuple, counts.collect())) == [
        (1, 1, 2, 2, 2, 2, 1, 0, 2, 2, 2, 2), (2, 1, 0, 1, 1, 1, 1, 0, 1, 1, 1, 1)]


def test_missing_values_and_grades(spark):
    rows = [row(1, 1), row(2, 1, title=None, rating=NA), row(2, 1, title=None, rating=NA),
            row(3, 1, isbn_10=NA), row(4, 1, isbn_10=None, isbn_default="9")]
    found = quality.extraction_quality_report(frame(spark, rows)).first()
    assert tuple(found)[:12] == (1, 4, 1, 1, 0, 0, 0, 0, 0, 0, 1, 3)
    assert found.rate == pytest.approx(100 * 33 / 36) and found.grade == "good"
    # 9 fields of 100 rows; each grade begins at its limit, and an empty batch has none.
    totals = [(1, 100, 72), (2, 100, 73), (3, 100, 126), (4, 100, 127), (5, 100, 198), (6, 100, 199),
              (7, 0, 0)]
    report = spark.createDataFrame(totals, "batch_id long, rows long, missing_total long")
    graded = {r.batch_id: (r.rate, r.grade) for r in quality.completeness(report).collect()}
    assert [graded[i][1] for i in range(1, 8)] == ["excellent", "good", "good", "weak", "weak",
                                                   "poor", None]
    assert graded[1][0] == 92 and graded[7][0] is None


def test_novelty_of_a_batch(spark):
    raw = spark.createDataFrame([(1,), (1,), (2,)], "batch_id long")
    fresh = spark.createDataFrame([(1, 1)], "batch_id long, new_books long")
    found = quality.batch_novelty(raw, fresh).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, False), (2, 1, 0, True)]


def test_highest_ids(spark):
    assert dict(max_ids(stored_catalog(spark)).collect()) == {
        "books": 40, "authors": 8, "publishers": 3, "subjects": 6}
    assert dict(max_ids(init_catalog(spark)).collect()) == {
        "books": 0, "authors": 1, "publishers": 1, "subjects": 1}


def test_a_field_that_breaks_raises_an_alarm(spark):
    rows = []
    for batch in range(0, 60, 2):  # every other hour
        for k in range(10):
            broken = batch == 50 and k < 4 or batch == 52
            rows.append(row(10 * batch + k, batch, author_name=NA if broken or k == 0 else "x",
                            rating=None if batch < 40 else "4"))  # never a surprise
    found = [tuple(r) for r in quality.quality_alarms(frame(spark, rows)).collect()]
    assert [r[:2] for r in sorted(found)] == [(50, "author"), (52, "author")]
    assert sorted(found)[0][2:] == pytest.approx((0.4, 0.1, 0.3))
    # Too few hours before, or none within a week.
    assert quality.quality_alarms(frame(spark, rows).where("batch_id in (48, 50)")).count() == 0
