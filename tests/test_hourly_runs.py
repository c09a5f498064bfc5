"""Consecutive ingestions into one location continue from each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.sources.store import read_appended
from folio.sources.tables import read_table

from .conftest import data_dir


def test_second_batch_continues_from_the_first(spark, scratch):
    root, location = data_dir("sf0.001"), scratch + "/catalog"
    busy = (read_table(spark, root, "raw_books").groupBy("batch_id").count()
            .orderBy(F.desc("count"), "batch_id").limit(2).collect())
    first, second = sorted(r.batch_id for r in busy)
    one = {r.title: r.book_id for r in jobs.ingest_batch(spark, root, first, location).collect()}
    two = {r.title: r.book_id for r in jobs.ingest_batch(spark, root, second, location).collect()}
    assert one and two
    assert not set(one) & set(two) and min(two.values()) > max(one.values())
    again = {r.title: r.book_id for r in jobs.ingest_batch(spark, root, second, location).collect()}
    assert again == two
    stored = read_appended(spark, location, "books")
    assert stored.count() == stored.select("book_id").distinct().count() == len(one) + len(two)


def test_a_batch_that_fails_its_audit_is_reported(spark, scratch, monkeypatch):
    problem = spark.createDataFrame([("books", "repeated_key")], "table_name string, rule string")
    monkeypatch.setattr("folio.operators.integrity.audit_delta", lambda *_: problem)
    location = scratch + "/catalog"
    with pytest.raises(ValueError, match="books: repeated_key"):
        jobs.ingest_batch(spark, data_dir("sf0.001"), None, location)
    assert read_appended(spark, location, "books").count() == 0
