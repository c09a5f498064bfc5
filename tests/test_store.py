"""Files and the stored catalog: CSV round trips, loads, appends and archives.

Rows are made up for the tests; the raw rows include commas, quotes, line
breaks, blanks at both ends, '' and NULL.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from folio.catalog import SCHEMAS, Catalog, conform
from folio.plans.ingest import ingest
from folio.sources.csv_files import (RAW_HEADER, read_raw_batch, read_staged_tables,
                                     write_raw_batch, write_staged_tables)
from folio.sources.store import (LOAD_ORDER, append_delta, archive_batches, layered_catalog,
                                 read_appended, recorded_loads, write_load, write_tables)

from .rows import raw_frame, stored_catalog, translations

NASTY = ["plain", "a, b", 'say "hi"', "two\nlines", "  padded  ", "", None, "é œ 東京", "\"\"", "x\r\ny"]


def raw_text_rows(n=40):
    rows = []
    for i in range(n):
        values = [NASTY[(i + k) % len(NASTY)] for k in range(len(RAW_HEADER))]
        rows.append((i * 3 + 7, *values))
    return rows


def test_raw_csv_round_trip_loses_nothing(spark, scratch):
    schema = "seq long, " + ", ".join(f"{c} string" for c in RAW_HEADER)
    raw = spark.createDataFrame(raw_text_rows(), schema).repartition(5)
    for single in (False, True):
        path = os.path.join(scratch, f"raw-{single}")
        write_raw_batch(raw, path, single_file=single)
        back = read_raw_batch(spark, path).orderBy("seq").collect()
        want = sorted(raw_text_rows())
        assert [r.seq for r in back] == list(range(len(want)))
        assert [tuple(r)[1:] for r in back] == [w[1:] for w in want]


def test_staged_tables_round_trip_with_types(spark, scratch):
    catalog = stored_catalog(spark)
    write_staged_tables(catalog, scratch)
    back = read_staged_tables(spark, scratch)
    for table in SCHEMAS:
        got = getattr(back, table)
        assert got.schema == SCHEMAS[table], table
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, getattr(catalog, table).collect()))


def test_replayed_load_leaves_one_copy(spark, scratch):
    raw, tr, base = raw_frame(spark), translations(spark), stored_catalog(spark)
    delta = ingest(raw, base, tr)
    write_load(delta, scratch, load_id=10)
    write_load(delta, scratch, load_id=10)
    for table in LOAD_ORDER:
        assert read_appended(spark, scratch, table).count() == getattr(delta, table).count(), table
    before_11 = layered_catalog(spark, base, scratch, before_batch=11)
    assert before_11.books.filter(F.col("book_id") > 40).count() == \
        delta.books.filter(F.col("batch_id") < 11).count()


def test_appending_a_delta_twice_equals_once(spark, scratch):
    base = stored_catalog(spark)
    delta = ingest(raw_frame(spark), base, translations(spark))
    # a delta that also repeats stored rows: those keys are reported, never added
    mixed = Catalog(**{t: conform(getattr(delta, t), t).unionByName(conform(getattr(base, t), t))
                       for t in LOAD_ORDER})
    first = {tuple(r) for r in append_delta(spark, base, scratch, mixed, load_id=10).collect()}
    second = {tuple(r) for r in append_delta(spark, base, scratch, mixed, load_id=10).collect()}
    assert all(r[3] == 0 for r in second)
    assert {r[:3] for r in first} == {r[:3] for r in second}
    added = {(r[0], r[1], r[2]) for r in first if r[3] == 1}
    assert ("books", 40, None) not in added
    assert sum(1 for r in first if r[0] == "books" and r[3] == 1) == delta.books.count()
    stored = layered_catalog(spark, base, scratch)
    assert stored.books.count() == base.books.count() + delta.books.count()


def test_a_load_is_visible_once_it_is_whole(spark, scratch):
    base = stored_catalog(spark)
    delta = base.with_tables(authors=base.authors.where("author_id > 7"))
    write_load(base, scratch, load_id=1)
    write_tables(delta, scratch, 10, LOAD_ORDER[:3])  # stopped on the way

    def rows(**version):
        return {t: read_appended(spark, scratch, t, **version).count() for t in LOAD_ORDER}

    first = {t: getattr(base, t).count() for t in LOAD_ORDER}
    assert rows() == first and rows(open_load=10)["books"] == 2 * first["books"]
    whole = {t: n + getattr(delta, t).count() for t, n in first.items()}
    for _ in range(2):
        write_load(delta, scratch, load_id=10)
        assert rows() == whole and recorded_loads(spark, scratch) == [1, 10]
    assert rows(as_of_load=1) == first


def test_an_archived_batch_has_one_copy_and_shares_its_stamp(spark, scratch):
    raw = raw_frame(spark).withColumn("run_ts", F.lit(dt.datetime(2025, 1, 6, 10)))
    for batch in (10, 11):
        archive_batches(raw.where(F.col("batch_id") == batch), scratch)
    later = raw.where("batch_id = 10").withColumn("run_ts", F.lit(dt.datetime(2025, 1, 7, 8)))
    archive_batches(later, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "raw"))
    found = stored.groupBy("batch_id", "stamp").count().collect()
    assert sorted(map(tuple, found)) == [(10, "2025_01_07_08_00_00", 6), (11, "2025_01_06_10_00_00", 4)]


def test_archived_batches_share_folders_and_are_replaced_alone(spark, scratch):
    hours = spark.range(48).select(
        F.col("id").alias("seq"), F.col("id").alias("batch_id"),
        F.lit(dt.datetime(2025, 1, 6, 10)).alias("run_ts"), F.lit("first").alias("title"))
    archive_batches(hours, scratch)
    archive_batches(hours.where("batch_id = 30").withColumn("title", F.lit("again")), scratch)
    stored = os.path.join(scratch, "raw")
    assert len([name for name in os.listdir(stored) if "=" in name]) == 2
    found = sorted(map(tuple, spark.read.parquet(stored).select("batch_id", "title").collect()))
    assert found == [(i, "again" if i == 30 else "first") for i in range(48)]


def test_archive_keeps_one_copy_per_stamp(spark, scratch):
    raw = raw_frame(spark)
    delta = ingest(raw, stored_catalog(spark), translations(spark))
    first = sorted(tuple(r) for r in archive_batches(raw, scratch, delta).collect())
    again = sorted(tuple(r) for r in archive_batches(raw, scratch, delta).collect())
    assert first == again
    assert first[0] == (10, "2025_01_06_10_00_00", 6)
    stored = spark.read.parquet(os.path.join(scratch, "raw"))
    assert stored.count() == raw.dropDuplicates(["seq"]).count()
    assert spark.read.parquet(os.path.join(scratch, "books")).count() == delta.books.count()


def test_archive_stamp_uses_the_latest_run_time(spark, scratch):
    raw = raw_frame(spark).withColumn(
        "run_ts", F.when(F.col("seq") == 1, F.lit(dt.datetime(2025, 1, 6, 10, 59, 58)))
        .otherwise(F.col("run_ts")))
    got = dict((r.batch_id, r.stamp) for r in archive_batches(raw, scratch).collect())
    assert got[10] == "2025_01_06_10_59_58"
