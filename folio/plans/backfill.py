"""Backfill, consecutive hourly runs, and the hourly refresh.

A backfill rebuilds the catalog from the seeded empty catalog by ingesting
every raw batch in order. Because ``ingest`` already computes many batches as
if loaded one after another, a backfill is one ingestion plus one write of the
eight tables, not a loop over hours. Hourly runs leave out batches that fail
their audit; see ``ingest_runs`` for how that fits into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.catalog import DIMENSIONS, Catalog, Delta, init_catalog
from folio.operators.integrity import (audit_delta, catalog_audit, faulty_batches,
                                       require_clean)
from folio.operators.quality import extraction_quality_report
from folio.plans.ingest import IngestOptions, ingest, store_delta
from folio.session import materialize
from folio.sources.store import (LOAD_COLUMN, archive_batches, layered_catalog, path_exists,
                                 read_appended, record_load, recorded_loads, table_location,
                                 write_load, write_tables)


def delta_books(spark: SparkSession, location: str) -> DataFrame:
    """Books appended under ``location`` with their author and publisher ids and batch."""
    books = read_appended(spark, location, "books")
    authors = read_appended(spark, location, "book_authors").select("book_id", "author_id")
    publishers = read_appended(spark, location, "book_publishers").select("book_id",
                                                                         "publisher_id")
    return (books.join(authors, "book_id", "left").join(publishers, "book_id", "left")
            .select("book_id", "batch_id", "title", "page_count", "rating", "isbn_10", "isbn_13",
                    "isbn_default", "isbn_verified", "pub_year", "author_id", "publisher_id"))


def backfill(spark: SparkSession, raw: DataFrame, translations: DataFrame, location: str,
             options: IngestOptions = IngestOptions()) -> tuple[DataFrame, DataFrame]:
    """Rebuild the catalog under ``location`` from every raw batch.

    Returns the final books (with batch, author and publisher ids) and the
    audit of the final catalog. Running it twice writes the same partitions. A
    delta that fails its audit raises ``ValueError`` and isn't written.
    """
    seed = init_catalog(spark)
    seed_delta = Catalog(**{name: df.withColumn("batch_id", F.lit(-1).cast("long"))
                            for name, df in seed.tables().items()})
    write_load(seed_delta, location, load_id=-1)
    empty = Catalog(**{name: df.limit(0) for name, df in seed.tables().items()})
    first = raw.agg(F.min("batch_id")).first()[0]
    if first is not None:
        # The seeded catalog only: a rerun neither sees nor reads its earlier load.
        base = layered_catalog(spark, empty, location, before_batch=int(first))
        delta = store_delta(ingest(raw, base, translations, options))
        require_clean(audit_delta(base, delta), "the backfill")
        write_load(delta, location, load_id=int(first))
    final = layered_catalog(spark, empty, location)
    return delta_books(spark, location), materialize(catalog_audit(final), "catalog-audit")


RUNS_TABLE = "runs"
_RUN_SCHEMA = ("batch_id long, rejected boolean, rows_read long, new_books long, first_book_id long, "
               "last_book_id long, new_authors long, new_publishers long, new_subjects long")


def read_runs(spark: SparkSession, location: str) -> DataFrame:
    """The log of ``ingest_runs`` under ``location``, one row per batch."""
    path = table_location(location, RUNS_TABLE)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _RUN_SCHEMA)
    return (spark.read.schema(f"{_RUN_SCHEMA}, {LOAD_COLUMN} long").parquet(path)
            .where(F.col(LOAD_COLUMN).isin(recorded_loads(spark, location))).drop(LOAD_COLUMN))


def _run_log(raw: DataFrame, delta: Delta, rejected: DataFrame) -> DataFrame:
    """What ``delta`` has of each batch of ``raw``."""
    log = raw.groupBy("batch_id").agg(F.count_distinct("seq").alias("rows_read"))
    log = log.join(rejected.withColumn("rejected", F.lit(True)), "batch_id", "left")
    log = log.join(delta.books.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_books"), F.min("book_id").alias("first_book_id"),
        F.max("book_id").alias("last_book_id")), "batch_id", "left")
    for dim in DIMENSIONS:
        log = log.join(getattr(delta, dim).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias(f"new_{dim}")), "batch_id", "left")
    counts = ["new_books", *(f"new_{dim}" for dim in DIMENSIONS)]
    return log.na.fill(0, counts).na.fill(False, ["rejected"]).select(
        *(c.split()[0] for c in _RUN_SCHEMA.split(", ")))


def ingest_runs(raw: DataFrame, base: Catalog, translations: DataFrame, location: str,
                options: IngestOptions = IngestOptions()) -> tuple[Delta | None, DataFrame]:
    """Ingest raw batches as runs in ``batch_id`` order, each continuing from the last.

    The catalog is ``base`` plus what earlier calls loaded under ``location``. A
    batch with a row that breaks a rule of the audit is rejected as a whole,
    and later batches are numbered as if it had never come. Batches in the log
    aren't ingested again. Returns the delta loaded (None if no batch was
    new) and the whole log.

    Which batches are rejected follows from a few set-based passes over all of
    them, not from a run for each: all faulty batches of a pass go at once, and the
    next pass goes on with the others. No batch goes wrongly: fewer loaded batches
    leave a faulty row's title or name as new as it was.
    """
    spark = raw.sparkSession
    pending = raw.join(F.broadcast(read_runs(spark, location).select("batch_id")), "batch_id",
                       "left_anti")
    first = pending.agg(F.min("batch_id")).first()[0]
    if first is None:
        return None, read_runs(spark, location)
    state = layered_catalog(spark, base, location)
    accepted, rejected = pending, pending.select("batch_id").limit(0)
    while True:
        delta = store_delta(ingest(accepted, state, translations, options))
        faulty = materialize(faulty_batches(state, delta), "faulty-batches")
        if faulty.isEmpty():
            break
        accepted = accepted.join(F.broadcast(faulty), "batch_id", "left_anti")
        rejected = rejected.union(faulty)
    write_tables(delta, location, int(first))
    (_run_log(pending, delta, rejected).withColumn(LOAD_COLUMN, F.lit(int(first)).cast("long"))
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN).parquet(table_location(location, RUNS_TABLE)))
    record_load(spark, location, int(first))
    return delta, read_runs(spark, location)


def hourly_refresh(spark: SparkSession, raw_batch: DataFrame, base: Catalog,
                   translations: DataFrame, location: str, archive_folder: str,
                   staging_folder: str) -> DataFrame:
    """Score, clean, archive, stage and load one hour's raw batch.

    ``raw_batch`` carries ``batch_id``, ``run_ts`` and the raw fields. The run
    continues from the runs before it under ``location``; a batch that is loaded there
    already isn't loaded again. Returns one summary row per batch: rows,
    completeness, new books and whether the delta passed its audit and was loaded.
    """
    from folio.sources.csv_files import write_staged_tables

    raw_batch = materialize(raw_batch, "raw-batch")
    delta, log = ingest_runs(raw_batch, base, translations, location)
    archive = archive_batches(raw_batch, archive_folder, delta)
    if delta is not None and not delta.books.isEmpty():
        write_staged_tables(delta, staging_folder)
    return (extraction_quality_report(raw_batch.dropDuplicates(["seq"]))
            .join(archive.select("batch_id", "stamp"), "batch_id").join(log, "batch_id")
            .select("batch_id", "stamp", "rows", "rate", "grade", "new_books",
                    (~F.col("rejected")).alias("audit_passed"),
                    (F.col("new_books") > 0).alias("loaded")))
