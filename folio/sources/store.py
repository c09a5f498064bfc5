"""The catalog as stored Parquet: a read-only base plus appended loads.

A location holds one Parquet dataset per table. Each write of a delta is a
*load* (one hourly batch, one streaming micro-batch, or a whole backfill) and
goes to its own partition ``load_id=<lowest batch id of the load>``; every row
also keeps the ``batch_id`` that added it, and files are sorted on it so a
reader asking for the catalog "before batch b" skips row groups. One partition
per load, not per batch, keeps the number of folders proportional to the
number of loads however many hours a backfill covers. Rewriting a load
replaces exactly its partition, so a retried load leaves one copy; key-based
appends add only rows whose key is not yet stored. The last step of a load
is its record in ``loads``. Readers see only recorded loads, so each appears
whole or not at all, and they can ask for the catalog as an earlier load left it. Parents are written before
bridges; covers have their own table. Archives keep a copy of raw batches and
deltas under a run stamp.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.catalog import KEYS, SCHEMAS, Catalog, conform
from folio.session import broadcast_if_small, materialize, restrict_to_keys

# Load order: parents before the bridges that refer to them; covers last.
LOAD_ORDER = ["books", "authors", "publishers", "subjects",
              "book_authors", "book_publishers", "book_subjects", "covers"]


def table_location(location: str, table: str) -> str:
    return os.path.join(location, table)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


LOAD_COLUMN = "load_id"
LOADS_TABLE = "loads"


def recorded_loads(spark: SparkSession, location: str) -> list[int]:
    """The ids of all finished loads under ``location``, in the order in which they first ended."""
    path = table_location(location, LOADS_TABLE)
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema("load_id long, number long").parquet(path)
    return [r.load_id for r in rows.groupBy("load_id").agg(F.min("number").alias("number"))
            .orderBy("number").collect()]


def record_load(spark: SparkSession, location: str, load_id: int) -> None:
    """Show a load to readers, once all its tables are written; again, this changes nothing.

    One writer at a time is assumed, as everywhere in this module.
    """
    loads = recorded_loads(spark, location)
    if load_id not in loads:
        (spark.createDataFrame([(load_id, len(loads))], "load_id long, number long").coalesce(1)
         .write.mode("append").parquet(table_location(location, LOADS_TABLE)))


def read_appended(spark: SparkSession, location: str, table: str,
                  before_batch: int | None = None, skip_load: int | None = None,
                  as_of_load: int | None = None, open_load: int | None = None) -> DataFrame:
    """Rows of finished loads under ``location``.

    Optionally only batches before ``before_batch``, without load ``skip_load``, or only loads
    up to ``as_of_load``. A writer sees its own unfinished load by naming it as ``open_load``.
    """
    path = table_location(location, table)
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("batch_id", T.LongType()),
                                                   T.StructField(LOAD_COLUMN, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if before_batch is not None:
        # A load holds only batches from its load_id on, so the partition filter is
        # exact; it also prunes the partition a retried load is about to rewrite,
        # so a plan never reads files that its own write replaces.
        df = df.filter((F.col(LOAD_COLUMN) < before_batch) & (F.col("batch_id") < before_batch))
    if skip_load is not None:
        df = df.filter(F.col(LOAD_COLUMN) != skip_load)
    loads = recorded_loads(spark, location)
    if as_of_load is not None:
        loads = loads[:loads.index(as_of_load) + 1]
    # One number for each load; the filter on the partition column prunes folders.
    return df.filter(F.col(LOAD_COLUMN).isin([*loads, *([] if open_load is None else [open_load])]))


def layered_catalog(spark: SparkSession, base: Catalog, location: str | None,
                    before_batch: int | None = None, skip_load: int | None = None,
                    as_of_load: int | None = None, open_load: int | None = None) -> Catalog:
    """The base catalog plus what has been appended under ``location`` (see ``read_appended``)."""
    if location is None:
        return base
    tables = {}
    for table in SCHEMAS:
        stored = conform(getattr(base, table), table)
        added = conform(read_appended(spark, location, table, before_batch, skip_load, as_of_load,
                                      open_load), table)
        tables[table] = stored.unionByName(added)
    return Catalog(**tables)


def append_delta(spark: SparkSession, base: Catalog, location: str, delta: Catalog,
                 load_id: int) -> DataFrame:
    """Append the delta's rows whose key is not stored yet; report per delta key.

    The rows go to the partition of ``load_id``.
    Returns ``table_name, key_1, key_2, added`` with one row per distinct key
    of the delta (``added`` is 1 when this run stored it, else 0). Stored rows
    are never updated; rows the catalog already holds twice stay as they are.
    """
    reports = []
    for table in LOAD_ORDER:
        keys = KEYS[table]
        current = layered_catalog(spark, base, location, open_load=load_id)
        rows = getattr(delta, table)
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(None).cast("long"))
        rows = conform(rows, table, keep=("batch_id",))
        present = materialize(rows.filter(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])), f"delta-{table}")
        # Only stored keys the delta carries matter; narrow them without a shuffle.
        stored_keys = restrict_to_keys(getattr(current, table).select(*keys), present, keys).distinct()
        fresh = materialize(present.join(stored_keys, keys, "left_anti").dropDuplicates(keys))
        (fresh.withColumn(LOAD_COLUMN, F.lit(load_id).cast("long")).write.mode("append")
         .partitionBy(LOAD_COLUMN).parquet(table_location(location, table)))
        k2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("long")
        marked = fresh.select(*keys).withColumn("_added", F.lit(1))
        reports.append(present.select(*keys).distinct().join(marked, keys, "left").select(
            F.lit(table).alias("table_name"), F.col(keys[0]).cast("long").alias("key_1"),
            k2.cast("long").alias("key_2"), F.coalesce("_added", F.lit(0)).alias("added")))
    record_load(spark, location, load_id)
    return reduce(lambda a, b: a.unionByName(b), reports)


def write_load(delta: Catalog, location: str, load_id: int) -> None:
    """Write one load's delta into partition ``load_id`` and record the load.

    ``load_id`` is the lowest batch id of the load. A retried load rewrites
    exactly its own partition (dynamic partition overwrite), so a replay
    leaves one copy, and loads of other batches are untouched. A load that stops
    on the way stays invisible until it is repeated.
    """
    write_tables(delta, location, load_id)
    record_load(delta.books.sparkSession, location, load_id)


def write_tables(delta: Catalog, location: str, load_id: int,
                 tables: Sequence[str] = tuple(LOAD_ORDER)) -> None:
    """Write tables of a load, which readers don't see before ``record_load``.

    Rows without a ``batch_id`` get the load's.
    """
    for table in tables:
        df = conform(getattr(delta, table), table, keep=("batch_id",))
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(load_id).cast("long"))
        (df.withColumn(LOAD_COLUMN, F.lit(load_id).cast("long"))
         .sortWithinPartitions("batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_COLUMN).parquet(table_location(location, table)))


def run_stamp(ts, session_tz: str = "UTC") -> F.Column:
    """A run time as ``yyyy_MM_dd_HH_mm_ss`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy_MM_dd_HH_mm_ss")


# Consecutive batches whose archived rows share a folder, so hours of data don't each cost one.
BATCHES_PER_FOLDER = 24
FOLDER_COLUMN = "batch_group"


def replace_batches(rows: DataFrame, path: str) -> None:
    """Write rows under ``path`` in place of the stored rows of the same batches.

    Only folders that hold such rows are written again; the others get more files at most.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(FOLDER_COLUMN,
                           F.floor(F.col("batch_id") / BATCHES_PER_FOLDER).cast("long"))
    mode = "overwrite"
    if path_exists(spark, path):
        rows = materialize(rows, "archived-rows")
        batches = broadcast_if_small(materialize(
            rows.select(FOLDER_COLUMN, "batch_id").distinct(), "archived-batches"))
        # A table without rows so far has no file to take a schema from.
        known = spark.read.schema(f"{FOLDER_COLUMN} long, batch_id long").parquet(path)
        if known.join(batches, [FOLDER_COLUMN, "batch_id"], "left_semi").isEmpty():
            mode = "append"
        else:
            folders = broadcast_if_small(batches.select(FOLDER_COLUMN).distinct())
            kept = (spark.read.parquet(path).join(folders, FOLDER_COLUMN, "left_semi")
                    .join(batches, [FOLDER_COLUMN, "batch_id"], "left_anti"))
            rows = materialize(rows.unionByName(kept, allowMissingColumns=True), "archived-rows")
    # Cluster rows by folder first, so each gets few files and no task keeps a writer
    # open for every folder; a large one is split over several tasks.
    (rows.hint("rebalance", FOLDER_COLUMN).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER_COLUMN).parquet(path))


def archive_batches(raw: DataFrame, folder: str, delta: Catalog | None = None) -> DataFrame:
    """Archive raw batches (and their deltas) under each batch's run stamp.

    A batch's stamp comes from its latest ``run_ts`` and stands in the column
    ``stamp`` of every archived row. Archiving a batch again replaces its copy even
    under a later stamp, and two batches with one stamp are both kept. Returns
    ``batch_id, stamp, rows`` with rows the number of distinct ``seq`` archived.
    """
    tz = raw.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    # One row per batch (per hour of data), broadcast after a check of its size.
    stamps = broadcast_if_small(materialize(raw.groupBy("batch_id").agg(
        run_stamp(F.max("run_ts"), tz).alias("stamp"))))
    unique = materialize(raw.dropDuplicates(["seq"]).join(stamps, "batch_id"))
    replace_batches(unique, os.path.join(folder, "raw"))
    if delta is not None:
        for table in LOAD_ORDER:
            df = getattr(delta, table)
            if "batch_id" in df.columns:
                replace_batches(df.join(stamps, "batch_id"), os.path.join(folder, table))
    return unique.groupBy("batch_id", "stamp").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def export_cover_documents(covers: DataFrame, path: str) -> DataFrame:
    """Write covers as line-delimited JSON documents ``{image_id, image}``; read them back."""
    docs = covers.select(F.col("book_id").alias("image_id"), "image")
    docs.write.mode("overwrite").json(path)
    spark = covers.sparkSession
    return spark.read.schema("image_id long, image string").json(path)
