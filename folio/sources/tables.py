"""Reading the Parquet tables a deployment keeps: raw batches, fetched documents, the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.catalog import Catalog, conform
from folio.session import plan_for_memory

# Stored catalog table name -> file stem under a data folder.
CATALOG_FILES = {
    "books": "shelf_books",
    "authors": "shelf_authors",
    "publishers": "shelf_publishers",
    "subjects": "shelf_subjects",
    "book_authors": "shelf_book_authors",
    "book_publishers": "shelf_book_publishers",
    "book_subjects": "shelf_book_subjects",
    "covers": "shelf_covers",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw_books(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    """Raw scrape batches; rows repeated under one ``seq`` are copies, so one is kept.

    The filter on ``batch_id`` is pushed to the Parquet scan.
    """
    raw = read_table(spark, root, "raw_books")
    if batch_ids is not None:
        raw = raw.filter(F.col("batch_id").isin(list(batch_ids)))
    return raw


def unique_rows(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` (copies of a row share their ``seq``)."""
    return raw.dropDuplicates(["seq"])


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """The stored catalog under ``root``, conformed to the declared schemas.

    Extra stored columns (``batch_id`` on books) are kept after the declared ones.
    """
    plan_for_memory(spark)
    tables = {}
    for name, stem in CATALOG_FILES.items():
        df = read_table(spark, root, stem)
        tables[name] = conform(df, name, keep=("batch_id",))
    return Catalog(**tables)


def read_translations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "translations")


def read_web_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def read_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetches")
