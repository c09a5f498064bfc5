"""The catalog as a plain record of eight DataFrames, and its schemas.

A ``Delta`` has the same eight tables and holds what one ingestion adds.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOK_COLUMNS = ["book_id", "title", "page_count", "rating", "isbn_10", "isbn_13",
                "isbn_default", "isbn_verified", "pub_year"]

SCHEMAS = {
    "books": T.StructType([
        T.StructField("book_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("page_count", T.IntegerType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("isbn_10", T.StringType()),
        T.StructField("isbn_13", T.StringType()),
        T.StructField("isbn_default", T.StringType()),
        T.StructField("isbn_verified", T.BooleanType()),
        T.StructField("pub_year", T.IntegerType()),
    ]),
    "authors": T.StructType([T.StructField("author_id", T.LongType()),
                             T.StructField("author_name", T.StringType())]),
    "publishers": T.StructType([T.StructField("publisher_id", T.LongType()),
                                T.StructField("publisher_name", T.StringType())]),
    "subjects": T.StructType([T.StructField("subject_id", T.LongType()),
                              T.StructField("subject_name", T.StringType())]),
    "book_authors": T.StructType([T.StructField("book_id", T.LongType()),
                                  T.StructField("author_id", T.LongType())]),
    "book_publishers": T.StructType([T.StructField("book_id", T.LongType()),
                                     T.StructField("publisher_id", T.LongType())]),
    "book_subjects": T.StructType([T.StructField("book_id", T.LongType()),
                                   T.StructField("subject_id", T.LongType())]),
    "covers": T.StructType([T.StructField("book_id", T.LongType()),
                            T.StructField("image", T.StringType())]),
}

# dimension table -> (id column, name column, bridge table)
DIMENSIONS = {
    "authors": ("author_id", "author_name", "book_authors"),
    "publishers": ("publisher_id", "publisher_name", "book_publishers"),
    "subjects": ("subject_id", "subject_name", "book_subjects"),
}

# table -> key columns
KEYS = {
    "books": ["book_id"],
    "authors": ["author_id"],
    "publishers": ["publisher_id"],
    "subjects": ["subject_id"],
    "book_authors": ["book_id", "author_id"],
    "book_publishers": ["book_id", "publisher_id"],
    "book_subjects": ["book_id", "subject_id"],
    "covers": ["book_id"],
}

# The name given to the unknown member of every dimension, id 1.
UNKNOWN_ID = 1
UNKNOWN_NAME = "None"


@dataclass(frozen=True)
class Catalog:
    books: DataFrame
    authors: DataFrame
    publishers: DataFrame
    subjects: DataFrame
    book_authors: DataFrame
    book_publishers: DataFrame
    book_subjects: DataFrame
    covers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return replace(self, **tables)


@dataclass(frozen=True)
class Delta(Catalog):
    """What one ingestion adds; ``quarantine`` holds the raw rows set aside."""

    quarantine: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select a table's columns in schema order, cast to the declared types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def empty_catalog(spark: SparkSession) -> Catalog:
    """Eight empty tables with the declared schemas."""
    return Catalog(**{name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})


def init_catalog(spark: SparkSession) -> Catalog:
    """A fresh catalog: empty tables plus the unknown member ``(1, 'None')`` of each dimension."""
    empty = empty_catalog(spark)
    seeded = {
        dim: spark.createDataFrame([(UNKNOWN_ID, UNKNOWN_NAME)], SCHEMAS[dim])
        for dim in DIMENSIONS
    }
    return empty.with_tables(**seeded)
