"""Catalog queries: list tables, books through a bridge, covers for requested books.

Names are matched ignoring case and accents on the (small) dimension side
only, so the filter never blocks pushdown on the book and bridge scans. Results are ordered by key; a
limit on an ordered result plans as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.catalog import BOOK_COLUMNS, DIMENSIONS, Catalog
from folio.functions.text import SENTINEL, fold_name


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def list_books(catalog: Catalog, book_id: int | None = None, limit: int | None = None) -> DataFrame:
    """All book columns, optionally for one id (0 is a real id), ordered by id."""
    books = catalog.books.select(*BOOK_COLUMNS)
    if book_id is not None:
        books = books.filter(F.col("book_id") == F.lit(book_id))
    return _limit(books.orderBy("book_id"), limit)


def list_members(catalog: Catalog, dim: str, limit: int | None = None) -> DataFrame:
    """One dimension's rows ordered by id, the unknown member and NULL names included."""
    id_col, name_col, _ = DIMENSIONS[dim]
    return _limit(getattr(catalog, dim).select(id_col, name_col).orderBy(id_col), limit)


def name_matches(col, name: str):
    """Equality without combining marks and case; blanks count, and other letters stay themselves."""
    return fold_name(col) == fold_name(F.lit(name))


def books_by_member(catalog: Catalog, dim: str, name: str | None = None,
                    limit: int | None = None) -> DataFrame:
    """Books joined to a dimension through its bridge: ``book_id, title``.

    One row per joined (book row, bridge row, member row), no deduplication;
    orphan links give nothing. ``name`` ('' or None means all) keeps members
    whose name equals it ignoring case and accents; NULL names never match.
    """
    id_col, name_col, bridge = DIMENSIONS[dim]
    members = getattr(catalog, dim).select(id_col, name_col)
    if name:
        members = members.filter(F.col(name_col).isNotNull() & name_matches(F.col(name_col), name))
    links = getattr(catalog, bridge).select("book_id", id_col)
    joined = (catalog.books.select("book_id", "title")
              .join(links, "book_id").join(members.select(id_col), id_col))
    return _limit(joined.orderBy("book_id", id_col).select("book_id", "title"), limit)


def covers_for_books(catalog: Catalog, requested: DataFrame, decode: bool = True) -> DataFrame:
    """The stored cover of each requested id; unknown ids give no row.

    ``requested`` has a ``book_id`` column. ``image_bytes`` is the base64
    decoding of the text, NULL for the sentinel or invalid base64.
    """
    ids = requested.select("book_id").distinct()
    covers = catalog.covers.select("book_id", "image").join(ids, "book_id", "left_semi")
    if not decode:
        return covers
    text = F.when(F.col("image") == SENTINEL, F.lit(None)).otherwise(F.col("image"))
    return covers.withColumn("image_bytes", F.try_to_binary(text, F.lit("base64")))


def duplicate_titles(catalog: Catalog) -> DataFrame:
    """Stored titles held under more than one book id, the input of a rekey.

    ``title, ids, lowest_id, highest_id, first_batch, last_batch``: ``ids``
    counts distinct book ids (a whole row stored twice is one id). Only
    counts and bounds are kept per title, so a title stored very many times
    costs no more than any other.
    """
    return (catalog.books.groupBy("title").agg(
        F.count_distinct("book_id").cast("long").alias("ids"),
        F.min("book_id").alias("lowest_id"), F.max("book_id").alias("highest_id"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
        .filter(F.col("ids") > 1))


def author_catalog_stats(catalog: Catalog) -> DataFrame:
    """Per stored author: linked books, distinct subjects of those books, first and last batch.

    ``author_id, author_name, books, subjects, first_batch, last_batch``.
    Links to books that are not stored are ignored; an author with no
    stored book has 0 books and subjects and NULL batches. Authors stored
    under two spellings show up as pairs with similar counts. The subject
    count joins author links to subject links book by book and counts
    distinct pairs, so its size follows the bridges, never the square of an
    author's books.
    """
    stored = catalog.books.groupBy("book_id").agg(F.min("batch_id").alias("batch_id"))
    links = catalog.book_authors.select("author_id", "book_id").distinct().join(stored, "book_id")
    per_author = links.groupBy("author_id").agg(
        F.count(F.lit(1)).cast("long").alias("books"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
    subjects = (links.select("author_id", "book_id")
                .join(catalog.book_subjects.select("book_id", "subject_id"), "book_id")
                .groupBy("author_id").agg(F.count_distinct("subject_id").cast("long")
                                          .alias("subjects")))
    return (catalog.authors.select("author_id", "author_name")
            .join(per_author, "author_id", "left").join(subjects, "author_id", "left")
            .select("author_id", "author_name",
                    F.coalesce("books", F.lit(0).cast("long")).alias("books"),
                    F.coalesce("subjects", F.lit(0).cast("long")).alias("subjects"),
                    "first_batch", "last_batch"))
