"""Upkeep of the stored catalog: gaps, ISBN checks, merged members, and reports on subjects.

Ingestion only ever adds books. The operators here look at what is stored:
they fill gaps from later scrapes, verify ISBNs, merge members stored under
several spellings, and put books together with all that is linked to them.
Books and links stored twice count once; links without a stored book or
member are left out unless a function says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.catalog import BOOK_COLUMNS, DIMENSIONS, UNKNOWN_ID, Catalog
from folio.functions.text import SENTINEL, normalize_title, strip_ws, transliterate
from folio.operators.cleaning import titled

# Book columns that a later scrape may fill.
GAP_COLUMNS = ["page_count", "rating", "isbn_10", "isbn_13", "isbn_default", "pub_year"]

# The first parenthesised group of a rating text, where it starts with a number.
_RATING_COUNT = r"^[^(]*\(([0-9][0-9,]*)[^)]*\)"


def stored_books(catalog: Catalog) -> DataFrame:
    return catalog.books.select(*BOOK_COLUMNS).dropDuplicates(["book_id"])


def stored_links(catalog: Catalog, dim: str) -> DataFrame:
    """Distinct links of a dimension whose book and member are both stored."""
    id_col, _, bridge = DIMENSIONS[dim]
    return (getattr(catalog, bridge).select("book_id", id_col).distinct()
            .join(catalog.books.select("book_id"), "book_id", "left_semi")
            .join(getattr(catalog, dim).select(id_col), id_col, "left_semi"))


def subject_cooccurrence(catalog: Catalog) -> DataFrame:
    """Books linked to both of two subjects: ``subject_id_1`` (lower), ``subject_id_2``, names, ``books``.

    A book's pairs are made from its own list of subjects and counted before
    they are shuffled, so a subject of very many books costs no more than others.
    """
    lists = (stored_links(catalog, "subjects").groupBy("book_id")
             .agg(F.sort_array(F.collect_set("subject_id")).alias("ids")))
    pairs = (lists.select("ids", F.posexplode("ids").alias("at", "subject_id_1"))
             .select("subject_id_1", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids")))
                     .alias("subject_id_2"))
             .groupBy("subject_id_1", "subject_id_2").agg(F.count(F.lit(1)).alias("books")))
    for side in ("1", "2"):
        pairs = pairs.join(catalog.subjects.select(
            F.col("subject_id").alias(f"subject_id_{side}"),
            F.col("subject_name").alias(f"name_{side}")), f"subject_id_{side}")
    return pairs.select("subject_id_1", "subject_id_2", "name_1", "name_2", "books")


def newest_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per normalized ``title``, each column's value from the highest ``seq`` that has one."""
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("seq", F.col(c).alias("value"))))
              .getField("value").alias(c) for c in columns]
    return (titled(rows).withColumn("title", normalize_title(F.col("title")))
            .groupBy("title").agg(*newest))


def refresh_books(catalog: Catalog, cleaned: DataFrame) -> DataFrame:
    """Stored books with NULL columns filled from the scrapes of the same title.

    ``cleaned`` holds ``seq``, the raw ``title`` and typed ``GAP_COLUMNS``.
    Titles are compared in normalized form. Stored values never change;
    ``filled`` counts the columns that received a value.
    """
    found = newest_values(cleaned, GAP_COLUMNS).select(
        F.col("title").alias("_key"), *(F.col(c).alias(f"_{c}") for c in GAP_COLUMNS))
    books = stored_books(catalog).withColumn("_key", normalize_title(F.col("title")))
    filled = [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in GAP_COLUMNS]
    return books.join(found, "_key", "left").select(
        "book_id", "title", *(F.coalesce(c, f"_{c}").alias(c) for c in GAP_COLUMNS),
        reduce(Column.__add__, filled).alias("filled"))


def top_rated_by_subject(catalog: Catalog, raw: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-rated books of each subject, as ``rank`` 1 to ``top``.

    Equal ratings are ordered by the number of ratings, which the newest
    scrape of the title that states one gives, then by the lower book id.
    """
    count = F.replace(F.regexp_extract("rating", _RATING_COUNT, 1), F.lit(","), F.lit(""))
    counts = newest_values(raw.select("seq", "title", count.try_cast("long").alias("rating_count")),
                           ["rating_count"]).withColumnRenamed("title", "_key")
    books = (stored_books(catalog).where("rating is not null")
             .select("book_id", "rating", normalize_title(F.col("title")).alias("_key"))
             .join(counts, "_key", "left")
             .select("book_id", "rating",
                     F.coalesce("rating_count", F.lit(0).cast("long")).alias("rating_count")))
    best = Window.partitionBy("subject_id").orderBy(F.desc("rating"), F.desc("rating_count"),
                                                    "book_id")
    return (stored_links(catalog, "subjects").join(books, "book_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("subject_id", "rank", "book_id", "rating", "rating_count"))


def _weighted_digits(text: Column, weights: list[int]) -> Column:
    return reduce(Column.__add__, [F.substring(text, i + 1, 1).try_cast("int") * w
                                   for i, w in enumerate(weights)])


def isbn_number(isbn: Column) -> Column:
    """The twelve digits that a valid ISBN-10 or ISBN-13 stands for, NULL for anything else.

    An ISBN-10 and its 978 ISBN-13 give the same digits.
    """
    last = F.when(F.endswith(isbn, F.lit("X")), 10).otherwise(F.substring(isbn, 10, 1)
                                                               .try_cast("int"))
    ten = isbn.rlike(r"^[0-9]{9}[0-9X]\z") & (
        (_weighted_digits(isbn, list(range(10, 1, -1))) + last) % 11 == 0)
    thirteen = isbn.rlike(r"^97[89][0-9]{10}\z") & (
        _weighted_digits(isbn, [1, 3] * 6 + [1]) % 10 == 0)
    return (F.when(ten, F.concat(F.lit("978"), F.substring(isbn, 1, 9)))
            .when(thirteen, F.substring(isbn, 1, 12)))


def verify_isbns(catalog: Catalog) -> DataFrame:
    """Stored books with ``isbn_verified`` set by their ISBNs, and the counts behind it.

    ``valid`` counts a book's distinct valid numbers, ``invalid`` its columns
    with any other text, ``shared`` the valid numbers that another book has
    too. A book is verified if it has a valid number and nothing else is wrong.
    """
    isbns = [F.regexp_replace(c, r"\.0\z", "") for c in ("isbn_10", "isbn_13", "isbn_default")]
    books = stored_books(catalog).withColumn("_numbers", F.array_distinct(F.array_compact(
        F.array(*(isbn_number(i) for i in isbns))))).withColumn("invalid", reduce(
            Column.__add__, [(i.isNotNull() & isbn_number(i).isNull()).cast("int") for i in isbns]))
    numbers = books.select("book_id", F.explode("_numbers").alias("number"))
    repeated = numbers.groupBy("number").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (numbers.join(repeated, "number", "left_semi")
              .groupBy("book_id").agg(F.count(F.lit(1)).cast("int").alias("shared")))
    counted = (books.join(shared, "book_id", "left")
               .withColumn("valid", F.size("_numbers"))
               .withColumn("shared", F.coalesce("shared", F.lit(0))))
    return (counted.withColumn("isbn_verified", F.expr("valid > 0 and invalid = 0 and shared = 0"))
            .select(*BOOK_COLUMNS, "valid", "invalid", "shared"))


def member_merges(catalog: Catalog) -> DataFrame:
    """Members to merge: ``dimension, member_id, kept_id, links``.

    Names are the same if they differ only in case, accents and outer blanks;
    the lowest id stays. A NULL name equals nothing. ``links`` counts the
    distinct bridge rows of the member that goes, orphans included.
    """
    parts = []
    for dim, (id_col, name_col, bridge) in DIMENSIONS.items():
        named = getattr(catalog, dim).where(F.col(name_col).isNotNull()).select(
            F.col(id_col).alias("member_id"),
            strip_ws(F.lower(transliterate(F.col(name_col)))).alias("name"))
        kept = named.groupBy("name").agg(F.min("member_id").alias("kept_id"))
        links = (getattr(catalog, bridge).select("book_id", F.col(id_col).alias("member_id"))
                 .distinct().groupBy("member_id").agg(F.count(F.lit(1)).alias("links")))
        parts.append(named.join(kept, "name").where("member_id != kept_id")
                     .join(links, "member_id", "left")
                     .select(F.lit(dim).alias("dimension"), "member_id", "kept_id",
                             F.coalesce("links", F.lit(0).cast("long")).alias("links")))
    return reduce(DataFrame.unionByName, parts)


def merge_members(catalog: Catalog, merges: DataFrame) -> Catalog:
    """The catalog without the merged members, its bridges naming those that stay, each pair once."""
    tables = {}
    for dim, (id_col, _, bridge) in DIMENSIONS.items():
        gone = merges.where(F.col("dimension") == dim).select(
            F.col("member_id").alias(id_col), "kept_id")
        tables[dim] = getattr(catalog, dim).join(gone, id_col, "left_anti")
        tables[bridge] = (getattr(catalog, bridge).join(gone, id_col, "left")
                          .select("book_id", F.coalesce("kept_id", id_col).alias(id_col)).distinct())
    return catalog.with_tables(**tables)


def books_with_names(catalog: Catalog) -> DataFrame:
    """Stored books with the names linked to them: ``book_id, title, author_name, publisher_name, subjects``.

    A book has one author and one publisher, 'None' for the unknown member.
    ``subjects`` holds distinct names in code-point order, and is empty where there are none.
    """
    def named(dim: str, value: Column, name: str) -> DataFrame:
        id_col, _, bridge = DIMENSIONS[dim]
        return (getattr(catalog, bridge).join(getattr(catalog, dim), id_col)
                .groupBy("book_id").agg(value.alias(name)))

    return (catalog.books.select("book_id", "title").dropDuplicates(["book_id"])
            .join(named("authors", F.min("author_name"), "author_name"), "book_id", "left")
            .join(named("publishers", F.min("publisher_name"), "publisher_name"), "book_id", "left")
            .join(named("subjects", F.sort_array(F.collect_set("subject_name")), "subjects"),
                  "book_id", "left")
            .withColumn("subjects", F.coalesce("subjects", F.array().cast("array<string>"))))


def book_documents(catalog: Catalog) -> DataFrame:
    """One document per stored book: its columns, the names linked to it, and its cover.

    ``authors``, ``publishers`` and ``subjects`` hold each name once, in
    code-point order, without the unknown member and NULL names; ``image`` is
    NULL where there is no cover.
    """
    out = stored_books(catalog)
    for dim, (id_col, name_col, bridge) in DIMENSIONS.items():
        members = getattr(catalog, dim).where(
            (F.col(id_col) != UNKNOWN_ID) & F.col(name_col).isNotNull())
        names = (getattr(catalog, bridge).join(members, id_col).groupBy("book_id")
                 .agg(F.sort_array(F.collect_set(name_col)).alias(dim)))
        out = out.join(names, "book_id", "left").withColumn(
            dim, F.coalesce(dim, F.array().cast("array<string>")))
    covers = catalog.covers.where(F.col("image") != SENTINEL).select("book_id", "image")
    return out.join(covers, "book_id", "left")
