"""Keys, dimensions and bridges.

The numbering rules are those of loading batches one after another, each
against the catalog the earlier ones left, but they are computed for many
batches at once:

* a title is new in batch ``b`` when it is not stored and ``b`` is the first
  batch in which it survives deduplication;
* a batch numbers its surviving rows (known titles included) from the highest
  stored book id plus one, and the highest stored id grows by the rank of the
  batch's last new book;
* a dimension name is new in the first batch where a new book carries it, and
  new names are numbered consecutively after the stored maximum, in batch
  order and then by first appearance (authors, publishers) or by code point
  (subjects).

All of this is joins, aggregates and distributed running totals; nothing
loops over batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.catalog import DIMENSIONS, UNKNOWN_ID, Catalog
from folio.operators.numbering import number_rows, running_total
from folio.session import restrict_to_keys


def max_id(df: DataFrame, id_col: str) -> Column:
    return F.coalesce(F.max(id_col), F.lit(0).cast("long"))


def max_ids(catalog: Catalog) -> DataFrame:
    """Highest stored id of books and of each dimension; 0 for an empty table."""
    parts = [catalog.books.agg(max_id(catalog.books, "book_id").alias("max_id"))
             .select(F.lit("books").alias("table_name"), "max_id")]
    for dim, (id_col, _, _) in DIMENSIONS.items():
        table = getattr(catalog, dim)
        parts.append(table.agg(max_id(table, id_col).alias("max_id"))
                     .select(F.lit(dim).alias("table_name"), "max_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dimension_lookup(table: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Name -> lowest id holding exactly that name; NULL names never match."""
    return (table.filter(F.col(name_col).isNotNull())
            .groupBy(F.col(name_col).alias("name"))
            .agg(F.min(id_col).alias("member_id")))


def dimension_name_lookup(catalog: Catalog) -> DataFrame:
    """``dimension, name, member_id`` for the three dimensions."""
    out = None
    for dim, (id_col, name_col, _) in DIMENSIONS.items():
        part = dimension_lookup(getattr(catalog, dim), id_col, name_col).select(
            F.lit(dim).alias("dimension"), "name", "member_id")
        out = part if out is None else out.unionByName(part)
    return out


def assign_book_ids(survivors: DataFrame, stored_titles: DataFrame, base_max: Column | int
                    ) -> DataFrame:
    """Number surviving rows and flag the new ones.

    ``survivors``: ``batch_id, title, seq`` after deduplication and the
    blocklist. ``stored_titles``: ``title`` of stored books. Returns
    ``batch_id, seq, title, book_id, is_new``.
    """
    first = survivors.withColumn(
        "_first_batch", F.min("batch_id").over(Window.partitionBy("title")))
    # Only stored titles the batches mention matter; narrow them without a shuffle.
    stored = (restrict_to_keys(stored_titles.select("title"), survivors, ["title"])
              .distinct().withColumn("_stored", F.lit(True)))
    flagged = (first.join(stored, "title", "left")
               .withColumn("is_new", F.col("_stored").isNull()
                           & (F.col("batch_id") == F.col("_first_batch")))
               .drop("_stored", "_first_batch"))
    positioned = running_total(flagged, ["batch_id", "seq"], None, "_pos")
    per_batch = positioned.groupBy("batch_id").agg(
        F.min("_pos").alias("_first_pos"),
        F.max(F.when(F.col("is_new"), F.col("_pos"))).alias("_last_new_pos"))
    per_batch = per_batch.withColumn(
        "_grow", F.coalesce(F.col("_last_new_pos") - F.col("_first_pos") + 1, F.lit(0)))
    per_batch = running_total(per_batch, ["batch_id"], "_grow", "_prior", inclusive=False)
    base = base_max if isinstance(base_max, Column) else F.lit(base_max)
    return (positioned.join(per_batch.select("batch_id", "_first_pos", "_prior"), "batch_id")
            .select("batch_id", "seq", "title",
                    (base.cast("long") + F.col("_prior") + F.col("_pos") - F.col("_first_pos") + 1)
                    .alias("book_id"),
                    "is_new"))


def resolve_members(rows: DataFrame, name_col: str, lookup: DataFrame, base_max: Column | int,
                    by_name: bool = False, null_id: int | None = UNKNOWN_ID) -> tuple[DataFrame, DataFrame]:
    """Give every row a member id for ``name_col``.

    ``rows`` carries ``batch_id, seq, book_id`` and the name. Stored names keep
    their lowest id, a NULL name gets ``null_id``, and other names are numbered
    after ``base_max`` in batch order, then by first ``seq`` (or by name when
    ``by_name``). Returns ``(resolved rows with member_id and is_new, new
    members as batch_id, member_id, name)``.
    """
    named = rows.filter(F.col(name_col).isNotNull())
    # Only stored members the rows name matter; narrow the lookup without a shuffle.
    lookup = restrict_to_keys(lookup, named.select(F.col(name_col).alias("name")), ["name"])
    unseen = named.join(lookup, named[name_col] == lookup["name"], "left_anti")
    first = unseen.groupBy(F.col(name_col).alias("name")).agg(
        F.min(F.struct("batch_id", "seq")).alias("_first"))
    first = first.select("name", F.col("_first.batch_id").alias("first_batch"),
                         F.col("_first.seq").alias("_first_seq"))
    order = ["first_batch", "name"] if by_name else ["first_batch", "_first_seq"]
    base = base_max if isinstance(base_max, Column) else F.lit(base_max)
    new_members = number_rows(first, order, "member_id", start=base.cast("long") + 1).select(
        "first_batch", "member_id", "name")
    # Stored and new names in one lookup: with a single join, Spark can split a hot name.
    known = lookup.select(F.col("name").alias("_name"), F.col("member_id").alias("_id"),
                          F.lit(None).cast("long").alias("_new_in")).union(
        new_members.select("name", "member_id", F.col("first_batch").cast("long")))
    resolved = rows.join(known, F.col(name_col) == F.col("_name"), "left")
    member = F.col("_id")
    if null_id is not None:
        member = F.when(F.col(name_col).isNull(), F.lit(null_id).cast("long")).otherwise(member)
    resolved = resolved.withColumn("member_id", member.cast("long")).withColumn(
        "is_new", F.coalesce(F.col("batch_id") == F.col("_new_in"), F.lit(False)))
    resolved = resolved.drop("_name", "_id", "_new_in")
    return resolved, new_members.withColumnRenamed("first_batch", "batch_id")


def new_dimension_rows(new_authors: DataFrame, new_publishers: DataFrame, new_subjects: DataFrame
                       ) -> DataFrame:
    """``dimension, member_id, member_name`` for the members a batch adds."""
    parts = [df.select(F.lit(dim).alias("dimension"), "member_id",
                       F.col("name").alias("member_name"))
             for dim, df in (("authors", new_authors), ("publishers", new_publishers),
                             ("subjects", new_subjects))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_bridge(resolved: DataFrame, member_col: str) -> DataFrame:
    """Distinct non-NULL ``(book_id, member)`` links, links to the unknown member included."""
    return (resolved.filter(F.col("book_id").isNotNull() & F.col("member_id").isNotNull())
            .select("batch_id", "book_id", F.col("member_id").alias(member_col))
            .dropDuplicates(["book_id", member_col]))
