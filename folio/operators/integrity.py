"""Integrity audits and table rewrites for a catalog kept in plain files.

Files enforce no keys, so the schema's rules become audits that return the
violating rows, and deletes and rekeys become jobs that return new tables.
Every audit is a grouped aggregate or an anti join; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.catalog import DIMENSIONS, KEYS, Catalog
from folio.session import restrict_to_keys

# Column domains of the catalog schema.
TITLE_MAX = 255
NAME_MAX = 255
ISBN_10_MAX = 10
ISBN_13_MAX = 13
RATING_RANGE = (-9.9, 9.9)
YEAR_RANGE = (1901, 2155)

def _null_long():
    return F.lit(None).cast("long")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_keys(catalog: Catalog) -> DataFrame:
    """Repeated keys, titles held by several ids, and NULL required columns.

    Columns: ``table_name, rule, key_1, key_2, rows``.
    """
    parts = []
    for table, keys in KEYS.items():
        df = getattr(catalog, table)
        k1 = F.col(keys[0])
        k2 = F.col(keys[1]) if len(keys) > 1 else _null_long()
        present = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        dup = (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
               .filter(F.col("rows") > 1)
               .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                       k1.cast("long").alias("key_1"), k2.cast("long").alias("key_2"),
                       F.col("rows").cast("long")))
        parts.append(dup)
        null_cond = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        if table == "books":
            null_cond = null_cond | F.col("title").isNull() | F.col("isbn_verified").isNull()
        nulls = df.filter(null_cond).select(
            F.lit(table).alias("table_name"), F.lit("null_column").alias("rule"),
            k1.cast("long").alias("key_1"), k2.cast("long").alias("key_2"),
            F.lit(1).cast("long").alias("rows"))
        parts.append(nulls)
    titles = (catalog.books.filter(F.col("title").isNotNull())
              .groupBy("title")
              .agg(F.countDistinct("book_id").alias("_ids"), F.min("book_id").alias("key_1"),
                   F.count(F.lit(1)).alias("rows"))
              .filter(F.col("_ids") > 1)
              .select(F.lit("books").alias("table_name"), F.lit("duplicate_title").alias("rule"),
                      F.col("key_1").cast("long"), _null_long().alias("key_2"),
                      F.col("rows").cast("long")))
    parts.append(titles)
    return _union(parts)


def check_domains(catalog: Catalog) -> DataFrame:
    """Values outside the declared domains: ``table_name, id, rule``, one row per broken rule."""
    books = catalog.books.dropDuplicates()
    rules = [
        ("title_length", F.length("title") > TITLE_MAX),
        ("isbn_10_length", F.length("isbn_10") > ISBN_10_MAX),
        ("isbn_13_length", F.length("isbn_13") > ISBN_13_MAX),
        ("isbn_default_length", F.length("isbn_default") > ISBN_13_MAX),
        ("rating_range", ~F.col("rating").cast("double").between(*RATING_RANGE)),
        ("year_range", ~F.col("pub_year").between(*YEAR_RANGE)),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    parts = [books.select(F.lit("books").alias("table_name"), F.col("book_id").alias("id"),
                          F.explode(failed).alias("rule"))]
    for dim, (id_col, name_col, _) in DIMENSIONS.items():
        parts.append(getattr(catalog, dim).filter(F.length(name_col) > NAME_MAX).select(
            F.lit(dim).alias("table_name"), F.col(id_col).alias("id"),
            F.lit("name_length").alias("rule")))
    return _union(parts).distinct()


def check_foreign_keys(catalog: Catalog) -> DataFrame:
    """Bridge rows whose book or member is missing: ``bridge, side, book_id, member_id``."""
    parts = []
    book_ids = catalog.books.select("book_id").distinct()
    for dim, (id_col, _, bridge) in DIMENSIONS.items():
        links = getattr(catalog, bridge).select("book_id", F.col(id_col).alias("member_id"))
        members = getattr(catalog, dim).select(F.col(id_col).alias("member_id")).distinct()
        parts.append(links.join(book_ids, "book_id", "left_anti").select(
            F.lit(bridge).alias("bridge"), F.lit("book").alias("side"), "book_id", "member_id"))
        parts.append(links.join(members, "member_id", "left_anti").select(
            F.lit(bridge).alias("bridge"), F.lit("member").alias("side"), "book_id", "member_id"))
    return _union(parts).distinct()


def catalog_audit(catalog: Catalog) -> DataFrame:
    """Violations per (table, rule) across the three audits; one passing row when clean."""
    keys = check_keys(catalog).select("table_name", "rule")
    domains = check_domains(catalog).select("table_name", "rule")
    fks = check_foreign_keys(catalog).select(
        F.col("bridge").alias("table_name"), F.concat(F.lit("orphan_"), F.col("side")).alias("rule"))
    counts = (keys.unionByName(domains).unionByName(fks)
              .groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("long").alias("violations")))
    # One row when nothing failed: the global count is a single row, filtered.
    clean = (counts.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
             .select(F.lit(None).cast("string").alias("table_name"),
                     F.lit(None).cast("string").alias("rule"),
                     F.lit(0).cast("long").alias("violations")))
    return counts.withColumn("passed", F.lit(False)).unionByName(
        clean.withColumn("passed", F.lit(True)))


def delete_books(catalog: Catalog, ids: DataFrame) -> tuple[Catalog, DataFrame]:
    """Remove books (every copy), their bridge rows and covers; members stay.

    Returns the new catalog and ``table_name, removed, kept`` per affected table.
    """
    doomed = ids.select("book_id").distinct()
    tables = {"books": catalog.books, "book_authors": catalog.book_authors,
              "book_publishers": catalog.book_publishers, "book_subjects": catalog.book_subjects,
              "covers": catalog.covers}
    kept, counts = {}, []
    for name, df in tables.items():
        marked = df.join(doomed.withColumn("_gone", F.lit(True)), "book_id", "left")
        kept[name] = marked.filter(F.col("_gone").isNull()).drop("_gone")
        counts.append(marked.agg(
            F.count_if(F.col("_gone").isNotNull()).cast("long").alias("removed"),
            F.count_if(F.col("_gone").isNull()).cast("long").alias("kept"))
            .select(F.lit(name).alias("table_name"), "removed", "kept"))
    return catalog.with_tables(**kept), _union(counts)


def rekey_books(catalog: Catalog, mapping: DataFrame) -> Catalog:
    """Replace book ids through ``mapping`` (``book_id, new_id``) in books, bridges and covers."""
    m = mapping.select("book_id", "new_id").dropDuplicates(["book_id"])
    out = {}
    for name in ("books", "book_authors", "book_publishers", "book_subjects", "covers"):
        df = getattr(catalog, name)
        cols = [F.coalesce(F.col("new_id"), F.col("book_id")).alias("book_id") if c == "book_id"
                else F.col(c) for c in df.columns]
        out[name] = df.join(m, "book_id", "left").select(*cols)
    return catalog.with_tables(**out)


def catalog_rows(catalog: Catalog) -> DataFrame:
    """Books, bridges and covers as one bag: ``table_name, book_id, member_id``."""
    parts = [catalog.books.select(F.lit("books").alias("table_name"), "book_id",
                                  _null_long().alias("member_id")),
             catalog.covers.select(F.lit("covers").alias("table_name"), "book_id",
                                   _null_long().alias("member_id"))]
    for dim, (id_col, _, bridge) in DIMENSIONS.items():
        parts.append(getattr(catalog, bridge).select(F.lit(bridge).alias("table_name"), "book_id",
                                                     F.col(id_col).alias("member_id")))
    return _union(parts)


def check_member_changes(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """For requested ``dimension, member_id``: blocked when its bridge still refers to it."""
    parts = []
    for dim, (id_col, _, bridge) in DIMENSIONS.items():
        used = getattr(catalog, bridge).select(F.col(id_col).alias("member_id")).distinct()
        asked = requests.filter(F.col("dimension") == dim).select("dimension", "member_id")
        parts.append(asked.join(used.withColumn("blocked", F.lit(True)), "member_id", "left")
                     .select("dimension", "member_id",
                             F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked")))
    return _union(parts)


def delta_problems(catalog: Catalog, delta: Catalog) -> DataFrame:
    """Broken rules of a delta with the row's first key: ``table_name, rule, id``.

    Checked are the delta's own keys and domains, and its links to books of the delta and
    members of the catalog or the delta.
    """
    merged = {}
    for name, (id_col, _, bridge) in DIMENSIONS.items():
        cols = getattr(delta, name).columns[:2]
        # Only stored members the delta's links name matter; narrow them without a shuffle.
        stored = restrict_to_keys(getattr(catalog, name).select(*cols),
                                  getattr(delta, bridge), [id_col])
        merged[name] = stored.unionByName(getattr(delta, name).select(*cols))
    view = delta.with_tables(**merged)
    return (check_keys(delta).select("table_name", "rule", F.col("key_1").alias("id"))
            .unionByName(check_domains(delta).select("table_name", "rule", "id"))
            .unionByName(check_foreign_keys(view).select(
                F.col("bridge").alias("table_name"),
                F.concat(F.lit("orphan_"), F.col("side")).alias("rule"), F.col("book_id").alias("id"))))


def audit_delta(catalog: Catalog, delta: Catalog) -> DataFrame:
    """Audit a delta before loading it: ``table_name, rule`` for each violation."""
    return delta_problems(catalog, delta).select("table_name", "rule")


def faulty_batches(catalog: Catalog, delta: Catalog) -> DataFrame:
    """The batches with a row that breaks a rule: ``batch_id``."""
    rows = _union([getattr(delta, table).select(F.lit(table).alias("table_name"),
                                                F.col(keys[0]).alias("id"), "batch_id")
                   for table, keys in KEYS.items()])
    problems = delta_problems(catalog, delta).select("table_name", "id").distinct()
    return rows.join(problems, ["table_name", "id"], "left_semi").select("batch_id").distinct()


def require_clean(problems: DataFrame, what: str) -> None:
    """Raise ``ValueError`` with the broken rules when an audit found any."""
    rules = [f"{r.table_name}: {r.rule}" for r in
             problems.select("table_name", "rule").distinct().limit(20).collect()]
    if rules:
        raise ValueError(f"{what} was not loaded; its audit found " + ", ".join(rules))
