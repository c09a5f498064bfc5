"""Ingestion: raw batches plus the stored catalog become the eight catalog deltas.

``ingest`` handles one batch or many. With many, the result is the one of
ingesting them one at a time in ``batch_id`` order, each seeing the catalog
the earlier ones left (see ``folio.operators.keys``), computed in a single
set-based plan. Order of work: set aside untitled rows, normalize titles,
keep the first row per title, drop the blocklist, number, drop known titles,
then clean the surviving rows and resolve their authors, publishers and
subjects. Images stay out of every shuffle until the cover table joins them
back for the new books only.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.catalog import BOOK_COLUMNS, DIMENSIONS, UNKNOWN_ID, Catalog, Delta
from folio.functions.text import SENTINEL, nullify, parse_list_literal
from folio.functions.values import clean_rating, extract_year
from folio.operators import cleaning as C
from folio.operators import keys as K
from folio.session import materialize, plan_for_memory
from folio.sources.tables import unique_rows


@dataclass(frozen=True)
class IngestOptions:
    """Rules of ingestion. The defaults reproduce the historical catalog.

    ``corrected`` turns on the evidently intended behaviour: ISBN-13 cells
    holding ten characters move to ISBN-10, a list of authors keeps its first
    author, subject lists are parsed as lists and kept whole, accented capitals survive
    subject folding, and the missing-value subject links to the unknown member.

    ``letters`` spells letters of other scripts in Latin ones, such as
    ``folio.functions.text.LATIN_LETTERS``, in titles, names and subjects.
    ``drop_empty_subjects`` leaves out subjects of which no letter remains.
    """

    blocklist: tuple[str, ...] = C.DEFAULT_BLOCKLIST
    subject_rules: tuple[tuple[str, str], ...] = C.DEFAULT_SUBJECT_RULES
    subject_cap: int = 10
    year_range: tuple[int, int] = (1901, 2100)
    corrected: bool = False
    letters: Mapping[str, str] | None = None
    drop_empty_subjects: bool = False


CORRECTED = IngestOptions(corrected=True)


def stored_maxima(catalog: Catalog) -> dict[str, int]:
    """The highest stored id of books and of each dimension, in one job (four scalars)."""
    parts = [catalog.books.agg(F.max("book_id").alias("m")).select(F.lit("books").alias("t"), "m")]
    for dim, (id_col, _, _) in DIMENSIONS.items():
        parts.append(getattr(catalog, dim).agg(F.max(id_col).alias("m"))
                     .select(F.lit(dim).alias("t"), "m"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {t: int(m or 0) for t, m in union.collect()}


def clean_fields(rows: DataFrame, options: IngestOptions) -> DataFrame:
    """Typed book columns and cleaned names of raw rows."""
    lo, hi = options.year_range
    out = C.normalize_names(rows, options.letters)
    # A title is normalized by now: lower-case sentinel text in it was a real title.
    out = C.nullify_sentinels(out, keep=("subjects", "title"))
    out = (out.withColumn("rating", clean_rating(F.col("rating")))
           .withColumn("pub_year", extract_year(F.col("pub_date"), lo, hi))
           .withColumn("page_count", C.page_count_value(F.col("page_count"))))
    if options.corrected:
        # A ten-character ISBN-13 moves to the first empty place; with none it stays.
        ten = F.coalesce(F.length("isbn_13") == 10, F.lit(False))
        to_10 = ten & F.col("isbn_10").isNull()
        to_default = ten & ~to_10 & F.col("isbn_default").isNull()
        out = out.withColumns({
            "isbn_10": F.when(to_10, F.col("isbn_13")).otherwise(F.col("isbn_10")),
            "isbn_default": F.when(to_default, F.col("isbn_13")).otherwise(F.col("isbn_default")),
            "isbn_13": F.when(~to_10 & ~to_default, F.col("isbn_13"))})
        authors = parse_list_literal(F.col("author_name"))
        first = F.when(F.col("author_name").startswith("["), F.try_element_at(authors, F.lit(1)))
        out = out.withColumn("author_name", F.coalesce(first, F.col("author_name")))
        out = out.withColumn("author_name", F.when(F.col("author_name") == "None",
                                                   F.lit(None)).otherwise(F.col("author_name")))
    return out


@dataclass
class IngestStages:
    """Intermediate results of one ingestion, shared by the deltas and inspection jobs."""

    quarantine: DataFrame
    numbered: DataFrame
    new_keys: DataFrame
    new_rows: DataFrame
    resolved: dict
    members: dict


def ingest_stages(raw: DataFrame, catalog: Catalog, translations: DataFrame,
                  options: IngestOptions = IngestOptions()) -> IngestStages:
    """Run the ingestion up to member resolution; see ``ingest``."""
    plan_for_memory(raw.sparkSession)
    rows = unique_rows(raw.drop("image"))
    quarantine = C.quarantine_untitled(rows)

    keyed = C.titled(rows).select("batch_id", "seq",
                                  C.normalize_title(F.col("title"), options.letters).alias("title"))
    # Numbering reads them several times; titles are normalized and compared once.
    survivors = materialize(C.drop_blocklisted(C.dedupe_titles(keyed), options.blocklist),
                            "survivors")
    maxima = stored_maxima(catalog)
    numbered = K.assign_book_ids(survivors, catalog.books, maxima["books"])
    # The shared intermediate: every delta below starts from the new books' keys.
    new_keys = materialize(numbered.filter("is_new").select("batch_id", "seq", "book_id", "title"))

    fields = rows.drop("title", "batch_id", "run_ts", "scraped_at")
    new_rows = materialize(clean_fields(new_keys.join(fields, "seq"), options))

    resolved, members = {}, {}
    for dim in ("authors", "publishers"):
        id_col, name_col, _ = DIMENSIONS[dim]
        table = getattr(catalog, dim)
        resolved[dim], members[dim] = K.resolve_members(
            new_rows.select("batch_id", "seq", "book_id", name_col), name_col,
            K.dimension_lookup(table, id_col, name_col), maxima[dim])

    # Subjects: fragments (at most ten by the historical rule), normalized, remapped, deduplicated.
    fragments = C.explode_subjects(new_rows.select("seq", "subjects"),
                                   None if options.corrected else options.subject_cap,
                                   list_aware=options.corrected)
    names = C.normalize_subjects(fragments, translations, fold_after_lower=options.corrected,
                                 letters=options.letters)
    if options.drop_empty_subjects:
        names = names.where("subject_name != ''")
    pairs = C.dedupe_subjects(C.remap_subjects(names, options.subject_rules))
    pairs = pairs.join(new_rows.select("seq", "batch_id", "book_id"), "seq")
    if options.corrected:
        pairs = pairs.withColumn("subject_name", F.when(
            F.col("subject_name") == SENTINEL, F.lit(None)).otherwise(F.col("subject_name")))
    # Spelling the subjects is most of the work, and members, links and audit all start from here.
    pairs = materialize(pairs, "book-subjects")
    resolved["subjects"], members["subjects"] = K.resolve_members(
        pairs, "subject_name", K.dimension_lookup(catalog.subjects, "subject_id", "subject_name"),
        maxima["subjects"], by_name=True, null_id=UNKNOWN_ID)
    return IngestStages(quarantine, numbered, new_keys, new_rows, resolved, members)


def ingest(raw: DataFrame, catalog: Catalog, translations: DataFrame,
           options: IngestOptions = IngestOptions()) -> Delta:
    """Turn raw batches into the eight deltas (each row tagged with its ``batch_id``).

    ``raw`` holds the raw rows of the batches to load (copies under one
    ``seq`` are counted once). ``catalog`` is the state before the first of
    them. The delta's ``books`` also carries ``author_id`` and
    ``publisher_id``; ``quarantine`` lists the rows set aside for want of a
    title.
    """
    st = ingest_stages(raw, catalog, translations, options)
    author_ids = st.resolved["authors"].select("book_id", F.col("member_id").alias("author_id"))
    publisher_ids = st.resolved["publishers"].select(
        "book_id", F.col("member_id").alias("publisher_id"))
    books = (st.new_rows.withColumn("isbn_verified", F.lit(False))
             .join(author_ids, "book_id").join(publisher_ids, "book_id")
             .select(*BOOK_COLUMNS, "author_id", "publisher_id", "batch_id"))

    images = raw.select("seq", "image").join(st.new_keys.select("seq", "batch_id", "book_id"), "seq")
    covers = (images.dropDuplicates(["seq"])
              .select("book_id", F.coalesce(nullify(F.col("image")), F.lit(SENTINEL)).alias("image"),
                      "batch_id"))

    def member_rows(dim: str) -> DataFrame:
        id_col, name_col, _ = DIMENSIONS[dim]
        return st.members[dim].select(F.col("member_id").alias(id_col),
                                      F.col("name").alias(name_col), "batch_id")

    return Delta(
        books=books,
        authors=member_rows("authors"),
        publishers=member_rows("publishers"),
        subjects=member_rows("subjects"),
        book_authors=K.build_bridge(st.resolved["authors"], "author_id"),
        book_publishers=K.build_bridge(st.resolved["publishers"], "publisher_id"),
        book_subjects=K.build_bridge(st.resolved["subjects"], "subject_id"),
        covers=covers,
        quarantine=st.quarantine,
    )


def store_delta(delta: Delta) -> Delta:
    """The delta with its tables written once, for an audit and a load that both read them.

    Read from the plan of ``ingest``, each of the two would repeat its joins for every
    table. Covers stay as they are: only the load reads their images.
    """
    return delta.with_tables(**{name: materialize(df, f"delta-{name}")
                                for name, df in delta.tables().items() if name != "covers"})


def ingest_and_stage(raw: DataFrame, catalog: Catalog, translations: DataFrame, location: str,
                     options: IngestOptions = IngestOptions()) -> tuple[Delta, DataFrame]:
    """Ingest raw batches, audit the delta, and write it under ``location`` when it passes.

    The eight deltas go to the load partition of the lowest batch id (see
    ``folio.sources.store``) and the rows set aside for want of a title to
    ``quarantine``. The audit checks keys, domains and foreign keys of the
    delta against the catalog before anything is written; a delta with no new
    book, or with a violation, writes nothing. Returns the delta (its new
    books written once and reused) and the audit's violations.
    """
    import os

    from folio.operators.integrity import audit_delta
    from folio.sources.store import LOAD_COLUMN, write_load

    delta = ingest(raw, catalog, translations, options)
    books = materialize(delta.books, "new-books")
    delta = delta.with_tables(books=books)
    problems = materialize(audit_delta(catalog, delta), "delta-audit")
    first = books.agg(F.min("batch_id")).first()[0]
    if first is None or not problems.isEmpty():
        return delta, problems
    write_load(delta, location, load_id=int(first))
    (delta.quarantine.withColumn(LOAD_COLUMN, F.lit(int(first)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN).parquet(os.path.join(location, "quarantine")))
    return delta, problems


def resolved_members(raw: DataFrame, catalog: Catalog, translations: DataFrame,
                     options: IngestOptions = IngestOptions()) -> dict[str, DataFrame]:
    """Per-book member resolution with ``is_new`` flags, one DataFrame per dimension."""
    st = ingest_stages(raw, catalog, translations, options)
    out = {}
    for dim, (id_col, name_col, _) in DIMENSIONS.items():
        out[dim] = st.resolved[dim].select("book_id", name_col,
                                           F.col("member_id").alias(id_col), "is_new")
    return out
