"""Jobs: each reads the tables under a data folder and returns one DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables (``raw_books.parquet``, ``shelf_books.parquet``, ...). Jobs
that load a single batch take the newest ``batch_id`` unless one is given:
that is what the hourly run loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.catalog import BOOK_COLUMNS, DIMENSIONS
from folio.operators import cleaning as C
from folio.operators import keys as K
from folio.operators import upkeep as U
from folio.plans.ingest import (CORRECTED, IngestOptions, clean_fields, ingest, ingest_stages,
                                resolved_members)
from folio.sources.tables import (read_catalog, read_raw_books, read_table, read_translations,
                                  unique_rows)


def latest_batch(spark: SparkSession, root: str) -> int:
    """The newest raw batch id (one scalar)."""
    return int(read_table(spark, root, "raw_books").agg(F.max("batch_id")).first()[0])


def _one_batch(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    bid = latest_batch(spark, root) if batch_id is None else batch_id
    return read_raw_books(spark, root, [bid])


def _raw_unique(spark: SparkSession, root: str) -> DataFrame:
    return unique_rows(read_table(spark, root, "raw_books"))


# ---- cleaning, row by row over the whole raw table ----

def quarantine_untitled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with no usable title (NULL, empty, sentinel), with the reason, written as a table."""
    from folio.session import materialize
    return materialize(C.quarantine_untitled(read_table(spark, root, "raw_books").drop("image")),
                       "quarantine")


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row's title normalized: ASCII Latin, first 255 characters, lower case, untrimmed."""
    raw = _raw_unique(spark, root).select("seq", "title").filter(F.col("title").isNotNull())
    return C.normalize_titles(raw)


def dedupe_titles(spark: SparkSession, root: str) -> DataFrame:
    """The first row (lowest seq) of each normalized title within each raw batch."""
    raw = read_table(spark, root, "raw_books").select("batch_id", "seq", "title")
    keyed = C.titled(raw).select("batch_id", "seq", C.normalize_title(F.col("title")).alias("title"))
    return C.dedupe_titles(keyed).select("batch_id", "title", "seq")


def drop_blocklisted(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose normalized title is not on the title blocklist."""
    raw = read_table(spark, root, "raw_books").select("seq", "title").filter(
        F.col("title").isNotNull())
    return C.drop_blocklisted(C.normalize_titles(raw)).select("seq").distinct()


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating text turned into DECIMAL(2,1) after removing parenthesised groups."""
    return C.clean_ratings(_raw_unique(spark, root).select("seq", "rating"))


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """Publication year: the first four-digit run of the date text, if plausible."""
    return C.extract_years(_raw_unique(spark, root).select("seq", "pub_date")).select(
        "seq", "pub_year")


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Author and publisher names transliterated; only the author trimmed."""
    return C.normalize_names(_raw_unique(spark, root).select("seq", "author_name",
                                                             "publisher_name"))


def nullify_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Raw text with the missing-value sentinel as NULL (subjects untouched), verification false."""
    raw = _raw_unique(spark, root).select("seq", *C.RAW_TEXT_COLUMNS)
    return C.nullify_sentinels(raw)


def explode_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subject list text split into at most ten positioned fragments per raw row."""
    return C.explode_subjects(_raw_unique(spark, root).select("seq", "subjects"))


def normalize_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subject fragments turned into normalized French subject names."""
    fragments = C.explode_subjects(_raw_unique(spark, root).select("seq", "subjects"))
    return C.normalize_subjects(fragments, read_translations(spark, root))


def remap_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Normalized subjects with the substring rules applied (a trigger maps to a fixed name)."""
    return C.remap_subjects(normalize_subjects(spark, root))


def dedupe_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subjects per raw row after the cap and the remap."""
    return C.dedupe_subjects(remap_subjects(spark, root))


def translate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles put into French through the supplied translation table."""
    titles = read_table(spark, root, "raw_books").select("title").filter(
        F.col("title").isNotNull()).distinct()
    return C.translate_column(titles, "title", read_translations(spark, root), out="translated")


def repair_staged_books(spark: SparkSession, root: str) -> DataFrame:
    """Stored book columns with float damage (a trailing .0, the text nan) undone."""
    books = read_table(spark, root, "shelf_books").select(
        "book_id", "isbn_10", "isbn_13", "isbn_default", "pub_year", "page_count"
    ).dropDuplicates(["book_id"])
    return C.repair_staged_books(books)


# ---- keys and deltas for one batch ----

def max_ids(spark: SparkSession, root: str) -> DataFrame:
    """The highest stored id of books and of each dimension, 0 for an empty table."""
    return K.max_ids(read_catalog(spark, root))


def dimension_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Name-to-id lookups of the three dimensions, one id per name."""
    return K.dimension_name_lookup(read_catalog(spark, root))


def assign_book_ids(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Ids of a batch's surviving rows, numbered after the stored maximum in batch order."""
    st = ingest_stages(_one_batch(spark, root, batch_id), read_catalog(spark, root),
                       read_translations(spark, root))
    return st.numbered.select("seq", "book_id")


def new_books(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The numbered rows of a batch whose title is not stored yet."""
    st = ingest_stages(_one_batch(spark, root, batch_id), read_catalog(spark, root),
                       read_translations(spark, root))
    return st.new_keys.select("seq", "book_id", "title")


def _delta(spark, root, batch_id, options=IngestOptions()):
    return ingest(_one_batch(spark, root, batch_id), read_catalog(spark, root),
                  read_translations(spark, root), options)


def project_books(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The new books of a batch in the nine typed book columns."""
    return _delta(spark, root, batch_id).books.select(*BOOK_COLUMNS)


def _staged(spark, root, batch_id, location, options):
    from folio.operators.integrity import require_clean
    from folio.plans.ingest import ingest_and_stage
    from folio.session import scratch_path
    from folio.sources.store import layered_catalog
    batch_id = latest_batch(spark, root) if batch_id is None else batch_id
    # Earlier runs into the same location count as stored; an earlier load of this batch is replaced.
    catalog = layered_catalog(spark, read_catalog(spark, root), location, before_batch=batch_id)
    delta, problems = ingest_and_stage(_one_batch(spark, root, batch_id), catalog,
                                       read_translations(spark, root),
                                       location or scratch_path(spark, "ingest"), options)
    require_clean(problems, f"batch {batch_id}")
    return delta.books.drop("batch_id")


def ingest_batch(spark: SparkSession, root: str, batch_id: int | None = None,
                 location: str | None = None) -> DataFrame:
    """The new-book delta of one batch, with author and publisher ids.

    The eight deltas and the untitled rows are audited and written under
    ``location`` (a fresh folder under the checkpoint folder by default).
    """
    return _staged(spark, root, batch_id, location, IngestOptions())


def ingest_batch_corrected(spark: SparkSession, root: str, batch_id: int | None = None,
                           location: str | None = None) -> DataFrame:
    """The new-book delta with the corrected options (see ``IngestOptions``), written likewise."""
    return _staged(spark, root, batch_id, location, CORRECTED)


def _resolved(spark, root, batch_id, dim):
    return resolved_members(_one_batch(spark, root, batch_id), read_catalog(spark, root),
                            read_translations(spark, root))[dim]


def resolve_authors(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Author id of each new book: stored, newly numbered, or the unknown member."""
    return _resolved(spark, root, batch_id, "authors")


def resolve_publishers(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Publisher id of each new book, by the author rule."""
    return _resolved(spark, root, batch_id, "publishers")


def resolve_subjects(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Subject ids of each new book; new names numbered in code-point order."""
    return _resolved(spark, root, batch_id, "subjects")


def new_dimension_rows(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The author, publisher and subject members a batch adds, with their new ids."""
    d = _delta(spark, root, batch_id)
    parts = [getattr(d, dim).select(F.lit(dim).alias("dimension"),
                                    F.col(id_col).alias("member_id"),
                                    F.col(name_col).alias("member_name"))
             for dim, id_col, name_col in (("authors", "author_id", "author_name"),
                                           ("publishers", "publisher_id", "publisher_name"),
                                           ("subjects", "subject_id", "subject_name"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_bridges(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The three bridge deltas linking a batch's new books to their members."""
    d = _delta(spark, root, batch_id)
    parts = [getattr(d, bridge).select(F.lit(bridge).alias("bridge"), "book_id",
                                       F.col(member).alias("member_id"))
             for bridge, member in (("book_authors", "author_id"),
                                    ("book_publishers", "publisher_id"),
                                    ("book_subjects", "subject_id"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def project_covers(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """One cover row per new book, the sentinel for a missing image."""
    return _delta(spark, root, batch_id).covers.select("book_id", "image")


# ---- reports per raw batch ----

def column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values collected per field and batch; rows sharing a ``seq`` count once."""
    from folio.operators.quality import column_counts as counts
    from folio.operators.quality import present_flags
    raw = read_table(spark, root, "raw_books")
    return counts(present_flags(raw).dropDuplicates(["seq"]))


def extraction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw batch: rows, missing values of nine fields, completeness and grade."""
    from folio.operators.quality import extraction_quality_report as report
    return report(read_table(spark, root, "raw_books"))


def quality_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Fields missing from an hourly batch far more often than in the week before."""
    from folio.operators.quality import quality_alarms as alarms
    return alarms(read_table(spark, root, "raw_books"))


def batch_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and new books per batch, each batch taken alone against the stored catalog."""
    from folio.operators.quality import batch_novelty as novelty
    raw = _raw_unique(spark, root).drop("image")
    keyed = C.titled(raw).select("batch_id", "seq", C.normalize_title(F.col("title")).alias("title"))
    survivors = C.drop_blocklisted(C.dedupe_titles(keyed))
    stored = read_catalog(spark, root).books.select("title")
    fresh = (survivors.join(stored, "title", "left_anti")
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_books")))
    return novelty(raw, fresh)


# ---- catalog queries ----

def list_books(spark: SparkSession, root: str, book_id: int | None = None,
               limit: int | None = None) -> DataFrame:
    """Stored books ordered by id, optionally one id, optionally limited."""
    from folio.operators.queries import list_books as q
    return q(read_catalog(spark, root), book_id, limit)


def list_authors(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Stored authors ordered by id, the unknown member included."""
    from folio.operators.queries import list_members
    return list_members(read_catalog(spark, root), "authors", limit)


def list_publishers(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Stored publishers ordered by id."""
    from folio.operators.queries import list_members
    return list_members(read_catalog(spark, root), "publishers", limit)


def list_subjects(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Stored subjects ordered by id."""
    from folio.operators.queries import list_members
    return list_members(read_catalog(spark, root), "subjects", limit)


def books_by_author(spark: SparkSession, root: str, name: str | None = None,
                    limit: int | None = None) -> DataFrame:
    """Books through the author bridge, optionally for one name (case and accents ignored)."""
    from folio.operators.queries import books_by_member
    return books_by_member(read_catalog(spark, root), "authors", name, limit)


def books_by_publisher(spark: SparkSession, root: str, name: str | None = None,
                       limit: int | None = None) -> DataFrame:
    """Books through the publisher bridge, optionally for one name."""
    from folio.operators.queries import books_by_member
    return books_by_member(read_catalog(spark, root), "publishers", name, limit)


def books_by_subject(spark: SparkSession, root: str, name: str | None = None,
                     limit: int | None = None) -> DataFrame:
    """Books through the subject bridge, optionally for one subject; one row per link."""
    from folio.operators.queries import books_by_member
    return books_by_member(read_catalog(spark, root), "subjects", name, limit)


# ---- audits ----

def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Stored titles held under more than one book id."""
    from folio.operators.queries import duplicate_titles as q
    return q(read_catalog(spark, root))


def author_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Books, subjects and batch span of every stored author."""
    from folio.operators.queries import author_catalog_stats as q
    return q(read_catalog(spark, root))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary keys, repeated titles and missing required values in the stored catalog."""
    from folio.operators.integrity import check_keys as audit
    return audit(read_catalog(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Stored values outside their declared domains (text lengths, rating and year ranges)."""
    from folio.operators.integrity import check_domains as audit
    return audit(read_catalog(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows whose book or member is not stored."""
    from folio.operators.integrity import check_foreign_keys as audit
    return audit(read_catalog(spark, root))


def catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and rule over all audits; one passing row when clean."""
    from folio.operators.integrity import catalog_audit as audit
    return audit(read_catalog(spark, root))


# ---- extraction from fetched pages and lookup responses ----

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    from folio.operators.extraction import parsed_book_pages
    return parsed_book_pages(read_table(spark, root, "web_pages"))


def crawl_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Every result link of the listing pages, in order, with the latest fetched page for it."""
    from folio.operators.extraction import crawl_listing_links as crawl
    return crawl(read_table(spark, root, "web_pages"))


def extract_book_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, rating, author, date, publisher and page-count text of each book page."""
    from folio.operators.extraction import extract_book_fields as fields
    return fields(_parsed(spark, root))


def extract_isbns(spark: SparkSession, root: str) -> DataFrame:
    """French ISBN-10, French ISBN-13 and non-French ISBN-13 of each book page."""
    from folio.operators.extraction import extract_isbns as isbns
    return isbns(_parsed(spark, root))


def extract_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The subject link texts of each book page, in page order."""
    from folio.operators.extraction import extract_subjects as subjects
    return subjects(_parsed(spark, root))


def attach_covers(spark: SparkSession, root: str) -> DataFrame:
    """Cover url of each book page and its downloaded bytes as base64 text."""
    from folio.operators.extraction import attach_covers as covers
    return covers(_parsed(spark, root), read_table(spark, root, "fetches"))


def isbn_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The first French ISBN of each title query's latest ISBN-service answer."""
    from folio.operators.lookups import isbn_candidates as candidates
    return candidates(read_table(spark, root, "fetches"))


def volume_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Title, page count, French identifier, authors and categories per volume search."""
    from folio.operators.lookups import volume_metadata as volumes
    return volumes(read_table(spark, root, "fetches"))


def pending_lookups(spark: SparkSession, root: str) -> DataFrame:
    """ISBN and volume lookups the book pages still need that no fetch has answered."""
    from folio.operators.extraction import extract_book_fields as fields, extract_isbns as isbns
    from folio.operators.lookups import pending_lookups as pending
    parsed = _parsed(spark, root)
    return pending(fields(parsed), isbns(parsed), read_table(spark, root, "fetches"))


def _enrich_inputs(spark, root):
    from folio.operators import extraction as X
    from folio.operators import lookups as L
    from folio.session import materialize
    parsed = materialize(_parsed(spark, root))
    fetches = read_table(spark, root, "fetches")
    return parsed, X.extract_book_fields(parsed), L.volume_metadata(fetches), fetches


def resolve_isbn(spark: SparkSession, root: str) -> DataFrame:
    """French ISBNs of each book page from the page or, failing that, the lookups in order."""
    from folio.operators import extraction as X
    from folio.operators import lookups as L
    parsed, fields, volumes, fetches = _enrich_inputs(spark, root)
    return L.resolve_isbn(fields, X.extract_isbns(parsed), L.isbn_candidates(fetches), volumes,
                          read_translations(spark, root))


def fill_author(spark: SparkSession, root: str) -> DataFrame:
    """Author of each book page, from the volume search when the element is empty."""
    from folio.operators import lookups as L
    _, fields, volumes, _ = _enrich_inputs(spark, root)
    return L.fill_author(fields, volumes)


def fill_page_count(spark: SparkSession, root: str) -> DataFrame:
    """Page count of each book page, falling back to the volume search."""
    from folio.operators import lookups as L
    _, fields, volumes, _ = _enrich_inputs(spark, root)
    return L.fill_page_count(fields, volumes)


def fill_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subjects of each book page, or the volume search categories when it lists none."""
    from folio.operators import extraction as X
    from folio.operators import lookups as L
    parsed, fields, volumes, _ = _enrich_inputs(spark, root)
    return L.fill_subjects(fields, X.extract_subjects(parsed), volumes)


def assemble_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Extracted page fields in the raw format, one row per linked page, in crawl order."""
    from folio.operators import extraction as X
    from folio.operators import lookups as L
    parsed, fields, volumes, fetches = _enrich_inputs(spark, root)
    order = X.crawl_order(X.crawl_listing_links(read_table(spark, root, "web_pages")))
    record = (X.extract_book_fields(parsed)
              .join(X.extract_isbns(parsed), "page_id", "left")
              .join(L.fill_subjects(fields, X.extract_subjects(parsed), volumes), "page_id", "left")
              .join(X.attach_covers(parsed, fetches).select("page_id", "image"), "page_id", "left"))
    return X.assemble_raw_records(order.join(record, "page_id"))


def scrape_to_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole extraction: fetched pages and responses become one raw batch."""
    from folio.plans.scrape import scrape
    return scrape(read_table(spark, root, "web_pages"), read_table(spark, root, "fetches"),
                  read_translations(spark, root))


# ---- files: raw CSV, staged tables, archives, cover documents ----

def raw_batch_csv_roundtrip(spark: SparkSession, root: str, batch_id: int | None = None
                            ) -> DataFrame:
    """Write one raw batch as CSV and read it back as twelve text fields."""
    from folio.session import scratch_path
    from folio.sources.csv_files import read_raw_batch, write_raw_batch
    path = scratch_path(spark, "raw-csv")
    write_raw_batch(unique_rows(_one_batch(spark, root, batch_id)), path)
    return read_raw_batch(spark, path)


def staged_tables_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Stage the catalog's eight tables as interchange CSVs, read them back, count differences."""
    from functools import reduce

    from folio.catalog import SCHEMAS
    from folio.session import scratch_path
    from folio.sources.csv_files import read_staged_tables, write_staged_tables
    catalog = read_catalog(spark, root)
    folder = scratch_path(spark, "staged")
    write_staged_tables(catalog, folder)
    back = read_staged_tables(spark, folder)
    parts = []
    for table, schema in SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        orig = getattr(catalog, table).select(*cols)
        read = getattr(back, table).select(*cols)
        differing = read.exceptAll(orig).unionByName(orig.exceptAll(read))
        tagged = read.select(F.lit(1).alias("_r"), F.lit(0).alias("_d")).unionByName(
            differing.select(F.lit(0).alias("_r"), F.lit(1).alias("_d")))
        parts.append(tagged.agg(
            F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("differing"))
            .select(F.lit(table).alias("table_name"), "rows", "differing"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def archive_batch(spark: SparkSession, root: str) -> DataFrame:
    """Archive every raw batch and its delta under the batch's run stamp."""
    from folio.plans.ingest import ingest
    from folio.session import scratch_path
    from folio.sources.store import archive_batches
    raw = read_table(spark, root, "raw_books")
    delta = ingest(raw, read_catalog(spark, root), read_translations(spark, root))
    return archive_batches(raw, scratch_path(spark, "archive"), delta)


def export_cover_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored covers as line-delimited JSON documents, read back."""
    from folio.session import scratch_path
    from folio.sources.store import export_cover_documents as export
    return export(read_table(spark, root, "shelf_covers"), scratch_path(spark, "covers-json"))


# ---- whole-catalog plans ----

def backfill_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the catalog from the seeded empty catalog by ingesting every raw batch in order."""
    from folio.plans.backfill import backfill
    from folio.session import scratch_path
    books, _ = backfill(spark, read_table(spark, root, "raw_books"),
                        read_translations(spark, root), scratch_path(spark, "backfill"))
    return books


def rebuild_latin_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the catalog with other scripts in Latin letters and without empty subjects.

    One row per book with the names of its author, publisher and subjects.
    Titles that differ only in script become one book.
    """
    from folio.catalog import empty_catalog
    from folio.functions.text import LATIN_LETTERS
    from folio.plans.backfill import backfill
    from folio.session import scratch_path
    from folio.sources.store import layered_catalog
    location = scratch_path(spark, "latin-catalog")
    backfill(spark, read_table(spark, root, "raw_books"), read_translations(spark, root), location,
             IngestOptions(letters=LATIN_LETTERS, drop_empty_subjects=True))
    return U.books_with_names(layered_catalog(spark, empty_catalog(spark), location))


def consecutive_hourly_runs(spark: SparkSession, root: str, location: str | None = None
                            ) -> DataFrame:
    """Ingest every raw batch in order, each run continuing from the last; the log of all runs.

    A batch that fails its audit is rejected and leaves no trace in later ids.
    With a ``location``, the next call goes on with the batches that came since.
    """
    from folio.plans.backfill import ingest_runs
    from folio.session import scratch_path
    location = location or scratch_path(spark, "runs")
    catalog, translations = read_catalog(spark, root), read_translations(spark, root)
    ingest_runs(read_table(spark, root, "raw_books"), catalog, translations, location)
    # The scraper may deliver its last batch twice; that has no effect.
    return ingest_runs(_one_batch(spark, root, None), catalog, translations, location)[1]


def hourly_catalog_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Scrape the fetched pages into the next hour's raw batch, then score, clean, stage,
    archive and load it on top of the stored catalog.

    With a ``location``, the run continues from those before it, and the next one from it.
    """
    from folio.plans.backfill import hourly_refresh, read_runs
    from folio.plans.scrape import scrape
    from folio.session import scratch_path
    raw_books = read_table(spark, root, "raw_books")
    stats = raw_books.agg(F.max("batch_id").alias("b"), F.max("seq").alias("s")).first()
    pages = read_table(spark, root, "web_pages")
    run_ts = pages.agg(F.max("fetched_at")).first()[0]
    scraped = scrape(pages, read_table(spark, root, "fetches"), read_translations(spark, root))
    location = location or scratch_path(spark, "catalog")
    last = read_runs(spark, location).agg(F.max("batch_id")).first()[0]
    number = 1 + max(int(stats["b"]), -1 if last is None else last)
    batch = (scraped.withColumn("seq", F.col("seq") + F.lit(int(stats["s"]) + 1))
             .withColumn("batch_id", F.lit(number).cast("long"))
             .withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
             .withColumn("scraped_at", F.col("run_ts")))
    return hourly_refresh(spark, batch, read_catalog(spark, root), read_translations(spark, root),
                          location, scratch_path(spark, "archive"), scratch_path(spark, "staged"))


# ---- upkeep of the stored catalog ----

def subject_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of subjects, the number of stored books linked to both."""
    return U.subject_cooccurrence(read_catalog(spark, root))


def similar_books(spark: SparkSession, root: str) -> DataFrame:
    """For every stored book, the ten other books whose subjects overlap most with its own."""
    from folio.operators.recommend import similar_books as similar
    return similar(read_catalog(spark, root))


def top_rated_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated stored books of every subject."""
    return U.top_rated_by_subject(read_catalog(spark, root), read_table(spark, root, "raw_books"))


def refresh_stored_books(spark: SparkSession, root: str) -> DataFrame:
    """Stored books with their gaps filled from all scrapes of the same title."""
    raw = read_table(spark, root, "raw_books").drop("image", "subjects")
    cleaned = clean_fields(raw, IngestOptions())
    return U.refresh_books(read_catalog(spark, root), cleaned)


def verify_isbns(spark: SparkSession, root: str) -> DataFrame:
    """Check digits and sharing of all stored ISBNs; writes the books with the verified flag."""
    from folio.session import materialize
    books = materialize(U.verify_isbns(read_catalog(spark, root)), "verified-books")
    return books.select("book_id", "valid", "invalid", "shared", "isbn_verified")


def merge_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Members stored under several spellings and the one that stays; writes the merged tables."""
    from folio.session import materialize
    catalog = read_catalog(spark, root)
    merges = materialize(U.member_merges(catalog), "member-merges")
    merged = U.merge_members(catalog, merges)
    for dim, (_, _, bridge) in DIMENSIONS.items():
        materialize(getattr(merged, dim), f"merged-{dim}")
        materialize(getattr(merged, bridge), f"merged-{bridge}")
    return merges


def export_book_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One JSON document per stored book with its names and cover, written and read back.

    The documents go to the new folder ``path``, by default one under the checkpoint folder.
    """
    from folio.session import scratch_path
    documents = U.book_documents(read_catalog(spark, root))
    path = path or scratch_path(spark, "book-documents")
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


def urls_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Listing and book urls that are known but were never fetched with success."""
    from folio.operators.extraction import urls_to_refetch as lost
    return lost(read_table(spark, root, "web_pages"))


def untranslated_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Scraped subject texts that the translation table lacks, with their number of uses."""
    fragments = C.explode_subjects(_raw_unique(spark, root).select("seq", "subjects"))
    return C.untranslated_subjects(fragments, read_translations(spark, root))


def search_books(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored books that match each subject name best, from a written word index."""
    from folio.operators.search import search_books as search
    catalog = read_catalog(spark, root)
    return search(catalog, catalog.subjects.select(F.col("subject_name").alias("search")))


def propose_member_merges(spark: SparkSession, root: str) -> DataFrame:
    """Authors, publishers and subjects whose names differ in word order or by a typo."""
    from folio.operators.search import propose_merges
    return propose_merges(read_catalog(spark, root))


def distinct_counts_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Different titles and authors of every range of days, from one written summary per batch."""
    from folio.operators.distinct_counts import counts_by_range, summarize_batches
    from folio.session import materialize
    return counts_by_range(materialize(summarize_batches(read_table(spark, root, "raw_books")),
                                       "batch-summaries"))
