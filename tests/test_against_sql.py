"""Each query that has a DuckDB statement returns the same rows as DuckDB over the same tables.

Runs over the smallest scale and over the folder of odd rows (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from folio import jobs
from folio.operators import cleaning_sql, reports_sql
from folio.plans import ingest_sql

from .compare import assert_same
from .conftest import data_dir

PAIRS = [
    (jobs.ingest_batch, ingest_sql.INGEST_BATCH),
    (jobs.quarantine_untitled_rows, cleaning_sql.QUARANTINE_UNTITLED_ROWS),
    (jobs.normalize_titles, cleaning_sql.NORMALIZE_TITLES),
    (jobs.dedupe_titles, cleaning_sql.DEDUPE_TITLES),
    (jobs.drop_blocklisted, cleaning_sql.DROP_BLOCKLISTED),
    (jobs.clean_ratings, cleaning_sql.CLEAN_RATINGS),
    (jobs.extract_year, cleaning_sql.EXTRACT_YEAR),
    (jobs.normalize_names, cleaning_sql.NORMALIZE_NAMES),
    (jobs.nullify_sentinels, cleaning_sql.NULLIFY_SENTINELS),
    (jobs.explode_subjects, cleaning_sql.EXPLODE_SUBJECTS),
    (jobs.normalize_subjects, cleaning_sql.NORMALIZE_SUBJECTS),
    (jobs.remap_subjects, cleaning_sql.REMAP_SUBJECTS),
    (jobs.dedupe_subjects, cleaning_sql.DEDUPE_SUBJECTS),
    (jobs.translate_titles, cleaning_sql.TRANSLATE_TITLES),
    (jobs.repair_staged_books, cleaning_sql.REPAIR_STAGED_BOOKS),
    (jobs.max_ids, cleaning_sql.MAX_IDS),
    (jobs.dimension_name_lookup, cleaning_sql.DIMENSION_NAME_LOOKUP),
    (jobs.assign_book_ids, ingest_sql.ASSIGN_BOOK_IDS),
    (jobs.new_books, ingest_sql.NEW_BOOKS),
    (jobs.project_books, ingest_sql.PROJECT_BOOKS),
    (jobs.resolve_authors, ingest_sql.RESOLVE_AUTHORS),
    (jobs.resolve_publishers, ingest_sql.RESOLVE_PUBLISHERS),
    (jobs.resolve_subjects, ingest_sql.RESOLVE_SUBJECTS),
    (jobs.new_dimension_rows, ingest_sql.NEW_DIMENSION_ROWS),
    (jobs.build_bridges, ingest_sql.BUILD_BRIDGES),
    (jobs.project_covers, ingest_sql.PROJECT_COVERS),
    (jobs.column_counts, reports_sql.COLUMN_COUNTS),
    (jobs.extraction_quality_report, reports_sql.EXTRACTION_QUALITY_REPORT),
    (jobs.batch_novelty, ingest_sql.BATCH_NOVELTY),
    (jobs.list_books, reports_sql.LIST_BOOKS),
    (jobs.list_authors, reports_sql.LIST_AUTHORS),
    (jobs.list_publishers, reports_sql.LIST_PUBLISHERS),
    (jobs.list_subjects, reports_sql.LIST_SUBJECTS),
    (jobs.books_by_author, reports_sql.BOOKS_BY_AUTHOR),
    (jobs.books_by_publisher, reports_sql.BOOKS_BY_PUBLISHER),
    (jobs.books_by_subject, reports_sql.BOOKS_BY_SUBJECT),
    (jobs.duplicate_titles, reports_sql.DUPLICATE_TITLES),
    (jobs.author_catalog_stats, reports_sql.AUTHOR_CATALOG_STATS),
    (jobs.check_keys, reports_sql.CHECK_KEYS),
    (jobs.check_domains, reports_sql.CHECK_DOMAINS),
    (jobs.check_foreign_keys, reports_sql.CHECK_FOREIGN_KEYS),
    (jobs.catalog_audit, reports_sql.CATALOG_AUDIT),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_matches_duckdb(spark, folder, job, sql):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {folder}")
    assert_same(job(spark, root), sql, root)
