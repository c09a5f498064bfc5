"""DuckDB statements of the batch reports, catalog queries and audits, used as tests."""

from __future__ import annotations

from folio.operators.cleaning_sql import UNIQUE_RAW


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = 'indisponible')"


COLUMN_COUNTS = f"""
SELECT batch_id, {', '.join(f'count({c}) AS {c}' for c in (
    'title', 'rating', 'page_count', 'pub_date', 'isbn_10', 'isbn_13', 'isbn_default', 'subjects',
    'publisher_name', 'author_name', 'image'))}
FROM {UNIQUE_RAW} r GROUP BY batch_id
"""

_MISSING = [("missing_title", "title"), ("missing_rating", "rating"),
            ("missing_author", "author_name"), ("missing_date", "pub_date"),
            ("missing_publisher", "publisher_name"), ("missing_pages", "page_count"),
            ("missing_subjects", "subjects"), ("missing_image", "image")]

EXTRACTION_QUALITY_REPORT = f"""
WITH m AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
         {', '.join(f'CAST(count_if({_missing(c)}) AS BIGINT) AS {n}' for n, c in _MISSING)},
         CAST(count_if({_missing('isbn_10')} AND {_missing('isbn_13')} AND {_missing('isbn_default')})
              AS BIGINT) AS missing_isbn
  FROM {UNIQUE_RAW} r GROUP BY batch_id),
t AS (SELECT *, {' + '.join(n for n, _ in _MISSING)} + missing_isbn AS missing_total FROM m),
r AS (SELECT *, CASE WHEN rows > 0 THEN (9.0 * rows - missing_total) * 100.0 / (9.0 * rows) END
               AS rate FROM t)
SELECT *, CASE WHEN rate IS NULL THEN NULL WHEN rate >= 92 THEN 'excellent'
               WHEN rate >= 86 THEN 'good' WHEN rate >= 78 THEN 'weak' ELSE 'poor' END AS grade
FROM r
"""

LIST_BOOKS = """
SELECT book_id, title, page_count, rating, isbn_10, isbn_13, isbn_default, isbn_verified, pub_year
FROM shelf_books
"""
LIST_AUTHORS = "SELECT author_id, author_name FROM shelf_authors"
LIST_PUBLISHERS = "SELECT publisher_id, publisher_name FROM shelf_publishers"
LIST_SUBJECTS = "SELECT subject_id, subject_name FROM shelf_subjects"

BOOKS_BY_AUTHOR = """
SELECT b.book_id, b.title FROM shelf_books b
JOIN shelf_book_authors l ON l.book_id = b.book_id JOIN shelf_authors a ON a.author_id = l.author_id
"""
BOOKS_BY_PUBLISHER = """
SELECT b.book_id, b.title FROM shelf_books b
JOIN shelf_book_publishers l ON l.book_id = b.book_id
JOIN shelf_publishers p ON p.publisher_id = l.publisher_id
"""
BOOKS_BY_SUBJECT = """
SELECT b.book_id, b.title FROM shelf_books b
JOIN shelf_book_subjects l ON l.book_id = b.book_id JOIN shelf_subjects s ON s.subject_id = l.subject_id
"""

_TABLES = [("books", "shelf_books", ["book_id"]), ("authors", "shelf_authors", ["author_id"]),
           ("publishers", "shelf_publishers", ["publisher_id"]),
           ("subjects", "shelf_subjects", ["subject_id"]),
           ("book_authors", "shelf_book_authors", ["book_id", "author_id"]),
           ("book_publishers", "shelf_book_publishers", ["book_id", "publisher_id"]),
           ("book_subjects", "shelf_book_subjects", ["book_id", "subject_id"]),
           ("covers", "shelf_covers", ["book_id"])]


def _check_keys_parts() -> list[str]:
    parts = []
    for name, view, keys in _TABLES:
        k2 = keys[1] if len(keys) > 1 else "NULL"
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{name}' AS table_name, 'duplicate_key' AS rule, "
                     f"CAST({keys[0]} AS BIGINT) AS key_1, CAST({k2} AS BIGINT) AS key_2, "
                     f"CAST(count(*) AS BIGINT) AS rows FROM {view} WHERE {present} "
                     f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
        nulls = " OR ".join(f"{k} IS NULL" for k in keys)
        if name == "books":
            nulls += " OR title IS NULL OR isbn_verified IS NULL"
        parts.append(f"SELECT '{name}', 'null_column', CAST({keys[0]} AS BIGINT), "
                     f"CAST({k2} AS BIGINT), CAST(1 AS BIGINT) FROM {view} WHERE {nulls}")
    parts.append("SELECT 'books', 'duplicate_title', min(book_id), CAST(NULL AS BIGINT), "
                 "CAST(count(*) AS BIGINT) FROM shelf_books WHERE title IS NOT NULL "
                 "GROUP BY title HAVING count(DISTINCT book_id) > 1")
    return parts


CHECK_KEYS = "\nUNION ALL\n".join(_check_keys_parts())

CHECK_DOMAINS = """
SELECT DISTINCT * FROM (
  SELECT 'books' AS table_name, book_id AS id, 'title_length' AS rule FROM shelf_books WHERE length(title) > 255
  UNION ALL SELECT 'books', book_id, 'isbn_10_length' FROM shelf_books WHERE length(isbn_10) > 10
  UNION ALL SELECT 'books', book_id, 'isbn_13_length' FROM shelf_books WHERE length(isbn_13) > 13
  UNION ALL SELECT 'books', book_id, 'isbn_default_length' FROM shelf_books WHERE length(isbn_default) > 13
  UNION ALL SELECT 'books', book_id, 'rating_range' FROM shelf_books WHERE NOT (rating BETWEEN -9.9 AND 9.9)
  UNION ALL SELECT 'books', book_id, 'year_range' FROM shelf_books WHERE NOT (pub_year BETWEEN 1901 AND 2155)
  UNION ALL SELECT 'authors', author_id, 'name_length' FROM shelf_authors WHERE length(author_name) > 255
  UNION ALL SELECT 'publishers', publisher_id, 'name_length' FROM shelf_publishers WHERE length(publisher_name) > 255
  UNION ALL SELECT 'subjects', subject_id, 'name_length' FROM shelf_subjects WHERE length(subject_name) > 255)
"""

_BRIDGES = [("book_authors", "shelf_book_authors", "author_id", "shelf_authors"),
            ("book_publishers", "shelf_book_publishers", "publisher_id", "shelf_publishers"),
            ("book_subjects", "shelf_book_subjects", "subject_id", "shelf_subjects")]

CHECK_FOREIGN_KEYS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{b}' AS bridge, 'book' AS side, book_id, {m} AS member_id FROM {v} "
    f"WHERE book_id NOT IN (SELECT book_id FROM shelf_books WHERE book_id IS NOT NULL)\n"
    f"UNION ALL SELECT '{b}', 'member', book_id, {m} FROM {v} "
    f"WHERE {m} NOT IN (SELECT {m} FROM {d} WHERE {m} IS NOT NULL)"
    for b, v, m, d in _BRIDGES) + ")"

CATALOG_AUDIT = f"""
WITH v AS (
  SELECT table_name, rule FROM ({CHECK_KEYS})
  UNION ALL SELECT table_name, rule FROM ({CHECK_DOMAINS})
  UNION ALL SELECT bridge, 'orphan_' || side FROM ({CHECK_FOREIGN_KEYS})),
c AS (SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations, false AS passed
      FROM v GROUP BY ALL)
SELECT * FROM c
UNION ALL SELECT NULL, NULL, CAST(0 AS BIGINT), true WHERE (SELECT count(*) FROM c) = 0
"""

DUPLICATE_TITLES = """
SELECT title, CAST(count(DISTINCT book_id) AS BIGINT) AS ids, min(book_id) AS lowest_id,
       max(book_id) AS highest_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM shelf_books GROUP BY title HAVING count(DISTINCT book_id) > 1
"""

AUTHOR_CATALOG_STATS = """
WITH stored AS (SELECT book_id, min(batch_id) AS batch_id FROM shelf_books GROUP BY book_id),
links AS (SELECT DISTINCT l.author_id, l.book_id, s.batch_id
          FROM shelf_book_authors l JOIN stored s ON s.book_id = l.book_id),
per_author AS (SELECT author_id, count(*) AS books, min(batch_id) AS first_batch,
                      max(batch_id) AS last_batch FROM links GROUP BY author_id),
subjects AS (SELECT l.author_id, count(DISTINCT bs.subject_id) AS subjects
             FROM links l JOIN shelf_book_subjects bs ON bs.book_id = l.book_id GROUP BY l.author_id)
SELECT a.author_id, a.author_name, CAST(coalesce(p.books, 0) AS BIGINT) AS books,
       CAST(coalesce(s.subjects, 0) AS BIGINT) AS subjects, p.first_batch, p.last_batch
FROM shelf_authors a LEFT JOIN per_author p ON p.author_id = a.author_id
LEFT JOIN subjects s ON s.author_id = a.author_id
"""
