"""DuckDB statements of single-batch ingestion (newest batch), used to test the Spark plan."""

from __future__ import annotations

from folio.operators.cleaning_sql import (TRANSLATION_LOOKUP, _subject_steps, norm_title_sql,
                                          nullify_sql, rating_sql, strip_sql, subject_name_sql,
                                          translit_sql, whole_number_sql, year_sql)

_STEPS = f"""
params AS (SELECT max(batch_id) AS b FROM raw_books),
raw AS (SELECT DISTINCT ON (seq) * FROM raw_books WHERE batch_id = (SELECT b FROM params)),
titled AS (SELECT seq, {norm_title_sql('title')} AS title FROM raw
           WHERE title IS NOT NULL AND title <> '' AND title <> 'indisponible'),
survivors AS (SELECT title, min(seq) AS seq FROM titled GROUP BY title
              HAVING title NOT IN ('mein kampf', 'my struggle')),
numbered AS (SELECT seq, title,
                    (SELECT coalesce(max(book_id), 0) FROM shelf_books)
                    + row_number() OVER (ORDER BY seq) AS book_id
             FROM survivors),
new_keys AS (SELECT * FROM numbered
             WHERE title NOT IN (SELECT title FROM shelf_books WHERE title IS NOT NULL)),
new_rows AS (
  SELECT k.book_id, k.seq, k.title,
         {whole_number_sql(nullify_sql('r.page_count'))} AS page_count,
         {rating_sql('r.rating')} AS rating,
         {nullify_sql('r.isbn_10')} AS isbn_10, {nullify_sql('r.isbn_13')} AS isbn_13,
         {nullify_sql('r.isbn_default')} AS isbn_default,
         false AS isbn_verified, {year_sql('r.pub_date')} AS pub_year,
         {nullify_sql(strip_sql(translit_sql('r.author_name')))} AS author_name,
         {nullify_sql(translit_sql('r.publisher_name'))} AS publisher_name,
         r.subjects, r.image
  FROM new_keys k JOIN raw r USING (seq)),
alook AS (SELECT author_name AS name, min(author_id) AS id FROM shelf_authors
          WHERE author_name IS NOT NULL GROUP BY 1),
anew AS (SELECT author_name AS name,
                (SELECT coalesce(max(author_id), 0) FROM shelf_authors)
                + row_number() OVER (ORDER BY min(seq)) AS id
         FROM new_rows WHERE author_name IS NOT NULL
           AND author_name NOT IN (SELECT name FROM alook) GROUP BY author_name),
ares AS (SELECT n.book_id, n.author_name,
                CASE WHEN n.author_name IS NULL THEN 1 ELSE coalesce(l.id, w.id) END AS author_id,
                l.id IS NULL AND w.id IS NOT NULL AS is_new
         FROM new_rows n LEFT JOIN alook l ON n.author_name = l.name
         LEFT JOIN anew w ON n.author_name = w.name),
plook AS (SELECT publisher_name AS name, min(publisher_id) AS id FROM shelf_publishers
          WHERE publisher_name IS NOT NULL GROUP BY 1),
pnew AS (SELECT publisher_name AS name,
                (SELECT coalesce(max(publisher_id), 0) FROM shelf_publishers)
                + row_number() OVER (ORDER BY min(seq)) AS id
         FROM new_rows WHERE publisher_name IS NOT NULL
           AND publisher_name NOT IN (SELECT name FROM plook) GROUP BY publisher_name),
pres AS (SELECT n.book_id, n.publisher_name,
                CASE WHEN n.publisher_name IS NULL THEN 1 ELSE coalesce(l.id, w.id) END
                  AS publisher_id,
                l.id IS NULL AND w.id IS NOT NULL AS is_new
         FROM new_rows n LEFT JOIN plook l ON n.publisher_name = l.name
         LEFT JOIN pnew w ON n.publisher_name = w.name),
frag AS (SELECT book_id, unnest(string_split(regexp_replace(subjects, '[\\[\\]]', '', 'g'), ',')[1:10])
                AS fragment
         FROM new_rows WHERE subjects IS NOT NULL),
fkey AS (SELECT book_id, {_subject_steps('fragment')} AS key FROM frag),
fname AS (SELECT f.book_id,
                 {subject_name_sql('f.key', 'coalesce(t.target_text, f.key)')} AS subject_name
          FROM fkey f LEFT JOIN {TRANSLATION_LOOKUP} t ON t.source_text = f.key),
fpairs AS (SELECT DISTINCT book_id,
                  CASE WHEN contains(subject_name, 'abus') THEN 'criminalite' ELSE subject_name END
                    AS subject_name
           FROM fname),
slook AS (SELECT subject_name AS name, min(subject_id) AS id FROM shelf_subjects
          WHERE subject_name IS NOT NULL GROUP BY 1),
snew AS (SELECT name, (SELECT coalesce(max(subject_id), 0) FROM shelf_subjects)
                      + row_number() OVER (ORDER BY CAST(name AS BLOB)) AS id
         FROM (SELECT DISTINCT subject_name AS name FROM fpairs
               WHERE subject_name IS NOT NULL AND subject_name NOT IN (SELECT name FROM slook))),
sres AS (SELECT p.book_id, p.subject_name, coalesce(l.id, w.id) AS subject_id,
                l.id IS NULL AS is_new
         FROM fpairs p LEFT JOIN slook l ON p.subject_name = l.name
         LEFT JOIN snew w ON p.subject_name = w.name
         WHERE p.subject_name IS NOT NULL)
"""

ASSIGN_BOOK_IDS = f"WITH {_STEPS} SELECT seq, book_id FROM numbered"

NEW_BOOKS = f"WITH {_STEPS} SELECT seq, book_id, title FROM new_keys"

PROJECT_BOOKS = f"""WITH {_STEPS}
SELECT book_id, title, page_count, rating, isbn_10, isbn_13, isbn_default, isbn_verified, pub_year
FROM new_rows"""

INGEST_BATCH = f"""WITH {_STEPS}
SELECT n.book_id, n.title, n.page_count, n.rating, n.isbn_10, n.isbn_13, n.isbn_default,
       n.isbn_verified, n.pub_year, a.author_id, p.publisher_id
FROM new_rows n JOIN ares a USING (book_id) JOIN pres p USING (book_id)"""

RESOLVE_AUTHORS = f"WITH {_STEPS} SELECT book_id, author_name, author_id, is_new FROM ares"

RESOLVE_PUBLISHERS = f"""WITH {_STEPS}
SELECT book_id, publisher_name, publisher_id, is_new FROM pres"""

RESOLVE_SUBJECTS = f"WITH {_STEPS} SELECT book_id, subject_name, subject_id, is_new FROM sres"

NEW_DIMENSION_ROWS = f"""WITH {_STEPS}
SELECT 'authors' AS dimension, id AS member_id, name AS member_name FROM anew
UNION ALL SELECT 'publishers', id, name FROM pnew
UNION ALL SELECT 'subjects', id, name FROM snew"""

BUILD_BRIDGES = f"""WITH {_STEPS}
SELECT DISTINCT 'book_authors' AS bridge, book_id, author_id AS member_id FROM ares
UNION ALL SELECT DISTINCT 'book_publishers', book_id, publisher_id FROM pres
UNION ALL SELECT DISTINCT 'book_subjects', book_id, subject_id FROM sres"""

PROJECT_COVERS = f"""WITH {_STEPS}
SELECT book_id, coalesce({nullify_sql('image')}, 'indisponible') AS image FROM new_rows"""

BATCH_NOVELTY = f"""
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_books),
titled AS (SELECT batch_id, seq, {norm_title_sql('title')} AS title FROM raw
           WHERE title IS NOT NULL AND title <> '' AND title <> 'indisponible'),
survivors AS (SELECT batch_id, title FROM titled GROUP BY ALL
              HAVING title NOT IN ('mein kampf', 'my struggle')),
fresh AS (SELECT batch_id, count(*) AS n FROM survivors
          WHERE title NOT IN (SELECT title FROM shelf_books WHERE title IS NOT NULL) GROUP BY 1)
SELECT r.batch_id, CAST(count(*) AS BIGINT) AS extracted,
       CAST(coalesce(any_value(f.n), 0) AS BIGINT) AS new_books,
       coalesce(any_value(f.n), 0) = 0 AS empty
FROM raw r LEFT JOIN fresh f USING (batch_id) GROUP BY r.batch_id
"""
