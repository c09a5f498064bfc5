"""DuckDB statements of the cleaning queries, used to test the Spark jobs.

Each constant is one SELECT over the tables registered as views under their
file names (``raw_books``, ``translations``, ``shelf_books``, ...). The text
expressions are spelt out by the helpers below so each statement is plain SQL.
"""

from __future__ import annotations

from folio.functions.text import LIGATURES, WHITESPACE_CLASS


def translit_sql(expr: str) -> str:
    """Canonical decomposition without marks (``strip_accents``), then the ligature spellings."""
    out = f"strip_accents({expr})"
    for letter, spelling in LIGATURES:
        out = f"replace({out}, '{letter}', '{spelling}')"
    return out


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def norm_title_sql(expr: str) -> str:
    return f"lower(substr({translit_sql(expr)}, 1, 255))"


def rating_sql(expr: str) -> str:
    rest = strip_sql(f"regexp_replace({expr}, '(?s)\\(.*?\\)', '', 'g')")
    return (f"CASE WHEN {expr} IS NULL OR {expr} = 'indisponible' "
            f"OR NOT regexp_full_match({rest}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN NULL "
            f"ELSE TRY_CAST({rest} AS DECIMAL(2,1)) END")


def year_sql(expr: str, lo: int = 1901, hi: int = 2100) -> str:
    y = f"TRY_CAST(regexp_extract({expr}, '[0-9]{{4}}') AS INTEGER)"
    return f"CASE WHEN {y} BETWEEN {lo} AND {hi} THEN {y} END"


def whole_number_sql(expr: str) -> str:
    s = strip_sql(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


def nullify_sql(expr: str) -> str:
    return f"CASE WHEN {expr} = 'indisponible' THEN NULL ELSE {expr} END"


UNIQUE_RAW = "(SELECT DISTINCT ON (seq) * FROM raw_books)"

NORMALIZE_TITLES = f"""
SELECT seq, {norm_title_sql('title')} AS title
FROM {UNIQUE_RAW} r WHERE title IS NOT NULL
"""

DEDUPE_TITLES = f"""
SELECT batch_id, {norm_title_sql('title')} AS title, min(seq) AS seq
FROM raw_books
WHERE title IS NOT NULL AND title <> '' AND title <> 'indisponible'
GROUP BY ALL
"""

DROP_BLOCKLISTED = f"""
SELECT DISTINCT seq FROM raw_books
WHERE title IS NOT NULL AND {norm_title_sql('title')} NOT IN ('mein kampf', 'my struggle')
"""

CLEAN_RATINGS = f"SELECT seq, {rating_sql('rating')} AS rating FROM {UNIQUE_RAW} r"

EXTRACT_YEAR = f"SELECT seq, {year_sql('pub_date')} AS pub_year FROM {UNIQUE_RAW} r"

NORMALIZE_NAMES = f"""
SELECT seq, {strip_sql(translit_sql('author_name'))} AS author_name,
       {translit_sql('publisher_name')} AS publisher_name
FROM {UNIQUE_RAW} r
"""

NULLIFY_SENTINELS = f"""
SELECT seq, {', '.join(f"{nullify_sql(c)} AS {c}" for c in (
    'title', 'rating', 'page_count', 'pub_date', 'isbn_10', 'isbn_13', 'isbn_default'))},
       false AS isbn_verified, subjects,
       {nullify_sql('publisher_name')} AS publisher_name, {nullify_sql('author_name')} AS author_name,
       {nullify_sql('image')} AS image
FROM {UNIQUE_RAW} r
"""

QUARANTINE_UNTITLED_ROWS = f"""
SELECT seq, batch_id,
       CASE WHEN title IS NULL THEN 'null' WHEN title = '' THEN 'empty' ELSE 'sentinel' END AS reason
FROM {UNIQUE_RAW} r
WHERE title IS NULL OR title = '' OR title = 'indisponible'
"""

EXPLODE_SUBJECTS = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, fragment FROM (
  SELECT seq, unnest(pieces) AS fragment, unnest(generate_series(1, len(pieces))) AS pos
  FROM (SELECT seq, string_split(regexp_replace(subjects, '[\\[\\]]', '', 'g'), ',')[1:10] AS pieces
        FROM {UNIQUE_RAW} r WHERE subjects IS NOT NULL))
"""

TRANSLATION_LOOKUP = ("(SELECT source_text, min(target_text) AS target_text FROM translations "
                      "GROUP BY source_text)")


def _subject_steps(fragment: str) -> str:
    step1 = translit_sql(f"lower({fragment})")
    key = f"regexp_replace({strip_sql(step1)}, '^[''\"]+|[''\"]+$', '', 'g')"
    return key


def subject_name_sql(key: str, translated: str) -> str:
    folded = f"translate({translated}, 'éèêëâàûüôö', 'eeeeaauuoo')"
    kept = f"regexp_replace({folded}, '[^A-Za-z ''çïœŒ]', '', 'g')"
    trimmed = f"regexp_replace({kept}, '^''{{1,2}}|''{{1,2}}$', '', 'g')"
    return strip_sql(f"lower({trimmed})")


NORMALIZE_SUBJECTS = f"""
WITH f AS ({EXPLODE_SUBJECTS}),
k AS (SELECT seq, pos, {_subject_steps('fragment')} AS key FROM f)
SELECT k.seq, k.pos, {subject_name_sql('k.key', 'coalesce(t.target_text, k.key)')} AS subject_name
FROM k LEFT JOIN {TRANSLATION_LOOKUP} t ON t.source_text = k.key
"""

REMAP_SUBJECTS = f"""
SELECT seq, pos, CASE WHEN contains(subject_name, 'abus') THEN 'criminalite' ELSE subject_name END
       AS subject_name
FROM ({NORMALIZE_SUBJECTS})
"""

DEDUPE_SUBJECTS = f"""
SELECT DISTINCT seq, subject_name FROM ({REMAP_SUBJECTS}) WHERE subject_name IS NOT NULL
"""

TRANSLATE_TITLES = f"""
SELECT r.title, coalesce(t.target_text, r.title) AS translated
FROM (SELECT DISTINCT title FROM raw_books WHERE title IS NOT NULL) r
LEFT JOIN {TRANSLATION_LOOKUP} t ON t.source_text = r.title
"""


def _repair(expr: str) -> str:
    return (f"CASE WHEN lower(CAST({expr} AS VARCHAR)) = 'nan' THEN NULL "
            f"ELSE regexp_replace(CAST({expr} AS VARCHAR), '\\.0$', '') END")


REPAIR_STAGED_BOOKS = f"""
SELECT book_id, {_repair('isbn_10')} AS isbn_10, {_repair('isbn_13')} AS isbn_13,
       {_repair('isbn_default')} AS isbn_default,
       {whole_number_sql(_repair('pub_year'))} AS pub_year,
       {whole_number_sql(_repair('page_count'))} AS page_count
FROM (SELECT DISTINCT ON (book_id) * FROM shelf_books)
"""

MAX_IDS = """
SELECT 'books' AS table_name, CAST(coalesce(max(book_id), 0) AS BIGINT) AS max_id FROM shelf_books
UNION ALL SELECT 'authors', CAST(coalesce(max(author_id), 0) AS BIGINT) FROM shelf_authors
UNION ALL SELECT 'publishers', CAST(coalesce(max(publisher_id), 0) AS BIGINT) FROM shelf_publishers
UNION ALL SELECT 'subjects', CAST(coalesce(max(subject_id), 0) AS BIGINT) FROM shelf_subjects
"""

DIMENSION_NAME_LOOKUP = """
SELECT 'authors' AS dimension, author_name AS name, min(author_id) AS member_id
FROM shelf_authors WHERE author_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'publishers', publisher_name, min(publisher_id)
FROM shelf_publishers WHERE publisher_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'subjects', subject_name, min(subject_id)
FROM shelf_subjects WHERE subject_name IS NOT NULL GROUP BY ALL
"""
