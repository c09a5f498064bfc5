"""CSV interchange: raw batch files and the eight staged catalog tables.

Files are comma-separated UTF-8 with a header; fields holding a comma, quote
or line break are quoted and inner quotes are doubled, so all of them survive. Blanks
at either end are kept. NULL is written as an empty unquoted field and ''
as ``""``, so the two stay distinct when read back. Readers bind columns by
header name and declare every type; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.catalog import SCHEMAS, Catalog
from folio.operators.numbering import number_rows

RAW_HEADER = ["title", "rating", "page_count", "pub_date", "isbn_10", "isbn_13", "isbn_default",
              "isbn_verified", "subjects", "publisher_name", "author_name", "image"]

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
    # An unquoted empty field reads as NULL and a quoted one as ''; no text means NULL.
    "nullValue": "\u0001",
}

# Folder name and interchange header (column order) of each staged table, with our column names.
STAGED_FILES = {
    "books": ("books", [
        ("livre_id", "book_id"), ("livre_nom", "title"), ("livre_nombre_de_pages", "page_count"),
        ("livre_note", "rating"), ("ISBN_10", "isbn_10"), ("ISBN_13", "isbn_13"),
        ("ISBN_defaut", "isbn_default"), ("ISBN_verifie", "isbn_verified"),
        ("livre_date", "pub_year")]),
    "authors": ("authors", [("auteur_nom", "author_name"), ("auteur_id", "author_id")]),
    "publishers": ("publishers", [("editeur_id", "publisher_id"),
                                      ("editeur_nom", "publisher_name")]),
    "subjects": ("subjects", [("thematique_nom", "subject_name"),
                                       ("thematique_id", "subject_id")]),
    "book_authors": ("book_authors", [("livre_id", "book_id"), ("auteur_id", "author_id")]),
    "book_publishers": ("book_publishers", [("editeur_id", "publisher_id"),
                                                  ("livre_id", "book_id")]),
    "book_subjects": ("book_subjects", [("livre_id", "book_id"),
                                                   ("thematique_id", "subject_id")]),
    "covers": ("covers", [("image", "image"), ("image_id", "book_id")]),
}


def write_raw_batch(raw: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a raw batch as header CSV in ``seq`` order, replacing any earlier copy.

    The sort is global (range-partitioned), so part files ``part-00000``,
    ``part-00001``, ... hold consecutive runs of rows, each with the header;
    read in name order they are the batch in order. ``single_file`` puts
    everything in one file for consumers that need one, at the price of a
    single writing task.
    """
    ordered = raw.orderBy("seq").select(*RAW_HEADER)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_raw_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw batch CSV (one file or ordered parts) as twelve strings.

    ``seq`` is the row's position from 0 over the files in name order. A
    multi-line CSV file is never split, so within a file
    ``monotonically_increasing_id`` follows row order; positions across files
    come from the distributed numbering.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_HEADER])
    df = (spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "false")
          .csv(path))
    located = df.select(F.col("_metadata.file_name").alias("_file"),
                        F.monotonically_increasing_id().alias("_pos"), *RAW_HEADER)
    return number_rows(located, ["_file", "_pos"], "seq", start=0).select("seq", *RAW_HEADER)


def write_staged_tables(catalog: Catalog, folder: str, single_file: bool = False
                        ) -> dict[str, str]:
    """Write the eight tables as interchange CSVs, replacing earlier ones.

    Each table is a folder of header CSV parts written in parallel, or one
    file with ``single_file``.
    """
    paths = {}
    for table, (stem, header) in STAGED_FILES.items():
        df = getattr(catalog, table)
        path = os.path.join(folder, stem)
        out = df.select(*[F.col(ours).cast("string").alias(theirs) for theirs, ours in header])
        if single_file:
            out = out.coalesce(1)
        out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        paths[table] = path
    return paths


def read_staged_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one staged CSV by header name, with the declared types of ``table``.

    The header fixes which column is which, whatever its order. The verified
    flag reads as a boolean; a float-damaged number is repaired before the cast.
    """
    stem, header = STAGED_FILES[table]
    names = [theirs for theirs, _ in header]
    text = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [n for n in names if n not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    cols = []
    for theirs, ours in header:
        value = F.col(theirs)
        dtype = types[ours]
        if isinstance(dtype, T.StringType):
            cols.append(value.alias(ours))
        elif isinstance(dtype, T.BooleanType):
            cols.append(F.lower(value).try_cast("boolean").alias(ours))
        else:
            cols.append(F.regexp_replace(value, r"\.0$", "").try_cast(dtype).alias(ours))
    return text.select(*cols).select(*[f.name for f in SCHEMAS[table].fields])


def read_staged_tables(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(**{t: read_staged_table(spark, os.path.join(folder, stem), t)
                      for t, (stem, _) in STAGED_FILES.items()})
