"""Small raw batches and a small stored catalog, made up for the tests.

They mix the cases that cross batches: a title loaded in an earlier batch, an
author or subject first seen earlier, copies of a row under one ``seq``,
untitled rows, a blocklisted title, sentinels and odd spellings.
"""

from __future__ import annotations

import datetime as dt

from folio.catalog import SCHEMAS, Catalog

RAW_SCHEMA = (
    "seq long, batch_id long, run_ts timestamp, scraped_at timestamp, title string, rating string, "
    "page_count string, pub_date string, isbn_10 string, isbn_13 string, isbn_default string, "
    "isbn_verified string, subjects string, publisher_name string, author_name string, image string")

MARK = "ISBN pas encore vérifié"
NA = "indisponible"


def _row(seq, batch, title, author="Jean Dupont", publisher="Gallimard ", subjects="['Roman']",
         rating="4.2 (31 ratings)", pages="320", date="12 juin 2001", image="aGVsbG8=",
         isbns=("2070360024", "9782070360024", NA)):
    run = dt.datetime(2025, 1, 6) + dt.timedelta(hours=batch)
    return (seq, batch, run, run - dt.timedelta(minutes=5), title, rating, pages, date,
            isbns[0], isbns[1], isbns[2], MARK, subjects, publisher, author, image)


def raw_rows():
    return [
        _row(1, 10, "L'Étranger", author="Albert Camus", subjects="['Fiction', 'Philosophie']"),
        _row(2, 10, "l'etranger", author="Albert Camus"),  # same normalized title, later seq
        _row(3, 10, None),
        _row(4, 10, "Mein Kampf"),
        _row(5, 10, "Stored Title", author="Known Author"),
        _row(6, 10, "Nouveau livre", author=NA, publisher=NA, subjects=NA, image=NA,
             rating=NA, pages="3", date="c. 2150"),
        _row(6, 10, "Nouveau livre", author=NA, publisher=NA, subjects=NA, image=NA,
             rating=NA, pages="3", date="c. 2150"),  # a copy under the same seq
        _row(7, 11, "L'ÉTRANGER", author="Albert Camus"),  # loaded by batch 10
        _row(8, 11, "Second", author="Albert Camus", publisher="Nouvel Éditeur",
             subjects="['Philosophie', 'Abus de pouvoir', 'Guerre mondiale, 1939-1945']"),
        _row(9, 11, "", author="X"),
        _row(10, 11, "Troisième", author="Zoé Zèbre", subjects="['Zoologie', 'Fiction']"),
        _row(11, 12, "Quatrième", author="Zoé Zèbre", publisher="Gallimard ",
             subjects="['indisponible', 'Histoire']"),
        _row(12, 12, "  Padded  ", author="  Albert Camus  ", subjects="[]"),
        _row(13, 12, "Second", author="Someone Else"),
    ]


def raw_frame(spark):
    return spark.createDataFrame(raw_rows(), RAW_SCHEMA)


def translations(spark):
    return spark.createDataFrame([("philosophie", "Philosophie"), ("histoire", "Histoire")],
                                 "source_text string, target_text string")


def stored_catalog(spark):
    """A stored catalog with ids up to 40 and one known title, author and subject."""
    rows = {
        "books": [(40, "stored title", 100, None, None, None, None, False, 1999)],
        "authors": [(1, "None"), (7, "Known Author"), (8, "Albert Camus")],
        "publishers": [(1, "None"), (3, "Gallimard ")],
        "subjects": [(1, "None"), (5, "fiction"), (6, "indisponible")],
        "book_authors": [(40, 7)],
        "book_publishers": [(40, 3)],
        "book_subjects": [(40, 5)],
        "covers": [(40, NA)],
    }
    return Catalog(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS})
