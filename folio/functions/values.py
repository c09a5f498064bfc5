"""Value parsers for ratings, years, page counts and ISBNs, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import SENTINEL, strip_ws

# ISBN prefixes that mark a French-language edition.
FRENCH_ISBN_PREFIXES = ("9782", "97910", "2")

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def clean_rating(col: Column) -> Column:
    """Rating text to DECIMAL(2,1): drop every ``(...)`` group, read a plain number.

    Rounds half up; NULL for a comma decimal mark, for values outside
    DECIMAL(2,1), and for NULL or sentinel text.
    """
    rest = strip_ws(F.regexp_replace(col, r"(?s)\(.*?\)", ""))
    return F.when(col.isNull() | (col == SENTINEL) | ~rest.rlike(_PLAIN_NUMBER),
                  F.lit(None).cast("decimal(2,1)")).otherwise(rest.try_cast("decimal(2,1)"))


def extract_year(col: Column, lo: int = 1901, hi: int = 2100) -> Column:
    """The first run of four ASCII digits, if it lies in ``[lo, hi]``; later runs are ignored."""
    year = F.regexp_substr(col, F.lit("[0-9]{4}")).try_cast("int")
    return F.when(year.between(lo, hi), year).otherwise(F.lit(None).cast("int"))


def whole_number(col: Column) -> Column:
    """An integer written plainly (surrounding blanks ignored) that fits an INT, else NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int")).otherwise(F.lit(None).cast("int"))


def clean_isbn(col: Column) -> Column:
    """Keep only ``A-Z`` and ``0-9`` (lower-case letters go too)."""
    return F.regexp_replace(col, "[^A-Z0-9]", "")


def is_french_isbn(col: Column, prefixes: Sequence[str] = FRENCH_ISBN_PREFIXES) -> Column:
    """True when the value starts with one of the French prefixes, whatever its length."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | col.startswith(prefix)
    return test


def repair_float_text(col: Column) -> Column:
    """Undo a float round trip: drop a trailing ``.0``; ``nan`` in any case becomes NULL."""
    return F.when(F.lower(col) == "nan", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(col, r"\.0$", ""))
