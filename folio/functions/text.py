"""Text column expressions: transliteration, trimming, sentinels, list literals.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scraper's missing-value text, and the constant it writes for the ISBN check.
SENTINEL = "indisponible"
VERIFY_MARKER = "ISBN pas encore vérifié"

# Letters that canonical decomposition leaves whole, spelt out in ASCII (lower, upper).
LIGATURES = [
    ("œ", "oe"), ("Œ", "OE"),
    ("æ", "ae"), ("Æ", "AE"),
    ("ß", "ss"), ("ẞ", "SS"),
    ("ø", "o"), ("Ø", "O"),
    ("ł", "l"), ("Ł", "L"),
    ("đ", "d"), ("Đ", "D"),
    ("þ", "th"), ("Þ", "Th"),
]

# Cyrillic and Greek letters and their Latin spelling, for ``spell_letters``.
LATIN_LETTERS = {
    **dict(zip("абвгдезиклмнопрстуфыэ", "abvgdeziklmnoprstufye")),
    **dict(zip("αβγδεζηικλμνξοπρσςτυω", "abgdezeiklmnxoprsstuo")),
    "θ": "th",
}

# The characters Python's str.strip() removes, as a regex class usable by Java and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


@lru_cache(maxsize=None)
def decomposition_table() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate``: canonical decomposition, marks removed.

    Derived from the Unicode database: every BMP character whose canonical
    decomposition, without its combining marks, is one other character maps to
    it; combining marks themselves map to nothing. Characters whose
    decomposition has several base characters (Hangul syllables) pass through.
    """
    mapped_from, mapped_to, dropped = [], [], []
    for code in range(0x80, 0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        if unicodedata.combining(char):
            dropped.append(char)
            continue
        decomposed = unicodedata.normalize("NFD", char)
        if decomposed == char:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1:
            mapped_from.append(char)
            mapped_to.append(base)
        elif not base:
            dropped.append(char)
    return "".join(mapped_from) + "".join(dropped), "".join(mapped_to)


def spell_letters(col: Column, letters: Mapping[str, str]) -> Column:
    """Replace letters by their spelling in ``letters``, which may be several letters long.

    A capital is spelt like its small letter, with a capital first letter,
    unless ``letters`` has it too. Other characters pass through.
    """
    capitals = {k.upper(): v.capitalize() for k, v in letters.items() if len(k.upper()) == 1}
    spelt = capitals | dict(letters)
    single = {k: v for k, v in spelt.items() if len(v) == 1}
    out = F.translate(col, "".join(single), "".join(single.values()))
    for letter, spelling in spelt.items():
        if letter not in single:
            out = F.replace(out, F.lit(letter), F.lit(spelling))
    return out


@lru_cache(maxsize=None)
def _folding_table() -> tuple[str, str, list[tuple[str, str]]]:
    """Case folding without combining marks: ``translate`` strings, and letters that become several.

    Derived from the Unicode database for every BMP character but Hangul
    syllables, which pass through.
    """
    def bare(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))

    single, dropped, several = {}, [], []
    for code in (*range(0x41, 0xAC00), *range(0xF900, 0x10000)):
        char = chr(code)
        folded = bare(bare(char).casefold())
        if not folded:
            dropped.append(char)
        elif len(folded) > 1:
            several.append((char, folded))
        elif folded != char:
            single[char] = folded
    return "".join(single) + "".join(dropped), "".join(single.values()), several


def fold_name(col: Column) -> Column:
    """A name without combining marks and case, for comparison; blanks and punctuation stay."""
    source, target, several = _folding_table()
    out = F.translate(col, source, target)
    for letter, letters in several:
        out = F.replace(out, F.lit(letter), F.lit(letters))
    return out


def transliterate(col: Column, letters: Mapping[str, str] | None = None) -> Column:
    """Latin letters to ASCII: decomposition without marks, then the ligature spellings.

    ``letters`` spells letters of other scripts (see ``spell_letters``).
    """
    source, target = decomposition_table()
    out = F.translate(col, source, target)
    for letter, spelling in LIGATURES:
        out = F.replace(out, F.lit(letter), F.lit(spelling))
    return spell_letters(out, letters) if letters else out


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends (the set Python's ``str.strip`` uses)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_title(col: Column, letters: Mapping[str, str] | None = None) -> Column:
    """Transliterate, keep the first 255 characters, lower-case; never trims."""
    return F.lower(F.substring(transliterate(col, letters), 1, 255))


def nullify(col: Column) -> Column:
    """NULL where the value is exactly the missing-value sentinel."""
    return F.when(col == F.lit(SENTINEL), F.lit(None).cast("string")).otherwise(col)


def list_literal(arr: Column) -> Column:
    """Render an array of strings as list-literal text: ``['A', "B's"]``.

    Items are single-quoted, or double-quoted when they hold an apostrophe,
    joined by ``', '`` inside square brackets. A backslash, and a double quote
    inside double quotes, get a backslash before them. NULL stays NULL.
    """
    def quote(item: Column) -> Column:
        text = F.replace(item, F.lit("\\"), F.lit("\\\\"))
        escaped = F.replace(text, F.lit('"'), F.lit('\\"'))
        return (F.when(F.instr(item, "'") > 0, F.concat(F.lit('"'), escaped, F.lit('"')))
                .otherwise(F.concat(F.lit("'"), text, F.lit("'"))))

    quoted = F.transform(arr, quote)
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def parse_list_literal(col: Column) -> Column:
    """Read list-literal text (single or double quotes) back into an array of strings.

    Spark's JSON reader accepts single-quoted strings, so this is a plain
    ``from_json``; text that is not a list gives NULL.
    """
    return F.from_json(col, "array<string>", {
        "allowSingleQuotes": "true", "allowUnquotedControlChars": "true",
        "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"})
