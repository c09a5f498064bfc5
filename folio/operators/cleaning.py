"""Cleaning jobs over raw batches: titles, values, names, sentinels and subjects.

Every function takes and returns DataFrames and uses built-in expressions only.
Raw rows are identified by ``seq``; rows sharing a ``seq`` are copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import (SENTINEL, normalize_title, nullify,
                                  parse_list_literal, strip_ws, transliterate)
from folio.functions.values import (clean_rating, extract_year, repair_float_text,
                                    whole_number)

# Normalized titles that are never loaded into the catalog.
DEFAULT_BLOCKLIST = ("mein kampf", "my struggle")

# Ordered (substring, replacement) rules applied to normalized subject names.
DEFAULT_SUBJECT_RULES = (("abus", "criminalite"),)

RAW_TEXT_COLUMNS = ["title", "rating", "page_count", "pub_date", "isbn_10", "isbn_13",
                    "isbn_default", "isbn_verified", "subjects", "publisher_name",
                    "author_name", "image"]

# Accented lower-case letters folded in subject names, and their plain letters.
_SUBJECT_FOLD_FROM = "éèêëâàûüôö"
_SUBJECT_FOLD_TO = "eeeeaauuoo"
# Everything but ASCII letters, space, apostrophe and ç ï œ Œ is deleted from subject names.
_SUBJECT_DELETE = "[^A-Za-z 'çïœŒ]"


def untitled_reason(title: Column) -> Column:
    """Why a raw title is unusable: 'null', 'empty', 'sentinel', or NULL when usable."""
    return (F.when(title.isNull(), F.lit("null"))
            .when(title == "", F.lit("empty"))
            .when(title == SENTINEL, F.lit("sentinel")))


def quarantine_untitled(raw: DataFrame) -> DataFrame:
    """Raw rows with no usable title: ``seq, batch_id, reason``."""
    return (raw.select("seq", "batch_id", untitled_reason(F.col("title")).alias("reason"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["seq"]))


def titled(raw: DataFrame) -> DataFrame:
    """Raw rows whose title is usable (blank-only titles included)."""
    return raw.filter(untitled_reason(F.col("title")).isNull())


def normalize_titles(raw: DataFrame, col: str = "title") -> DataFrame:
    """Replace ``title`` by its normalized form: ASCII Latin, 255 characters, lower case."""
    return raw.withColumn(col, normalize_title(F.col(col)))


def dedupe_titles(rows: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Keep the row with the smallest ``seq`` for each normalized title within each batch.

    Returns ``(*by, title, seq)``. A hash aggregate with map-side partial
    aggregation: a title repeated across a huge share of the rows is reduced in
    every map task before the shuffle.
    """
    return rows.groupBy(*by, "title").agg(F.min("seq").alias("seq"))


def drop_blocklisted(rows: DataFrame, blocklist: Sequence[str] = DEFAULT_BLOCKLIST,
                     col: str = "title") -> DataFrame:
    """Drop rows whose normalized title equals a blocklist entry exactly."""
    if not blocklist:
        return rows
    return rows.filter(~F.col(col).isin(list(blocklist)))


def clean_ratings(raw: DataFrame) -> DataFrame:
    return raw.withColumn("rating", clean_rating(F.col("rating")))


def extract_years(raw: DataFrame, lo: int = 1901, hi: int = 2100) -> DataFrame:
    return raw.withColumn("pub_year", extract_year(F.col("pub_date"), lo, hi))


def normalize_names(raw: DataFrame, letters: Mapping[str, str] | None = None) -> DataFrame:
    """Transliterate author and publisher names; trim only the author; keep case."""
    return (raw.withColumn("author_name", strip_ws(transliterate(F.col("author_name"), letters)))
            .withColumn("publisher_name", transliterate(F.col("publisher_name"), letters)))


def nullify_sentinels(raw: DataFrame, keep: Sequence[str] = ("subjects",)) -> DataFrame:
    """Sentinel text becomes NULL in every raw text column but ``keep``; the marker becomes false."""
    cols = []
    for name in raw.columns:
        if name == "isbn_verified":
            cols.append(F.lit(False).alias(name))
        elif name in RAW_TEXT_COLUMNS and name not in keep:
            cols.append(nullify(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def explode_subjects(raw: DataFrame, cap: int | None = 10, list_aware: bool = False) -> DataFrame:
    """Split subject list text into at most ``cap`` positioned fragments (None: all).

    Default: delete ``[`` and ``]`` and split on every comma, so a comma inside
    a quoted item splits it. ``list_aware`` parses the list literal instead,
    keeping each item whole; text that is not a list becomes one fragment.
    """
    subjects = F.col("subjects")
    if list_aware:
        parsed = parse_list_literal(subjects)
        pieces = F.when(parsed.isNotNull(), parsed).otherwise(F.array(subjects))
    else:
        pieces = F.split(F.regexp_replace(subjects, r"[\[\]]", ""), ",", -1)
    if cap is not None:
        pieces = F.slice(pieces, 1, cap)
    return (raw.filter(subjects.isNotNull())
            .select("seq", F.posexplode(pieces).alias("pos", "fragment")))


def translation_lookup(translations: DataFrame) -> DataFrame:
    """One target per exact source text: the least target in code-point order."""
    return (translations.filter(F.col("source_text").isNotNull())
            .groupBy("source_text").agg(F.min("target_text").alias("target_text")))


def translate_column(df: DataFrame, col: str, translations: DataFrame, out: str | None = None
                     ) -> DataFrame:
    """Replace ``col`` by its exact-match translation; a miss keeps the input."""
    lookup = translation_lookup(translations).withColumnRenamed("source_text", "_src")
    joined = df.join(lookup, df[col] == lookup["_src"], "left")
    return (joined.withColumn(out or col, F.coalesce(F.col("target_text"), F.col(col)))
            .drop("_src", "target_text"))


def translatable_subject(fragment: Column, letters: Mapping[str, str] | None = None) -> Column:
    """The text by which a subject fragment is looked up in the translation table."""
    return F.regexp_replace(strip_ws(transliterate(F.lower(fragment), letters)),
                            r"""^['"]+|['"]+$""", "")


def untranslated_subjects(fragments: DataFrame, translations: DataFrame) -> DataFrame:
    """Subject texts without a translation and how often each occurs: ``source_text, uses``."""
    return (fragments.select(translatable_subject(F.col("fragment")).alias("source_text"))
            .where(~F.col("source_text").isin("", SENTINEL))
            .groupBy("source_text").agg(F.count(F.lit(1)).alias("uses"))
            .join(translations.select("source_text"), "source_text", "left_anti"))


def normalize_subjects(fragments: DataFrame, translations: DataFrame,
                       fold_after_lower: bool = False,
                       letters: Mapping[str, str] | None = None) -> DataFrame:
    """Fragments to normalized French subject names: ``seq, pos, subject_name``.

    1) lower-case and transliterate; 2) strip blanks, then quotes, and
    translate exactly; 3) fold accented lower-case vowels; 4) delete all but
    ASCII letters, space, apostrophe and ç ï œ Œ; 5) remove up to two
    apostrophes at each end; 6) lower-case and trim. ``fold_after_lower``
    lower-cases and transliterates the translation first, so no accented letter is lost.
    ``letters`` spells letters of other scripts wherever text is transliterated.
    """
    staged = fragments.select("seq", "pos",
                              translatable_subject(F.col("fragment"), letters).alias("_key"))
    translated = translate_column(staged, "_key", translations, out="_name")
    name = F.col("_name")
    if fold_after_lower:
        name = transliterate(F.lower(name), letters)
    name = F.translate(name, _SUBJECT_FOLD_FROM, _SUBJECT_FOLD_TO)
    name = F.regexp_replace(name, _SUBJECT_DELETE, "")
    name = F.regexp_replace(name, r"^'{1,2}|'{1,2}$", "")
    name = strip_ws(F.lower(name))
    return translated.select("seq", "pos", name.alias("subject_name"))


def remap_subjects(pairs: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_SUBJECT_RULES
                   ) -> DataFrame:
    """A subject containing a rule's substring (case-sensitive) becomes its replacement."""
    if not rules:
        return pairs
    name = F.col("subject_name")
    out = None
    for needle, replacement in rules:
        cond = name.contains(needle)
        out = F.when(cond, F.lit(replacement)) if out is None else out.when(cond, F.lit(replacement))
    return pairs.withColumn("subject_name", out.otherwise(name))


def dedupe_subjects(pairs: DataFrame, key: str = "seq") -> DataFrame:
    """Distinct non-NULL ``(key, subject_name)``; '' is a subject."""
    return pairs.filter(F.col("subject_name").isNotNull()).select(key, "subject_name").distinct()


def repair_staged_books(books: DataFrame) -> DataFrame:
    """Undo float damage after a text round trip, in the ISBN, year and page columns."""
    out = books
    for name in ("isbn_10", "isbn_13", "isbn_default"):
        out = out.withColumn(name, repair_float_text(F.col(name).cast("string")))
    for name in ("pub_year", "page_count"):
        out = out.withColumn(name, whole_number(repair_float_text(F.col(name).cast("string"))))
    return out


def page_count_value(col: Column) -> Column:
    """The stored page count: a plainly written whole number that fits an INT."""
    return whole_number(col)
