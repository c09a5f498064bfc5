"""Column rules of cleaning, on small rows built here (made-up titles, names and subjects)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from folio.functions.text import normalize_title, parse_list_literal, strip_ws, transliterate
from folio.functions.values import clean_rating, extract_year, repair_float_text, whole_number
from folio.operators import cleaning as C


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_titles_are_transliterated_cut_and_lowered_but_not_trimmed(spark):
    long = "É" * 300
    got = one_column(spark, ["  L'Étranger ", "Œuvres complètes", "Straße", long, "Война и мир", "東京物語", None],
                     normalize_title)
    assert got[0] == "  l'etranger "
    assert got[1] == "oeuvres completes"
    assert got[2] == "strasse"
    assert got[3] == "e" * 255
    assert got[4] == "воина и мир"  # decomposition drops the breve of й in any script
    assert got[5] == "東京物語"  # characters without a decomposition pass through
    assert got[6] is None


def test_transliteration_keeps_case_and_ascii(spark):
    got = one_column(spark, ["Ærø Ça Ñandú", "plain ASCII 123"], transliterate)
    assert got == ["AEro Ca Nandu", "plain ASCII 123"]


def test_strip_ws_removes_tabs_and_newlines(spark):
    assert one_column(spark, ["\t a b \n", " x　"], strip_ws) == ["a b", "x"]


def test_ratings_drop_every_parenthesised_group(spark):
    got = one_column(spark, ["4.2 (31 ratings)", "3.93 (1,204 ratings) (edition)", "4,5 (12 notes)",
                             "indisponible", None, "12.5", "", "5"], clean_rating)
    assert got == [Decimal("4.2"), Decimal("3.9"), None, None, None, None, None, Decimal("5.0")]


def test_year_is_first_four_digit_run_in_range(spark):
    got = one_column(spark, ["March 3, 1999", "12 juin 2001", "c. 2003", "2010-05-01", "0999 or 2005",
                             "2150", "sans date", None],
                     lambda c: extract_year(c))
    assert got == [1999, 2001, 2003, 2010, None, None, None, None]


def test_page_count_needs_a_plain_whole_number(spark):
    got = one_column(spark, ["320", " 320 ", "320 pages", "", "-40", "1 200", "99999999999"], whole_number)
    assert got == [320, 320, None, None, -40, None, None]


def test_float_damage_repair(spark):
    got = one_column(spark, ["2070360024.0", "NaN", "978207036002X", "10.05"], repair_float_text)
    assert got == ["2070360024", None, "978207036002X", "10.05"]


def test_list_literal_parsing_accepts_both_quotes(spark):
    got = one_column(spark, ["['A', \"B's\"]", "indisponible", "[]"], parse_list_literal)
    assert got == [["A", "B's"], None, []]


def test_sentinels_become_null_except_in_subjects(spark):
    df = spark.createDataFrame(
        [("indisponible", "indisponible", "['indisponible']", "ISBN pas encore vérifié")],
        "title string, author_name string, subjects string, isbn_verified string")
    row = C.nullify_sentinels(df).first()
    assert row.title is None and row.author_name is None
    assert row.subjects == "['indisponible']"
    assert row.isbn_verified is False


def test_subject_split_on_every_comma_and_capped(spark):
    items = ", ".join(f"'s{i}'" for i in range(13))
    df = spark.createDataFrame([(1, "['Fiction', 'Guerre mondiale, 1939-1945']"), (2, f"[{items}]")],
                               "seq long, subjects string")
    rows = C.explode_subjects(df).orderBy("seq", "pos").collect()
    first = [r.fragment for r in rows if r.seq == 1]
    assert first == ["'Fiction'", " 'Guerre mondiale", " 1939-1945'"]
    assert len([r for r in rows if r.seq == 2]) == 10
    aware = C.explode_subjects(df, list_aware=True).filter("seq = 1").orderBy("pos").collect()
    assert [r.fragment for r in aware] == ["Fiction", "Guerre mondiale, 1939-1945"]


def test_subject_normalization_steps(spark):
    translations = spark.createDataFrame(
        [("history", "Histoire"), ("economics", "Économie"), ("HISTORY", "ignored case")],
        "source_text string, target_text string")
    frags = spark.createDataFrame(
        [(1, 0, "'History'"), (1, 1, " 'Economics'"), (1, 2, " \"l'amour\""), (1, 3, " 'Sci-Fi 2'"),
         (1, 4, " 'Pâtisserie'"), (1, 5, " '1939'")],
        "seq long, pos int, fragment string")
    got = {r.pos: r.subject_name for r in C.normalize_subjects(frags, translations).collect()}
    assert got[0] == "histoire"
    assert got[1] == "conomie"  # an accented capital from the translation is deleted
    assert got[2] == "l'amour"
    assert got[3] == "scifi"
    assert got[4] == "patisserie"
    assert got[5] == ""
    fixed = {r.pos: r.subject_name
             for r in C.normalize_subjects(frags, translations, fold_after_lower=True).collect()}
    assert fixed[1] == "economie"


def test_remap_is_a_substring_test(spark):
    pairs = spark.createDataFrame([(1, "abus sexuels"), (2, "syllabus"), (3, "roman")],
                                  "seq long, subject_name string")
    got = dict(C.remap_subjects(pairs).select("seq", "subject_name").collect())
    assert got == {1: "criminalite", 2: "criminalite", 3: "roman"}


def test_dedupe_titles_keeps_lowest_seq_per_batch(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 3, "a"), (2, 4, "a"), (1, 9, "b")],
                                 "batch_id long, seq long, title string")
    got = sorted(tuple(r) for r in C.dedupe_titles(rows).collect())
    assert got == [(1, "a", 3), (1, "b", 9), (2, "a", 4)]


def test_untitled_rows_are_set_aside_with_reason(spark):
    raw = spark.createDataFrame([(1, 1, None), (2, 1, ""), (3, 1, "indisponible"), (4, 1, " "),
                                 (1, 1, None)], "seq long, batch_id long, title string")
    got = sorted(tuple(r) for r in C.quarantine_untitled(raw).collect())
    assert got == [(1, 1, "null"), (2, 1, "empty"), (3, 1, "sentinel")]
    assert [r.seq for r in C.titled(raw).collect()] == [4]
