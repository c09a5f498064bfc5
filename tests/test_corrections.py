"""Rules that are easy to get wrong, each on a few made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions.text import list_literal, parse_list_literal
from folio.operators import cleaning as C
from folio.operators.html import PageParser
from folio.operators.queries import name_matches


def test_list_text_reads_back(spark):
    lists = [["plain", "l'or"], ["both ' and \""], ['only "double"'], ["back\\slash", "\\"],
             ["line\nbreak\tand tab", ""], []]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "id int, items array<string>")
    rows = df.select("id", parse_list_literal(list_literal(F.col("items"))).alias("back")).collect()
    assert [r.back for r in sorted(rows)] == lists


def test_only_the_first_cover_image_counts():
    parser = PageParser()
    parser.feed('<div class="illustration edition-cover"><img alt="a"><img src="b.jpg"></div>')
    assert parser.cover_src is None


@pytest.mark.parametrize("stored, asked, same", [
    ("Œuvre", "oeuvre", False), ("Œuvre", "œuvre", True), ("Émile", "emile", True),
    ("Émile", "émile", True), ("Straße", "strasse", True), ("Camus ", "camus", False),
    ("Søren", "soren", False), ("SØREN", "søren", True), ("Łem", "Lem", False), ("x²", "x2", False),
    ("l’or", "l'or", False), ("ΟΔΟΣ", "οδός", True), ("e\u0301t\u00e9", "ÉTÉ", True)])
def test_names_match_without_case_and_accents(spark, stored, asked, same):
    df = spark.createDataFrame([(stored,)], "name string")
    assert df.select(name_matches(F.col("name"), asked)).first()[0] is same


def test_subjects_without_cap_and_with_accents(spark):
    items = [f"s{i}" for i in range(13)]
    df = spark.createDataFrame([(1, str(items))], "seq long, subjects string")
    assert C.explode_subjects(df, None, list_aware=True).count() == 13
    assert C.explode_subjects(df, 10, list_aware=True).count() == 10
    parts = spark.createDataFrame([(1, 0, "islands")], "seq long, pos int, fragment string")
    words = spark.createDataFrame([("islands", "Îles où")], "source_text string, target_text string")
    row = C.normalize_subjects(parts, words, fold_after_lower=True).first()
    assert row.subject_name == "iles ou"
