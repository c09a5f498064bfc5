"""Search by words, nearly equal names, and distinct counts by range, on made-up rows."""

from __future__ import annotations

import math
import random

from folio.catalog import SCHEMAS
from folio.operators.distinct_counts import counts_by_range, summarize_batches
from folio.operators.search import matching_names, propose_merges, search_books

from .rows import stored_catalog


def test_books_with_the_rarest_shared_words_come_first(spark):
    titles = [(1, "l'été à Paris"), (1, "l'été à Paris"), (2, "Paris Paris"), (3, "hiver"), (4, None)]
    catalog = stored_catalog(spark).with_tables(
        books=spark.createDataFrame([(i, t, None, None, None, None, None, False, None)
                                     for i, t in titles], SCHEMAS["books"]),
        authors=spark.createDataFrame([(1, "None"), (2, "Zoé Hiver"), (3, None)], SCHEMAS["authors"]),
        publishers=spark.createDataFrame([], SCHEMAS["publishers"]),
        subjects=spark.createDataFrame([], SCHEMAS["subjects"]),
        book_authors=spark.createDataFrame([(1, 1), (2, 2), (2, 2), (3, 3), (9, 2)],
                                           SCHEMAS["book_authors"]),
        book_publishers=spark.createDataFrame([], SCHEMAS["book_publishers"]),
        book_subjects=spark.createDataFrame([], SCHEMAS["book_subjects"]))
    asked = spark.createDataFrame([("PARIS, ete, paris",), ("Hiver",), ("none",), ("",), (None,)],
                                  "search string")
    found = sorted(tuple(r) for r in search_books(catalog, asked).collect())
    half, one = round(math.log(2), 6), round(math.log(4) + math.log(2), 6)
    assert found == [("Hiver", 1, 3, half), ("Hiver", 2, 2, half),
                     ("PARIS, ete, paris", 1, 1, one), ("PARIS, ete, paris", 2, 2, half)]


def _catalog_of_titles(spark, titles):
    tables = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    return stored_catalog(spark).with_tables(**tables | {"books": spark.createDataFrame(
        [(i, t, None, None, None, None, None, False, None) for i, t in titles], SCHEMAS["books"])})


def test_the_best_books_are_those_of_a_full_comparison(spark):
    # Made-up titles: a few words in most books, others in fewer than ten.
    draw = random.Random(3)
    words = [f"w{int(60 * draw.random() ** 3)}" for _ in range(3000)]
    titles = {i: words[6 * i:6 * i + draw.randint(1, 6)] for i in range(500)}
    asked = [draw.sample(sorted(set(words)), k) for k in (1, 2, 3, 5) for _ in range(15)]
    catalog = _catalog_of_titles(spark, [(i, " ".join(t)) for i, t in titles.items()])
    found = search_books(catalog, spark.createDataFrame([(" ".join(a),) for a in asked],
                                                        "search string")).collect()
    books = {w: sum(w in t for t in titles.values()) for w in set(words)}
    expected = set()
    for search in asked:
        scores = [(-round(sum(math.log(500 / books[w]) for w in set(search) & set(t)), 6),
                   len(set(t)), i) for i, t in titles.items() if set(search) & set(t)]
        expected |= {(" ".join(search), rank, i, -score)
                     for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r)[:3] for r in found} == {e[:3] for e in expected}
    scores = {e[:3]: e[3] for e in expected}
    assert all(abs(r.score - scores[tuple(r)[:3]]) < 2e-6 for r in found)


def test_scores_are_not_shuffled_by_search_and_book(spark, capsys):
    catalog = _catalog_of_titles(spark, [(1, "roman"), (2, "roman rare")])
    search_books(catalog, spark.createDataFrame([("roman",)], "search string")).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line]
    assert exchanges and not any(line.count("#") > 2 and "book_id" in line for line in exchanges)


def test_names_with_other_word_order_or_one_typo_are_proposed(spark):
    names = {1: "None", 2: "Hugo, Victor", 3: "Victor HUGO", 4: "Victer Hugo", 5: "Victer Hugos",
             6: "Vctor Hugo", 7: "Tome 12345", 8: "Tome 12346", 9: "Hugo Victor Victor", 10: None,
             11: "...", 12: "Emile", 13: "Émiles", 14: "Emil", 15: "Viktoor Hugo", 16: "Emila"}
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("publishers", "subjects")}
    catalog = stored_catalog(spark).with_tables(
        authors=spark.createDataFrame(list(names.items()), SCHEMAS["authors"]), **empty)
    found = {(r.dimension, r.member_id, r.kept_id, r.member_name, r.kept_name)
             for r in propose_merges(catalog).collect()}
    pairs = [(3, 2), (4, 2), (6, 2), (13, 12), (16, 12)]
    assert found == {("authors", a, b, names[a], names[b]) for a, b in pairs}


def test_spellings_are_not_broadcast(spark, capsys):
    names = spark.createDataFrame([(1, "Victor Hugo"), (2, "Hugo Victer")], "member_id long, name string")
    matching_names(names).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ranges_count_each_title_and_author_once(spark):
    rows = [(b, f"Title {i}", f"Author {i % 40}") for b in (0, 5, 24, 80)
            for i in range(b, b + 300)] + [(130, None, None), (130, "indisponible", "indisponible")]
    raw = spark.createDataFrame(rows + rows[:50], "batch_id long, title string, author_name string")
    found = {(r.first_day, r.last_day): (r.titles, r.authors)
             for r in counts_by_range(summarize_batches(raw)).collect()}
    days = sorted({b // 24 for b, _, _ in rows})
    assert sorted(found) == [(a, b) for a in days for b in days if a <= b]
    for (first, last), counts in found.items():
        own = [r for r in rows if first <= r[0] // 24 <= last and r[0] != 130]
        for k, n in zip((1, 2), counts):
            true = len({r[k] for r in own})
            assert abs(n - true) <= max(1, 0.05 * true)
