"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from folio.llm.lexical_search import best_documents, search_documents

from .conftest import SCHEMA, odd_rows, prose


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in found]


def ranking(rows: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    docs = [(i, Counter(words(t))) for i, t in rows]
    filled = [c for _, c in docs if c]
    n, total = len(filled), sum(map(Counter.total, filled))
    df = Counter(w for c in filled for w in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if c[w])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_searches_equal_a_ranking_of_all_documents(spark, odd, nothing, monkeypatch):
    monkeypatch.setattr("folio.llm.lexical_search.PASS_CHARS", 20_000)  # several passes
    rows = [(20 + i, prose(i % 150, 5 + i % 90)) for i in range(400)]  # many ties
    items = [(i, prose(i, 12)) for i in range(30)]
    items += [(3, prose(3, 12)), (7, "Do DO do, mi?"), (7, "mi"), (None, "re sol"), (40, None),
              (41, " .!"), (42, "unheard 9 of"), (43, odd_rows()[12][1])]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).union(odd)
    searches = spark.createDataFrame(items, "item_id int, text string")
    found = search_documents(docs.repartition(5), searches, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranking(rows + [r[:2] for r in odd_rows()], [x for x in items if x[1]], 20)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    assert search_documents(nothing, searches).count() == 0
    assert search_documents(docs, searches.limit(0)).count() == 0


def test_reading_from_the_top_finds_the_best(monkeypatch):
    monkeypatch.setattr("folio.llm.lexical_search._FIRST_READ", 2)
    rng = random.Random(8)
    for _ in range(200):
        size, scores, lists = rng.randint(1, 60), Counter(), []
        for _ in range(rng.randint(0, 6)):
            docs = rng.sample(range(size), rng.randint(1, size))
            impacts = sorted((rng.randint(1, 9) for _ in docs), reverse=True)
            scores.update(dict(zip(docs, impacts)))
            lists.append((np.array(docs), np.array(impacts)))
        bar = rng.choice([0, 0, 5, 20])
        places, found = best_documents(lists, size, 5, bar)
        expected = sorted((-s, d) for d, s in scores.items() if s >= bar)[:5]
        got = [(-s, d) for d, s in zip(places.tolist(), found.tolist())]
        assert [x for x in got if -x[0] >= bar] == expected
