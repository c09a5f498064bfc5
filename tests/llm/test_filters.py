"""Toxicity, language model, decontamination and url rules on small made-up rows."""

from __future__ import annotations

import gc
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from folio.llm import language_model
from folio.llm.contamination import WINDOW, mark_contamination
from folio.llm.language_model import (TrieShard, fit_language_model, score_texts,
                                      scored_batches)
from folio.llm.text_arrays import SLICE_BYTES
from folio.llm.toxicity import fit_toxicity, score_toxicity
from folio.llm.url_rules import judge_urls

from .conftest import SCHEMA, odd_rows, prose, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def contamination(text: str, items: list[tuple]) -> tuple:
    tokens, hit, found = WORD.findall(lower(text or "")), set(), set()
    for item, passage in items:
        own = WORD.findall(lower(passage or ""))
        size = min(WINDOW, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else ()
        for i in range(len(tokens) - size + 1):
            if tuple(tokens[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(tokens), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(tokens)


def test_benchmark_passages_are_found(spark, odd, nothing, monkeypatch):
    items = [(1, prose(90, 70)), (2, "Line, of text"), (10, " ".join(words(13, 6000)[700:730])),
             (3, None), (4, "..."), (5, "one"), (2, "line of TEXT"), (6, prose(77, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(contamination(r[1], items) for r in odd_rows())
    for chars in (32_000_000, 100):  # one pass, then several
        monkeypatch.setattr("folio.llm.contamination.PASS_CHARS", chars)
        rows = mark_contamination(odd, benchmark).collect()
        assert sorted((r.n_words, r.n_hit, list(r["items"]), r.contaminated)
                      for r in rows) == expected
    assert any(e[3] for e in expected)
    assert mark_contamination(nothing, benchmark).count() == 0
    assert not mark_contamination(odd, benchmark.limit(0)).where("contaminated").count()


def test_language_model_against_counts(spark, odd, nothing):
    model = fit_language_model(odd)
    tokens = [[*lower(r[1] or "").encode().split(), None] for r in odd_rows()]
    counts = Counter(t for text in tokens for t in text)
    total, types = sum(counts.values()), len(counts)
    base = [sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in text)
            for text in tokens]
    rows = score_texts(odd.drop("score", "n_words"), model).collect()
    assert (model.tokens, model.types) == (total, types)
    assert sorted(r.base_score for r in rows) == pytest.approx(sorted(base))
    assert sorted(r.n_tokens for r in rows) == sorted(map(len, tokens))
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    unseen = spark.createDataFrame([(1, prose(1, 60) + " never seen", "", "", "")], SCHEMA)
    row = score_texts(unseen, model).first()
    assert row.n_tokens - row.n_known == 2 and row.base_score < row.score < 0
    empty = score_texts(odd, fit_language_model(nothing))
    assert {r.score for r in empty.collect()} == {0.0}


@pytest.mark.parametrize("shard_bytes", [10**9, 4000])
def test_scores_of_three_word_contexts_against_plain_counts(spark, shard_bytes):
    texts = [prose(i % 25, 60 + i) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    model = fit_language_model(docs, shard_bytes)
    assert (len(model.frequent) > 0) == (model.shards > 1)
    tokens = [[*t.split(), None] for t in texts]
    seen = [Counter(tuple(t[i:i + n]) for t in tokens for i in range(len(t) - n + 1))
            for n in (1, 2, 3)]
    after = [Counter(g[:-1] for g in level) for level in seen]

    def discount(counts):
        once, twice = (sum(c == n for c in counts.values()) for n in (1, 2))
        return once / (once + 2 * twice)

    taken = [discount(level) for level in seen]
    total = sum(seen[0].values())

    def chance(gram):
        n = len(gram)
        if n == 1:
            return (seen[0][gram] - taken[0] if seen[0][gram] else taken[0] * len(seen[0])) / total
        shorter, context = chance(gram[1:]), seen[n - 2][gram[:-1]]
        if not context:
            return shorter
        return (max(seen[n - 1][gram] - taken[n - 1], 0)
                + taken[n - 1] * after[n - 1][gram[:-1]] * shorter) / context

    asked = [texts[0], texts[7][100:] + " " + texts[9], "never seen " + texts[3], ""]
    rows = score_texts(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(asked)],
                                             SCHEMA), model).collect()
    for r in rows:
        own = [*asked[r.doc_id].split(), None]
        expected = sum(math.log10(chance(tuple(own[max(0, i - 2):i + 1]))) for i in range(len(own)))
        # Shares have eight bits, and each shard has its own discount.
        assert r.score == pytest.approx(expected, abs=len(own) * (0.01 if model.shards == 1 else 0.05))


def test_a_shard_is_asked_once_for_many_texts(spark, monkeypatch):
    texts = [prose(i, 2000) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    model = fit_language_model(docs, 300_000)
    asked = []
    monkeypatch.setattr(language_model, "_open_shard",
                        lambda path: asked.append(path) or TrieShard(path))
    assert sum(map(len, texts)) > 2 * SLICE_BYTES
    rows = list(scored_batches([pa.RecordBatch.from_pydict({"text": texts})], model))
    assert sum(batch.num_rows for batch in rows) == len(texts)
    assert sorted(asked) == sorted(model.paths.values())


def test_a_model_takes_its_open_shards_with_it(spark):
    docs = spark.createDataFrame([(1, prose(1, 500), "", "", "")], SCHEMA)
    model = fit_language_model(docs)
    path = model.paths[0]
    list(scored_batches([pa.RecordBatch.from_pydict({"text": [prose(1, 500)]})], model))

    def is_open() -> bool:
        with open("/proc/self/maps") as maps:
            return path.removeprefix("file:") in maps.read()

    assert is_open()
    del model
    gc.collect()
    assert not is_open()


def test_probabilities_of_a_context_sum_to_one(spark):
    docs = spark.createDataFrame([(i, prose(i, 80), "", "", "") for i in range(30)], SCHEMA)
    model = fit_language_model(docs)
    counts = Counter(w for i in range(30) for w in words(i, 80))
    tokens = [*counts, "unknown"]
    asked = spark.createDataFrame([(0, t, "", "", "") for w in tokens for t in (w, f"ba {w}")],
                                  SCHEMA)
    score = {r.text: r.score for r in score_texts(asked, model).collect()}

    def own(w):
        return math.log10((counts[w] - model.discount if counts[w] else
                           model.discount * model.types) / model.tokens)

    # "ba w" is ba, w after ba, and the end after w; "w" is w and the same end.
    chances = [10 ** (score[f"ba {w}"] - own("ba") - (score[w] - own(w))) for w in tokens]
    end = 10 ** (score["ba"] - own("ba"))
    assert sum(chances) + end == pytest.approx(1, abs=0.03)


def test_toxicity_on_held_out_texts(spark, odd, nothing):
    # Made-up insults: two stems with many endings.
    rng, rows, labels = random.Random(6), [], []
    for i in range(400):
        text, toxic = words(1000 + i, 80), i % 4 == 0
        for _ in range(4 * toxic):
            text[rng.randrange(80)] = rng.choice(["grumf", "zackel"]) + rng.choice(words(i, 5))
        rows.append((i, " ".join(text), "", "", ""))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([*labels[:300], *labels[:5], (None, 1), (7, None), (9999, 1)],
                                  "doc_id long, toxic int")
    models = fit_toxicity(docs, known)
    found = {r.doc_id: r.score for r in score_toxicity(docs, models).collect()}
    right = sum((found[i] >= 0.3) == (toxic == 1) for i, toxic in labels[300:])
    assert right >= 97
    scored = score_toxicity(odd, models)
    assert scored.count() == len(odd_rows())
    assert {r.score < 0.3 for r in scored.where("coalesce(text, '') = ''").collect()} == {True}
    assert fit_toxicity(nothing, known) is None
    assert score_toxicity(odd, None).where("score != 0").count() == 0


def test_toxicity_keeps_the_share_of_toxic_texts_beyond_the_bounds(spark, monkeypatch):
    # The made-up labels have nothing to do with the texts, so each score is about the share of 1.
    docs = spark.createDataFrame([(i, prose(i, 60), "", "", "") for i in range(1000)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)],
                                   "doc_id long, toxic int")
    monkeypatch.setattr("folio.llm.toxicity.TOXIC_SAMPLE", 90)
    monkeypatch.setattr("folio.llm.toxicity.ORDINARY_SAMPLE", 90)
    scores = [r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()]
    assert 0.04 < sum(scores) / len(scores) < 0.2


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "net", "/es/")]


def test_rules_and_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'
    refresh = '<META http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://A.example.com/en/1?x", None, "block", "example.com/en/"),
        (2, "http://notexample.com/en/1", "", "allow", "com/"),
        (3, "https://x.org/a", refresh.format("http://y.net/es/1#top"), "block", None),
        (4, "https://x.org/b/c", canonical.format("/a"), "block", None),
        (5, "https://z.org/a", canonical.format("http://y.net/es/2"), "allow", None),
        (6, "https://z.org/b", canonical.format("https://z.org/a"), "allow", None),
        (7, "http://good.com/", refresh.format("https://z.org/a"), "allow", "com/"),
        (8, "no address", None, "allow", None), (9, None, None, "allow", None),
        (3, "https://x.org/a", None, "block", None),
        (10, "https://x.org/other", "<p>canonical</p>", "allow", None),
    ]
    frame = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    rows = judge_urls(frame, RULES).collect()
    assert sorted((r.page_id, r.verdict, r.rule or "") for r in rows) == sorted(
        (p[0], p[3], p[4] or "") for p in pages)
    first = next(r for r in rows if r.page_id == 1)
    assert (first.host, first.path) == ("a.example.com", "/en/1")
    assert {(r.host, r.path) for r in rows if r.page_id in (8, 9)} == {("", "")}
    assert judge_urls(frame.limit(0), RULES).count() == 0
    more = spark.createDataFrame([("https://x.org/other", "http://y.net/es/9")],
                                 "url string, target string")
    judged = {r.page_id: r.verdict for r in judge_urls(frame, RULES, more).collect()}
    assert judged[10] == "block"


def test_aliases_are_found_however_their_address_is_written(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://x.org/a", canonical.format("HTTP://Y.NET/es/1"), "block"),
        (2, "https://x.org/b", canonical.format("https://x.org/c?p=1&amp;q=2"), "block"),
        (3, "https://x.org/c?p=1&q=2", canonical.format("http://y.net/es/./2"), "block"),
        (4, "https://x.org/d/e/f", canonical.format("../../a"), "block"),
        (5, "https://X.org/d/../g/", canonical.format("https://x.org/d/e/f"), "block"),
        (6, "https://x.org/g/", None, "block"),
        (7, "https://x.org/g", None, "allow"),  # another address than with the slash
        (8, "https://w.org", canonical.format("https://x.org/a#top"), "block"),
        (9, "https://w.org/", None, "block"),
    ]
    frame = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(frame, RULES).collect()}
    assert found == {p[0]: p[3] for p in pages}


def test_decisions_spread_over_random_aliases_as_in_a_plain_search(spark):
    rng = random.Random(3)
    urls = [f"http://y.net/{'es' if i % 9 == 0 else 'xx'}/{i}" if i % 11 else f"http://s.com/{i}"
            for i in range(120)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(60)]
    group = {u: {u} for u in urls}
    for a, b in links:
        group[a] |= group[b]
        for u in group[a]:
            group[u] = group[a]

    def verdict(url):
        if ".com/" in url or "/es/" in url:
            return "allow" if ".com/" in url else "block"
        if any(".com/" in u for u in group[url]):
            return "allow"
        return "block" if any("/es/" in u for u in group[url]) else "allow"

    pages = spark.createDataFrame([(u, None) for u in urls], "url string, html string")
    known = spark.createDataFrame(links, "url string, target string")
    found = {r.url: r.verdict for r in judge_urls(pages, RULES, known).collect()}
    assert found == {u: verdict(u) for u in urls}
