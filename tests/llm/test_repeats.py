"""Repetition, repeated strings, passages and near duplicates against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from folio.llm.passages import drop_repeated_passages
from folio.llm.repeated_strings import (LENGTH, drop_repeated_strings, find_repeats,
                                        find_segments)
from folio.llm.repetition import judge_repetition
from folio.llm.suffix_sorting import sort_suffixes
from folio.llm.text_arrays import Texts
from folio.operators.components import connected_components

from .conftest import SCHEMA, odd_rows, prose, words


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_two_stage_sorting_gives_the_suffix_array(letters):
    rng = random.Random(letters)
    for _ in range(20):
        data = bytes(rng.randrange(letters) for _ in range(rng.randrange(1, 300)))
        data += data[:rng.randrange(60)] + b"\0" * rng.randrange(20)
        found = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 8)
        assert found.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeats_among_copies_with_edits():
    rng = random.Random(6)
    for period in (1, 7, 400):
        base = (bytes(rng.choices(b"abc", k=period)) * 600)[:600]
        texts = [base, base[:350] + b"-" + base[350:], base[100:], base, b"x" * LENGTH]
        data, starts = b"".join(texts), np.cumsum([0, *map(len, texts)])
        places = defaultdict(list)
        for begin, text in zip(starts.tolist(), texts):
            for i in range(len(text) - LENGTH + 1):
                places[text[i:i + LENGTH]].append(begin + i)
        found = find_repeats(np.frombuffer(data, np.uint8), starts)
        assert found.tolist() == sorted(i for at in places.values() if len(at) > 1 for i in at)


def without_repeats(texts: list[bytes]) -> list[tuple]:
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        out.append((bytes(b for b, g in zip(text, gone) if not g), int(gone.sum()),
                    int((gone[1:] < gone[:-1]).sum())))
    return out


def test_strings_that_occur_twice_are_removed(odd, nothing):
    rows = drop_repeated_strings(odd).collect()
    expected = without_repeats([(r[1] or "").encode() for r in odd_rows()])
    assert sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in rows) == sorted(expected)
    assert any(n for _, n, _ in expected) and all(r.n_bytes == len(r.kept) + r.n_removed
                                                  for r in rows)
    assert drop_repeated_strings(nothing).count() == 0


def test_long_texts_have_the_same_segments_in_blocks(monkeypatch):
    data = np.frombuffer(prose(40, 3000).encode(), np.uint8)
    texts = Texts(data, np.array([0, len(data)]))
    whole = find_segments(texts)
    monkeypatch.setattr("folio.llm.repeated_strings._PLACE_BITS", np.uint64(10))
    assert len(data) > 10 << 10
    assert [a.tolist() for a in find_segments(texts)] == [a.tolist() for a in whole]


def repetition(text: str) -> tuple:
    tokens = text.encode().split()
    places = defaultdict(list)
    for i in range(len(tokens) - 7):
        places[tuple(tokens[i:i + 8])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.encode().split(b"\n") if x.split()]
    return (len(tokens), sum(len(t.decode()) for t in tokens), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
            len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))


def test_repetition_figures(odd, nothing):
    rows = judge_repetition(odd).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                   r.base_failed) for r in rows) == sorted(repetition(r[1] or "")
                                                           for r in odd_rows())
    kept = {r.doc_id: r.kept for r in rows}
    assert kept[1] and kept[12] and not kept[10] and not kept[4]
    assert judge_repetition(nothing).count() == 0


def test_a_long_repeat_is_found_by_its_length(spark):
    part = prose(30, 60)
    docs = spark.createDataFrame([(1, f"{part} {prose(31, 150)} {part}", "", "", "")], SCHEMA)
    row = judge_repetition(docs).first()
    assert row.longest_repeat == 60 and not row.base_failed is row.kept
    assert row.repeat_fraction == pytest.approx(120 / 270)


def test_limits_act_on_texts_that_pass_the_base_rule(spark):
    long, short = prose(32, 300), prose(33, 40)
    texts = [f"{long} {prose(34, 6000)} {long}",  # one long repeat, a tenth of the text
             " ".join([short, prose(35, 160), short, prose(36, 160)]),  # a fifth in short repeats
             f"{short} {prose(37, 900)} {short}"]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    rows = judge_repetition(docs).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False), (False, False),
                                                       (False, True)]
    assert rows[0].repeat_fraction < 0.15 and rows[1].longest_repeat < 200


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (7, 7),
                                   (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(200)} | {500: 500, 501: 500}
    assert connected_components(links.limit(0), "a", "b").count() == 0


def tf_idf_classes(texts: list[list[str]]) -> dict[int, int]:
    """The first text that each one is similar to, by comparing all pairs."""
    shingles = [Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    n_docs = Counter(s for own in shingles for s in own)

    def weight(counts: Counter) -> float:
        return sum(n * (math.log((1 + len(texts)) / (1 + n_docs[s])) + 1)
                   for s, n in counts.items())

    truth, total = {i: i for i in range(len(texts))}, [*map(weight, shingles)]
    for i, own in enumerate(shingles):
        for k in range(i):
            shared = weight(own & shingles[k])
            if shared >= 0.8 * (total[i] + total[k] - shared):
                truth[i] = truth[k]
                break
    return truth


def filled_templates(slots: range, places: list[int], changes: int) -> list[list[str]]:
    """300 fillings of one template, and of every fifth a later version with changed words."""
    rng, template, texts = random.Random(5), words(500, 200), []
    for i in range(300):
        filled = list(template)
        for slot in slots:
            filled[slot] = f"filled{i}"
        texts.append(filled)
    for i in range(0, 300, 5):
        version = list(texts[i])
        for place in rng.sample(places, changes):
            version[place] = f"version{i}"
        texts.append(version)
    rng.shuffle(texts)
    return texts


def test_repeated_passages_stay_in_the_first_document(odd, nothing):
    found = drop_repeated_passages(odd)
    rows = {r.doc_id: r for r in found.collect()}
    text = {r[0]: r[1] for r in odd_rows()}
    shared = prose(90, 70)
    assert rows[1].text == text[1] and shared in rows[8].text
    assert rows[2].text == "" and rows[2].first_docs == [1]
    left = sum(w in shared.split() for w in rows[9].text.split()[61:131])
    assert rows[9].n_removed > 0.7 * len(shared.encode()) and rows[9].first_docs == [8]
    assert left < 70 and rows[9].text.startswith(prose(10, 61)[:250])
    assert all(rows[i].text == text[i] for i in (4, 5, 6, 7, 12, 13))
    assert found.count() == len(odd_rows()) and drop_repeated_passages(nothing).count() == 0


def test_passages_are_removed_up_to_their_ends(spark):
    rows, expected = [], []
    for i in range(80):
        shared = prose(700 + i % 20, 51)
        head, tail = f"{prose(800 + i, 40)} before{i}", f"after{i} {prose(900 + i, 40)}"
        rows.append((i, f"{head} {shared} {tail}"))
        expected.append((i, rows[-1][1] if i < 20 else f"{head} {tail}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in found] == expected
    # A later copy can be the first with a chunk, but the document that keeps the passage is named.
    assert all(r.first_docs == [] if r.doc_id < 20 else r.doc_id % 20 in r.first_docs
               for r in found)


def test_columns_may_have_any_name(spark):
    text = prose(41, 100)
    docs = spark.createDataFrame([(i, text, "a", "b", "c", "d") for i in (1, 2)],
                                 "doc_id long, text string, _key string, _spans string, "
                                 "_RUNS string, spans string")
    for result in (drop_repeated_passages(docs), drop_repeated_strings(docs)):
        rows = result.select("_key", "_spans", "_RUNS", "spans", "n_removed").collect()
        assert [tuple(r)[:4] for r in rows] == [("a", "b", "c", "d")] * 2
        assert max(r.n_removed for r in rows) == len(text.encode())
