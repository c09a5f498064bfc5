"""Vector codes against whole-number arithmetic without limits."""

from __future__ import annotations

import random

import numpy as np
import pytest

from folio.llm.vector_codes import encode_vectors, exact_products, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error int"


def test_products_are_exact_beyond_floating_point():
    rng = np.random.default_rng(1)
    for size in (10, 1 << 20, 1 << 28):
        a = rng.integers(-size, size, (3, 5, 7))
        b = rng.integers(-size, size, (3, 7, 4))
        exact = a.astype(object) @ b.astype(object)
        assert (exact_products(a, b) == exact.astype(np.int64)).all()
    assert exact_products(np.zeros((2, 3, 0), int), np.zeros((2, 0, 4), int)).shape == (2, 3, 4)


def coded(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, list]:
    """Codes, errors and codebooks by plain loops over Python integers."""
    vectors = [(i, [int(x * 256 // 1) for x in v]) for i, v in sorted(rows)]
    width = len(vectors[0][1]) // parts
    pieces = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in vectors]
    books = [[v[p] for _, v in pieces[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k)
                   for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v in pieces:
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*vs)] if vs else entry
                        for entry, vs in zip(book, own)]
    out = []
    for i, v in pieces:
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out.append((i, bytes(k for _, k in found), sum(e for e, _ in found)))
    return out, books


@pytest.mark.parametrize("spread", [0.1, 3, 50_000])
def test_codes_equal_plain_arithmetic(spark, spread):
    rng = random.Random(spread)
    rows = [(i, [float(np.float32(rng.choice([rng.gauss(0, spread), 0.5, -0.25])))
                 for _ in range(8)]) for i in range(150)]
    rows += [(200 + i, rows[i % 3][1]) for i in range(60)]  # copies, many of one vector
    odd = [(900, None), (-5, [None] * 8), (-4, [float("nan")] + [0.0] * 7),
           (-3, [float("-inf")] * 8), (-2, []), (-1, [1.0, 2.0])]
    shuffled = rng.sample(rows + odd, len(rows + odd))
    docs = spark.createDataFrame([(i, v, "a", "b", 3) for i, v in shuffled], SCHEMA).repartition(5)
    books = fit_codebooks(docs, parts=4, entries=10, rounds=2)
    expected, plain_books = coded(rows, 4, 10, 2)
    assert books.tolist() == plain_books
    found = encode_vectors(docs, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == expected


def test_few_uneven_huge_and_no_vectors(spark):
    rows = [(1, [0.0] * 5, None, "", 0), (2, [1e30, -1e30, 1.0, 1.0, 1.0], None, "", 0),
            (None, [0.0] * 5, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    books = fit_codebooks(docs, parts=2, entries=8)
    assert books.shape == (2, 3, 3)
    found = {r.vec_id: r for r in encode_vectors(docs, books).collect()}
    assert found[1].code == found[None].code == b"\0\0" and found[2].code == b"\1\1"
    assert all(r.error == 0 for r in found.values())
    nothing = docs.limit(0)
    assert encode_vectors(nothing, fit_codebooks(nothing)).count() == 0
