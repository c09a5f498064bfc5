"""Small made-up documents with the odd rows that a corpus brings."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, score string"


def words(seed: int, n: int) -> list[str]:
    """Invented words, many of them rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(["ba", "do", "mi", "re", "sol", "ü", "ñe"], k=rng.randint(1, 4)))
            for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def odd_rows() -> list[tuple]:
    shared = prose(90, 70)
    return [
        (1, prose(1, 120), "a", "x", None),
        (2, prose(1, 120), "b", None, "y"),  # an exact copy
        (3, prose(1, 120).replace(" ", "  ", 3) + "\nend", None, None, None),  # nearly a copy
        (4, None, None, None, None),
        (5, "", "a", "b", "c"),
        (6, "  \n\t ", "a", "b", "c"),
        (7, "one", "a", "b", "c"),
        (8, prose(8, 60) + " " + shared + " " + prose(9, 60), "a", "b", "c"),
        (9, prose(10, 61) + " " + shared + "\n" + prose(11, 40), "a", "b", "c"),
        (9, prose(10, 61) + " " + shared + "\n" + prose(11, 40), "a", "b", "c"),  # a repeated row
        (10, ("line of text here\n" * 40) + prose(12, 30), "a", "b", "c"),
        (11, "x" * 3000, "a", "b", "c"),
        (12, prose(13, 6000), "a", "b", "c"),  # very long
        (13, "A\x00b é#* <|endoftext|>  it's 12ab\x85c \U0001F600 日本語テキスト", "a", "b", "c"),
        (None, prose(14, 50), "a", "b", "c"),
    ]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
