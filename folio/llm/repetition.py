"""Quality rules on repetition inside a text, found with a suffix array of its words.

All suffixes of a text are sorted by doubling the length compared, for many
texts at once. Neighbours in that order share the longest common prefixes; the
larger of the prefixes shared with its two neighbours is the longest substring
at a position that occurs again in the text. The union of these spans gives
the share of words inside repeats, and the longest one the longest repeat.

Null and empty texts have no words: all counts are 0 and the text is not kept.
Each row is judged by itself, so repeated rows and ids change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folio.llm.text_arrays import Texts, slices, sums_by_text
from folio.session import ship_package

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

WINDOW = 8


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict.

    A text is rejected when repeats of at least ``min_repeat`` words cover
    more than ``max_covered`` of its words, or when its longest repeat has
    more than ``max_longest`` words, however long the text is.
    """

    min_repeat: int = 13
    max_covered: float = 0.15
    max_longest: int = 200


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of an integer sequence, and the prefix each shares with the one before.

    Doubling: suffixes are ranked by their first symbol, then by 2, 4, 8 ...
    symbols. Only suffixes that still share a rank are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    head = np.flatnonzero(np.r_[True, sorted_symbols[1:] != sorted_symbols[:-1]][:n])
    # A suffix's rank is the place of the first suffix of its group; the end ranks below all.
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.repeat(head, np.diff(np.r_[head, n]))
    ranks, step = [rank.copy()], 1
    same = np.diff(np.r_[head, n])
    shared = np.repeat(same > 1, same)
    places = np.flatnonzero(shared)
    while len(places):
        here = order[places]
        group, after = rank[here], rank[np.minimum(here + step, n)]
        resorted = np.argsort(group * (n + 1) + after + 1, kind="stable")
        here, group, after = here[resorted], group[resorted], after[resorted]
        order[places] = here
        begins = np.r_[True, (group[1:] != group[:-1]) | (after[1:] != after[:-1])]
        head = np.flatnonzero(begins)
        same = np.diff(np.r_[head, len(here)])
        rank[here] = np.repeat(places[head], same)
        ranks.append(rank.copy())
        places = places[np.repeat(same > 1, same)]
        step *= 2
    return order, _common_prefixes(order, ranks)


def _common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Length shared with the suffix before: equal ranks by 2**k symbols mean 2**k equal symbols."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    pairs = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    left, right = order[pairs - 1], order[pairs]
    length = np.zeros(len(pairs), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = np.minimum(left + length, n), np.minimum(right + length, n)
        length += (1 << k) * ((ranks[k][a] == ranks[k][b]) & (a < n) & (b < n))
    shared[pairs] = length
    return shared


def longest_repeats(texts_of: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeat of its text that begins there."""
    if not len(words):
        return np.zeros(0, np.int64)
    # Symbols differ between texts, so no repeat is found across them.
    _, symbols = np.unique(words + texts_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                           return_inverse=True)
    order, shared = suffix_array(symbols)
    out = np.zeros(len(words), np.int64)
    out[order] = np.maximum(shared, np.r_[shared[1:], 0])
    return out


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which items lie in the union of the spans that begin at each item (0: no span)."""
    reach = np.maximum.accumulate(np.where(lengths > 0, np.arange(len(lengths)) + lengths, 0))
    return reach > np.arange(len(lengths))


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "repeat_fraction double, longest_repeat long, base_failed boolean, kept boolean")


def _duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    separators = np.zeros(256, bool)
    separators[0x0A] = True
    lines = texts.words(separators)  # empty lines have no word and need no span
    words = texts.words()
    word_at = np.searchsorted(words.begins, lines.begins)
    worded = word_at < len(words.begins)
    worded[worded] = words.begins[word_at[worded]] < lines.ends[worded]
    key = texts.hashes(lines.begins, lines.ends) + lines.text_of.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15)
    _, first = np.unique(key, return_index=True)
    repeated = worded.copy()
    repeated[first] = False
    return sums_by_text(repeated, lines.firsts)


def measure(texts: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The figures and verdicts of each text, as named in ``COLUMNS``."""
    words = texts.words()
    n_words = np.diff(words.firsts)
    characters = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
    repeats = longest_repeats(words.text_of, texts.hashes(words.begins, words.ends))
    in_window = covered(np.where(repeats >= WINDOW, repeats, 0))
    in_repeat = covered(np.where(repeats >= rules.min_repeat, repeats, 0))
    n_repeat = sums_by_text(in_window, words.firsts)
    fraction = sums_by_text(in_repeat, words.firsts) / np.maximum(n_words, 1)
    longest = np.zeros(texts.count, np.int64)
    np.maximum.at(longest, words.text_of, repeats)
    failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    rejected = (fraction > rules.max_covered) | (longest > rules.max_longest)
    return {
        "n_words": n_words,
        "word_chars": sums_by_text(characters[words.ends] - characters[words.begins],
                                   words.firsts),
        "n_symbols": sums_by_text(SYMBOLS[texts.data], texts.starts),
        "n_dup_lines": _duplicate_lines(texts),
        "n_repeat_words": n_repeat,
        "repeat_fraction": fraction,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~(failed | rejected),
    }


def judge_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules(),
                     text: str = "text") -> DataFrame:
    """Add the columns of ``COLUMNS`` to each document; existing ones of these names go."""
    ship_package(docs.sparkSession)
    added = T._parse_datatype_string(COLUMNS)
    kept = docs.drop(*(n for n in added.names if n != text))

    def run(batches):
        for batch in slices(batches, text):
            found = measure(Texts.of(batch.column(text)), rules)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.values())],
                                             [*batch.schema.names, *found])

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))
