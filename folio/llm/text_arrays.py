"""Texts of an Arrow batch as NumPy arrays: bytes end to end, words, and 64-bit word hashes.

The operators of this package run inside ``mapInArrow`` on slices of a few
megabytes, so the memory of a task depends on the slice size and on its
longest text, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(20250106).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for exponents 0 to n."""
    if n <= SLICE_BYTES and "up" in _powers:
        return _powers["up"], _powers["down"]
    size = max(n, SLICE_BYTES) + 1
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    if n <= SLICE_BYTES:
        _powers["up"], _powers["down"] = tables
    return tables[0], tables[1]


@dataclass
class Texts:
    """UTF-8 bytes of several texts end to end; text i is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of an Arrow string column; a null counts as an empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        if data is None or starts[-1] == starts[0]:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return cls(np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0])

    @property
    def count(self) -> int:
        return len(self.starts) - 1

    def folded(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_FOLD[self.data], self.starts)

    @cached_property
    def _prefix_hashes(self) -> np.ndarray:
        up, _ = _powers_to(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_LETTERS[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes in every process."""
        _, down = _powers_to(len(self.data))
        sums = self._prefix_hashes
        return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))

    def words(self, separators: np.ndarray = BLANKS) -> Words:
        """Maximal runs of bytes that are not separators; no word crosses two texts."""
        inside = ~separators[self.data]
        first = np.zeros(len(inside) + 1, bool)
        first[self.starts] = True
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | first[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | first[1:-1]
        begins = np.flatnonzero(begin)
        return Words(begins, np.flatnonzero(end) + 1, np.searchsorted(begins, self.starts))


@dataclass
class Words:
    """Byte ranges of words; the words of text i are ``firsts[i]`` to ``firsts[i + 1]``."""

    begins: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with ``_`` put before it until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the items ``firsts[i]`` to ``firsts[i + 1]`` of each text."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]
