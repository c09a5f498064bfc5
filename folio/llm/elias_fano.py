"""Elias-Fano coding of non-decreasing integers, with vectorised select and search.

A sequence of n values below u takes about 2 + log2(u / n) bits a value: the
low bits of each value are packed end to end, the high parts are written in
unary. ``get`` finds the i-th one in the unary part (select), ``find`` jumps
to the first value with the high part searched for and walks on from there.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def _select_in_words(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit with ``rank`` ones before it in each 64-bit word."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        beyond = rank >= ones
        rank = rank - ones * beyond
        words = np.where(beyond, words >> np.uint64(width), low)
        place += width * beyond
    return place


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of each value, end to end in 64-bit words (one spare word)."""
    out = np.zeros(len(values) * bits // 64 + 2, np.uint64)
    if bits and len(values):
        at = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        # Values that begin in one word follow each other, so sums of runs set their bits.
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        out[word[first]] |= np.bitwise_or.reduceat(values << shift, first)
        over = np.flatnonzero(shift + np.uint64(bits) > np.uint64(64))
        out[word[over] + 1] |= values[over] >> (np.uint64(64) - shift[over])
    return out


class EliasFano:
    """``size`` non-decreasing unsigned values; ``low`` and ``high`` are arrays of 64-bit words."""

    def __init__(self, size: int, bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.bits, self.low, self.high = size, bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self._ones = np.concatenate([[0], ones])
        self._zeros = np.arange(len(self._ones)) * 64 - self._ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code non-decreasing values below 2**63."""
        values = np.asarray(values).astype(np.uint64)
        top = int(values[-1]) + 1 if len(values) else 1
        bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        low = _pack(values & np.uint64((1 << bits) - 1), bits)
        place = (values >> np.uint64(bits)) + np.arange(len(values), dtype=np.uint64)
        marks = np.zeros((int(place[-1]) // 64 + 2 if len(values) else 1) * 64, np.uint8)
        marks[place.astype(np.int64)] = 1
        high = np.packbits(marks, bitorder="little").view("<u8").astype(np.uint64)
        return cls(len(values), bits, low, high)

    @property
    def nbytes(self) -> int:
        return self.low.nbytes + self.high.nbytes

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        after = (self.low[word + 1] << ONE) << (np.uint64(63) - shift)
        return (self.low[word] >> shift | after) & np.uint64((1 << self.bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the positions ``i``."""
        i = np.asarray(i, np.int64)
        word = np.searchsorted(self._ones, i, "right") - 1
        place = word * 64 + _select_in_words(self.high[word], i - self._ones[word])
        return (place - i).astype(np.uint64) << np.uint64(self.bits) | self._low(i)

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value not below each ``x``, and whether it equals ``x``.

        The position equals ``size`` where all values are below ``x``.
        """
        x = np.asarray(x, np.uint64)
        part = (x >> np.uint64(self.bits)).astype(np.int64)
        want = x & np.uint64((1 << self.bits) - 1)
        # The part-th zero of the unary code ends the values with a smaller high part.
        total = int(self._zeros[-1])
        zero = np.minimum(part, total) - 1
        word = np.searchsorted(self._zeros, zero, "right") - 1
        word = np.clip(word, 0, len(self.high) - 1)
        place = word * 64 + _select_in_words(~self.high[word],
                                             np.maximum(zero - self._zeros[word], 0)) + 1
        place[zero < 0] = 0
        i = place - (zero + 1)
        equal = np.zeros(len(x), bool)
        live = np.flatnonzero((part <= total) & (i < self.size))
        while len(live):
            at = place[live]
            here = (self.high[at >> 6] >> (at & 63).astype(np.uint64)) & ONE == ONE
            live = live[here]
            low = self._low(i[live])
            equal[live] = low == want[live]
            live = live[low < want[live]]
            i[live] += 1
            place[live] += 1
            live = live[i[live] < self.size]
        return i, equal

    def parts(self) -> tuple[list[int], list[np.ndarray]]:
        """Numbers and arrays that make up the code, for a file."""
        return [self.size, self.bits, len(self.low), len(self.high)], [self.low, self.high]

    @classmethod
    def from_parts(cls, numbers: list[int], words: np.ndarray) -> EliasFano:
        """The code from its numbers and the words of both arrays, without copying them."""
        size, bits, low, high = numbers
        return cls(size, bits, words[:low], words[low:low + high])
