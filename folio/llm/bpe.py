"""Byte-level byte-pair encoding and decoding of documents.

``ByteBpe`` reads a tokenizer file (JSON with a vocabulary and a merge list)
and merges the symbols of each word in rank order: a priority queue holds the
ranks of adjacent pairs, the symbols form a doubly linked list, and queue
entries whose pair has changed meanwhile are skipped. Decoding concatenates
the bytes of the vocabulary strings.

Null texts count as empty and give no ids. Rows are encoded one by one, so
repeated rows, repeated ids and further columns pass through unchanged.
"""

from __future__ import annotations

import json
import sys
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folio.llm.text_arrays import slices
from folio.session import ship_package

# The word pattern of byte-level tokenizers: contractions, letters, digits, other signs, blanks.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")

# Words a task remembers at least; those not used for long are forgotten, which changes nothing.
CACHED_WORDS = 100_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary strings, and its byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers, end to end."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class UnevenSpacing(Exception):
    """A blank next to another one: the text can't be cut at single spaces."""


class _Cache(dict):
    """Values computed on first use; a full cache is put aside, and what is still used returns."""

    def __init__(self, compute, size: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.size, self.aside = compute, size, {}

    def __missing__(self, key):
        value = self.aside.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.aside = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one byte-level tokenizer file.

    Ids are exchanged as little-endian unsigned 32-bit integers, end to end.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"] != "BPE" or spec.get("normalizer")
                or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = byte_alphabet()
        vocabulary = spec["model"]["vocab"]
        self._strings = {i: bytes(map(alphabet.__getitem__, s)) for s, i in vocabulary.items()}
        self._bytes = [vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks.setdefault((vocabulary[left], vocabulary[right]), rank)
            self._merged.append(vocabulary[left + right])
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._strings |= {i: s.encode() for s, i in self._special.items()}
        self._special_pattern = regex.compile("|".join(
            regex.escape(s) for s in sorted(self._special, key=len, reverse=True)) or r"(?!)")
        self._split = regex.compile(WORD_PATTERN).findall
        self._word = _Cache(self._encode_word)
        self._after_space = _Cache(self._encode_after_space)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to the symbols of one word, lowest rank first, leftmost first on ties."""
        rank_of, merged, end = self._ranks.get, self._merged, len(symbols)
        # The rank of each symbol and the one after it, as they stand now.
        current = [*map(rank_of, zip(symbols, symbols[1:])), None]
        queue = [(rank << 32) | i for i, rank in enumerate(current) if rank is not None]
        if not queue:
            return symbols
        heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if current[i] != rank:
                continue  # stale: one of the two symbols has been merged since
            j = after[i]
            new = symbols[i] = merged[rank]
            symbols[j] = -1
            current[i] = current[j] = None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                current[i] = rank = rank_of((new, symbols[k]))
                if rank is not None:
                    heappush(queue, (rank << 32) | i)
            h = before[i]
            if h >= 0:
                current[h] = rank = rank_of((symbols[h], new))
                if rank is not None:
                    heappush(queue, (rank << 32) | h)
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> bytes:
        single = self._bytes
        return pack_ids(self.merge([single[b] for b in word.encode()]))

    def _encode_after_space(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise UnevenSpacing
        if part.isalpha():
            return self._word[" " + part]
        return b"".join(map(self._word.__getitem__, self._split(" " + part)))

    def _encode_plain(self, text: str) -> bytes:
        """Encode text without special tokens. No word crosses a single space, so parts
        between single spaces are looked up whole."""
        first, *rest = text.split(" ")
        if not rest or first and not first[-1].isspace():
            try:
                return (b"".join(map(self._word.__getitem__, self._split(first)))
                        + b"".join(map(self._after_space.__getitem__, rest)))
            except UnevenSpacing:
                pass
        return b"".join(map(self._word.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """Ids of the text; the file's special tokens are recognised in it."""
        if not any(s in text for s in self._special):
            return self._encode_plain(text)
        out, at = [], 0
        for found in self._special_pattern.finditer(text):
            out += [self._encode_plain(text[at:found.start()]),
                    self._special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        strings = map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(strings).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, read once per Python process."""
    return ByteBpe(path)


def _with_column(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in docs.schema.fields if f.name != name]
                        + [T.StructField(name, kind)])


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                     ids: str = "ids") -> DataFrame:
    """Add the token ids of column ``text`` as binary column ``ids`` (little-endian, 32 bits).

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read. An existing column named ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encode = load_bpe(tokenizer).encode
        for part in slices(batches, text):
            values = [encode(t or "") for t in part.column(text).to_pylist()]
            yield _append(part, ids, pa.array(values, pa.binary()))

    return docs.mapInArrow(run, _with_column(docs, ids, T.BinaryType()))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "ids",
                     text: str = "decoded") -> DataFrame:
    """Add the text of the binary id column ``ids`` as column ``text``; null ids give null."""
    ship_package(docs.sparkSession)

    def run(batches):
        decode = load_bpe(tokenizer).decode
        for part in slices(batches, ids):
            values = [None if i is None else decode(i) for i in part.column(ids).to_pylist()]
            yield _append(part, text, pa.array(values, pa.string()))

    return docs.mapInArrow(run, _with_column(docs, text, T.StringType()))
