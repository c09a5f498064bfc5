"""Benchmark decontamination by multi-pattern search over words.

Every run of 13 consecutive words of a benchmark item is a pattern (an item
with fewer words is one pattern). Documents are searched with the Wu-Manber
method on words instead of characters: a table of word pairs says how far the
search may jump when it reads a pair, so most positions are never looked at;
where the pair ends a pattern, a bucket of the patterns with that ending and
the same beginning is compared word by word.

Null and empty texts have no words: such items match nothing and such
documents come back clean. A null item id still marks words but is not listed.
Repeated items count once. Documents keep all their rows and columns.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text_arrays import slices
from folio.session import ship_package

WINDOW = 13

# Text of benchmark items searched in one pass; a larger benchmark takes several passes.
PASS_CHARS = 32_000_000

# Lower-case A-Z, keep a-z, 0-9 and all bytes of non-ASCII characters, blank out the rest.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                    else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber search for word sequences that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = block = min(2, length)
        self.jump = length - block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)
            self.buckets[pattern[-block:]][pattern[:block]].append((list(pattern), items))
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def find(self, words: list[bytes]):
        """Start of each occurrence, ascending, with the items the pattern belongs to."""
        length, block, jump = self.length, self.block, self.jump
        shift, buckets = self.shift.get, self.buckets
        end = length
        while end <= len(words):
            key = tuple(words[end - block:end])
            step = shift(key, jump)
            if not step:
                start = end - length
                for pattern, items in buckets[key].get(tuple(words[start:start + block]), ()):
                    if words[start:end] == pattern:
                        yield start, items
                step = 1
            end += step


def pattern_searches(items: list[tuple]) -> list[PatternSearch]:
    """One search per pattern length for (item id, text) pairs."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[start:start + size])].add(item)
    return [PatternSearch(size, dict(patterns)) for size, patterns in sorted(by_length.items())]


def find_items(words: list[bytes], searches: list[PatternSearch]) -> tuple[list, set]:
    """Spans of hit words (merged, ascending) and the items with an occurrence."""
    spans, found = [], set()
    for search in searches:
        for start, items in search.find(words):
            spans.append((start, start + search.length))
            found |= items
    return merge_spans(spans), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans as disjoint ascending spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ADDED = "n_words long, hit_spans array<struct<start:long,end:long>>, items array<string>"


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (spans of hit words), ``items``, ``n_hit``, ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A document is contaminated
    when at least one word in twenty is hit. The benchmark's size is checked:
    beyond ``PASS_CHARS`` it is dealt into blocks, and each block is searched
    in a pass of its own over the same rows, without a shuffle.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // PASS_CHARS
    added = T._parse_datatype_string(_ADDED)
    names = set(added.names) | {"n_hit", "contaminated"}
    marked = docs.drop(*names)
    empty = F.from_json(F.lit("[]"), added["hit_spans"].dataType)
    schema = T.StructType(marked.schema.fields + added.fields)
    marked = marked.select("*", F.lit(0).cast("long").alias("n_words"), empty.alias("hit_spans"),
                           F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        searches = docs.sparkSession.sparkContext.broadcast(
            pattern_searches([tuple(r) for r in part.collect()]))
        marked = marked.mapInArrow(_search_pass(searches, text, added.names), schema)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (marked.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * 20 >= F.col("n_words"))))


def _search_pass(searches, text: str, added: list[str]):
    def run(batches):
        for batch in slices(batches, text):
            counts, spans, items = [], [], []
            earlier = (batch.column(n).to_pylist() for n in added[1:])
            for value, old_spans, old_items in zip(batch.column(text).to_pylist(), *earlier):
                words = split_words(value)
                here, found = find_items(words, searches.value)
                counts.append(len(words))
                before = [(s["start"], s["end"]) for s in old_spans]
                spans.append([{"start": s, "end": e} for s, e in merge_spans(before + here)])
                items.append(sorted({str(i) for i in found if i is not None} | set(old_items)))
            kept = [n for n in batch.schema.names if n not in added]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(_SPAN)), pa.array(items, pa.list_(pa.string()))],
                [*kept, *added])
    return run
