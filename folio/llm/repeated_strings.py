"""Removal of every byte inside a string that occurs again anywhere in the corpus.

A string of ``LENGTH`` bytes that starts at two places is removed at both,
also within one document, and never across documents. Equal strings are
brought together by content: each string of that length is represented by the
smallest hash of its 48-byte pieces, its anchor, and neighbouring strings with
one anchor form a segment. Segments whose anchor occurs once hold no repeat.
The others are gathered by anchor and their suffixes sorted in two stages;
neighbours with a common prefix of ``LENGTH`` bytes are the repeats. Of equal
segments two are sorted and stand for all, so copies cost no more than a pair.

Null and empty texts, and texts shorter than ``LENGTH``, keep all bytes.
Repeated rows count as separate occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.suffix_sorting import packed_bytes, prefix_hashes, share_prefix, sort_suffixes
from folio.llm.text_arrays import Texts, free_name, slices
from folio.session import broadcast_if_small, materialize, ship_package

LENGTH = 200
PIECE = 48

# Text per slice when looking for anchors: the arrays then stay in the processor's cache.
ANCHOR_SLICE = 1 << 18
# Text sorted at a time, and gathered by a task on average.
SORTED_BYTES = 1 << 21

_PLACE_BITS = np.uint64(24)


def _least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Place of the smallest of each ``reach`` hashes in a row, at most 2**_PLACE_BITS in all."""
    places = np.arange(len(hashes), dtype=np.uint64)
    least, size = (hashes >> _PLACE_BITS << _PLACE_BITS) | places, 1
    while size * 2 <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[:size - reach], least[reach - size:])
    return (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def find_segments(texts: Texts) -> tuple[np.ndarray, ...]:
    """Segments of strings with one anchor: anchor hash, first string, number of strings."""
    n, reach = len(texts.data), LENGTH - PIECE + 1
    sizes = np.diff(texts.starts)
    if not (sizes >= LENGTH).any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.arange(n - PIECE + 1)
    hashes = texts.hashes(places, places + PIECE)
    # A long text is taken in overlapping blocks, each with places that fit below the hash.
    block = 1 << int(_PLACE_BITS)
    least = np.concatenate([_least_places(hashes[at:at + block], reach) + at for at in range(
        0, len(hashes) - reach + 1, block - reach + 1)])
    # Strings that lie within one text.
    begins, ends = texts.starts[:-1][sizes >= LENGTH], texts.starts[1:][sizes >= LENGTH]
    counts = ends - begins - LENGTH + 1
    strings = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    anchors = least[strings]
    first = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(strings) != 1)])
    return (hashes[anchors[first]], strings[first],
            np.diff(np.r_[first, len(strings)]))


def _segments(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in slices(batches, max_bytes=ANCHOR_SLICE):
            texts = Texts.of(batch.column("text"))
            anchors, begins, counts = find_segments(texts)
            text_of = np.searchsorted(texts.starts, begins, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors.view(np.int64),
                "segment": texts.hashes(begins, begins + counts + LENGTH - 1).view(np.int64),
                "row_key": batch.column("row_key").take(pa.array(text_of)),
                "start": (begins - texts.starts[text_of]).astype(np.int32),
                "size": (counts + LENGTH - 1).astype(np.int32)})

    return docs.mapInArrow(run, "anchor long, segment long, row_key long, start int, size int")


def find_repeats(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the strings of ``LENGTH`` bytes that occur twice or more within the texts."""
    prefixes = prefix_hashes(data, LENGTH)
    order = sort_suffixes(data, LENGTH, prefixes)
    inside = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data)) >= LENGTH
    order = order[inside[order]]
    same = share_prefix(order[:-1], order[1:], packed_bytes(data), prefixes, LENGTH)
    found = np.zeros(len(data), bool)
    found[order[np.r_[same, False] | np.r_[False, same]]] = True
    return np.flatnonzero(found)


def _spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the strings at ascending places as disjoint spans."""
    if not len(places):
        return places, places
    first = np.flatnonzero(np.r_[True, np.diff(places) > LENGTH])
    return places[first], places[np.r_[first[1:] - 1, len(places) - 1]] + LENGTH


def _cut_segments(batches):
    """Rows ``anchor``, ``segment``, ``copied``, ``data`` for the segments listed with a text."""
    for batch in slices(batches):
        rows = []
        for text, segments in zip(batch.column("text").to_pylist(),
                                  batch.column("segments").to_pylist()):
            data = text.encode()
            rows += [(s["anchor"], s["segment"], s["copied"],
                      data[s["start"]:s["start"] + s["size"]]) for s in segments]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(),
                                                      pa.binary()))],
            ["anchor", "segment", "copied", "data"])


def _sort_segments(batches):
    """Repeated spans of each segment. Rows come sorted by anchor; anchors stay together."""
    held, size, last = [], 0, None

    def close():
        # Of a segment with copies, a second one is sorted behind it.
        pieces = [d for _, d, copied in held for _ in range(1 + copied)]
        own = np.cumsum([0] + [1 + copied for _, _, copied in held])[:-1]
        starts = np.cumsum([0, *map(len, pieces)])
        begins, ends = _spans_within(np.frombuffer(b"".join(pieces), np.uint8), starts)
        piece = np.searchsorted(starts, begins, "right") - 1
        at = np.searchsorted(own, piece)
        kept = (at < len(own)) & (own[np.minimum(at, len(own) - 1)] == piece)
        at, piece = at[kept], piece[kept]
        segments = np.array([s for s, _, _ in held], np.int64)
        return pa.RecordBatch.from_pydict({
            "segment": segments[at], "from": (begins[kept] - starts[piece]).astype(np.int32),
            "to": (ends[kept] - starts[piece]).astype(np.int32)})

    for batch in batches:
        for anchor, segment, copied, data in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SORTED_BYTES and anchor != last:
                yield close()
                held, size = [], 0
            held.append((segment, data, copied))
            size, last = size + len(data), anchor
    if held:
        yield close()


def _spans_within(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated spans, cut where one text ends and the next begins."""
    places = find_repeats(data, starts)
    text_of = np.searchsorted(starts, places, "right")
    first = np.flatnonzero(np.r_[True, (np.diff(places) > LENGTH)
                                 | (np.diff(text_of) != 0)][:len(places)])
    return places[first], places[np.r_[first[1:] - 1, len(places) - 1][:len(first)]] + LENGTH


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``spans`` (``from``, ``to`` in bytes) of the rows with repeated strings.

    ``docs`` has ``row_key`` and ``text``.
    """
    ship_package(docs.sparkSession)
    segments = materialize(_segments(docs), "segments")
    repeated = materialize(segments.groupBy("anchor").agg(F.count("*").alias("n"))
                           .where("n > 1").select("anchor"), "anchors")
    segments = materialize(segments.join(broadcast_if_small(repeated, 4_000_000), "anchor",
                                         "left_semi"), "segments")
    place = F.struct("row_key", "start", "size")
    single = materialize(segments.groupBy("anchor", "segment")
                         .agg(F.min(place).alias("place"), (F.count("*") > 1).alias("copied")),
                         "distinct-segments")
    by_row = single.groupBy(F.col("place.row_key").alias("row_key")).agg(F.collect_list(
        F.struct("anchor", "segment", "copied", "place.start", "place.size")).alias("segments"))
    total = single.agg(F.sum("place.size")).first()[0] or 0
    rows = materialize(single.select("place.row_key").distinct(), "rows")
    texts = (docs.join(broadcast_if_small(rows), "row_key", "left_semi")
             .dropDuplicates(["row_key"]).join(by_row, "row_key").select("text", "segments"))
    found = (texts.mapInArrow(_cut_segments, "anchor long, segment long, copied boolean, data binary")
             .repartition(1 + total // SORTED_BYTES, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sort_segments, "segment long, `from` int, `to` int"))
    found = materialize(found, "repeats")
    return (segments.join(found, "segment")
            .select("row_key", F.struct((F.col("start") + F.col("from")).alias("from"),
                                        (F.col("start") + F.col("to")).alias("to")).alias("span"))
            .groupBy("row_key").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the bytes that remain (column ``kept``, binary).

    Adds ``n_bytes`` of the text, ``n_removed`` and ``n_spans``, the number of
    separate spans removed.
    """
    added = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(),
             "n_spans": T.LongType()}
    docs = docs.drop(*added)
    key, spans_of = free_name("_key", docs.columns), free_name("_spans", docs.columns)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    spans = materialize(repeated_spans(keyed.select(F.col(key).alias("row_key"), "text")),
                        "spans").select(F.col("row_key").alias(key), F.col("spans").alias(spans_of))
    names = [c for c in docs.columns if c != "text"]
    touched = broadcast_if_small(spans.select(key))
    cut = (keyed.join(touched, key, "left_semi").join(spans, key)
           .select(*names, "text", spans_of))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    whole = keyed.join(touched, key, "left_anti").select(
        *names, F.coalesce("text", F.lit("")).cast("binary").alias("kept"), size.alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))

    def run(batches):
        for batch in slices(batches):
            rows = [_remove(t.encode(), s) for t, s in zip(batch.column("text").to_pylist(),
                                                           batch.column(spans_of).to_pylist())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns],
                                             [*names, *added])

    schema = T.StructType([docs.schema[n] for n in names]
                          + [T.StructField(n, t) for n, t in added.items()])
    return cut.mapInArrow(run, schema).union(whole)


def _remove(data: bytes, spans: list[dict]) -> tuple[bytes, int, int, int]:
    kept, end, runs = [], 0, 0
    for span in spans:
        if span["from"] > end or not runs:
            kept.append(data[end:span["from"]])
            runs += 1
        end = max(end, span["to"])
    kept = b"".join([*kept, data[end:]])
    return kept, len(data), len(data) - len(kept), runs
