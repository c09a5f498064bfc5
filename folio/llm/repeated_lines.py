"""Removal of lines that stand in many documents, such as menus, notices and footers.

Lines are compared without blanks at their ends and without regard to the case
of A-Z. Their hashes are dealt over the tasks in ranges and sorted by document
and place, so a line that fills the corpus takes several tasks. Each task
reads its range as a stream and counts a line's first occurrence in every
document. What comes out isn't text but one compressed bitmap for each
document that loses lines, with a bit for each line.

Blank lines are never removed. A null text has one empty line and stays null.
Rows that are equal in id and text count as one document and are treated
alike. Two lines count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import zlib
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text_arrays import BLANKS, Texts, slices
from folio.session import materialize, ship_package

# Documents a line must stand in to be removed.
MIN_DOCS = 10

_FEEDS = np.zeros(256, bool)
_FEEDS[ord("\n")] = True


def find_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and number of every line that isn't blank."""
    lines = texts.words(_FEEDS)
    solid = np.flatnonzero(~BLANKS[texts.data])
    first, last = np.searchsorted(solid, lines.begins), np.searchsorted(solid, lines.ends)
    filled = first < last
    hashes = texts.folded().hashes(solid[first[filled]], solid[last[filled] - 1] + 1)
    text_of = lines.text_of[filled]
    feeds = np.flatnonzero(_FEEDS[texts.data])
    number = (np.searchsorted(feeds, lines.begins[filled])
              - np.searchsorted(feeds, texts.starts[text_of]))
    return hashes.view(np.int64), text_of, number


def _hash_lines(batches):
    for batch in slices(batches):
        hashes, text_of, number = find_lines(Texts.of(batch.column("text")))
        yield pa.RecordBatch.from_pydict({
            "line": hashes, "doc": batch.column("doc").take(pa.array(text_of)), "place": number})


def _stream_common_lines(min_docs: int):
    """Find lines of ``min_docs`` documents in rows that are sorted by line, document and place.

    Where a task's range begins or ends, a neighbour may have more of the same
    line. There, the documents counted (``docs``) come out beside the rows, which keep their
    ``line`` until the counts are added up. All other rows are decided and have none.
    """
    def rows_of(rows: np.ndarray, decided: bool) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none if decided else pa.array(rows[:, 0]), pa.array(rows[:, 1]),
             pa.array(rows[:, 2]), none], ["line", "doc", "place", "docs"])

    def count_of(line: int, docs: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x], pa.int64()) for x in (line, None, None, docs)],
            ["line", "doc", "place", "docs"])

    def run(batches):
        opening = common = None
        held = np.zeros((0, 3), np.int64)  # the latest line's rows while its documents are few
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
            opening = rows[0, 0] if opening is None else opening
            changes = rows[1:, :2] != rows[:-1, :2]
            new_line = np.r_[True, changes[:, 0]]
            begins = np.flatnonzero(new_line)
            lines = rows[begins, 0]
            docs = np.add.reduceat((new_line | np.r_[True, changes[:, 1]]).astype(np.int64),
                                   begins)
            if lines[0] == common:
                docs[0] = min_docs  # found common in an earlier batch
            yield rows_of(rows[np.repeat(docs >= min_docs, np.diff(np.r_[begins, len(rows)]))],
                          True)
            if lines[0] == opening:
                if docs[0] >= min_docs:
                    yield count_of(opening, min_docs)
                elif len(lines) > 1:
                    yield rows_of(rows[:begins[1]], False)
                    yield count_of(opening, docs[0])
            enough = docs[-1] >= min_docs
            common, held = (lines[-1], rows[:0]) if enough else (None, rows[begins[-1]:])
        if common is not None:
            yield count_of(common, min_docs)
        elif len(held):
            yield rows_of(held, False)
            yield count_of(held[0, 0], len(np.unique(held[:, 1])))
    return run


def _pack(batches):
    for batch in batches:
        bitmaps = []
        for places in batch.column("places"):
            places = places.values.to_numpy()
            keep = np.ones(places.max() // 8 * 8 + 8, bool)  # whole bytes
            keep[places] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pc.list_value_length(batch.column("places")).cast(pa.int64()),
             pa.array(bitmaps, pa.binary())], ["doc", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc``, ``n_dropped`` and ``keep`` of each document that loses lines.

    ``docs`` has ``doc``, a 64-bit key, and ``text``. ``keep`` has a bit for
    each line, packed and compressed with zlib; lines after its end are kept.
    """
    ship_package(docs.sparkSession)
    lines = materialize(docs.mapInArrow(_hash_lines, "line long, doc long, place long"), "lines")
    found = materialize(
        lines.repartitionByRange("line", "doc").sortWithinPartitions("line", "doc", "place")
        .mapInArrow(_stream_common_lines(min_docs), "line long, doc long, place long, docs long"),
        "common-lines")
    common = (found.where("docs is not null").groupBy("line").agg(F.sum("docs").alias("n"))
              .where(F.col("n") >= min_docs))
    edges = found.where("docs is null and line is not null").join(common, "line", "left_semi")
    dropped = found.where("docs is null and line is null").unionByName(edges)
    # A text bounds the places of its own lines.
    return (dropped.groupBy("doc").agg(F.collect_set("place").alias("places"))
            .mapInArrow(_pack, "doc long, n_dropped long, keep binary"))


def without_lines(text: str, keep: bytes) -> str:
    """The lines of ``text`` that a bitmap keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    return "\n".join(compress(text.split("\n"), chain(bits, repeat(1))))


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without lines that stand in ``min_docs`` documents; adds ``n_lines``, ``n_dropped``.

    ``n_lines`` counts a text's lines before any are dropped.
    """
    key = F.xxhash64("doc_id", "text")
    kept = docs.drop("n_lines", "n_dropped")
    bitmaps = materialize(keep_bitmaps(docs.select(key.alias("doc"), "text"), min_docs), "bitmaps")
    packed = kept.select(key.alias("doc"), "text",
                         F.struct(*(c for c in kept.columns if c != "text")).alias("row"))
    schema = T.StructType([packed.schema["row"], packed.schema["text"],
                           T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def run(batches):
        for batch in slices(batches):
            text, keep = batch.column("text"), batch.column("keep")
            n_lines = pc.add(pc.fill_null(pc.count_substring(text, "\n"), 0).cast(pa.int64()), 1)
            if keep.null_count < len(keep):
                text = pa.array([t if k is None else without_lines(t, k)
                                 for t, k in zip(text.to_pylist(), keep.to_pylist())], text.type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), text, n_lines, pc.fill_null(batch.column("n_dropped"), 0)],
                schema.names)

    # The same plan at every size: bitmaps grow with the documents, so they are never broadcast.
    return (packed.join(bitmaps.hint("merge"), "doc", "left").mapInArrow(run, schema)
            .select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in kept.columns),
                    "n_lines", "n_dropped"))
