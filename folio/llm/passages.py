"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the last 16 bytes of a text and cuts it where a word
begins and some bits of the hash are zero. Cuts depend on the text around them
alone, so an insertion moves only the cuts next to it, and a passage is cut
alike wherever it stands. Each chunk is known by its digest. The first
document with a chunk (least id, then place) keeps it; elsewhere a run of such
chunks grows by the words around it that the first document has as well, and
is removed when it is long enough to be a passage.

Null and empty texts have no chunk and stay as they are. Rows that are equal
in id and text are treated alike, and the text they share isn't lost. Rows
with a null id come first.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text_arrays import BLANKS, Texts, free_name, slices
from folio.session import broadcast_if_small, materialize, ship_package

# Cuts are at least MIN_CHUNK bytes apart; where none is found, every MAX_CHUNK bytes.
MIN_CHUNK = 16
MAX_CHUNK = 256
# Shortest repeated passage that is removed, in bytes.
MIN_RUN = 100
# Surroundings of runs that may be broadcast; each has up to MAX_CHUNK bytes.
BROADCAST_ENDS = 50_000

_GEAR = np.random.default_rng(8).integers(0, 1 << 16, 256, dtype=np.uint16)
# One word in 8 begins a chunk; in text without blanks, one byte in 64.
_WORD_BITS = np.uint16(0b111 << 13)
_BYTE_BITS = np.uint16(0b111111 << 10)


def cut_chunks(texts: Texts) -> np.ndarray:
    """Where chunks begin, ascending; each text that isn't empty begins one."""
    data, n = texts.data, len(texts.data)
    gear = _GEAR[data]
    for reach in (1, 2, 4, 8):  # sums over the last 2, 4, 8 and 16 bytes
        gear[reach:] += gear[:-reach] << np.uint16(reach) if reach < n else np.uint16(0)
    before = np.concatenate([gear[:1] * 0, gear[:-1]])
    blank = BLANKS[data]
    word = ~blank & np.r_[False, blank[:-1]][:n]
    cut = (word & (before & _WORD_BITS == 0)) | (before & _BYTE_BITS == 0)
    cut &= (data & 0xC0) != 0x80
    places = np.flatnonzero(cut)
    places = places[np.diff(places, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    begins = texts.starts[:-1][np.diff(texts.starts) > 0]
    # A cut next to a text's begin or end gives way, so no chunk crosses two texts.
    places = np.union1d(places, begins)
    gaps = np.diff(np.r_[places, n])
    long = np.flatnonzero(gaps > MAX_CHUNK)
    if len(long):
        times = (gaps[long] - 1) // MAX_CHUNK
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
        forced = np.repeat(places[long], times) + step * MAX_CHUNK
        for _ in range(3):  # on to the next character
            forced += (data[np.minimum(forced, n - 1)] & 0xC0 == 0x80) & (forced < n)
        places = np.union1d(places, forced[forced < n])
    return places


_CHUNKS = "digest long, row_key long, start int, size int"


def _chunks(docs: DataFrame) -> DataFrame:
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches):
        for batch in slices(batches):
            texts = Texts.of(batch.column("text"))
            if not len(texts.data):
                continue
            begins = cut_chunks(texts)
            ends = np.r_[begins[1:], len(texts.data)]
            text_of = np.searchsorted(texts.starts, begins, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text_of)),
                "digest": texts.hashes(begins, ends).view(np.int64),
                "row_key": batch.column("row_key").take(pa.array(text_of)),
                "start": (begins - texts.starts[text_of]).astype(np.int32),
                "size": (ends - begins).astype(np.int32)})

    return docs.mapInArrow(run, f"doc_id {kind}, " + _CHUNKS)


def _later_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that stand at an earlier place too, by row, each with that place."""
    chunks = materialize(_chunks(docs), "chunks")
    place = F.struct("doc_id", "row_key", "start")
    firsts = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    later = (chunks.join(firsts, "digest")
             .where((F.col("first.row_key") != F.col("row_key"))
                    | (F.col("first.start") != F.col("start")))
             .select("row_key", F.struct("start", "size", "first").alias("chunk")))
    # A text has at most one chunk for every few bytes, which bounds these lists.
    return later.groupBy("row_key").agg(F.array_sort(F.collect_set("chunk")).alias("chunks"))


def join_chunks(chunks: list[dict]) -> list[dict]:
    """Runs of neighbouring chunks, each as two rows: its left and its right end.

    ``source_key`` and ``place`` say where the earlier copy has that end.
    """
    runs: list[list[dict]] = []
    for chunk in chunks:
        if runs and chunk["start"] <= runs[-1][-1]["start"] + runs[-1][-1]["size"]:
            runs[-1].append(chunk)
        else:
            runs.append([chunk])
    ends = []
    for run in runs:
        left, right = run[0], run[-1]
        whole = {"start": left["start"], "end": right["start"] + right["size"],
                 "sources": sorted({c["first"]["doc_id"] for c in run} - {None})}
        ends += [whole | {"is_left": True, "source_key": left["first"]["row_key"],
                          "place": left["first"]["start"]},
                 whole | {"is_left": False, "source_key": right["first"]["row_key"],
                          "place": right["first"]["start"] + right["size"]}]
    return ends


def _run_ends(chunks: DataFrame, kind: str) -> DataFrame:
    fields = {"start": pa.int32(), "end": pa.int32(), "sources": None, "is_left": pa.bool_(),
              "source_key": pa.int64(), "place": pa.int32()}

    def run(batches):
        for batch in batches:
            first = batch.column("chunks").type.value_type.field("first").type
            ends = [join_chunks(c) for c in batch.column("chunks").to_pylist()]
            rows = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
            columns = {n: pa.array([e[n] for own in ends for e in own],
                                   t or pa.list_(first.field("doc_id").type))
                       for n, t in fields.items()}
            yield pa.RecordBatch.from_pydict(
                {"row_key": batch.column("row_key").take(pa.array(rows)), **columns})

    return chunks.mapInArrow(run, f"row_key long, start int, end int, sources array<{kind}>, "
                                  "is_left boolean, source_key long, place int")


def _surroundings(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """``beyond``: up to ``MAX_CHUNK`` bytes of the earlier copy outside each end of a run."""
    asked = materialize(ends.groupBy(F.col("source_key").alias("row_key")).agg(
        F.collect_set(F.struct("place", "is_left")).alias("places")), "asked-places")
    texts = (docs.select("row_key", "text")
             .join(broadcast_if_small(asked.select("row_key")), "row_key", "left_semi")
             .join(asked, "row_key"))

    def run(batches):
        for batch in slices(batches):
            rows = []
            for key, text, places in zip(*(batch.column(n).to_pylist()
                                           for n in ("row_key", "text", "places"))):
                data = text.encode()
                for at, is_left in ((p["place"], p["is_left"]) for p in places):
                    rows.append((key, at, is_left, data[max(0, at - MAX_CHUNK):at] if is_left
                                 else data[at:at + MAX_CHUNK]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.bool_(),
                                                             pa.binary()))],
                ["source_key", "place", "is_left", "beyond"])

    # Rows that are equal in id and text share a key, and their surroundings are the same.
    return texts.mapInArrow(run, "source_key long, place int, is_left boolean, beyond binary"
                            ).dropDuplicates(["source_key", "place", "is_left"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated chunks by row: ``row_key`` and ``runs``, a row for each end of a run.

    An end has the run's ``start`` and ``end`` in bytes, the first documents
    (``sources``), ``is_left``, and what lies ``beyond`` it in the earlier copy.
    ``docs`` has ``doc_id``, ``row_key`` and ``text``.
    """
    ship_package(docs.sparkSession)
    ends = materialize(_run_ends(_later_chunks(docs), dict(docs.dtypes)["doc_id"]), "run-ends")
    beyond = materialize(_surroundings(docs, ends), "surroundings")
    return (ends.join(broadcast_if_small(beyond, BROADCAST_ENDS), ["source_key", "place", "is_left"])
            .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct(
                "start", "end", "is_left", "sources", "beyond"))).alias("runs")))


def _grown(data: bytes, at: int, is_left: bool, beyond: bytes) -> int:
    """Where a run ends after growing by the whole words that both copies have beyond ``at``.

    A run that ends inside a word gives way to the nearest word's edge; in text
    without blanks it stays as it is.
    """
    if is_left:
        own = data[max(0, at - MAX_CHUNK):at]
        to = at - len(commonprefix([own[::-1], beyond[::-1]]))
        if to == 0 or BLANKS[data[to - 1]]:
            return to
        return next((i + 1 for i in range(to, min(at + MIN_CHUNK, len(data)))
                     if BLANKS[data[i]]), at)
    to = at + len(commonprefix([data[at:at + MAX_CHUNK], beyond]))
    if to == len(data) or BLANKS[data[to]]:
        return to
    return next((i for i in range(to, max(at - MIN_CHUNK, 0), -1)
                 if BLANKS[data[i - 1]]), at)


def _without(text: str, ends: list[dict]) -> tuple[str, int, int, list]:
    """The text without repeated passages: text, bytes and passages removed, sources."""
    data, grown = text.encode(), {}
    for end in ends:
        run = grown.setdefault(end["start"], [end["start"], end["end"], set(end["sources"])])
        side = 0 if end["is_left"] else 1
        run[side] = _grown(data, run[side], end["is_left"], end["beyond"])
    runs: list[list] = []
    for start, end, sources in sorted(grown.values(), key=lambda r: r[:2]):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
            runs[-1][2] |= sources
        else:
            runs.append([start, end, sources])
    runs = [r for r in runs if r[1] - r[0] >= MIN_RUN]
    at, kept = 0, []
    for start, end, _ in runs:
        kept.append(data[at:start])
        at = end
    kept.append(data[at:])
    return (b"".join(kept).decode("utf-8", "replace"), sum(r[1] - r[0] for r in runs), len(runs),
            sorted(set().union(*(r[2] for r in runs))))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``.

    Adds ``n_removed`` (bytes), ``n_spans`` and ``first_docs``, the first
    documents with the chunks of the removed passages. One of these can itself
    have lost the passage to a still earlier document, which keeps it.
    """
    key = F.xxhash64("doc_id", "text")
    kept = docs.drop("n_removed", "n_spans", "first_docs")
    runs = materialize(repeated_passages(docs.select("doc_id", key.alias("row_key"), "text")),
                       "passages")
    kind = T.ArrayType(docs.schema["doc_id"].dataType)
    schema = T.StructType(kept.schema.fields + [
        T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
        T.StructField("first_docs", kind)])
    names = kept.columns
    row_key, runs_of = free_name("_key", names), free_name("_runs", names)

    def run(batches):
        for batch in slices(batches):
            texts, removed, counts, sources = [], [], [], []
            for text, ends in zip(batch.column("text").to_pylist(),
                                  batch.column(runs_of).to_pylist()):
                if ends:
                    text, size, n, found = _without(text, ends)
                else:
                    size, n, found = 0, 0, []
                for column, value in zip((texts, removed, counts, sources), (text, size, n, found)):
                    column.append(value)
            source_type = batch.column(runs_of).type.value_type.field("sources").type
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c)
                       for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(sources, source_type)],
                [*names, "n_removed", "n_spans", "first_docs"])

    return (kept.withColumn(row_key, key)
            .join(runs.select(F.col("row_key").alias(row_key), F.col("runs").alias(runs_of)),
                  row_key, "left").drop(row_key).mapInArrow(run, schema))
