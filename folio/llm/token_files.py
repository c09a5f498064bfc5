"""Token ids of a corpus in binary files, and documents read back from them.

A file holds the ids of many documents end to end (two bytes an id where the
vocabulary allows it, else four). Where documents begin is an Elias-Fano code
of the running totals, about two bits and a few more for each document instead
of a 64-bit offset; select on it returns the bounds of any document. Files are
in ascending order of document id, also among each other.

Null and empty texts consist of the end id alone. Rows with a null id come
first. Repeated ids keep all their rows, in any order. Further columns are
not stored. An empty table gives no file.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm.elias_fano import EliasFano
from folio.llm.shared_files import map_arrays, write_arrays
from folio.llm.text_arrays import slices
from folio.session import materialize, ship_package

# Ids in one file; a task that has more starts the next file.
FILE_IDS = 1 << 24

# Words a task remembers; a full cache is put aside, and what is still used returns from there.
CACHED_WORDS = 300_000

# Unknown words handed to the library as one string; it is slower on single words and long strings.
WORDS_PER_STRING = 32

MANIFEST = "task long, part long, path string, n_docs long, n_ids long"


class TextEncoder:
    """Encodes texts with the tokenizers library, each distinct word of a slice once.

    Byte-level tokenizers never join text across a single space between two
    other characters, so a text is looked up in parts between such spaces.
    Unknown parts of a slice are encoded together; other texts go to the
    library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Byte-level vocabulary strings have one character for each byte.
        added = {i: len(t.content.encode()) for i, t in
                 self.tokenizer.get_added_tokens_decoder().items()}
        self.lengths = np.array([added.get(i, len(self.tokenizer.id_to_token(i) or ""))
                                 for i in range(size)])
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.aside: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn(self, parts: list[str]) -> None:
        coded = self.tokenizer.encode_batch_fast(
            [" " + " ".join(parts[i:i + WORDS_PER_STRING])
             for i in range(0, len(parts), WORDS_PER_STRING)], add_special_tokens=False)
        ids = np.concatenate([np.array(c.ids, self.dtype) for c in coded])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]),
                               np.cumsum([len(p.encode()) + 1 for p in parts]), "left") + 1
        data, width = ids.tobytes(), self.dtype.itemsize
        for part, start, end in zip(parts, [0, *ends[:-1].tolist()], ends.tolist()):
            self.known[part] = data[start * width:end * width]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        # Parts that each follow a space; a text to be encoded whole has none.
        cut = [t[1:].split(" ") if t.startswith(" ") else None for t in texts]
        needed = set().union(*filter(None, cut))
        unknown = needed.difference(self.known)
        # A blank beside one of the spaces or at the end. Such parts are never learned.
        uneven = {p for p in unknown.difference(self.aside) if not p or p[0].isspace() or p[-1].isspace()}
        if uneven:
            cut = [parts if parts and uneven.isdisjoint(parts) else None for parts in cut]
            needed -= uneven
            unknown -= uneven
        if unknown:
            if len(self.known) + len(unknown) > CACHED_WORDS:
                self.aside, self.known, unknown = self.known, {}, needed
            back = unknown & self.aside.keys()
            self.known.update((part, self.aside[part]) for part in back)
            if len(back) < len(unknown):
                self._learn(list(unknown - back))
        known = self.known.__getitem__
        return [self._encode(t).tobytes() if parts is None else b"".join(map(known, parts))
                for t, parts in zip(texts, cut)]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, set up once per Python process."""
    return TextEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of ``doc_id``, ``text`` under ``folder`` and return its list of files.

    ``end_id`` closes each document. The list has a row per file, with the
    numbers of documents and ids.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encoder = load_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        task, part, keys, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            path = f"{folder}/part-{task:06d}-{part:04d}.ids"
            counts = [len(t) // encoder.dtype.itemsize for t in texts]
            write_token_file(path, keys, b"".join(texts), counts, encoder.dtype)
            return pa.RecordBatch.from_pydict({
                "task": [task], "part": [part], "path": [path], "n_docs": [len(keys)],
                "n_ids": [sum(counts)]})

        for batch in slices(batches):
            values = [t or "" for t in batch.column("text").to_pylist()]
            for key, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(encoder, values)):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1]) // encoder.dtype.itemsize
                if size >= FILE_IDS:
                    yield close()
                    part, keys, texts, size = part + 1, [], [], 0
        if keys:
            yield close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(run, MANIFEST), "token-files")


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[bytes]:
    """Packed ids of texts: the part before the first space, then the parts after spaces."""
    cuts = []
    for text in texts:
        at = text.find(" ")
        head = text[:at] if at >= 0 else text
        cuts.append(at if at > 0 and not head[-1].isspace() else 0)
    heads = encoder.tokenizer.encode_batch_fast(
        [t[:c] for t, c in zip(texts, cuts)], add_special_tokens=False)
    rests = encoder.encode_all([t[c:] for t, c in zip(texts, cuts)])
    return [np.array(h.ids, encoder.dtype).tobytes() + r for h, r in zip(heads, rests)]


def write_token_file(path: str, keys: list, ids: bytes, counts: list[int],
                     dtype: np.dtype) -> None:
    """Write one file: document ids in ascending order, all ids, and the coded boundaries."""
    known = np.array([k for k in keys if k is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    # A null id is kept as 0 and other ids as their distance from the least one, plus 1.
    shifted = np.concatenate([np.zeros(len(keys) - len(known), np.int64), known - least + 1])
    head, arrays = {"least": least}, {"ids": np.frombuffer(ids, dtype)}
    for name, values in (("ends", np.cumsum([0, *counts])), ("keys", shifted)):
        code = EliasFano.encode(values)
        head[name], words = code.parts()
        arrays[name] = np.concatenate(words)
    write_arrays(path, head, arrays)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        head, arrays = map_arrays(path)
        self.ids, self._least = arrays["ids"], head["least"]
        self._ends = EliasFano.from_parts(head["ends"], arrays["ends"])
        self._keys = EliasFano.from_parts(head["keys"], arrays["keys"])

    def __len__(self) -> int:
        return self._keys.size

    def bounds(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents at positions ``i`` begin and end among the ids."""
        i = np.asarray(i)
        return self._ends.get(i).astype(np.int64), self._ends.get(i + 1).astype(np.int64)

    def keys(self, i: np.ndarray) -> list:
        """The document ids at positions ``i``."""
        return [None if k == 0 else int(k) - 1 + self._least for k in self._keys.get(i).tolist()]


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it in all files; ``ids``
    are little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)
    # One row per file goes through this window, with its total of ids.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def run(batches):
        for batch in batches:
            for path, start in zip(*(batch.column(n).to_pylist() for n in ("path", "start"))):
                file = TokenFile(path)
                for at in range(0, len(file), 1000):
                    rows = np.arange(at, min(at + 1000, len(file)))
                    begins, ends = file.bounds(rows)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.keys(rows), pa.int64()),
                        "start": pa.array(begins + start, pa.int64()),
                        "ids": pa.array([file.ids[b:e].astype("<u4").tobytes()
                                         for b, e in zip(begins, ends)], pa.binary())})

    # With a number, small partitions aren't merged, so the files are read by many tasks.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInArrow(run, "doc_id long, start long, ids binary")

