"""A trigram language model in Elias-Fano tries, learned from and applied to a whole corpus.

Counting runs over all training texts. The trie is dealt into shards by the
first word's hash, so that no task holds the whole vocabulary; the successors
of a frequent word are dealt over all shards. A shard has three levels: words
with their counts, their successors, and the successors of these pairs. Each
level has monotone pointers to the next one. Successors are numbered relative
to their context and carry smoothed probabilities in eight bits. All lists are
Elias-Fano codes in memory-mapped files. A successor is looked up by searching
its relative number among those of its context.

Probabilities are interpolated with absolute discounting: what is taken from
the counts of seen successors goes to the next shorter context, and what is
taken from the words' own frequencies is the probability of an unknown word.

Tokens are the words of a text, A-Z in lower case, and one end token. Null and
empty texts consist of the end token. Repeated rows count and are scored as
often as they occur. Without training texts all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.elias_fano import EliasFano
from folio.llm.shared_files import map_arrays, write_arrays
from folio.llm.text_arrays import Texts, mix, slices, sums_by_text
from folio.session import ARROW_BATCH_BYTES, materialize, scratch_path, ship_package

# Text per shard of the trie, on average, and tokens counted before counts are passed on.
SHARD_BYTES = 16_000_000
COUNTED_TOKENS = 1 << 21

# Text whose tokens are looked up together. Each time, every shard is asked once, which takes
# the same time for a few tokens as for thousands.
LOOKED_UP_BYTES = ARROW_BATCH_BYTES

# Text looked at to find frequent words. It decides where these are counted, not what is counted.
SAMPLED_BYTES = 20_000_000

HASH_BITS = 62
END = np.uint64(0x2545F4914F6CDD1D & ((1 << HASH_BITS) - 1))
_SUCCESSOR = np.uint64(0xFFFFFFFF)

# Two successors of a word are mistaken for each other with a chance of 2**-KEY_BITS.
KEY_BITS = 16

# Eight-bit probabilities reach down to 10**-9; the likelier, the finer their steps.
CODE_STEPS = 85.0


def token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the first token of each text."""
    texts = texts.folded()
    words = texts.words()
    tokens = np.full(len(words.begins) + texts.count, END, np.uint64)
    tokens[np.arange(len(words.begins)) + words.text_of] = (
        texts.hashes(words.begins, words.ends) >> np.uint64(64 - HASH_BITS))
    return tokens, words.firsts + np.arange(texts.count + 1)


def _successors(tokens: np.ndarray) -> np.ndarray:
    """Numbers of the next two tokens, the nearer one in the upper half; 0 beyond an end."""
    near = np.zeros(len(tokens) + 1, np.uint64)
    near[:-2] = np.maximum(tokens[1:] & _SUCCESSOR, np.uint64(1))
    near[:-1][tokens == END] = 0
    far = np.where(near[:-1] > 0, near[1:], np.uint64(0))
    return near[:-1] << np.uint64(32) | far


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in an ascending list, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def _shard(tokens: np.ndarray, after: np.ndarray, shards: int, frequent: np.ndarray) -> np.ndarray:
    """Shards are ranges of the word's hash, for frequent words of the pair's."""
    split = _find(frequent, tokens)[1]
    key = tokens.copy()
    key[split] = mix(tokens[split] + (after[split] >> np.uint64(32))) >> np.uint64(64 - HASH_BITS)
    return ((key >> np.uint64(HASH_BITS - 32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _sum_triples(first, after, counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((after, first))
    first, after = first[order], after[order]
    begin = _starts(first, after)
    return first[begin], after[begin], np.add.reduceat(counts[order], begin)


def _count_triples(shards: int, frequent: np.ndarray):
    """Sorted triples with counts, packed by shard: much smaller to move than a row per triple."""

    def pack(held):
        tokens = np.concatenate(held)
        columns = _sum_triples(tokens, _successors(tokens), np.ones(len(tokens), np.int64))
        shard = _shard(*columns[:2], shards, frequent)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = [(s, a, b) for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([s for s, _, _ in rows], pa.int32()),
            **{name: pa.array([pa.compress(v[order[a:b]].tobytes(), "zstd", asbytes=True)
                               for _, a, b in rows], pa.binary())
               for name, v in zip(("first", "after", "counts"), columns)},
            "size": pa.array([b - a for _, a, b in rows], pa.int64())})

    def run(batches):
        held, size = [], 0
        for batch in slices(batches):
            held.append(token_hashes(Texts.of(batch.column("text")))[0])
            size += len(held[-1])
            if size >= COUNTED_TOKENS:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return run


def frequent_words(docs: DataFrame, size: int, shards: int) -> np.ndarray:
    """Ascending hashes of words that would fill a quarter of a shard or more; under 4 a shard."""

    def run(batches):
        for batch in slices(batches):
            words, n = np.unique(token_hashes(Texts.of(batch.column("text")))[0],
                                 return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    if shards == 1:
        return np.zeros(0, np.uint64)
    sampled = docs.select("text").sample(min(1.0, SAMPLED_BYTES / size), 1)
    counted = materialize(sampled.mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "sampled-words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("n") >= total / (4 * shards)).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def _discount(counts: np.ndarray) -> float:
    """Absolute discount from the numbers of items seen once and twice."""
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    return once / (once + 2 * twice) if once and twice else 0.5


def relative_keys(begin: np.ndarray, end: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Numbers of successors relative to their context, ascending over all contexts.

    A context with successors ``begin`` to ``end`` gets a range as wide as it
    has successors, so keys are spread evenly and a search ends after a step
    or two, however common the context is.
    """
    begin, size = begin.astype(np.uint64), (end - begin).astype(np.uint64)
    return (begin << np.uint64(KEY_BITS)) + (size * after >> np.uint64(32 - KEY_BITS))


def _build_level(name: str, context: np.ndarray, after: np.ndarray, counts: np.ndarray,
                 totals: np.ndarray) -> tuple[dict, dict]:
    """Successors ``after`` of the contexts with the counts ``totals``: head and arrays to write."""
    discount = _discount(counts)
    pointers = np.searchsorted(context, np.arange(len(totals) + 1))
    keys = relative_keys(pointers[context], pointers[context + 1], after)
    share = (counts - discount) / totals[context]
    codes = np.minimum(np.rint(np.sqrt(-np.log10(share)) * CODE_STEPS), 255)
    head, arrays = {}, {
        f"{name}_codes": codes.astype(np.uint8),
        f"{name}_left": (discount * np.diff(pointers) / totals).astype(np.float16)}
    for part, values in ((f"{name}_pointers", pointers), (f"{name}_keys", keys)):
        head[part], words = EliasFano.encode(values).parts()
        arrays[part] = np.concatenate(words)
    return head, arrays


def build_shard(first: np.ndarray, after: np.ndarray, counts: np.ndarray, path: str,
                frequent: np.ndarray) -> dict:
    """Write one shard from its distinct, sorted triples; returns its totals.

    Of frequent words, which other shards have too, it returns each one's count
    and what is taken from the counts of its successors.
    """
    begin = _starts(first)
    words, totals = first[begin], np.add.reduceat(counts, begin)
    near, far = after >> np.uint64(32), after & _SUCCESSOR
    real = near > 0  # an end has no successor
    first, near, far, counts = first[real], near[real], far[real], counts[real]
    pair = _starts(first, near) if len(first) else np.zeros(0, np.int64)
    pair_counts = np.add.reduceat(counts, pair) if len(pair) else counts
    pair_of = np.repeat(np.arange(len(pair)), np.diff(np.r_[pair, len(first)]))
    real = far > 0
    code = EliasFano.encode(words - words[0])
    numbers, parts = code.parts()
    head, arrays = {"least": int(words[0]), "words": numbers}, {
        "totals": totals, "words": np.concatenate(parts)}
    for level in (_build_level("near", np.searchsorted(words, first[pair]), near[pair],
                               pair_counts, totals),
                  _build_level("far", pair_of[real], far[real], counts[real], pair_counts)):
        head |= level[0]
        arrays |= level[1]
    write_arrays(path, head, arrays)
    split = _find(frequent, words)[1]
    own = totals[~split]
    return {"tokens": int(totals.sum()), "types": len(own), "once": int((own == 1).sum()),
            "twice": int((own == 2).sum()), "frequent": words[split].view(np.int64).tolist(),
            "counts": totals[split].tolist(),
            "taken": (arrays["near_left"][split].astype(float) * totals[split]).tolist()}


class _Level:
    """Successors of the contexts that the level above lists."""

    def __init__(self, name: str, head: dict, arrays: dict):
        self.codes, self.left = arrays[f"{name}_codes"], arrays[f"{name}_left"]
        self.pointers, self.keys = (EliasFano.from_parts(head[n], arrays[n])
                                    for n in (f"{name}_pointers", f"{name}_keys"))

    def find(self, context: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place of each successor (-1: unseen), its discounted share, and the share left over."""
        if not len(self.codes) or not len(context):
            return np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
        begin, end = (self.pointers.get(context + k).astype(np.int64) for k in (0, 1))
        at, found = self.keys.successor(relative_keys(begin, end, after))
        found &= end > begin
        at = np.where(found, at, -1)
        return at, np.where(found, 10 ** -(self.codes[at] / CODE_STEPS) ** 2, 0.0), self.left[context]


class TrieShard:
    """Look-ups in one memory-mapped shard."""

    def __init__(self, path: str):
        head, arrays = map_arrays(path)
        self.least, self.totals = np.uint64(head["least"]), arrays["totals"]
        self.words = EliasFano.from_parts(head["words"], arrays["words"])
        self.near, self.far = (_Level(name, head, arrays) for name in ("near", "far"))

    def find_words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the words (-1: unknown) and its count."""
        place, known = self.words.successor(tokens - np.minimum(self.least, tokens))
        known &= tokens >= self.least
        place = np.where(known, place, -1)
        return place, np.where(known, self.totals[place], 0)


def _open_shard(path: str) -> TrieShard:
    return TrieShard(path)


class LanguageModel:
    """The shards' paths, the frequent words, and the totals of the training texts.

    Each process opens a shard once and closes all of them with the model, so a worker
    that outlives a model keeps none of its memory.
    """

    def __init__(self, shards: int, frequent: np.ndarray, rows: list[dict]):
        self.shards, self.frequent = shards, frequent
        self.paths = {r["shard"]: r["path"] for r in rows}
        self._opened: dict[int, TrieShard] = {}
        self.frequent_counts, taken = np.zeros(len(frequent), np.int64), np.zeros(len(frequent))
        for r in rows:
            at = _find(frequent, np.array(r["frequent"], np.int64).view(np.uint64))[0]
            self.frequent_counts[at] += np.array(r["counts"], np.int64)
            taken[at] += r["taken"]
        self.frequent_left = taken / np.maximum(self.frequent_counts, 1)
        self.tokens, self.types, once, twice = (
            sum(r[k] for r in rows) for k in ("tokens", "types", "once", "twice"))
        self.types += len(frequent)
        once += int((self.frequent_counts == 1).sum())
        twice += int((self.frequent_counts == 2).sum())
        self.discount = once / (once + 2 * twice) if once and twice else 0.5

    def __getstate__(self):
        return self.__dict__ | {"_opened": {}}

    def _trie(self, shard: int) -> TrieShard:
        if shard not in self._opened:
            self._opened[shard] = _open_shard(self.paths[shard])
        return self._opened[shard]

    def _look_up(self, tokens: np.ndarray, after: np.ndarray):
        """Count of each token; for the next token and the one after it, share and share left."""
        counts = np.zeros(len(tokens), np.int64)
        near, near_left = np.zeros(len(tokens)), np.ones(len(tokens))
        far, far_left = near.copy(), near_left.copy()
        second, third = after >> np.uint64(32), after & _SUCCESSOR
        shard_of = _shard(tokens, after, self.shards, self.frequent)
        order = np.argsort(shard_of, kind="stable")
        bounds = np.searchsorted(shard_of[order], np.arange(self.shards + 1))
        for shard in self.paths:
            at = order[bounds[shard]:bounds[shard + 1]]
            if not len(at):
                continue
            trie = self._trie(shard)
            words, inverse = np.unique(tokens[at], return_inverse=True)
            place, total = (found[inverse] for found in trie.find_words(words))
            counts[at] = total
            context = (place >= 0) & (second[at] > 0)
            at, place = at[context], place[context]
            pair, near[at], near_left[at] = trie.near.find(place, second[at])
            context = (pair >= 0) & (third[at] > 0)
            at, pair = at[context], pair[context]
            _, far[at], far_left[at] = trie.far.find(pair, third[at])
        # A shard knows only its own part of a frequent word's successors.
        place, split = _find(self.frequent, tokens)
        at, place = np.flatnonzero(split), place[split]
        near[at] *= counts[at] / np.maximum(self.frequent_counts[place], 1)
        near_left[at] = np.where(second[at] > 0, self.frequent_left[place], 1.0)
        counts[at] = self.frequent_counts[place]
        return counts, near, near_left, far, far_left

    def score(self, tokens: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, known tokens, the frequency baseline and the model's score of each text.

        The arguments are those that ``token_hashes`` returns.
        """
        counts, near, near_left, far, far_left = self._look_up(tokens, _successors(tokens))
        total = max(self.tokens, 1)
        own = np.where(counts > 0, counts - self.discount, self.discount * self.types) / total
        chance = own.copy()
        # Beyond an end there is no context: its share is 0, and all is left to shorter ones.
        chance[1:] = near[:-1] + near_left[:-1] * own[1:]
        chance[2:] = far[:-2] + far_left[:-2] * chance[2:]
        base = (counts + 0.1) / (self.tokens + 0.1 * (self.types + 1))
        if not self.tokens:
            chance = np.ones(len(tokens))
        return {"n_tokens": np.diff(firsts), "n_known": sums_by_text(counts > 0, firsts),
                "base_score": np.add.reduceat(np.log10(base), firsts[:-1]),
                "score": np.add.reduceat(np.log10(chance), firsts[:-1])}


def fit_language_model(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> LanguageModel:
    """Count all texts of ``docs`` and write the trie below the shared checkpoint folder."""
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_bytes
    frequent = frequent_words(docs, size, shards)
    folder = scratch_path(spark, "language-model")
    packed = docs.select("text").mapInArrow(
        _count_triples(shards, frequent),
        "shard int, first binary, after binary, counts binary, size long")

    def build(rows: pa.Table) -> pa.Table:
        columns = [np.concatenate([
            np.frombuffer(pa.decompress(v, int(n) * 8, "zstd"), kind)
            for v, n in zip(rows[name].to_pylist(), rows["size"].to_pylist())])
            for name, kind in (("first", np.uint64), ("after", np.uint64), ("counts", np.int64))]
        shard = rows["shard"][0].as_py()
        path = f"{folder}/shard-{shard:06d}.trie"
        totals = build_shard(*_sum_triples(*columns), path, frequent)
        return pa.Table.from_pylist([{"shard": shard, "path": path, **totals}], schema=pa.schema([
            ("shard", pa.int64()), ("path", pa.string()), ("tokens", pa.int64()),
            ("types", pa.int64()), ("once", pa.int64()), ("twice", pa.int64()),
            ("frequent", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
            ("taken", pa.list_(pa.float64()))]))

    built = materialize(
        packed.repartition(shards, "shard").groupBy("shard").applyInArrow(
            build, "shard long, path string, tokens long, types long, once long, twice long, "
                   "frequent array<long>, counts array<long>, taken array<double>"),
        "trie-shards")
    return LanguageModel(shards, frequent, [r.asDict() for r in built.collect()])


_SCORES = "n_tokens long, n_known long, base_score double, score double"


def scored_batches(batches: Iterable[pa.RecordBatch], model: LanguageModel
                   ) -> Iterator[pa.RecordBatch]:
    """The batches with the scores of their column ``text``."""
    for batch in slices(batches, max_bytes=LOOKED_UP_BYTES):
        parts = [token_hashes(Texts.of(part.column("text"))) for part in slices([batch])]
        sizes = np.concatenate([np.diff(firsts) for _, firsts in parts])
        found = model.score(np.concatenate([tokens for tokens, _ in parts]),
                            np.r_[0, np.cumsum(sizes)])
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.values())],
                                         [*batch.schema.names, *found])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (base-10 logarithms)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T._parse_datatype_string(_SCORES)
    kept = docs.drop(*added.names)
    return kept.mapInArrow(lambda batches: scored_batches(batches, shared.value),
                           T.StructType(kept.schema.fields + added.fields))
