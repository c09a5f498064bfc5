"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learned from texts labelled toxic, one from ordinary texts. Both
spell words byte by byte, each byte given the up to five before it, so a rare
or new expression is judged by the stems it shares with known ones. The
shortest contexts are counted over both classes together: where a class has
seen nothing, both models back off to the same distribution and the
expression speaks for neither. The difference of the two log-likelihoods,
divided by the length of the text in words, is turned into a probability by a
logistic curve that is fitted on texts the models haven't seen.

Null and empty texts have no words and get the score of a text without any
evidence. Labels other than 0 and 1, labels without a document and repeated
labels are passed over. Without texts of both classes every score is 0.
Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text_arrays import Texts, slices, sums_by_text
from folio.session import ship_package

ORDER = 6
# Contexts up to this order are counted over both classes together.
SHARED_ORDER = 2
DISCOUNT = 0.75

# Labelled documents the models are learned from, at most, by class. They bound the model.
TOXIC_SAMPLE = 2_500
ORDINARY_SAMPLE = 10_000

# Words added to each text's length, so that one odd word doesn't decide on a short text.
EXTRA_WORDS = 20

# Words whose value a task remembers.
CACHED_WORDS = 200_000

_SEPARATORS = np.array([not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256)])
_BYTE = np.uint64(8)


def _word_grams(texts: Texts, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes of each word between two blanks: bytes, place in the word, first place of each word."""
    sizes = ends - begins + 2
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], sizes)
    letters = np.full(firsts[-1], 32, np.uint64)
    inner = (place > 0) & (place < np.repeat(sizes, sizes) - 1)
    letters[inner] = texts.data[(np.repeat(begins, sizes) + place - 1)[inner]]
    return letters, place, firsts


def _keys(letters: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each place as one number, with their count on top."""
    keys = np.full(len(letters), size << 56, np.uint64)
    for back in range(size):
        keys[back:] |= letters[:len(letters) - back] << np.uint64(8 * back)
    return keys


def _longest_keys(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each byte after a word's first blank, the longest run of its word that ends there."""
    keys = _keys(letters, ORDER)
    for size in range(2, ORDER):
        short = np.flatnonzero(place == size - 1)
        keys[short] = keys[short] & np.uint64((1 << 8 * size) - 1) | np.uint64(size << 56)
    return keys[place > 0]


def _shorter(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * size) - 1) | np.uint64(size << 56)


@dataclass
class ClassModels:
    """Counts of both classes by order: runs of bytes, and their contexts with totals and types."""

    orders: list[tuple[np.ndarray, ...]]
    slope: float = 0.0
    offset: float = -20.0
    _known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    _values: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> ClassModels:
        """``keys`` as of ``_longest_keys``, ascending; ``counts`` with a column per class."""
        orders, longer = [], (np.zeros(0, np.uint64), np.zeros((0, 2), bool))
        for size in range(ORDER, 0, -1):
            own = (keys >> np.uint64(56)) == size
            # A shorter run counts once for each different byte before it, as far as there is one.
            runs = np.concatenate([keys[own], _shorter(longer[0], size)])
            runs, inverse = np.unique(runs, return_inverse=True)
            table = np.zeros((len(runs), 2))
            np.add.at(table, inverse, np.concatenate([counts[own], longer[1]]))
            longer = runs, table > 0
            if size <= SHARED_ORDER:
                table = np.repeat(table.sum(1, keepdims=True), 2, 1)
            contexts, inverse = np.unique(runs >> _BYTE, return_inverse=True)
            totals, types = np.zeros((len(contexts), 2)), np.zeros((len(contexts), 2))
            np.add.at(totals, inverse, table)
            np.add.at(types, inverse, table > 0)
            with np.errstate(all="ignore"):
                backoff = np.where(totals > 0, DISCOUNT * types / totals, 1.0)
                share = np.where(totals[inverse] > 0,
                                 np.maximum(table - DISCOUNT, 0) / totals[inverse], 0.0)
            orders.append((runs, share, contexts, backoff))
        return cls(orders[::-1])

    def word_values(self, texts: Texts, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word as toxic less that as ordinary."""
        letters, place, firsts = _word_grams(texts, begins, ends)
        chance = np.full((len(letters), 2), 1 / 256)
        for size, (runs, share, contexts, backoff) in enumerate(self.orders, 1):
            at = np.flatnonzero(place >= max(1, size - 1))
            keys = _keys(letters, size)[at]
            i = np.minimum(np.searchsorted(contexts, keys >> _BYTE), len(contexts) - 1)
            seen = contexts[i] == keys >> _BYTE
            at, keys, i = at[seen], keys[seen], i[seen]
            j = np.minimum(np.searchsorted(runs, keys), len(runs) - 1)
            chance[at] = backoff[i] * chance[at] + share[j] * (runs[j] == keys)[:, None]
        gain = np.log(chance[:, 0] / chance[:, 1])
        gain[place == 0] = 0
        return sums_by_text(gain, firsts)

    def evidence(self, texts: Texts) -> np.ndarray:
        """Difference of the log-likelihoods by word of each text."""
        texts = texts.folded()
        words = texts.words(_SEPARATORS)
        hashes, first, inverse = np.unique(texts.hashes(words.begins, words.ends),
                                           return_index=True, return_inverse=True)
        values = np.zeros(len(hashes))
        if len(self._known):
            i = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
            known = self._known[i] == hashes
            values[known] = self._values[i[known]]
        else:
            known = np.zeros(len(hashes), bool)
        if not known.all():
            new = first[~known]
            values[~known] = self.word_values(texts, words.begins[new], words.ends[new])
            if len(self._known) + len(new) > CACHED_WORDS:
                self._known, self._values = hashes, values
            else:
                merged = np.concatenate([self._known, hashes[~known]])
                order = np.argsort(merged, kind="stable")
                self._known = merged[order]
                self._values = np.concatenate([self._values, values[~known]])[order]
        return (sums_by_text(values[inverse], words.firsts)
                / (np.diff(words.firsts) + EXTRA_WORDS))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> None:
        """Fit the logistic curve from evidence to probability (Newton's method, damped).

        ``stands_for`` has the number of labelled texts that each text represents.
        """
        share = stands_for / max(stands_for.mean(), 1) if len(stands_for) else stands_for
        x = np.stack([evidence, np.ones(len(evidence))], 1)
        weights = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            # A small penalty keeps the slope finite where the classes don't overlap.
            slope = x.T @ (share * (toxic - p)) - 0.01 * weights
            bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            weights += np.linalg.solve(bend, slope)
        self.slope, self.offset = map(float, weights)

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of each text being toxic."""
        z = self.slope * self.evidence(texts) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sample(labels: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Labelled ids in an order that depends on the id alone, up to the bound of each class.

    Also returns how many labelled ids each of them stands for, ordinary and toxic.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    mixed = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(mixed).limit(TOXIC_SAMPLE).union(
        known.where("toxic = 0").orderBy(mixed).limit(ORDINARY_SAMPLE))
    sizes = dict(known.groupBy("toxic").count().collect())
    return sample, np.array([max(1, sizes.get(0, 0) / ORDINARY_SAMPLE),
                             max(1, sizes.get(1, 0) / TOXIC_SAMPLE)])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ClassModels | None:
    """Learn the models from the labelled documents (``labels``: ``doc_id``, ``toxic``).

    At most ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` documents are used, each
    with its whole text; a quarter of them only for the logistic curve. There
    each class has the weight it has among all labels, so scores don't shift
    where the bounds change the mix.
    Returns None when one class is missing.
    """
    ship_package(docs.sparkSession)
    # The sample is bounded by its parameters, so it can be sent to all tasks.
    chosen, stands_for = _sample(labels)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .withColumn("apart", F.pmod(F.crc32(F.concat(F.lit("fit "), F.col("doc_id").cast(
                  "string"))), F.lit(4)) == 0))

    def count(batches):
        for batch in slices(batches):
            texts = Texts.of(batch.column("text")).folded()
            words = texts.words(_SEPARATORS)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.text_of] == 1
            for label in (0, 1):
                own = toxic == label
                letters, place, _ = _word_grams(texts, words.begins[own], words.ends[own])
                keys, n = np.unique(_longest_keys(letters, place), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64), "toxic": np.full(len(keys), label, np.int32),
                    "n": n})

    counted = (sample.where("not apart").mapInArrow(count, "key long, toxic int, n long")
               .groupBy("key").pivot("toxic", [1, 0]).sum("n").na.fill(0).toArrow())
    keys = counted["key"].to_numpy().view(np.uint64)
    counts = np.stack([counted[c].to_numpy() for c in ("1", "0")], 1).astype(float)
    if not counts.size or not counts.sum(0).all():
        return None
    order = np.argsort(keys)
    models = ClassModels.fit(keys[order], counts[order])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def weigh(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "evidence": shared.value.evidence(Texts.of(batch.column("text"))),
                "toxic": batch.column("toxic")})

    seen = sample.where("apart").mapInArrow(weigh, "evidence double, toxic int").toArrow()
    toxic = seen["toxic"].to_numpy()
    models.calibrate(seen["evidence"].to_numpy(), toxic, stands_for[toxic])
    return models


def score_toxicity(docs: DataFrame, models: ClassModels | None, name: str = "score",
                   text: str = "text") -> DataFrame:
    """Add the probability of being toxic as column ``name``, in place of one of that name."""
    kept = docs.drop(name)
    if models is None:
        return kept.withColumn(name, F.lit(0.0))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for batch in slices(batches, text):
            scores = shared.value.score(Texts.of(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             [*batch.schema.names, name])

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + [T.StructField(
        name, T.DoubleType())]))
