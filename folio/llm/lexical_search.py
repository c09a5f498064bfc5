"""The best documents for search texts, ranked by rare words they share.

A first pass counts the words of the search texts in every document. A second
one ranks: within a block of documents, each word has a list of its documents
by falling impact, and the lists are read from the top ("no random access").
After each read a document's score lies between what was read of it and that
plus what the lists can still hold. Reading stops when no document is left
whose place among the best, or whose score, is open. The lowest score among
the best of earlier blocks counts from the start, so that most documents of a
later block are out early.

Scores are whole numbers. Null and empty texts have no words: such documents are
found by no search and such searches find nothing. Documents with equal scores
come by ascending id, a null id last. Search texts that are equal in id and text are
one search. Repeated documents are ranked one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text_arrays import Texts, slices
from folio.session import materialize, ship_package

TOP = 20

# Characters of search texts handled in one pass over the documents; more take more passes.
PASS_CHARS = 4_000_000

# Word counts that a task ranks as one block, and the first read of each list.
_BLOCK_COUNTS = 1 << 20
_FIRST_READ = 512

# Words have 0-9, A-Z, a-z and all characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of every word, and the first word of each text."""
    texts = Texts.of(column).folded()
    words = texts.words(_SEPARATORS)
    return texts.hashes(words.begins, words.ends), words.text_of, words.firsts


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` (all words), and which words of ``vocabulary`` occur how often."""
    def run(batches):
        for batch in slices(batches):
            hashes, text_of, firsts = _word_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            pairs, counts = np.unique(text_of[known] * len(vocabulary) + at[known],
                                      return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(len(firsts)) * len(vocabulary))
                            .astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_terms": np.diff(firsts),
                "terms": pa.ListArray.from_arrays(
                    ends, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int,
                   bar: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best of ``size`` documents that score at least ``bar``, and their scores.

    A list has documents and their impacts, highest impact first. Documents
    with equal scores come by ascending number.
    """
    low = np.zeros(size, np.int64)
    start, end = 0, _FIRST_READ
    while True:
        left = []
        for docs, impacts in lists:
            low[docs[start:end]] += impacts[start:end]
            left.append(impacts[end] if end < len(impacts) else 0)
        high = low + sum(left)
        for (docs, _), rest in zip(lists, left):
            if rest:
                high[docs[:end]] -= rest
        if size > top:
            bar = max(bar, np.partition(low, size - top)[size - top])
        places = np.flatnonzero(high >= max(bar, 1))
        if (low[places] == high[places]).all():
            places = places[np.argsort(-low[places], kind="stable")[:top]]
            return places, low[places]
        start, end = end, end * 4


def _blocks(batches):
    """Batches cut into runs of rows with a bounded number of word counts (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + _BLOCK_COUNTS, "right")))
            yield batch.slice(at, to - at)
            at = to


def _rank(searches: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int,
          n_terms: int, top: int):
    """Rank blocks of counted documents for all searches (words and how often each is asked)."""
    def run(batches):
        best = [np.zeros(0, np.int64)] * len(searches)
        for batch in _blocks(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            size, terms = batch.num_rows, batch.column("terms")
            docs = np.repeat(np.arange(size), pc.list_value_length(terms).to_numpy())
            terms = terms.flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * batch.column("n_terms").to_numpy() * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts
                                        // (1000 * counts + 12 * length[docs]))
            order = np.lexsort((-impacts, terms))
            docs, impacts = docs[order], impacts[order]
            begins = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            found = []
            for number, (asked, times) in enumerate(searches):
                lists = [(docs[a:b], impacts[a:b] * n) for a, b, n
                         in zip(begins[asked], begins[asked + 1], times) if a < b]
                bar = best[number][-1] if len(best[number]) == top else 0
                places, scores = best_documents(lists, size, top, bar)
                best[number] = -np.sort(-np.r_[best[number], scores])[:top]
                found.append((np.full(len(places), number), places, scores))
            number, places, scores = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict({
                "search": number, "doc_id": batch.column("doc_id").take(pa.array(places)),
                "score": scores})
    return run


def search_documents(docs: DataFrame, searches: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each search: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``searches`` has ``item_id`` and
    ``text``. Only documents that share a word with a search are listed for it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = searches.select("item_id", "text").where("text is not null").distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // PASS_CHARS
    schema = T.StructType([searches.schema["item_id"], T.StructField("rank", T.IntegerType()),
                           docs.schema["doc_id"], T.StructField("score", T.LongType())])
    results = spark.createDataFrame([], schema)
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        found = _search_pass(docs, part.toArrow(), top)
        if found:
            results = results.unionByName(found)
    return results


def _search_pass(docs: DataFrame, items: pa.Table, top: int) -> DataFrame | None:
    """One pass of ``search_documents``; nothing if no search has a word."""
    spark = docs.sparkSession
    items = items.combine_chunks()
    if not len(items):
        return None
    hashes, _, firsts = _word_hashes(items["text"].combine_chunks())
    if not len(hashes):
        return None
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    asked = [np.unique(terms[a:b], return_counts=True) for a, b in zip(firsts, firsts[1:])]

    counted = materialize(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in holding.tolist()])

    kind = dict(docs.dtypes)["doc_id"]
    ranked = counted.where("size(terms) > 0").mapInArrow(
        _rank(asked, weights, n_docs, n_terms, top), f"search long, doc_id {kind}, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame(pa.table({
        "search": np.arange(len(items)), "item_id": items["item_id"]}))
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "search").select("item_id", "rank", "doc_id", "score"))
