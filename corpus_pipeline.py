"""Preparation of a text corpus for language-model training, stage by stage.

Each stage takes what the stage before it kept. All but the last return the
columns of the documents table, whatever else those are called; the last one
adds the token ids. ``run`` writes each result as Parquet and goes on from the
written table, so a lost executor costs at most one stage's work.

Empty tables pass through all stages. Null and empty texts are neither toxic,
duplicates nor contaminated and come out with no ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import bpe, contamination, near_duplicates, passages, queries, toxicity
from folio.session import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside all other columns in one, safe from clashing names."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text"))
                       .alias("_other"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*("text" if c == "text" else F.col("_other")[c].alias(c)
                           for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the limit of toxicity, by models of the labelled ones."""
    models = toxicity.fit_toxicity(docs, queries.table(spark, root, "labels"))
    scored = toxicity.score_toxicity(_packed(docs), models)
    return _unpacked(scored.where(F.col("score") < queries.TOXIC_SCORE), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    cut = _unpacked(passages.drop_repeated_passages(_packed(docs)), docs.columns)
    if "n_chars" not in docs.columns:
        return cut
    kind = docs.schema["n_chars"].dataType
    return cut.withColumn("n_chars", F.length("text").cast(kind))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    marked = contamination.mark_contamination(_packed(docs), queries.table(spark, root,
                                                                           "benchmark"))
    return _unpacked(marked.where("not contaminated"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with ``ids``, ``n_tokens``, and whether the ids decode to the text."""
    file = queries.tokenizer_file()
    coded = bpe.decode_documents(bpe.encode_documents(docs, file), file, text="_decoded")
    return (coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
            .withColumn("round_trip", F.col("_decoded") == F.coalesce("text", F.lit("")))
            .drop("_decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("contamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of the folder ``root``."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
