"""The operators of this package applied to the tables of a folder, one function per query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (bpe, contamination, language_model, lexical_search,
                       passages, repeated_lines, repeated_strings, repetition, token_files, toxicity,
                       url_rules, vector_codes)
from folio.session import broadcast_if_small, materialize, scratch_path

# Documents that score as high count as toxic.
TOXIC_SCORE = 0.3

# (verdict, host, beginning of the path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold(doc_id: Column, folds: int) -> Column:
    """A lasting fold number for each document id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; one fold in four is held out of the learning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(_fold(F.col("doc_id"), 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document; one fold in ten is held out of the learning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 10) == 0
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and where those stay."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside benchmark passages, and whether they contaminate it."""
    marked = contamination.mark_contamination(
        table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit",
                         F.size("items").cast("long").alias("n_items"),
                         _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from token files."""
    files = token_files.write_token_files(table(spark, root, "documents"), tokenizer_file(),
                                          end_id=2, folder=scratch_path(spark, "token-ids"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition figures of each document, and whether it is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).drop("text")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur twice."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeated_strings.drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return url_rules.judge_urls(pages, URL_RULES).drop("url", "html")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the decoded text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, tokenizer_file()).drop("text")
    return bpe.decode_documents(coded, tokenizer_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of each vector, and the error summed over the vectors of its label."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.fit_codebooks(vectors)
    coded = materialize(vector_codes.encode_vectors(vectors, codebooks), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(
        F.try_sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return (coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the lines that ten documents or more have."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def documents_by_benchmark_item(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search_documents(table(spark, root, "documents"),
                                           table(spark, root, "benchmark"))
