"""The corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    centroids,
    exact_dedup,
    languages,
    line_dedup,
    lm_scores,
    mixing,
    packing,
    quality_rules,
    simhash,
    token_count,
    warc,
    whitening,
)
from ledgerline.llm.text import words_of
from ledgerline.llm.token_length import token_length
from ledgerline.sources.tables import read_table
from ledgerline.workspace import new_run_dir

# Shares of the training mixture: long documents are scarce and get half of it.
MIXTURE_WEIGHTS = {
    ("long",): 0.5,
    ("short",): 0.5,
    ("long", "en"): 0.6,
    ("short", "en"): 0.6,
}
LONG_DOCUMENT_WORDS = 1000

# One vocabulary, in the form that each tokenizer library reads.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024

CAPTURE_DATE = "2025-12-31T00:00:00Z"


def n_words(text_col: str = "text") -> Column:
    return F.size(words_of(F.col(text_col))).cast("long")


def tokens_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Id, bytes and tokens of every document by the tokenizer that training uses."""
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    return token_count.token_counts(docs, vocabulary)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, over all documents."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    failed = F.col("failed_rules")
    return quality_rules.rule_ledger(read_table(spark, folder, "documents")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.WEB_POLICY).alias("kept"),
        failed.alias("failed_rules"),
    )


def mixture(docs: DataFrame) -> DataFrame:
    """Documents with their copies in a mixture by length, language and source.

    Budgets are in bytes, which a byte-level vocabulary turns into tokens at a
    steady rate within a language, and which need no tokenizer.
    """
    long = F.when(n_words() >= LONG_DOCUMENT_WORDS, "long").otherwise("short")
    levels = {"domain": long, "lang": F.col("lang"), "source": F.col("source")}
    n_bytes = F.octet_length(F.col("text"))
    return mixing.mixed_documents(docs, levels, n_bytes, MIXTURE_WEIGHTS).withColumnRenamed("n_tokens", "n_bytes")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document in the training mixture."""
    return mixture(read_table(spark, folder, "documents")).select(
        "doc.doc_id",
        F.get("path", F.lit(0)).alias("domain"),
        F.get("path", F.lit(1)).alias("lang"),
        F.get("path", F.lit(2)).alias("source"),
        "n_bytes",
        "copies",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return line_dedup.without_repeated_passages(read_table(spark, folder, "documents"))


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed by their tokens, since a sequence's length is stated in tokens."""
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()
    return packing.packed_sequences(docs, "doc_id", token_length(docs.sparkSession, F.col("text"), ranks))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and position of every piece of every document."""
    return packed(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model score of every document; a tenth of them, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return lm_scores.text_scores(read_table(spark, folder, "documents"), held_out)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    counts = tokens_of(read_table(spark, folder, "documents"), tokenizer_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.learned_languages(docs.where(~held_out), "lang", sample_by="doc_id")
    found = languages.document_languages(docs, model).select("doc.doc_id", "lang_pred", "score", F.size("spans").alias("n_spans"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every embedding, whitened."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding; centroids start at vectors in random but fixed order."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    clusters = centroids.clustered_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", order)
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    archive = new_run_dir(spark, "page-archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive, CAPTURE_DATE)
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract("http_headers", r"(?i)\nContent-Length: *(\d+)", 1).cast("long")
    return warc.read_archive(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(revisit, stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        F.nullif("refers_to", F.lit("")).cast("long").alias("refers_to"),
    )
