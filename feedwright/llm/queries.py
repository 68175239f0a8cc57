"""The operators of this subpackage applied to whole tables with production parameters.

Each function takes the session and the folder that holds the tables. Paths of tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.tables import QUERY_AS_OF, table
from feedwright.llm import (
    byte_bpe,
    context_tree,
    embedding_dedup,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    personal_data,
    sharding,
    token_counts,
    web_archives,
)
from feedwright.session import fresh_path

SHARDS = 16
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """Fold of a document: CRC-32 of its id in decimal, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model that learns from four fifths of them."""
    documents = table(spark, sf_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    model = context_tree.train(documents.where(~held_out), "text")
    scored = context_tree.score_texts(documents, "doc_id", "text", model)
    named = scored.withColumnRenamed("id", "doc_id")
    return named.select("doc_id", held_out.alias("held_out"), *named.columns[1:])


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose word shingles are at least 75 % alike."""
    found = near_dedup.near_duplicates(table(spark, sf_dir, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, sf_dir, "documents"), "doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind) for kind in personal_data.KINDS),
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(personal_data.merged_spans(F.col("base"), F.col("added"))).alias("spans"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of documents with equal row counts and the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keep = {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary"))}
    shards = sharding.interleaved_shards(table(spark, sf_dir, "documents"), "doc_id", "source", SHARDS, keep)
    return shards.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = byte_bpe.round_trip_digests(table(spark, sf_dir, "documents"), "doc_id", "text", ranks)
    return found.withColumnRenamed("id", "doc_id")


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    found = exact_dedup.duplicate_groups(table(spark, sf_dir, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1."""
    mix = mixing.fair_queue_mix(table(spark, sf_dir, "documents"), "doc_id", "source", mixing.word_count(F.col("text")))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, sf_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(documents.where(~held_out), "text", "lang")
    keep = {"doc_id": F.col("doc_id"), "held_out": held_out}
    return language_id.identify_languages(documents, F.col("text"), profiles, keep)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of vectors with a cosine of at least 0.9."""
    found = embedding_dedup.near_vectors(table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and list the records read back."""
    path = fresh_path(spark, "web-archives")
    web_archives.write_archives(table(spark, sf_dir, "pages"), "page_id", "url", "html", path, QUERY_AS_OF)

    def page(uri: str) -> Column:
        return F.substring_index(uri, ":", -1).cast("long")

    records = web_archives.read_archives(spark, path, with_payload=False)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
