"""Prepare a training corpus: documents in, token ids out.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before
kept, and the folder of the input tables. All but the last return documents with their columns
unchanged; every stage is written as Parquet and read again by the next. An empty table passes
through all stages, and columns beyond those used are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.tables import table
from feedwright.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from feedwright.llm.queries import tokenizer_file
from feedwright.session import fresh_path

# Below this share of n-grams in place, a text resembles none of the languages. Sentences reach
# 0.4 and more, also when two languages mix.
LEAST_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the corpus's languages.

    NULL and empty texts have no letters. Every row is judged by its text alone.
    """
    profiles = language_id.learn_profiles(docs, "text", "lang")
    columns = {f"column_{i}": F.col(f"`{name}`") for i, name in enumerate(docs.columns)}
    found = language_id.identify_languages(docs, F.col("text"), profiles, columns)
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.select(*columns).toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest (largest id) of documents with equal texts.

    One row stays where rows repeat both id and text. Documents without an id stay only if no
    document with an id has their text. An id may stand for several texts.
    """
    found = exact_dedup.duplicate_groups(docs, "doc_id", "text")
    versions = found.groupBy(F.col("id").alias("__id"), F.col("text_sha256").alias("__text")).agg(
        F.every("kept").alias("__kept"), (F.count(F.lit(1)) > 1).alias("__repeated")
    )
    digested = docs.withColumn("__digest", exact_dedup.text_digest(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__text"))
    single = digested.join(versions.where("not __kept or __repeated"), same, "left_anti")
    repeated = digested.join(versions.where("__kept and __repeated"), same, "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "__digest"])).drop("__digest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are versions of one document, which stay or go together. Rows without an
    id stay.
    """
    found = near_dedup.near_duplicates(docs, "doc_id", "text")
    dropped = found.where(~F.col("kept")).select(F.col("id").alias("__id"))
    return docs.join(dropped, F.col("doc_id") == F.col("__id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow the target weights.

    Documents without words are left out; those without a source are a source of their own. Rows
    with equal id, source and number of words are taken equally often.
    """
    words = mixing.word_count(F.col("text"))
    mix = mixing.fair_queue_mix(docs, "doc_id", "source", words).where("times > 0")
    times = mix.groupBy(F.col("id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"))
    taken = times.agg(F.max("times").alias("__times")).withColumn("__turn", F.explode(F.sequence(F.lit(1), "__times")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    mixed = docs.withColumn("__words", words).join(taken, same & (F.col("__words") == F.col("__size")))
    return mixed.drop("__words", *taken.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; NULL texts have none."""
    encoded = byte_bpe.encode_texts(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
