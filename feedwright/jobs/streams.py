"""Streaming queries over the stored chat records, replayed as a stream.

The records table stands in for the message topic: it is read with the file stream source and
run to completion with an ``availableNow`` trigger, then the written outputs are read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.tables import table
from feedwright.session import fresh_path
from feedwright.sources.streams import stream_table
from feedwright.streaming import chat_stream, conversations

AVAILABLE_NOW = {"availableNow": True}


def _folder_file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stopword_loader(spark: SparkSession, folder: str):
    def load() -> DataFrame:
        return table(spark, folder, "stopword_lines").select(F.col("value").alias("stopword"))

    return load


def run_keyword_stream(
    spark: SparkSession, folder: str, hourly: bool = False, totals: bool = False, board: bool = False
) -> chat_stream.StreamOutputs:
    """Replay the records through the micro-batch keyword job; returns where it wrote."""
    outputs = chat_stream.StreamOutputs(
        token_table=f"feedwright.stream_tokens_{uuid.uuid4().hex[:10]}",
        counts=fresh_path(spark, "stream-counts"),
        rejects=fresh_path(spark, "stream-rejects"),
        checkpoint=fresh_path(spark, "stream-checkpoint"),
        hourly=fresh_path(spark, "stream-hourly") if hourly else None,
        totals=fresh_path(spark, "stream-totals") if totals else None,
        board=fresh_path(spark, "issue-board") if board else None,
    )
    source = stream_table(spark, _folder_file(folder, "chat_records"))
    query = chat_stream.start_keyword_stream(
        spark, source, _stopword_loader(spark, folder), outputs, AVAILABLE_NOW
    )
    query.awaitTermination()
    return outputs


def stream_chat_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token table after the replayed stream: kept (id, text) tokens."""
    outputs = run_keyword_stream(spark, folder)
    return spark.table(outputs.token_table).select("id", "text")


def stream_batch_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts of each micro-batch on its own, with its batch id."""
    outputs = run_keyword_stream(spark, folder)
    return chat_stream.batch_counts(spark, outputs.counts)


def chat_keywords_kafka_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword totals over every batch of the replayed stream."""
    outputs = run_keyword_stream(spark, folder)
    return chat_stream.keyword_totals_from_batches(spark, outputs.counts)


def stream_total_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running keyword totals after the last batch of the replayed stream."""
    outputs = run_keyword_stream(spark, folder, totals=True)
    return chat_stream.running_totals(spark, outputs.totals)


def live_issue_board(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords with totals, customers and first and last use after the last batch of the stream."""
    outputs = run_keyword_stream(spark, folder, board=True)
    return chat_stream.issue_board(spark, outputs.board)


def live_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Support conversations as stored after the last batch of the stream, and whether they closed."""
    path = fresh_path(spark, "live-conversations")
    source = stream_table(spark, _folder_file(folder, "chat_records"))
    checkpoint = fresh_path(spark, "conversation-checkpoint")
    conversations.start_conversation_stream(source, path, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    return conversations.stored_conversations(spark, path)


def hourly_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts per UTC hour of record time, late records included: each micro-batch
    writes its own hourly counts and the totals are their sums, so no state grows."""
    outputs = run_keyword_stream(spark, folder, hourly=True)
    return chat_stream.hourly_totals_from_batches(spark, outputs.hourly)


def hourly_keyword_counts_stateful(spark: SparkSession, folder: str) -> DataFrame:
    """The same hourly counts kept in checkpointed streaming state."""
    path = fresh_path(spark, "stream-hourly-state")
    source = stream_table(spark, _folder_file(folder, "chat_records"))
    stopwords = _stopword_loader(spark, folder)()
    query = chat_stream.start_hourly_counts(
        source, stopwords, path, fresh_path(spark, "hourly-checkpoint"), AVAILABLE_NOW, True
    )
    query.awaitTermination()
    return chat_stream.hourly_totals(spark, path)
