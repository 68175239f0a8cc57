"""Keyword analysis over stored chats: tokens to a table, counts and rejects to files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import chat
from feedwright.sinks.writers import append_table, write_json, write_parquet


@dataclass(frozen=True)
class ChatOutputs:
    token_table: str
    counts_json: str
    rejects: str


@dataclass
class ChatResult:
    counts: DataFrame
    rejects: DataFrame


def chat_keywords_batch(
    spark: SparkSession,
    records: DataFrame,
    stopwords: DataFrame,
    outputs: ChatOutputs,
    dedupe_positions: bool = True,
) -> ChatResult:
    """Parse stored chat records, keep customer turns, tokenize, drop stop words and count.

    Kept ``(id, text)`` tokens are appended to ``token_table``, keyword counts written as JSON
    and rejected records as Parquet. Records sharing a topic position count once unless
    ``dedupe_positions`` is off (for line sources without positions).
    """
    if dedupe_positions:
        records = chat.distinct_positions(records)
    records = records.persist(StorageLevel.DISK_ONLY)
    kept = None
    try:
        keep = [c for c in ("topic", "kafka_partition", "kafka_offset") if c in records.columns]
        write_parquet(chat.chat_rejects(records, keep=tuple(keep)), outputs.rejects)
        turns = chat.customer_turns(chat.parse_chat(records, keep=()))
        kept = chat.remove_stopwords(chat.explode_tokens(turns), stopwords)
        kept = kept.persist(StorageLevel.DISK_ONLY)
        append_table(kept, outputs.token_table)
        counts = chat.keyword_counts(kept)
        write_json(counts, outputs.counts_json)
    finally:
        if kept is not None:
            kept.unpersist()
        records.unpersist()
    return ChatResult(
        spark.read.schema(counts.schema).json(outputs.counts_json), spark.read.parquet(outputs.rejects)
    )
