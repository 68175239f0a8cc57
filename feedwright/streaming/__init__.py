"""Structured Streaming jobs for the chat keyword analysis."""

from feedwright.streaming.chat_stream import (
    StreamOutputs,
    batch_counts,
    ensure_token_table,
    hourly_totals,
    hourly_totals_from_batches,
    keyword_totals_from_batches,
    running_totals,
    start_hourly_counts,
    start_keyword_stream,
)

__all__ = [
    "StreamOutputs",
    "batch_counts",
    "ensure_token_table",
    "hourly_totals",
    "hourly_totals_from_batches",
    "keyword_totals_from_batches",
    "running_totals",
    "start_hourly_counts",
    "start_keyword_stream",
]
