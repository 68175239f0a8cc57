"""Readers for raw feeds, word lists and chat streams."""

from feedwright.sources.files import (
    scan_csv_ragged,
    scan_lines,
    scan_plan_csv,
    scan_stopwords,
)
from feedwright.sources.streams import (
    stream_files,
    stream_kafka,
    stream_socket,
    stream_table,
)

__all__ = [
    "scan_csv_ragged",
    "scan_lines",
    "scan_plan_csv",
    "scan_stopwords",
    "stream_files",
    "stream_kafka",
    "stream_socket",
    "stream_table",
]
