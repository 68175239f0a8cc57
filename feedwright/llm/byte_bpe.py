"""Byte-level BPE encoding and decoding with a local rank file.

Long texts are encoded in pieces. A piece may end only before white space that follows other
characters: the split pattern never joins the two, so the pieces' tokens are the text's tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; strings that look like special tokens are ordinary text."""
    ids: list[int] = []
    for piece in safe_pieces(text):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode_texts(df: DataFrame, id_col: str, text_col: str, ranks_file: str) -> DataFrame:
    """Encode every text; returns ``id`` and ``tokens`` (array of int). NULL encodes as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in slices(batches):
            tokens = [encode(encoding, t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int32()))], ["id", "tokens"])

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(df: DataFrame, id_col: str, tokens_col: str, ranks_file: str) -> DataFrame:
    """Bytes of every token list; returns ``id`` and ``data`` (binary). NULL decodes as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in slices(batches):
            data = [encoding.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["id", "data"])

    rows = df.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, data binary")


def round_trip_digests(df: DataFrame, id_col: str, text_col: str, ranks_file: str) -> DataFrame:
    """Encode and decode every text in one pass and keep only what proves the round trip.

    Returns ``id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes). NULL counts as empty.
    """

    def digests(encoding: tiktoken.Encoding, names: list[str], text: str) -> tuple[int, str, str]:
        count, ids_hash, bytes_hash = 0, hashlib.sha256(), hashlib.sha256()
        for piece in safe_pieces(text):
            ids = encoding.encode_ordinary(piece)
            if count and ids:
                ids_hash.update(b" ")
            ids_hash.update(" ".join([names[i] for i in ids]).encode())
            bytes_hash.update(encoding.decode_bytes(ids))
            count += len(ids)
        return count, ids_hash.hexdigest(), bytes_hash.hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        names = [str(i) for i in range(encoding.n_vocab)]
        for batch in slices(batches):
            found = [digests(encoding, names, t) for t in batch.column(1).to_pylist()]
            count, ids, data = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(ids, pa.string()), pa.array(data, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")

