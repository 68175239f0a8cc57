"""Token counts by the whole-token shortcut.

Vocabulary strings that the tokenizer, asked once per worker, encodes alone as one token are
known to count 1. Texts are normalised and cut into pre-tokens; those in the known set are
counted directly, and only the rest goes through the tokenizer's merges.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.batches import slices

MERGED_KEPT = 1_000_000


class WholeTokenCounter:
    """Counts tokens as ``tokenizers`` does for a BPE file with lower-casing and word ends."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pre_tokens = regex.compile(splits[0]).findall
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.has_special = re.compile("|".join(special)).search if special else lambda text: None
        end = spec["model"].get("end_of_word_suffix") or ""
        # Only ASCII names are tried: in others, a vocabulary string spells bytes, not characters.
        names = [n.removesuffix(end) for n in spec["model"]["vocab"] if n.endswith(end) and n.isascii()]
        names = [n for n in names if self.pre_tokens(n) == [n]]
        alone = self.tokenizer.encode_batch(names, add_special_tokens=False)
        self.whole = {n: 1 for n, e in zip(names, alone) if len(e.ids) == 1}
        self.known = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, without added special tokens."""
        cut = [None if self.has_special(t) or has_unassigned(t) else self.pre_tokens(self.normalise(t)) for t in texts]
        if len(self.known) > MERGED_KEPT:
            self.known = dict(self.whole)
        rest = list(set().union(*(c for c in cut if c)) - self.known.keys())
        merged = self.tokenizer.encode_batch(rest, add_special_tokens=False)
        self.known.update((piece, len(e.ids)) for piece, e in zip(rest, merged))
        size = self.known.__getitem__
        return [
            len(self.tokenizer.encode(t, add_special_tokens=False).ids) if c is None else sum(map(size, c))
            for t, c in zip(texts, cut)
        ]

    @staticmethod
    def normalise(text: str) -> str:
        """Composed and lower-cased; sigma never takes its word-final form, as in the tokenizer."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def has_unassigned(text: str) -> bool:
    """Whether a text has code points without a character, which libraries split in different ways."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> WholeTokenCounter:
    return WholeTokenCounter(tokenizer_file)


def count_tokens(df: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """Tokens of every text; returns ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``. NULL is empty.

    A text that contains the name of a special token is encoded whole, as the tokenizer then
    finds that token first. So is a text with unassigned code points.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_file)
        for batch in slices(batches):
            counts = pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
