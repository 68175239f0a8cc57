"""Language identification by rank-order profiles.

A text's most frequent letter n-grams (1 to 3 letters, words padded with a space) are ranked. A
language's profile ranks the n-grams of its training texts the same way. The out-of-place distance
adds up how far each of the text's n-grams stands from its place in the profile, and the language
with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.batches import slices_by_size

UNDETERMINED = "und"
PROFILE_SIZE = 400
WINDOW_CHARS = 1 << 20
BYTES_AT_ONCE = 1 << 22
GRAMS_HELD = 2_000_000  # counts that a task keeps before it hands them on
SPACE = np.int64(32)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed 21 bits a character, and their counts.

    Everything but letters separates words. Very long texts are counted window by window; each
    window begins with the last two characters of the one before, so no n-gram is lost or cut.
    """
    lowered = text.lower() + " "
    found: list[tuple[np.ndarray, np.ndarray]] = []
    before = np.array([SPACE])
    for start in range(0, len(lowered), WINDOW_CHARS):
        window = lowered[start : start + WINDOW_CHARS].encode("utf-32-le", "replace")
        codes = np.frombuffer(window, np.uint32).astype(np.int64)
        codes = np.concatenate((before, np.where(_is_letter()[codes], codes, SPACE)))
        codes = codes[(codes != SPACE) | np.concatenate(([True], codes[:-1] != SPACE))]
        letter = codes != SPACE
        pairs = (codes[:-1] << 21) | codes[1:]
        triples = (pairs[:-1] << 21) | codes[2:]
        # A space may stand at either end of an n-gram, not inside it.
        new = len(before)
        grams = np.concatenate((codes[new:][letter[new:]], pairs[new - 1 :], triples[letter[1:-1]]))
        found.append(np.unique(grams, return_counts=True))
        before = codes[-2:]
    return found[0] if len(found) == 1 else _merged(found)


def top_ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in n-gram order."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


@dataclass(frozen=True)
class Profiles:
    """N-gram ranks of every language, bounded by languages times ``PROFILE_SIZE``."""

    languages: list[str]
    grams: np.ndarray  # sorted n-grams of all profiles
    ranks: np.ndarray  # a row per n-gram, a column per language; PROFILE_SIZE where absent

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is: 0 (nothing in place) to 1 (all in place)."""
        top = top_ranked(*ngram_counts(text))
        if not self.languages or not (top & 0x1FFFFF != SPACE).any():
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = (self.grams[at] == top)[:, None]
        places = np.where(known, np.abs(self.ranks[at] - np.arange(len(top))[:, None]), PROFILE_SIZE)
        absent = known & (self.ranks[at] == PROFILE_SIZE)
        distance = np.where(absent, PROFILE_SIZE, places).sum(0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (len(top) * PROFILE_SIZE)


def learn_profiles(df: DataFrame, text_col: str, lang_col: str) -> Profiles:
    """Profiles of all languages from every labelled row; NULL languages and texts are left out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0
        for batch in slices_by_size(batches, 1, BYTES_AT_ONCE):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counted = ngram_counts(text)
                held.setdefault(lang, []).append(counted)
                size += len(counted[0])
                if size >= GRAMS_HELD:
                    yield from _summed(held)
                    held, size = {}, 0
        yield from _summed(held)

    labelled = df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInArrow(work, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_SIZE)
    rows = sorted((r["lang"], r["gram"], r["rank"]) for r in top.collect())
    languages = sorted({lang for lang, _, _ in rows})
    grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_SIZE, np.int64)
    for lang, gram, rank in rows:
        ranks[np.searchsorted(grams, gram), languages.index(lang)] = rank
    return Profiles(languages, grams, ranks)


def _summed(held: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    for lang, parts in held.items():
        grams, counts = _merged(parts)
        langs = pa.array([lang] * len(grams), pa.string())
        yield pa.RecordBatch.from_arrays([langs, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def identify_languages(df: DataFrame, text: Column, profiles: Profiles, keep: dict[str, Column]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``keep`` columns of every row.

    Texts that are NULL or hold no letter get ``und`` and 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(profiles)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, 0, BYTES_AT_ONCE):
            found = [shared.value.identify(t) for t in batch.column(0).to_pylist()]
            lang, score = zip(*found)
            columns = [*batch.columns[1:], pa.array(lang, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "lang_pred", "score"])

    rows = df.select(F.coalesce(text, F.lit("")).alias("__text"), *(c.alias(n) for n, c in keep.items()))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(work, f"{schema}, lang_pred string, score double")
