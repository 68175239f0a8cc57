"""Themes of customer chats, found without labels.

Words of one theme share messages more often than chance has it; words of everyday talk go with
everything alike. The most frequent words are therefore placed by how their co-occurrence departs
from chance, and grouped there. Messages whose words point to one group then teach a classifier,
which also learns the rarer words and gives every message its theme.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.intent import intent_pipeline
from feedwright.schemas import CHAT_POSITION

WORD = r"[\p{L}\p{N}_']+"
# Size of the table of word pairs that the driver gets: at most the square of this.
VOCABULARY = 1_000
LEAST_MESSAGES = 3
# Words placed nearer to the middle than this share of the farthest word belong to no theme.
LEAST_STRENGTH = 0.3


@dataclass
class Themes:
    """``turns`` has each turn's position and ``theme``; ``keywords`` the typical words of each theme."""

    turns: DataFrame
    keywords: DataFrame


def find_themes(turns: DataFrame, stopwords: DataFrame, themes: int = 5) -> Themes:
    """Give every customer turn one of the themes 1 to ``themes``, by its text alone.

    ``turns`` holds the position and ``chat``. Equal texts get the same theme; so do NULL, empty and
    wordless ones, which go to a common theme. If the words show fewer themes, fewer numbers are used.
    """
    spark = turns.sparkSession
    stop = stopwords.select(F.lower("stopword").alias("word")).distinct()
    found = F.array_distinct(F.regexp_extract_all(F.lower("chat"), F.lit(WORD), F.lit(0)))
    messages = turns.select(*CHAT_POSITION, "chat", found.alias("words")).persist(StorageLevel.DISK_ONLY)
    try:
        keywords = _theme_words(spark, messages, stop, themes)
        hits = messages.select("chat", F.explode("words").alias("word")).join(F.broadcast(keywords), "word")
        # Copies of a text count once each theme: their sums only grow together.
        scores = hits.groupBy("chat", "theme").agg(F.sum("strength").alias("strength"))
        best = scores.groupBy("chat").agg(F.max_by("theme", F.struct("strength", "theme")).alias("theme"))
        taught = best.select("chat", (F.col("theme") - 1).cast("double").alias("_label")).persist(StorageLevel.DISK_ONLY)
        try:
            model = None if taught.isEmpty() else intent_pipeline().fit(taught)
        finally:
            taught.unpersist()
    finally:
        messages.unpersist()
    if model is None:
        return Themes(turns.select(*CHAT_POSITION, F.lit(1).alias("theme")), keywords)
    scored = model.transform(turns.select(*CHAT_POSITION, F.coalesce("chat", F.lit("")).alias("chat")))
    return Themes(scored.select(*CHAT_POSITION, (F.col("_prediction") + 1).cast("int").alias("theme")), keywords)


def _theme_words(spark: SparkSession, messages: DataFrame, stop: DataFrame, themes: int) -> DataFrame:
    """The words that show a theme, as ``theme``, ``word`` and ``strength``."""
    counts = messages.select(F.explode("words").alias("word")).join(F.broadcast(stop), "word", "left_anti").groupBy("word").count()
    common = counts.where(F.col("count") >= LEAST_MESSAGES).orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    words, totals = [r["word"] for r in common], np.array([r["count"] for r in common], float)
    schema = "theme int, word string, strength double"
    if len(words) <= themes:
        return spark.createDataFrame([], schema)
    numbered = spark.createDataFrame(list(enumerate(words)), "number int, word string")
    placed = messages.select(*CHAT_POSITION, F.explode("words").alias("word")).join(F.broadcast(numbered), "word")
    held = placed.groupBy(*CHAT_POSITION).agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    first = held.select("numbers", F.posexplode("numbers").alias("at", "one"))
    pairs = first.select("one", F.explode(F.slice("numbers", F.col("at") + 2, F.size("numbers"))).alias("other"))
    together = pairs.groupBy("one", "other").count().toArrow()
    observed = np.zeros((len(words), len(words)))
    observed[together["one"].to_numpy(), together["other"].to_numpy()] = together["count"].to_numpy()
    group, strength = _grouped(observed + observed.T, totals, messages.count(), themes)
    rows = [(int(g) + 1, w, float(s)) for g, w, s in zip(group, words, strength) if s >= LEAST_STRENGTH * strength.max()]
    return spark.createDataFrame(sorted(rows, key=lambda r: (r[0], -r[2])), schema)


def _grouped(observed: np.ndarray, totals: np.ndarray, messages: int, themes: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and distance from the middle of each word, from how often words share messages."""
    expected = np.outer(totals, totals) / messages
    departure = (observed - expected) / np.sqrt(expected + 1)
    np.fill_diagonal(departure, 0)
    values, vectors = np.linalg.eigh(departure)
    places = vectors[:, -max(1, themes - 1) :] * np.sqrt(np.maximum(values[-max(1, themes - 1) :], 0))
    strength = np.linalg.norm(places, axis=1)
    directions = places / np.maximum(strength, 1e-12)[:, None]
    # Start from words that lie far out and far apart, then move each centre to the middle of its words.
    centres = directions[[strength.argmax()]]
    while len(centres) < themes:
        apart = (1 - (directions @ centres.T).max(axis=1)) * strength
        centres = np.vstack([centres, directions[apart.argmax()]])
    for _ in range(20):
        group = (directions @ centres.T).argmax(axis=1)
        sums = np.array([(places * strength[:, None])[group == g].sum(axis=0) for g in range(themes)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-12)[:, None]
    return group, strength
