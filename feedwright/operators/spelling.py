"""Misspelt keywords and the frequent keywords they probably stand for.

Two words at most two edits apart share a spelling once up to two characters are left out of each,
and so do their first characters. Words are therefore joined on these shortened beginnings, and only
the pairs found are measured. No word is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 10
MOST_EDITS = 2


def keyword_corrections(counts: DataFrame, times: int = 10) -> DataFrame:
    """The likely correction of each misspelt keyword.

    ``counts`` holds ``chatkeywords`` and ``occurance``. A keyword of 3 to 5 characters may differ by one
    character inserted, deleted or replaced, a longer one by two. Its correction occurs at least
    ``times`` as often; the nearest counts, then the most frequent, then the smallest by code point.
    Keywords with a digit are codes, which take no part.
    """
    words = counts.where(F.col("chatkeywords").isNotNull() & ~F.col("chatkeywords").rlike("[0-9]"))
    length = F.char_length("chatkeywords")
    edits = F.when(length < 3, 0).when(length <= 5, 1).otherwise(MOST_EDITS)
    wrong = words.withColumn("edits", edits).where("edits > 0")
    # A correction occurs at least ``times`` times, which leaves out most of the vocabulary.
    right = words.where((F.col("occurance") >= times) & (length > 1)).select(
        F.col("chatkeywords").alias("correction"), F.col("occurance").alias("correction_occurance")
    )
    wrong = wrong.withColumn("short", F.explode(_shortened(F.col("chatkeywords"))))
    right = right.withColumn("short", F.explode(_shortened(F.col("correction"))))
    frequent = F.col("correction_occurance") >= times * F.col("occurance")
    # Spark judges each side by its size before words are shortened, dozens of times too small to broadcast by.
    pairs = wrong.hint("merge").join(right, (wrong["short"] == right["short"]) & frequent)
    distance = F.levenshtein("chatkeywords", "correction")
    near = pairs.withColumn("distance", distance).where((F.col("distance") > 0) & (F.col("distance") <= F.col("edits")))
    choice = F.struct("distance", (-F.col("correction_occurance")).alias("rare"), "correction")
    best = near.groupBy("chatkeywords", "occurance").agg(F.min(choice).alias("best"))
    return best.select(
        "chatkeywords", "occurance", "best.correction", "best.distance", (-F.col("best.rare")).alias("correction_occurance")
    )


def _shortened(word: Column) -> Column:
    """The first characters of a word with up to two of them left out."""

    def without_one(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.lit(PREFIX)), lambda i: i <= F.char_length(text))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    start = F.substring(word, 1, PREFIX)
    one = F.array_distinct(without_one(start))
    return F.array_distinct(F.concat(F.array(start), one, F.flatten(F.transform(one, without_one))))
