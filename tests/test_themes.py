"""Themes found without labels, on chats made up for the test and on stored ones."""

import random

from pyspark.sql import functions as F

from feedwright.jobs import chat as jobs
from feedwright.operators.themes import find_themes

WORDS = {"tv": "screen channel remote picture signal", "bill": "invoice refund charge payment amount", "move": "house address date transfer visit"}
SMALL_TALK = "hello madam today please evening week".split()


def share_in_own_theme(rows):
    """Share of (theme, label) rows whose label is the most frequent one of their theme."""
    labels = {}
    for theme, label in rows:
        labels.setdefault(theme, []).append(label)
    return sum(max(map(own.count, set(own))) for own in labels.values()) / len(rows)


def made_up_turns(spark, count=600):
    rng = random.Random(4)
    rows = []
    for i in range(count):
        theme = rng.choice(list(WORDS))
        words = rng.choices(WORDS[theme].split(), k=rng.randint(1, 3)) + rng.choices(SMALL_TALK, k=2)
        rows.append(("t", 0, i, " ".join(words), theme))
    rows += [("t", 1, 0, None, None), ("t", 1, 1, "", None), ("t", 1, 2, "  the ", None), ("t", 1, 3, rows[0][3], None)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, chat string, label string")


def test_made_up_themes_are_found(spark):
    turns = made_up_turns(spark)
    stop = spark.createDataFrame([("the",), ("Please",)], "stopword string")
    found = find_themes(turns.drop("label"), stop, 3)
    rows = turns.join(found.turns, ["topic", "kafka_partition", "kafka_offset"]).collect()
    assert len(rows) == turns.count()
    assert share_in_own_theme([(r["theme"], r["label"]) for r in rows if r["label"]]) > 0.95
    by_text = {}
    for r in rows:
        by_text.setdefault(r["chat"] or "", set()).add(r["theme"])
    assert all(len(themes) == 1 for themes in by_text.values()) and set().union(*by_text.values()) == {1, 2, 3}
    words = {}
    for r in found.keywords.collect():
        words.setdefault(r["theme"], set()).add(r["word"])
    assert sorted(map(sorted, words.values())) == sorted(sorted(w.split()) for w in WORDS.values())


def test_too_few_words_give_one_theme(spark):
    stop = spark.createDataFrame([], "stopword string")
    turns = made_up_turns(spark, 1).drop("label")
    assert {r["theme"] for r in find_themes(turns, stop).turns.collect()} == {1}
    assert find_themes(turns.limit(0), stop).turns.collect() == []


def test_stored_chats_agree_with_their_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/chat_intent_labels.parquet")
    themes = jobs.issue_themes(spark, sf001)
    assert themes.agg(F.min("theme"), F.max("theme")).first() == (1, 5)
    rows = themes.join(labels, ["kafka_partition", "kafka_offset"]).select("theme", "intent").collect()
    assert share_in_own_theme([tuple(r) for r in rows]) >= 0.75
