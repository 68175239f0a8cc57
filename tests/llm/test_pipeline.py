"""The corpus pipeline on small invented tables with repeated rows, repeated ids and NULLs."""

from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, id string, kept string"
STORY = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old stone wall near the river"
OTHER = "a letter came in the morning and nobody in the house knew who had written it or why it smelled of smoke"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, "x", None) for i, text, source in rows], COLUMNS)


def kept(df):
    assert df.schema.simpleString() == documents(df.sparkSession, []).schema.simpleString()
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_exact_duplicates_by_id_and_text(spark):
    rows = [(1, STORY, "a"), (2, STORY.upper(), "a"), (2, OTHER, "a"), (3, OTHER, "b"), (3, OTHER, "b"),
            (None, STORY, "a"), (None, "alone", None), (None, "alone", None), (4, None, "a"), (5, "", "a")]
    found = kept(corpus_pipeline.drop_exact_duplicates(spark, documents(spark, rows), ""))
    assert found == Counter([(2, STORY.upper()), (3, OTHER), (None, "alone"), (5, "")])


def test_near_duplicates_leave_one(spark):
    rows = [(4, STORY, "a"), (2, STORY + " bank", "a"), (7, OTHER, "a"), (None, None, "a"), (9, "", "a")]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), ""))
    assert found == Counter([(2, STORY + " bank"), (7, OTHER), (None, None), (9, "")])


def test_mix_neither_loses_nor_multiplies_repeated_ids(spark):
    rows = [(i // 2, f"{'w ' * (i % 5)}", "a") for i in range(40)] + [(None, "w w w", "a"), (7, "v v", None), (7, "v v", None)]
    found = kept(corpus_pipeline.mix_sources(spark, documents(spark, rows), ""))
    given = Counter((i, text) for i, text, _ in rows)
    assert all(n <= 3 * given[row] and n % given[row] == 0 for row, n in found.items())
    words = sum(n * len(text.split()) for (_, text), n in found.items())
    assert words == pytest.approx(sum(len(text.split()) for _, text, _ in rows), abs=8)


def test_languages_and_empty_tables(spark):
    docs = documents(spark, [(1, STORY, "a"), (2, None, "a"), (3, "12 34 !!", "a"), (None, OTHER, None)])
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, "")) == Counter([(1, STORY), (None, OTHER)])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
