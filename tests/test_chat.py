"""Chat parsing, tokens, stop words and keyword aggregates (records made up for the test)."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from feedwright.operators import chat

TS = dt.datetime(2026, 6, 1, 10, 0, tzinfo=dt.timezone.utc)
VALUES = ["1~the router is down~c", "9~router reset~a", "2~The router, again~c", "3~slow  link~c",
          "4~down~c~", "5~a~b~c", "6~down~", "x~down~c", None, "7~~c", "8~Hi~C"]


def records(spark, values=VALUES, replay_first=True):
    rows = [("support-chat", 0, i, TS, None, v) for i, v in enumerate(values)]
    if replay_first:
        rows.append(rows[0])
    schema = "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, chat_key string, value string"
    return spark.createDataFrame(rows, schema)


def stop(spark, words=("the", "is", "is")):
    return spark.createDataFrame([(w,) for w in words], "stopword string")


def kept(spark, words=("the", "is", "is")):
    recs = chat.distinct_positions(records(spark))
    turns = chat.customer_turns(chat.parse_chat(recs, keep=()))
    return chat.remove_stopwords(chat.explode_tokens(turns), stop(spark, words))


def test_parse_accepts_three_fields_after_trailing_tildes(spark):
    parsed = chat.parse_chat(chat.distinct_positions(records(spark)))
    assert sorted(r.id for r in parsed.collect()) == [1, 2, 3, 4, 7, 8, 9]
    rejects = {r.kafka_offset: r.reason for r in chat.chat_rejects(chat.distinct_positions(records(spark))).collect()}
    assert rejects == {5: "bad_arity", 6: "bad_arity", 7: "bad_int", 8: "null_value"}


def test_tokens_without_stopwords(spark):
    got = Counter((r.id, r.text) for r in kept(spark).collect())
    assert got == Counter({(1, "router"): 1, (1, "down"): 1, (2, "The"): 1, (2, "router,"): 1,
                           (2, "again"): 1, (3, "slow"): 1, (3, ""): 1, (3, "link"): 1, (4, "down"): 1,
                           (7, ""): 1})


def test_tokens_of_a_message_without_repeats(spark):
    turns = spark.createDataFrame([(1, "a b  a  B"), (1, "a"), (2, ""), (3, None)], "id int, chat string")
    got = sorted(map(tuple, chat.explode_tokens(turns, repeats=False).collect()))
    assert got == [(1, ""), (1, "B"), (1, "a"), (1, "a"), (1, "b"), (2, "")]


def test_flagged_false_rows_equal_removal(spark):
    recs = chat.distinct_positions(records(spark))
    tokens = chat.explode_tokens(chat.customer_turns(chat.parse_chat(recs, keep=())))
    flagged = chat.flag_stopwords(tokens, stop(spark))
    assert flagged.count() == tokens.count()
    unflagged = flagged.where(~F.col("is_stopword")).select("id", "text")
    assert sorted(unflagged.collect()) == sorted(kept(spark).collect())


def test_empty_list_entry_removes_empty_tokens_and_null_matches_nothing(spark):
    words = spark.createDataFrame([("",), (None,), ("the",)], "stopword string")
    recs = chat.distinct_positions(records(spark))
    tokens = chat.explode_tokens(chat.customer_turns(chat.parse_chat(recs, keep=())))
    texts = [r.text for r in chat.remove_stopwords(tokens, words).collect()]
    assert "" not in texts and "router" in texts


def test_counts_and_top_keywords(spark):
    counts = {r.chatkeywords: r.occurance for r in chat.keyword_counts(kept(spark)).collect()}
    assert counts["down"] == 2 and counts[""] == 2 and counts["router,"] == 1
    top = chat.top_keywords(chat.keyword_counts(kept(spark)), 3).collect()
    assert [(r.rank, r.chatkeywords) for r in top] == [(1, ""), (2, "down"), (3, "The")]


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    words = ["hot"] * 30000 + ["warm"] * 1500 + ["mild"] * 600 + ["cool"] * 300
    words += [rng.choice(vocabulary) for _ in range(60000)]
    rng.shuffle(words)
    tokens = spark.createDataFrame([(1, w) for w in words], "id int, text string").repartition(8)
    exact = Counter(words)
    n = len(words)
    got = {r.chatkeywords: r.approx_occurance for r in chat.approx_heavy_hitters(tokens).collect()}
    for word, count in exact.items():
        if count >= 0.01 * n:
            assert word in got
        if count < 0.005 * n:
            assert word not in got
    for word, estimate in got.items():
        assert abs(estimate - exact[word]) <= 0.005 * n


def test_daily_customers_within_tolerance(spark):
    rows = []
    for day in range(3):
        for cid in range(50 + day * 700):
            rows.append((cid, dt.datetime(2026, 6, 1 + day, 23, 59, tzinfo=dt.timezone.utc)))
    turns = spark.createDataFrame(rows, "id int, ts timestamp")
    got = {r.day: r.approx_customers for r in chat.approx_daily_customers(turns).collect()}
    for day in range(3):
        exact = 50 + day * 700
        assert abs(got[dt.date(2026, 6, 1 + day)] - exact) <= 0.05 * exact
