"""Regional issues, conversations and repeated deliveries on small invented rows."""

import datetime as dt

from feedwright.operators.issues import conversations, issues_by_state, unresolved_issues
from feedwright.plans.loading import load_new_files
from feedwright.session import fresh_path
from feedwright.streaming.chat_stream import StreamOutputs, ensure_token_table, issue_board, process_batch

START = dt.datetime(2026, 6, 1, 23, 50)


def test_customers_count_once_per_state_and_keyword(spark):
    keywords = spark.createDataFrame(
        [(1, "down", 2), (1, "slow", 1), (2, "down", 1), (3, "down", 5), (4, "down", 1)],
        "id int, chatkeywords string, occurance long",
    )
    plans = spark.createDataFrame(
        [("1", "Alpha"), ("1", "Alpha"), ("1", "Beta"), ("2", "Alpha"), ("03", "Alpha"), (None, "Alpha")],
        "custnum string, state string",
    )
    assert sorted(map(tuple, issues_by_state(keywords, plans).collect())) == [
        ("Alpha", "down", 2, 3, 1.0), ("Alpha", "slow", 1, 1, 0.5), ("Beta", "down", 1, 2, 1.0), ("Beta", "slow", 1, 1, 1.0)
    ]


def test_a_full_gap_starts_a_conversation_and_answers_follow_questions(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    rows = [
        ("x", at(45), "a"), ("x", at(20), "c"), ("x", at(0), "a"), ("x", at(20), "c"),  # agent first, then a question
        ("x", at(75), "c"), ("x", at(75), "a"),  # a full gap later, answered at once
        ("y", at(0), "c"), ("y", at(29), "c"), ("z", at(0), "a"),  # never answered, never asked
    ]
    found = conversations(spark.createDataFrame(rows, "chat_key string, ts timestamp, type string"))
    assert sorted(map(tuple, found.collect())) == [
        ("x", at(0), at(45), 2, 2, 1500.0), ("x", at(75), at(75), 1, 1, 0.0),
        ("y", at(0), at(29), 2, 0, None), ("z", at(0), at(0), 0, 1, None),
    ]


def test_a_conversation_raises_a_keyword_once_however_often_it_is_said(spark):
    day = dt.timedelta(days=1)
    talks = [  # the first of x runs over midnight, the second starts at the limit of three days, the third after it
        ("x", START, START + dt.timedelta(minutes=25)), ("x", START + dt.timedelta(minutes=25) + 3 * day, START + 4 * day),
        ("x", START + 8 * day, START + 8 * day), ("y", START, START),
    ]
    said = [
        *[("x", "down", START + dt.timedelta(minutes=m)) for m in (0, 0, 5, 15, 25)], ("x", "down", START + 4 * day),
        ("x", "down", START + 8 * day), ("x", "slow", START), ("y", "down", START), ("y", "down", START), (None, "down", START),
    ]
    found = unresolved_issues(
        spark.createDataFrame(said, "chat_key string, text string, ts timestamp"),
        spark.createDataFrame(talks, "chat_key string, started_at timestamp, ended_at timestamp"),
    )
    # Both tables move once to be joined, then mentions to those by the same customer, then counts to their keyword.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert sorted(map(tuple, found.collect())) == [("down", 4, 1, 0.25), ("slow", 1, 0, 0.0)]


def test_each_file_is_loaded_once(spark):
    fields = "issuerid issuerid2 businessdate statecode sourcename networkname networkurl custnum marketcoverage dentalonlyplan"
    schema = "file_name string, " + ", ".join(f"{name} string" for name in fields.split())
    row = ("1", "2", "2019-10-01", "AA", "S", "N-1", "U", "7", "M", None)
    files = spark.createDataFrame([("in/a.csv", *row), ("in/a.csv", *row), ("in/b.csv", *row)], schema)
    name = "feedwright.deliveries"
    first, second = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    assert load_new_files(files.where("file_name = 'in/a.csv'"), name, first) == 2
    assert load_new_files(files, name, second) == 1
    assert load_new_files(files, name, second) == 0
    held = spark.table(name).select("file_name", "sysdt", "NetworkNameTrimmed").collect()
    assert sorted(map(tuple, held)) == [
        *[("in/a.csv", first.date(), "N 1")] * 2, ("in/b.csv", second.date(), "N 1")
    ]


def test_board_counts_returning_customers_once(spark):
    outputs = StreamOutputs(
        "feedwright.board_tokens", *(fresh_path(spark, name) for name in ("counts", "rejects", "checkpoint")),
        board=fresh_path(spark, "board"),
    )
    ensure_token_table(spark, outputs.token_table)

    def batch(number, *values):
        rows = [("t", 0, offset, START + dt.timedelta(minutes=minute), value) for offset, minute, value in values]
        schema = "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, value string"
        stops = spark.createDataFrame([("is",)], "stopword string")
        process_batch(spark.createDataFrame(rows, schema), number, lambda: stops, outputs)

    def board():
        return sorted(map(tuple, issue_board(spark, outputs.board).collect()))

    batch(0, (0, 5, "1~router down~c"), (1, 6, "2~router~c"))
    for _ in range(2):  # the second time as after a stop
        batch(1, (0, 5, "1~router down~c"), (2, 1, "1~router is down~c"), (3, 9, "3~down~c"))
        first, sixth, last = (START + dt.timedelta(minutes=m) for m in (1, 6, 9))
        assert board() == [("down", 3, 2, first, last), ("router", 3, 2, first, sixth)]
    batch(2, (4, 10, "9~is~c"))
    assert board() == [("down", 3, 2, first, last), ("router", 3, 2, first, sixth)]
