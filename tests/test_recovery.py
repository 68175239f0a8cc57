"""Lines won back, support load and returning issues, on rows made up for the test."""

import datetime as dt

from feedwright.operators import cleanse, issues

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_lines_with_commas_in_quotes_are_won_back(spark):
    rest = "http://x,5,M,No"
    values = {
        f'1,2,d,AA,S,"East, West",{rest}': "East, West",
        f'1,2,d,AA,S,"say ""a, b""",{rest}': 'say "a, b"',
        f'1,2,d,AA,S,"{"long, " * 3000}",{rest}': "long, " * 3000,
        f'"1",2,d,"A,A",S,a"b,{rest}': 'a"b',
        f'1,2,d,AA,S,"open, {rest}': None,  # the quote never ends
        f'1,2,d,AA,S,"a, b"c,{rest}': None,  # something follows the quote
        f'1,2,d,AA,S,"a, b",x,{rest}': None,  # eleven fields
        '1,2,d,AA,S,"a, b",http://x,five,M,No': None,
        f'" ",,d,AA,S,"a, b",{rest}': None,
        "": None,
    }
    rows = [("f", i, 1, v, "bad_arity") for i, v in enumerate(values)] + [("f", 99, 1, f'1,2,d,AA,S,N,{rest}', "bad_int")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, feed int, value string, reason string")
    records, remaining = cleanse.recover_lines(df)
    names = list(values.values())
    assert {r["line_no"]: r["NetworkName"] for r in records.collect()} == {i: n for i, n in enumerate(names) if n}
    assert sorted(r["line_no"] for r in remaining.collect()) == [i for i, n in enumerate(names) if not n] + [99]


def test_load_counts_touching_conversations_together(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    talks = spark.createDataFrame([(at(a), at(b)) for a, b in [(0, 10), (10, 20), (15, 130), (60, 60), (59, 60)]], "started_at timestamp, ended_at timestamp")
    found = [(r["conversations"], r["peak"]) for r in issues.support_load(talks).orderBy("window_start").collect()]
    assert found == [(4, 2), (3, 3), (1, 1)]
