"""Small input tables, made up for tests whose expected rows are written by hand."""

import datetime as dt

from feedwright.schemas import PLAN_HEADER
from feedwright.session import fresh_path

LINES_1 = [PLAN_HEADER, "1,2,2019-10-01,AA,S,N,U,5,M,No", "1,2,2019-10-01,AA,S,N,U,5,M,No", PLAN_HEADER, "",
           "1,2,2019-10-01,AA,S,N,U,06,M,No", "x,2,2019-10-1,,S,N,U,7,M,", ",,,,,,,8,M,Yes", "1,2,3",
           "1,2,2019-10-01,AA,S,N,U,z,M,No"]
LINES_2 = ["﻿" + PLAN_HEADER, "1,2,2019-10-01,AA,S,N,U,5,M,No"]

ROWS = [("AA", "http://x", "7"), ("AA", "https://x", "8"), ("AA", "https://y", "7"), ("BB", None, "7"),
        (None, "http://x", None), ("AA", "http://x", "99"), ("ZZ", "http://x", "8")]
ROSTER = ["AA,Alpha", "BB,Beta", "7,Ann,Lee,30,Cook", "8,Bob,Ray,40,", "7,Ann,Lee,30,Cook"]

DAY_1, DAY_2 = (dt.datetime(2026, 6, d, 23, 30, tzinfo=dt.timezone.utc) for d in (1, 2))
CHATS = [(0, DAY_1, "1~the router down~c"), (0, DAY_1, "1~the router down~c"), (1, DAY_1, "2~router is down down~c"),
         (2, DAY_2, "1~router~c"), (3, DAY_2, None), (4, DAY_2, "3~router~a"), (5, DAY_2, "2~a b c d e~c")]


def write_tables(spark) -> str:
    folder = fresh_path(spark, "small-tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    lines = [("a.csv", i + 1, 1, v) for i, v in enumerate(LINES_1)] + [("b.csv", i + 1, 2, v) for i, v in enumerate(LINES_2)]
    write("plan_lines", lines, "file_name string, line_no bigint, feed int, value string")
    rows = [("r.csv", i + 1, 1, "1", "2", "2019-10-01" if state else "2019-10-1", state, "S", "N", url, customer, "M", "No")
            for i, (state, url, customer) in enumerate(ROWS)]
    texts = "issuerid issuerid2 businessdate statecode sourcename networkname networkurl custnum marketcoverage dentalonlyplan"
    write("plan_rows", rows, "file_name string, row_no bigint, feed int, " + ", ".join(f"{c} string" for c in texts.split()))
    write("roster_lines", [("m.csv", i + 1, v) for i, v in enumerate(ROSTER)], "file_name string, line_no bigint, value string")
    write("chat_records", [("support-chat", 0, offset, ts, None, value) for offset, ts, value in CHATS],
          "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, chat_key string, value string")
    write("stopword_lines", [(1, "the"), (2, "is"), (3, "the")], "line_no bigint, value string")
    return folder
