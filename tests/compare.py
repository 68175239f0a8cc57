"""Bag comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["plan_lines", "plan_rows", "roster_lines", "chat_records", "chat_intent_labels", "stopword_lines"]


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_bag(sdf, folder: str, sql: str) -> None:
    columns, right = duckdb_result(folder, sql)
    assert columns == sdf.columns, (sdf.columns, columns)
    a, b = bag(tuple(r) for r in sdf.collect()), bag(right)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; "
            f"only in DuckDB: {only_duck}"
        )
