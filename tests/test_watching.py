"""Rising issues, misspelt keywords, plans in force, file drift and subtotals on rows made up for the test."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedwright.operators.drift import file_drift, summarise_files
from feedwright.operators.history import plan_in_force
from feedwright.operators.issues import rising_issues
from feedwright.operators.report import age_report, age_report_subtotals
from feedwright.operators.spelling import keyword_corrections
from feedwright.session import fresh_path

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_a_burst_rises_and_a_common_word_does_not(spark):
    at = lambda hour, minute=0: START + dt.timedelta(hours=hour, minutes=minute)
    rows = [(i, at(h, i), "bill") for h in range(48) for i in range(20)]  # steady
    rows += [(i, at(40, i), "outage") for i in range(5)] + [(1, at(41, i), "again") for i in range(30)]
    rows += [(i, at(3, i), "early") for i in range(9)]  # no full past yet
    # One customer an hour is usual; then 5 and 6: exactly and just over 1 + 4 * sqrt(1).
    rows += [(1, at(h), word) for h in range(30) for word in ("tie", "over")]
    rows += [(i, at(30), "tie") for i in range(5)] + [(i, at(30), "over") for i in range(6)]
    found = rising_issues(spark.createDataFrame(rows, "id int, ts timestamp, text string")).collect()
    assert sorted((r["chatkeywords"], r["customers"], r["usual"]) for r in found) == [("outage", 5, 0.0), ("over", 6, 1.0)]
    assert rising_issues(spark.createDataFrame([], "id int, ts timestamp, text string")).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_a_comparison_of_all_keywords(spark):
    rng = random.Random(2)
    frequent = ["router", "outage", "señal", "tv", "bil", "bill", "installation", "disconnection", "err01", "📺📺📺", "aaaaaa"]
    counts = {w: rng.choice((40, 200, 500)) for w in frequent}
    for _ in range(500):
        word = list(rng.choice(frequent))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", "é"])
        counts.setdefault("".join(word), rng.choice((1, 4, 5, 20)))
    expected = []
    for word, n in counts.items():
        limit = 0 if len(word) < 3 else 1 if len(word) <= 5 else 2
        near = [(edits(word, c), -m, c) for c, m in counts.items() if c != word and m >= 10 * n and not any(map(str.isdigit, c + word))]
        near = [c for c in near if c[0] <= limit]
        if near:
            distance, rare, correction = min(near)
            expected.append((word, n, correction, distance, -rare))
    df = spark.createDataFrame(list(counts.items()), "chatkeywords string, occurance long")
    assert sorted(map(tuple, keyword_corrections(df).collect())) == sorted(expected) and len(expected) > 100


def test_shortened_keywords_are_never_broadcast(spark):
    df = keyword_corrections(spark.createDataFrame([("router", 50), ("ruter", 2)], "chatkeywords string, occurance long"))
    assert [tuple(r) for r in df.collect()] == [("ruter", 2, "router", 1, 50)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_plan_in_force_takes_the_last_plan_up_to_the_day(spark, monkeypatch):
    from feedwright.operators import joins

    day = lambda n: dt.date(2026, 6, n)
    plans = [("7", day(1), "a", 1), ("7", day(1), "a", 2), ("7", day(3), "b", 1), ("007", day(2), "a", 3), ("8", None, "a", 4), (None, day(1), "a", 5)]
    plans = spark.createDataFrame([(*p, 1, "N") for p in plans], "custnum string, BusinessDate date, file_name string, row_no long, IssuerId int, NetworkName string")
    hours = [(7, -24), (7, 0), (7, 47), (7, 48), (7, 500), (8, 5), (9, 5)]
    turns = [("t", 0, i, START + dt.timedelta(hours=h), customer) for i, (customer, h) in enumerate(hours)]
    turns = spark.createDataFrame(turns, "topic string, kafka_partition int, kafka_offset long, ts timestamp, id int")
    wanted = [None, ("a", 2), ("a", 2), ("b", 1), ("b", 1), None, None]
    for most_rows in (1_000_000, 0):  # with the answers broadcast, and with both sides shuffled
        monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", most_rows)
        found = plan_in_force(turns, plans).orderBy("kafka_offset").collect()
        assert [r["file_name"] and (r["file_name"], r["row_no"]) for r in found] == wanted
    assert plan_in_force(turns, plans, days_back=30).where("file_name is not null").count() == 0


def plain_drift(rows, file, column):
    order = lambda v: (v is not None, (v or "").encode())
    own, others = ([order(r[column]) for r in rows if (r[0] == file) == mine] for mine in (True, False))
    return max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in others) / len(others)) for x in set(own + others))


@pytest.mark.parametrize("large", [300, 6000])
def test_drift_is_close_to_a_full_comparison(spark, large):
    rng = random.Random(large)
    rows = [("big", f"{rng.random():.5f}", rng.choice(["x", "y", None])) for _ in range(large)]
    rows += [(f"f{i}", f"{rng.random() ** (1 + i):.5f}", rng.choice(["x", "y", None, ""][: 1 + i])) for i in range(4) for _ in range(60)]
    df = spark.createDataFrame(rows, "file_name string, a string, b string")
    found = {(r["file_name"], r["column_name"]): r for r in file_drift(summarise_files(df, ["a", "b"])).collect()}
    assert len(found) == 10
    for (file, column), r in found.items():
        own = [row["ab".index(column) + 1] for row in rows if row[0] == file]
        assert (r["row_count"], r["null_share"]) == (len(own), own.count(None) / len(own))
        assert abs(r["drift"] - plain_drift(rows, file, "ab".index(column) + 1)) <= 0.02
        assert r["changed"] == (r["drift"] > 0.2)


def test_files_are_judged_from_stored_summaries(spark):
    from feedwright.plans.drift import judge_files
    from feedwright.schemas import PLAN_FIELDS

    def rows(file, state):
        return spark.createDataFrame([(file, *["v"] * 3, state, *["v"] * 6)] * 20, ["file_name", *map(str.lower, PLAN_FIELDS)])

    summaries = fresh_path(spark, "summaries")
    alone = judge_files(rows("a/1.csv", "AA"), summaries).collect()
    assert len(alone) == 10 and all(r["drift"] is None and r["changed"] is None for r in alone)
    judge_files(rows("a/2.csv", "AA"), summaries)
    # Earlier files needn't be delivered again, and a second delivery of one changes nothing.
    found = judge_files(rows("3", "ZZ").union(rows("a/1.csv", "ZZ")), summaries).where("changed").collect()
    assert {(r["file_name"], r["column_name"], r["drift"]) for r in found} == {
        ("3", "statecode", 1.0), ("a/1.csv", "statecode", 0.5), ("a/2.csv", "statecode", 0.5)}


def test_subtotals_equal_their_own_groupings(spark):
    keys = ["state", "protocol", "profession"]
    rows = [(s, p, j, a) for s, p, j, a in product(("A", "B"), ("http", "https"), ("Cook", None), ("30", " 41 ", "n/a"))][:-4]
    df = spark.createDataFrame(rows, "state string, protocol string, profession string, age string")
    found = age_report_subtotals(df)
    for chosen in product((True, False), repeat=3):
        subset = [k for k, taken in zip(keys, chosen) if taken]
        years = F.expr("try_cast(trim(age) as double)")
        wanted = df.groupBy(*subset).agg(F.avg(years), F.count("*")).collect()
        own = found.where(F.col("grouped_by") == ",".join(subset)).select(*subset, "avg_age", "count_state")
        assert sorted(map(str, map(tuple, own.collect()))) == sorted(map(str, map(tuple, wanted)))
    finest = found.where("grouped_by = 'state,protocol,profession'").select(age_report(df).columns)
    assert sorted(map(str, finest.collect())) == sorted(map(str, age_report(df).collect()))
    assert age_report_subtotals(df.limit(0)).collect() == []
