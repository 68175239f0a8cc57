"""Cleansing statuses, audit and merge laws on hand-written plan lines (made up for the test)."""

from pyspark.sql import functions as F

from feedwright.operators import cleanse, reconcile
from feedwright.schemas import PLAN_HEADER

GOOD = "101,7,2019-10-01,AA,SRC,North - 2X (basic),https://a.example/x,1,Individual,No"
LINES = [
    (PLAN_HEADER, "header"),
    (GOOD, "ok"),
    ("102,8,2019-10-02,BB,SRC,South_Net,www.b.example,2,,", "ok"),
    ("", "blank"),
    ("   ", "blank"),
    ("103,9,2019-10-01,AA,SRC,Short,http://c.example,3", "bad_arity"),
    ('104,9,2019-10-01,AA,SRC,"East, West",http://d.example,3,Individual,No', "bad_arity"),
    (",,,,,,,3,Individual,Yes", "blank_key"),
    ("105,9,2019-10-03,ZZ,SRC,Other,HTTP://e.example,x,Individual,No", "bad_int"),
    (GOOD, "ok"),
    (PLAN_HEADER, "header"),
]


def lines_frame(spark, rows, file_name="landing/feed1/a.csv", feed=1):
    data = [(file_name, i + 1, feed, value) for i, (value, _) in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, feed int, value string")


def test_statuses_first_match_wins(spark):
    got = cleanse.classify_lines(lines_frame(spark, LINES)).orderBy("line_no").collect()
    assert [r.status for r in got] == [s for _, s in LINES]


def test_audit_counts_every_line(spark):
    audit = reconcile.cleanse_audit(cleanse.classify_lines(lines_frame(spark, LINES))).first()
    assert (audit.lines_in, audit.kept, audit.removed) == (11, 3, 8)
    assert (audit.header, audit.blank, audit.bad_arity, audit.bad_int, audit.blank_key) == (2, 2, 2, 1, 1)


def test_one_duplicate_and_dedup_is_idempotent(spark):
    merged = cleanse.merged_records(cleanse.classify_lines(lines_frame(spark, LINES)))
    counts = reconcile.count_duplicates(merged).first()
    assert (counts.merged_rows, counts.distinct_rows, counts.duplicate_rows) == (3, 2, 1)
    once = reconcile.dedup_records(merged)
    assert sorted(once.collect()) == sorted(reconcile.dedup_records(once).collect())


def test_header_is_the_first_line_of_each_file(spark):
    bom_header = "﻿" + PLAN_HEADER
    rows = [(bom_header, "header"), (GOOD, "ok"), (PLAN_HEADER, "bad_int"), (bom_header, "header")]
    got = cleanse.classify_lines(lines_frame(spark, rows, "landing/feed2/b.csv", 2))
    assert [r.status for r in got.orderBy("line_no").collect()] == [s for _, s in rows]


def test_custnum_binds_after_trimming(spark):
    rows = [("1,2,2019-10-01,AA,S,N,U, 42 ,M,D", "ok"), ("1,2,2019-10-01,AA,S,N,U,42,M,D", "ok"),
            ("1,2,2019-10-01,AA,S,N,U,3000000000,M,D", "bad_int"),
            ("1,2,2019-10-01,AA,S,N,U,,M,D", "bad_int")]
    classified = cleanse.classify_lines(lines_frame(spark, rows), header=PLAN_HEADER)
    assert [r.status for r in classified.orderBy("line_no").collect()] == [s for _, s in rows]
    merged = cleanse.merged_records(classified)
    assert reconcile.dedup_records(merged).count() == 1
    assert [r.custnum for r in merged.collect()] == [42, 42]


def test_one_blank_id_stays(spark):
    rows = [(",7,2019-10-01,AA,S,N,U,1,M,D", "ok"), ("7, ,2019-10-01,AA,S,N,U,1,M,D", "ok"),
            (" ,\t,2019-10-01,AA,S,N,U,1,M,D", "blank_key")]
    classified = cleanse.classify_lines(lines_frame(spark, rows), header=PLAN_HEADER)
    assert [r.status for r in classified.orderBy("line_no").collect()] == [s for _, s in rows]


def test_rejects_keep_the_raw_value(spark):
    raw = '104,9,2019-10-01,AA,"x, y",\tN,U,3,M,D\r'
    rejects = cleanse.rejects(cleanse.classify_lines(lines_frame(spark, [(PLAN_HEADER, ""), (raw, "")])))
    assert [(r.value, r.reason) for r in rejects.collect()] == [(raw, "bad_arity")]


def test_split_by_date_matches_exact_text_only(spark):
    rows = [(f"1,2,{d},AA,S,N,U,1,M,D", "ok") for d in ["2019-10-01", "2019-10-1", "10/02/2019", "2019-10-02", " 2019-10-01"]]
    merged = cleanse.merged_records(cleanse.classify_lines(lines_frame(spark, rows), header=PLAN_HEADER))
    split = reconcile.split_by_date(reconcile.dedup_records(merged))
    assert sorted(r.BusinessDate for r in split.collect()) == ["2019-10-01", "2019-10-02"]
    assert split.where(F.col("split_date").isNull()).count() == 0


def test_merge_persist_and_repartition_keep_every_row(spark):
    from pyspark import StorageLevel

    one = cleanse.merged_records(cleanse.classify_lines(lines_frame(spark, LINES)))
    two = cleanse.merged_records(cleanse.classify_lines(lines_frame(spark, LINES, "landing/feed2/b.csv", 2)))
    merged = reconcile.persist_merged(reconcile.merge_feeds(one, two))
    assert merged.storageLevel == StorageLevel.DISK_ONLY
    spread = reconcile.repartition_rows(merged, 8)
    assert spread.rdd.getNumPartitions() == 8
    assert sorted(spread.collect()) == sorted(one.collect() + two.collect())
    merged.unpersist()
