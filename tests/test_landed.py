"""Plans from landed text files, made up for the test: own headers, carriage returns, split files."""

import datetime as dt

from feedwright.operators import cleanse
from feedwright.session import fresh_path
from feedwright.sources import files
from tests.small_tables import ROSTER
from tests.test_sources import write_file

PLAN = "1,2,2019-10-01,AA,S,N,http://x,{},M,No"
AS_OF = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)
HEADERS = ["id,id2,day,state,src,name,url,customer,cover,dental", "a|b|c", "﻿IssuerId,IssuerId2"]


def land(spark):
    """Three plan files of two feeds, each with another header, and a roster."""
    root = fresh_path(spark, "landed-test")
    write_file(f"{root}/one", "a.csv", "\n".join([HEADERS[0], PLAN.format(7), PLAN.format("8\r"), HEADERS[0], PLAN.format("8")]))
    write_file(f"{root}/one", "b.csv", "\n".join([HEADERS[1], PLAN.format(7), "1,2,a\rb,AA,S,N,http://y,7,M,No", HEADERS[0]]) + "\n")
    write_file(f"{root}/two/day=1", "c.csv", HEADERS[2] + "\r\n" + PLAN.format(7) + "\r\n" + HEADERS[2][1:] + "\r\n")
    write_file(f"{root}/roster", "people.txt", "\n".join(ROSTER))
    return root, {1: [f"{root}/one"], 2: [f"{root}/two"]}


def test_each_file_is_compared_with_its_own_first_line(spark):
    root, feeds = land(spark)
    lines = files.scan_plan_lines(spark, feeds)
    heads = files.first_lines(spark, [root])
    assert sorted(r["value"] for r in heads.where("file_name like '%csv'").collect()) == sorted([HEADERS[0], HEADERS[1], HEADERS[2][1:] + "\r"])
    found = cleanse.classify_lines(lines, heads).groupBy("feed", "status").count().collect()
    assert {(r["feed"], r["status"]): r["count"] for r in found} == {
        (1, "header"): 3, (1, "ok"): 5, (1, "bad_int"): 1, (2, "header"): 2, (2, "ok"): 1}


def test_first_lines_of_a_file_that_many_tasks_read(spark):
    folder = fresh_path(spark, "long-files")
    for name in "ab":
        write_file(folder, name, "".join(f"{name} {i} {'x' * (i % 50)}\n" for i in range(4000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert files.scan_lines(spark, folder).rdd.getNumPartitions() > 8
        assert sorted(r["value"] for r in files.first_lines(spark, folder).collect()) == ["a 0 ", "b 0 "]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_the_whole_chain_runs_from_text_files(spark):
    from feedwright.cli import main

    root, feeds = land(spark)
    out = fresh_path(spark, "landed-out")
    main(["landed-report", "--feed1", *feeds[1], "--feed2", *feeds[2], "--roster", f"{root}/roster", "--out", out,
          "--prepared-table", "feedwright_test.landed_prepared", "--curated-table", "feedwright_test.landed_curated"])
    # A trailing carriage return belongs to the last field, so one copy of customer 7's plan differs.
    plans = {(r["custnum"], r["BusinessDate"] is None) for r in spark.table("feedwright_test.landed_prepared").collect()}
    assert plans == {("7", False), ("7", True), ("8", False)}
    enriched = spark.read.parquet(f"{out}/enriched")
    assert sorted(r["profession"] or "" for r in enriched.collect()) == ["", "Cook", "Cook", "Cook"]
    audit = {r["feed"]: (r["lines_in"], r["kept"]) for r in spark.read.json(f"{out}/audit").collect()}
    assert audit == {1: (9, 5), 2: (3, 1)}
    for name in ("cleanse/merged", "cleanse/rejects", "cleanse/by_date", "curated_json", "curated_csv"):
        assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out}/{name}").count() > 0


def test_headers_are_kept_only_while_lines_are_cleansed(spark, monkeypatch):
    from feedwright.plans import landed

    given, cleanse_and_merge = [], landed.cleanse_and_merge

    def cleansed(session, lines, outputs, headers):
        given.append((headers, headers.storageLevel.useDisk))
        return cleanse_and_merge(session, lines, outputs, headers)

    monkeypatch.setattr(landed, "cleanse_and_merge", cleansed)
    root, feeds = land(spark)
    write_file(f"{root}/two", "empty.csv", "")
    outputs = landed.LandedOutputs(fresh_path(spark, "landed-once"), "feedwright_test.prepared_once", "feedwright_test.curated_once")
    result = landed.landed_plan_report(spark, feeds, f"{root}/roster", outputs, AS_OF)
    [(headers, kept)] = given
    assert kept and not headers.storageLevel.useDisk
    assert {r["feed"]: (r["lines_in"], r["kept"]) for r in result.audit.collect()} == {1: (9, 5), 2: (3, 1)}


def test_text_files_are_compressed_unless_asked_otherwise(spark):
    from feedwright.plans.landed import LandedOutputs, landed_plan_report

    root, feeds = land(spark)
    written = {}
    for form, given in {"gzip": {}, "none": {"compression": "none"}}.items():
        out = fresh_path(spark, "landed-files")
        outputs = LandedOutputs(out, f"feedwright_test.prepared_{form}", f"feedwright_test.curated_{form}", **given)
        landed_plan_report(spark, feeds, f"{root}/roster", outputs, AS_OF)
        for name in ("cleanse/merged", "cleanse/by_date", "curated_json", "curated_csv"):
            rows = files.scan_lines(spark, f"{out}/{name}").collect()
            assert rows and {r["file_name"].endswith(".gz") for r in rows} == {form == "gzip"}
            written.setdefault(name, []).append(sorted(r["value"] for r in rows))
    assert all(packed == plain for packed, plain in written.values())
