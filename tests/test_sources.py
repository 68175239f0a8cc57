"""Readers of landed files and stream sources (files made up for the test)."""

import os

from pyspark.sql import functions as F

from feedwright.operators import cleanse, curate
from feedwright.schemas import PLAN_HEADER
from feedwright.session import fresh_path
from feedwright.sources import files, streams


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_plan_csv_reads_quoted_fields_and_types_them(spark):
    folder = fresh_path(spark, "csv-in")
    write_file(folder, "insure1.csv", PLAN_HEADER + "\n"
               + '101, 7 ,2019-10-01,AA,SRC,"East, West",http://d.example,3,Individual,No\n'
               + '21O89,7,2019-10-1,AA,SRC,"say ""hi""",http://d.example,4,Individual,\n')
    typed = curate.type_plan_rows(files.scan_plan_csv(spark, folder), keep=())
    rows = sorted(typed.collect(), key=lambda r: r.custnum)
    assert (rows[0].IssuerId, rows[0].IssuerId2, rows[0].NetworkName) == (101, 7, "East, West")
    assert (rows[1].IssuerId, rows[1].BusinessDate, rows[1].NetworkName, rows[1].DentalOnlyPlan) == (
        None, None, 'say "hi"', None)


def test_text_lines_cleanse_against_a_header_value(spark):
    folder = fresh_path(spark, "lines-in")
    write_file(folder, "insure2.csv", PLAN_HEADER + "\n\n1,2,2019-10-01,AA,S,N,U,5,M,D\n" + PLAN_HEADER + "\n")
    lines = files.scan_lines(spark, folder).withColumn("feed", F.lit(2))
    statuses = sorted(r.status for r in cleanse.classify_lines(lines, header=PLAN_HEADER).collect())
    assert statuses == ["blank", "header", "header", "ok"]


def test_ragged_csv_and_stopwords(spark):
    folder = fresh_path(spark, "roster-in")
    write_file(folder, "members.csv", "AA,Alpha\n1,Ada,Lane,30,Cook\n")
    rows = files.scan_csv_ragged(spark, folder).orderBy("_c0").collect()
    assert [(r._c0, r._c2, r._c4) for r in rows] == [("1", "Lane", "Cook"), ("AA", None, None)]
    words = fresh_path(spark, "words-in")
    write_file(words, "stopwords", "the\nis\n\nThe \n")
    assert sorted(r.stopword for r in files.scan_stopwords(spark, words).collect()) == ["", "The ", "is", "the"]


def test_stream_sources_are_built_lazily(spark, sf0001):
    socket = streams.stream_socket(spark, "localhost", 9)
    assert socket.isStreaming and socket.columns == ["value"]
    table = streams.stream_table(spark, f"{sf0001}/chat_records.parquet")
    assert table.isStreaming and table.columns[:3] == ["topic", "kafka_partition", "kafka_offset"]
    watched = fresh_path(spark, "watched")
    os.makedirs(watched)
    lines = streams.stream_files(spark, watched)
    assert lines.isStreaming
