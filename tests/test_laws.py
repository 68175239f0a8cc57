"""Queries without a fixed answer, checked against exact computations and their stated laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.jobs import chat, cleansing, curation, streams
from feedwright.jobs.tables import table
from feedwright.plans import cleansing as cleanse_job
from feedwright.plans import curation as curate_job
from feedwright.session import fresh_path, path_exists


def test_heavy_hitters_on_stored_chats(spark, sf001):
    exact = {r.chatkeywords: r.occurance for r in chat.chat_keyword_counts(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r.chatkeywords: r.approx_occurance for r in chat.approx_keyword_heavy_hitters(spark, sf001).collect()}
    assert {w for w, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[w] >= 0.005 * n and abs(est - exact[w]) <= 0.005 * n for w, est in got.items())


def test_daily_customers_on_stored_chats(spark, sf001):
    got = {r.day: r.approx_customers for r in chat.approx_daily_chat_customers(spark, sf001).collect()}
    turns = chat.customer_chat_turns(spark, sf001).join(
        table(spark, sf001, "chat_records").select("topic", "kafka_partition", "kafka_offset", "ts").distinct(),
        ["topic", "kafka_partition", "kafka_offset"],
    )
    exact = {r.day: r.n for r in turns.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_batch_counts_sum_to_batch_analysis(spark, sf0001):
    per_batch = streams.stream_batch_keyword_counts(spark, sf0001)
    assert per_batch.where("occurance < 1").count() == 0
    assert per_batch.groupBy("batch_id", "chatkeywords").count().where("count > 1").count() == 0
    summed = per_batch.groupBy("chatkeywords").agg(F.sum("occurance").alias("occurance"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, chat.chat_keyword_counts(spark, sf0001).collect()))


def test_preview_is_a_bounded_subset(spark, sf0001):
    preview = curation.preview_plans(spark, sf0001).collect()
    curated = Counter(map(tuple, curation.curate_plans(spark, sf0001).collect()))
    assert len(preview) == min(5, sum(curated.values()))
    assert not Counter(map(tuple, preview)) - curated


def test_load_stamp_is_one_value_per_run(spark, sf0001):
    stamped = curation.load_time_stamp(spark, sf0001)
    assert stamped.select("load_date", "load_ts").distinct().count() == 1
    assert stamped.count() == table(spark, sf0001, "plan_rows").count()


def test_cleanse_job_refuses_existing_outputs(spark, sf0001):
    outputs = cleanse_job.CleanseOutputs.under(fresh_path(spark, "cleanse-twice"))
    lines = table(spark, sf0001, "plan_lines")
    result = cleanse_job.cleanse_and_merge(spark, lines, outputs)
    assert result.records.count() == cleansing.dedup_plan_records(spark, sf0001).count()
    assert result.reconciliation.first().matches
    with pytest.raises(FileExistsError):
        cleanse_job.cleanse_and_merge(spark, lines, outputs)


def test_curation_job_stamps_every_output_alike(spark, sf0001):
    outputs = curate_job.CurationOutputs(
        json=fresh_path(spark, "c-json"), csv=fresh_path(spark, "c-csv"),
        prepared_table="feedwright_test.prepared_job", curated_table="feedwright_test.curated_job",
    )
    result = curate_job.curate_plans(spark, table(spark, sf0001, "plan_rows"), outputs)
    assert result.complete_rows == curation.complete_plans(spark, sf0001).count()
    stamps = (
        spark.table(outputs.prepared_table).select("systs")
        .union(spark.table(outputs.curated_table).select("systs"))
        .union(spark.read.json(outputs.json).select(F.col("systs").cast("timestamp")))
        .distinct()
    )
    assert stamps.count() == 1


def test_merged_output_is_written_before_dedup_and_dates_after(spark, sf0001):
    outputs = cleanse_job.CleanseOutputs.under(fresh_path(spark, "cleanse-order"))
    result = cleanse_job.cleanse_and_merge(spark, table(spark, sf0001, "plan_lines"), outputs)
    counts = result.duplicates.first()
    merged_lines = spark.read.option("lineSep", "\n").text(outputs.merged).count()
    assert merged_lines == counts.merged_rows > counts.distinct_rows
    per_date = cleansing.plans_by_business_date(spark, sf0001).groupBy("split_date").count().collect()
    for row in per_date:
        written = spark.read.option("lineSep", "\n").text(outputs.date_path(row.split_date)).count()
        assert written == row["count"]


def test_cleansing_an_empty_feed_and_one_taken_path(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/plan_lines.parquet")
    outputs = cleanse_job.CleanseOutputs.under(fresh_path(spark, "cleanse-empty"))
    result = cleanse_job.cleanse_and_merge(spark, lines.limit(0), outputs)
    assert result.audit.count() == result.records.count() == 0
    assert dict(result.audit.dtypes)["feed"] == "int"
    assert result.reconciliation.first()["matches"]
    result.close()
    taken = cleanse_job.CleanseOutputs.under(fresh_path(spark, "cleanse-taken"))
    lines.limit(1).write.parquet(taken.records)
    with pytest.raises(FileExistsError):
        cleanse_job.cleanse_and_merge(spark, lines, taken)
    assert not path_exists(spark, taken.merged)
