"""Live conversations equal the batch result, on messages made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feedwright.operators.issues import conversation_messages, conversations
from feedwright.session import fresh_path, subfolders
from feedwright.streaming.conversations import process_messages, start_conversation_stream, stored_conversations
from feedwright.sources.streams import CHAT_RECORD_SCHEMA, stream_table

START = dt.datetime(2026, 6, 1, 22, tzinfo=dt.timezone.utc)
GAP = dt.timedelta(minutes=30)


def record(offset, minutes, key="a", kind="c"):
    return ("t", 0, offset, START + dt.timedelta(minutes=minutes), key, f"1~x~{kind}")


def expected(spark, records):
    df = spark.createDataFrame(sorted(set(records), key=str), CHAT_RECORD_SCHEMA)
    messages = conversation_messages(df)
    latest = messages.agg(F.max("ts")).first()[0]
    found = conversations(messages).withColumn("closed", F.col("ended_at") <= F.lit(latest - GAP))
    return sorted(map(tuple, found.collect()), key=str)


def stored(spark, path):
    return sorted(map(tuple, stored_conversations(spark, path).collect()), key=str)


def test_late_and_repeated_messages_correct_stored_conversations(spark):
    path = fresh_path(spark, "talks")
    batches = [
        [record(0, 0), record(1, 5, kind="a"), record(2, 60), record(3, 61, "b")],
        [record(4, 200), record(1, 5, kind="a"), record(5, 201, None), record(6, 202, kind="x")],
        [record(7, 30), record(8, 59, kind="a")],  # two hours late: joins the first two conversations
        [record(9, -3000, "b"), record(10, 4), record(4, 200)],
    ]
    for i in (0, 1, 1, 2, 2, 3):  # some batches run twice, as after a crash
        process_messages(spark.createDataFrame(batches[i], CHAT_RECORD_SCHEMA), i, path)
        assert stored(spark, path) == expected(spark, sum(batches[: i + 1], []))
    closings = spark.read.parquet(f"{path}/closings").where("chat_key = 'a'")
    minutes = lambda t: round((t.astimezone(dt.timezone.utc) - START).total_seconds() / 60)
    seen = sorted((r["batch_id"], minutes(r["started_at"]), minutes(r["ended_at"]), r["gone"]) for r in closings.collect())
    assert seen == [(0, 0, 5, False), (1, 60, 60, False), (2, 0, 60, False), (2, 60, 60, True), (3, 0, 60, False)]


def test_random_streams_equal_the_batch_result(spark):
    rng = random.Random(8)
    records = [record(i, rng.randrange(0, 4000) + rng.random(), rng.choice("aab"), rng.choice("cca")) for i in range(240)]
    path, batch_id = fresh_path(spark, "random-talks"), 0
    for start in range(0, 240, 60):
        part = records[start : start + 60] + rng.sample(records[: start + 60], 5)
        process_messages(spark.createDataFrame(part, CHAT_RECORD_SCHEMA), batch_id, path)
        batch_id += 1
    assert stored(spark, path) == expected(spark, records)


def test_stream_resumes_and_removes_old_marks(spark):
    folder, path, checkpoint = (fresh_path(spark, name) for name in ("talk-files", "talk-out", "talk-ckpt"))
    records = [record(i, 13 * i, kind="ca"[i % 2]) for i in range(40)]
    for part in range(2):
        df = spark.createDataFrame(records[part * 20 : part * 20 + 25], CHAT_RECORD_SCHEMA)
        df.repartition(2, "kafka_offset").write.mode("append").parquet(folder)
        source = stream_table(spark, folder, max_files_per_trigger=1)
        start_conversation_stream(source, path, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert stored(spark, path) == expected(spark, records)
    assert len(subfolders(spark, f"{path}/marks")) <= 4
