"""Streams equal the batch analysis, across restarts and replayed batches."""

import dataclasses

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedwright.operators import chat
from feedwright.session import fresh_path, subfolders
from feedwright.sources.streams import decode_kafka, stream_files, stream_table
from feedwright.streaming import chat_stream

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The stored records split into four Parquet files by partition, in a fresh folder."""
    folder = fresh_path(spark, "landed")
    table = pq.read_table(f"{sf0001}/chat_records.parquet")
    import os

    os.makedirs(folder)
    parts = sorted(set(table.column("kafka_partition").to_pylist()))
    groups = [parts[i::4] for i in range(4)]
    paths = []
    for i, group in enumerate(groups):
        mask = [p in group for p in table.column("kafka_partition").to_pylist()]
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return folder, paths


def batch_counts(spark, sf0001):
    records = chat.distinct_positions(spark.read.parquet(f"{sf0001}/chat_records.parquet"))
    stop = spark.read.parquet(f"{sf0001}/stopword_lines.parquet").select(F.col("value").alias("stopword"))
    turns = chat.customer_turns(chat.parse_chat(records, keep=()))
    return chat.keyword_counts(chat.remove_stopwords(chat.explode_tokens(turns), stop))


def outputs(spark):
    return chat_stream.StreamOutputs(
        token_table=f"feedwright_test.tokens_{fresh_path(spark, 'x')[-12:]}",
        counts=fresh_path(spark, "s-counts"),
        rejects=fresh_path(spark, "s-rejects"),
        checkpoint=fresh_path(spark, "s-ckpt"),
    )


def loader(spark, sf0001):
    return lambda: spark.read.parquet(f"{sf0001}/stopword_lines.parquet").select(
        F.col("value").alias("stopword"))


def test_keyword_stream_equals_batch_across_a_restart(spark, sf0001, landed):
    folder, _ = landed
    out = outputs(spark)
    for _ in range(2):
        source = stream_table(spark, folder, max_files_per_trigger=1)
        chat_stream.start_keyword_stream(spark, source, loader(spark, sf0001), out, NOW).awaitTermination()
    counts = chat_stream.batch_counts(spark, out.counts)
    assert counts.select("batch_id").distinct().count() == 4
    totals = chat_stream.keyword_totals_from_batches(spark, out.counts)
    expected = batch_counts(spark, sf0001)
    assert sorted(totals.collect()) == sorted(expected.collect())
    tokens = spark.table(out.token_table)
    assert tokens.count() == expected.agg(F.sum("occurance")).first()[0]


def test_replayed_batch_replaces_its_own_outputs(spark, sf0001, landed):
    _, paths = landed
    out = outputs(spark)
    chat_stream.ensure_token_table(spark, out.token_table)
    batch = spark.read.parquet(paths[0])
    for _ in range(2):
        chat_stream.process_batch(batch, 0, loader(spark, sf0001), out)
    chat_stream.process_batch(spark.read.parquet(paths[1]), 1, loader(spark, sf0001), out)
    first = chat_stream.batch_counts(spark, out.counts).where("batch_id = 0")
    single = chat.keyword_counts(
        chat.remove_stopwords(
            chat.explode_tokens(chat.customer_turns(chat.parse_chat(chat.distinct_positions(batch), keep=()))),
            loader(spark, sf0001)(),
        )
    )
    assert sorted((r.chatkeywords, r.occurance) for r in first.collect()) == sorted(map(tuple, single.collect()))
    per_batch = spark.table(out.token_table).groupBy("batch_id").count().collect()
    assert {r.batch_id for r in per_batch} == {0, 1}
    assert spark.table(out.token_table).where("batch_id = 0").count() == single.agg(F.sum("occurance")).first()[0]


def with_totals(spark):
    return dataclasses.replace(outputs(spark), totals=fresh_path(spark, "s-totals"))


def test_running_totals_and_hourly_counts_equal_batch(spark, sf0001, landed):
    folder, _ = landed
    stop = loader(spark, sf0001)()
    out = with_totals(spark)
    for _ in range(2):
        source = stream_table(spark, folder, max_files_per_trigger=1)
        chat_stream.start_keyword_stream(spark, source, loader(spark, sf0001), out, NOW).awaitTermination()
    totals = chat_stream.running_totals(spark, out.totals)
    assert sorted(totals.collect()) == sorted(batch_counts(spark, sf0001).collect())
    hpath = fresh_path(spark, "s-hourly")
    source = stream_table(spark, folder, max_files_per_trigger=2)
    chat_stream.start_hourly_counts(source, stop, hpath, fresh_path(spark, "s-hckpt"), NOW, True).awaitTermination()
    hourly = chat_stream.hourly_totals(spark, hpath)
    summed = hourly.groupBy("chatkeywords").agg(F.sum("occurance").alias("occurance"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, batch_counts(spark, sf0001).collect()))


def test_file_stream_counts_every_line(spark, sf0001):
    folder = fresh_path(spark, "lines")
    records = spark.read.parquet(f"{sf0001}/chat_records.parquet").where(F.col("value").isNotNull())
    records.orderBy("kafka_partition", "kafka_offset").select("value").write.option("lineSep", "\n").text(folder)
    out = outputs(spark)
    source = stream_files(spark, folder, max_files_per_trigger=1)
    chat_stream.start_keyword_stream(spark, source, loader(spark, sf0001), out, NOW).awaitTermination()
    totals = chat_stream.keyword_totals_from_batches(spark, out.counts)
    turns = chat.customer_turns(chat.parse_chat(records, keep=()))
    expected = chat.keyword_counts(chat.remove_stopwords(chat.explode_tokens(turns), loader(spark, sf0001)()))
    assert sorted(totals.collect()) == sorted(expected.collect())


def test_kafka_columns_decode_to_record_shape(spark):
    import datetime as dt

    # A Kafka-shaped record made up for the test.
    raw = spark.createDataFrame(
        [(b"cust-1", b"1~hello~c", "support-chat", 0, 5, dt.datetime(2026, 6, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = decode_kafka(raw).first()
    assert (row.topic, row.kafka_partition, row.kafka_offset, row.chat_key, row.value) == (
        "support-chat", 0, 5, "cust-1", "1~hello~c")


def test_stop_list_edit_applies_from_the_next_batch(spark, sf0001, landed):
    _, paths = landed
    out = outputs(spark)
    chat_stream.ensure_token_table(spark, out.token_table)
    lists = iter([["the"], ["the", "my"]])

    def load():
        return spark.createDataFrame([(w,) for w in next(lists)], "stopword string")

    chat_stream.process_batch(spark.read.parquet(paths[0]), 0, load, out)
    chat_stream.process_batch(spark.read.parquet(paths[1]), 1, load, out)
    tokens = spark.table(out.token_table)
    assert tokens.where("batch_id = 0 AND text = 'my'").count() > 0
    assert tokens.where("batch_id = 1 AND text = 'my'").count() == 0
    assert tokens.where("text = 'the'").count() == 0


def test_per_batch_hourly_counts_sum_to_the_stateful_ones(spark, sf0001, landed):
    folder, _ = landed
    out = chat_stream.StreamOutputs(
        token_table=f"feedwright_test.tokens_h{fresh_path(spark, 'x')[-10:]}",
        counts=fresh_path(spark, "h-counts"), rejects=fresh_path(spark, "h-rejects"),
        checkpoint=fresh_path(spark, "h-ckpt"), hourly=fresh_path(spark, "h-hourly"),
    )
    for _ in range(2):
        source = stream_table(spark, folder, max_files_per_trigger=1)
        chat_stream.start_keyword_stream(spark, source, loader(spark, sf0001), out, NOW).awaitTermination()
    stateless = chat_stream.hourly_totals_from_batches(spark, out.hourly)
    records = chat.distinct_positions(spark.read.parquet(f"{sf0001}/chat_records.parquet"))
    stop = loader(spark, sf0001)()
    turns = chat.customer_turns(chat.parse_chat(records, keep=("ts",)))
    expected = chat.hourly_keyword_counts(chat.remove_stopwords(chat.explode_tokens(turns, keep=("ts",)), stop))
    assert sorted(map(tuple, stateless.collect())) == sorted(map(tuple, expected.collect()))


# Invented chat records: topic, partition, offset, time, key, value.
SCHEMA = "topic string, kafka_partition int, kafka_offset long, ts timestamp, chat_key string, value string"


def chats(spark, *records):
    return spark.createDataFrame([("t", p, o, None, None, v) for p, o, v in records], SCHEMA)


def test_records_delivered_again_in_a_later_batch_count_once(spark):
    out = with_totals(spark)
    chat_stream.ensure_token_table(spark, out.token_table)
    stop = lambda: spark.createDataFrame([("the",)], "stopword string")
    batches = [
        chats(spark, (0, 1, "1~down~c"), (0, 2, "1~slow~c"), (0, 5, "1~bill~c")),
        chats(spark, (0, 2, "1~slow~c"), (0, 3, "1~late~c"), (1, 2, "2~slow~c"), (0, 6, "x")),
        chats(spark, (0, 5, "1~bill~c"), (0, 6, "x"), (0, 7, "1~the down~c")),
    ]
    for i in (0, 1, 1, 2):  # the second batch runs twice, as after a crash
        chat_stream.process_batch(batches[i], i, stop, out)
    wanted = {"down": 2, "slow": 2, "bill": 1, "late": 1}
    assert dict(chat_stream.keyword_totals_from_batches(spark, out.counts).collect()) == wanted
    assert dict(chat_stream.running_totals(spark, out.totals).collect()) == wanted
    assert spark.table(out.token_table).count() == 6
    assert spark.read.parquet(out.rejects).count() == 1


def test_a_replay_that_keeps_nothing_leaves_no_old_rows(spark):
    out = outputs(spark)
    chat_stream.ensure_token_table(spark, out.token_table)
    batch = chats(spark, (0, 1, "1~down~c"))
    for word in ("the", "down"):
        chat_stream.process_batch(batch, 0, lambda: spark.createDataFrame([(word,)], "stopword string"), out)
    assert spark.table(out.token_table).count() == 0
    assert chat_stream.batch_counts(spark, out.counts).count() == 0


def test_the_tokens_of_a_batch_stay_cached_for_all_its_outputs(spark, monkeypatch):
    cached = {}
    for name in ("keyword_counts", "hourly_keyword_counts"):
        def counted(tokens, name=name, count=getattr(chat, name)):
            cached[name] = tokens.storageLevel.useDisk
            return count(tokens)

        monkeypatch.setattr(chat, name, counted)
    out = dataclasses.replace(outputs(spark), hourly=fresh_path(spark, "s-hourly"))
    chat_stream.ensure_token_table(spark, out.token_table)
    batch = chats(spark, (0, 1, "1~down~c"), (0, 2, "1~the down~c"), (0, 3, None))
    chat_stream.process_batch(batch, 0, lambda: spark.createDataFrame([("the",)], "stopword string"), out)
    assert cached == {"keyword_counts": True, "hourly_keyword_counts": True}
    assert sorted(map(tuple, spark.table(out.token_table).select("id", "text").collect())) == [(1, "down"), (1, "down")]


def test_offset_ranges_end_at_slot_borders(spark):
    edge = chat_stream.OFFSETS_PER_SLOT
    offsets = [5, 6, 8, edge - 1, edge, edge + 1]
    records = spark.createDataFrame([("chat", 0, o) for o in offsets], "topic string, kafka_partition int, kafka_offset long")
    ranges = chat_stream._offset_ranges(records).select("first_offset", "last_offset").collect()
    assert sorted(map(tuple, ranges)) == [(5, 6), (8, 8), (edge - 1, edge - 1), (edge, edge + 1)]


def test_a_batch_reads_only_its_own_slots_and_old_totals_go(spark, monkeypatch):
    monkeypatch.setattr(chat_stream, "OFFSETS_PER_SLOT", 10)
    out = with_totals(spark)
    chat_stream.ensure_token_table(spark, out.token_table)
    stop = lambda: spark.createDataFrame([("the",)], "stopword string")
    for i in range(4):
        chat_stream.process_batch(chats(spark, *((0, o, "1~down~c") for o in range(10 * i, 10 * i + 12))), i, stop, out)
    assert dict(chat_stream.running_totals(spark, out.totals).collect()) == {"down": 42}
    again = chat_stream._unseen(chats(spark, (0, 41, "1~down~c"), (0, 42, "1~down~c")), out, 4)
    assert [r["kafka_offset"] for r in again.collect()] == [42]
    files = {f for f in again.inputFiles() if "positions" in f}
    assert files and all("slot=4" in f for f in files)
    changed = spark.read.json(f"{out.totals}/changed")
    assert sorted(map(tuple, changed.select("batch_id", "occurance").collect())) == [(0, 12), (1, 22), (2, 32), (3, 42)]


def test_a_run_removes_the_totals_it_no_longer_needs(spark, sf0001, landed):
    out = with_totals(spark)
    source = stream_table(spark, landed[0], max_files_per_trigger=1)
    chat_stream.start_keyword_stream(spark, source, loader(spark, sf0001), out, NOW).awaitTermination()
    assert subfolders(spark, f"{out.totals}/all") == ["batch_id=2", "batch_id=3"]
