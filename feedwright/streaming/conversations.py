"""Support conversations followed live.

A message belongs to a conversation of its customer unless a full gap lies between them. Messages may
arrive late by any delay, so a conversation is never final: a late message can lengthen a stored one,
start one of its own or join two. Each micro-batch therefore looks up the stored conversations within
a gap of its messages and computes just these anew.

Messages and conversations are stored by the UTC days they touch. A batch reads only the days of its
own messages and of the conversations they change, so its time doesn't grow with the stream. Below the
destination lie ``messages``, ``rows`` (every version of every conversation), ``marks`` (the latest
message time so far) and ``closings``: for each batch, the conversations that closed or that changed
after they had closed. A row marked ``gone`` there takes back an earlier one that became part of
another conversation.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators import chat
from feedwright.operators.issues import conversation_messages, conversations
from feedwright.schemas import CHAT_POSITION
from feedwright.session import remove_own_folder, subfolders
from feedwright.streaming.chat_stream import DEFAULT_TRIGGER
from feedwright.streaming.storage import newest_batch, write_batch

DEFAULT_GAP = dt.timedelta(minutes=30)
KEY = ["chat_key", "started_at"]
COLUMNS = [*KEY, "ended_at", "customer_turns", "agent_turns", "wait_seconds"]


def start_conversation_stream(
    source: DataFrame, path: str, checkpoint: str, gap: dt.timedelta = DEFAULT_GAP, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the conversations of a record stream and keep them stored under ``path``."""
    done: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_messages(batch, batch_id, path, gap)
        done.append(batch_id)
        while len(done) > 2:  # a repeated batch needs the mark of the one before it
            remove_own_folder(batch.sparkSession, f"{path}/marks/batch_id={done.pop(0)}")

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def process_messages(batch: DataFrame, batch_id: int, path: str, gap: dt.timedelta = DEFAULT_GAP) -> None:
    """Bring the stored conversations up to date with one micro-batch.

    Records delivered again change nothing. A batch that is repeated replaces its own rows.
    """
    spark = batch.sparkSession
    messages = conversation_messages(batch).dropDuplicates(CHAT_POSITION).withColumn("day", chat.utc_day("ts"))
    messages = messages.persist(StorageLevel.DISK_ONLY)
    held = [messages]

    def keep(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.DISK_ONLY))
        return held[-1]

    try:
        days = _days(messages.select("day"))
        if not days:
            return
        earlier = _stored(spark, f"{path}/messages", days, batch_id)
        fresh = keep(messages if earlier is None else messages.join(earlier, CHAT_POSITION, "left_anti"))
        _store(fresh, f"{path}/messages", batch_id)
        touched = keep(_touched(fresh, _current(spark, path, _around(days, gap), batch_id), gap))
        older = _stored(spark, f"{path}/messages", _days(touched.select(_spanned().alias("day"))), batch_id)
        changed = fresh
        if older is not None:
            spans = touched.select("chat_key", "started_at", "ended_at")
            inside = (older["chat_key"] == spans["chat_key"]) & older["ts"].between(spans["started_at"], spans["ended_at"])
            changed = fresh.unionByName(older.join(spans, inside, "left_semi").select(fresh.columns))
        updated = conversations(changed, gap).select(*COLUMNS, F.lit(False).alias("gone"))
        replaced = touched.join(updated, KEY, "left_anti").select(*COLUMNS, F.lit(True).alias("gone"))
        rows = keep(updated.unionByName(replaced))
        _store(rows.withColumn("day", _spanned()), f"{path}/rows", batch_id)
        _close(spark, messages, rows, path, batch_id, gap)
    finally:
        for df in held:
            df.unpersist()


def _touched(fresh: DataFrame, stored: DataFrame | None, gap: dt.timedelta) -> DataFrame:
    """Stored conversations less than a gap away from a fresh message.

    Fresh messages are first put together to spans, so a busy customer has few of them.
    """
    spans = conversations(fresh, gap).select(
        F.col("chat_key").alias("_key"), F.col("started_at").alias("_from"), F.col("ended_at").alias("_to")
    )
    if stored is None:
        return spans.limit(0).select(*(F.lit(None).cast(t).alias(c) for c, t in zip(COLUMNS, _TYPES)))
    near = (
        (F.col("chat_key") == F.col("_key"))
        & (F.col("ended_at") > F.col("_from") - F.lit(gap))
        & (F.col("started_at") < F.col("_to") + F.lit(gap))
    )
    return stored.join(spans, near, "left_semi")


_TYPES = ["string", "timestamp", "timestamp", "bigint", "bigint", "double"]


def _close(spark: SparkSession, messages: DataFrame, rows: DataFrame, path: str, batch_id: int, gap: dt.timedelta) -> None:
    """Note the latest message time, and list the conversations that have closed since the last one."""
    before = newest_batch(spark, f"{path}/marks", batch_id)
    last = before.first()["latest"] if before is not None else None
    latest = messages.agg(F.max("ts")).first()[0]
    latest = latest if last is None else max(latest, last)
    closed = rows.where(F.col("ended_at") <= F.lit(latest - gap))
    if last is not None and latest > last:
        between = [(last - gap).date() + dt.timedelta(days=i) for i in range(-1, (latest - last).days + 3)]
        waiting = _current(spark, path, between, batch_id)
        if waiting is not None:
            due = waiting.where(F.col("ended_at").between(F.lit(last - gap), F.lit(latest - gap)) & (F.col("ended_at") > F.lit(last - gap)))
            closed = closed.unionByName(due.join(rows, KEY, "left_anti").withColumn("gone", F.lit(False)))
    write_batch(closed, f"{path}/closings", "parquet", batch_id)
    write_batch(spark.createDataFrame([(latest,)], "latest timestamp"), f"{path}/marks", "parquet", batch_id)


def _spanned() -> Column:
    """All days from the start of a conversation to its end, one row each."""
    return F.explode(F.sequence(chat.utc_day("started_at"), chat.utc_day("ended_at")))


def _days(days: DataFrame) -> list[dt.date]:
    return sorted(r["day"] for r in days.distinct().collect())


def _around(days: list[dt.date], gap: dt.timedelta) -> list[dt.date]:
    """The days and those less than a gap away from them."""
    reach = range(-gap.days - 1, gap.days + 2)
    return sorted({day + dt.timedelta(days=i) for day in days for i in reach})


def _store(df: DataFrame, path: str, batch_id: int) -> None:
    writer = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def _stored(spark: SparkSession, path: str, days: list[dt.date], before: int) -> DataFrame | None:
    """What earlier batches stored for the given days; ``None`` if there is nothing."""
    known = set(subfolders(spark, path))
    folders = [f"{path}/day={day}" for day in days if f"day={day}" in known]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).where(F.col("batch_id") < before)


def _current(spark: SparkSession, path: str, days: list[dt.date], before: int) -> DataFrame | None:
    """The latest version of the conversations that touch the given days."""
    stored = _stored(spark, f"{path}/rows", days, before)
    return None if stored is None else _latest_versions(stored)


def _latest_versions(rows: DataFrame) -> DataFrame:
    rest = F.struct("batch_id", *(c for c in COLUMNS if c not in KEY), "gone")
    latest = rows.groupBy(*KEY).agg(F.max(rest).alias("row"))
    return latest.where("not row.gone").select(*KEY, *(f"row.{c}" for c in COLUMNS if c not in KEY))


def stored_conversations(spark: SparkSession, path: str, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """All conversations so far. One is ``closed`` when messages a full gap later have arrived."""
    rows = spark.read.parquet(f"{path}/rows").where(F.col("day") == chat.utc_day("started_at"))
    latest = newest_batch(spark, f"{path}/marks").first()["latest"]
    return _latest_versions(rows).withColumn("closed", F.col("ended_at") <= F.lit(latest - gap))
