"""Chat keyword streams.

:func:`start_keyword_stream` runs each micro-batch through the batch transforms inside
``foreachBatch``: it rereads the stop-word list, appends kept tokens to a catalog table and
writes the batch's keyword counts and rejects, every output partitioned by ``batch_id`` and
replaced as a whole, also by nothing. A replayed batch therefore replaces its own outputs, and the
checkpoint makes a restart resume where the last committed batch ended.

A topic may deliver a record again in a later batch. Each batch notes the offset ranges it has
read, and records in a range of an earlier batch are skipped. Ranges, not the highest offset: a
record that arrives late and out of order still counts. The ranges are stored by slots of offsets, and
a batch reads only the slots of its own records, so its time doesn't depend on how many came before.

Running totals are the totals of the batch before plus the batch's own counts, so what is kept
grows with the keywords and not with the records. Totals of older batches are removed again by the
run that wrote them. :func:`start_hourly_counts` keeps hourly counts
in checkpointed streaming state; the micro-batch job can also write per-batch hourly counts, which
sum to the same totals with no state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators import chat
from feedwright.schemas import CHAT_POSITION
from feedwright.session import path_exists, remove_own_folder, subfolders
from feedwright.streaming.storage import newest_batch, write_batch

DEFAULT_TRIGGER = {"processingTime": "50 seconds"}
OFFSETS_PER_SLOT = 100_000


@dataclass(frozen=True)
class StreamOutputs:
    """Where the micro-batch keyword job writes.

    Optional: ``hourly``, counts per UTC hour and keyword of records that carry a time,
    ``totals``, running totals over all batches (below it ``all``, and ``changed`` with the totals that
    each batch changed), and ``board``, the same with customers and times of
    use for records that carry a time. Offset ranges go next to the checkpoint.
    """

    token_table: str
    counts: str
    rejects: str
    checkpoint: str
    hourly: str | None = None
    totals: str | None = None
    board: str | None = None

    @property
    def positions(self) -> str:
        return f"{self.checkpoint.rstrip('/')}-positions"


def ensure_token_table(spark: SparkSession, table: str) -> None:
    """Create the token table, partitioned by batch and overwritten one batch at a time."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (id INT, text STRING, batch_id BIGINT) "
        "USING parquet PARTITIONED BY (batch_id) OPTIONS ('partitionOverwriteMode' 'dynamic')"
    )


def _has_positions(df: DataFrame) -> bool:
    return all(c in df.columns for c in CHAT_POSITION)


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote under ``path``; ``None`` before the first one."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def _slot() -> Column:
    return F.floor(F.col("kafka_offset") / OFFSETS_PER_SLOT)


def _offset_ranges(records: DataFrame) -> DataFrame:
    """Gap-free offset ranges of each topic partition, as ``first_offset`` and ``last_offset``.

    Ranges also end where a slot of ``OFFSETS_PER_SLOT`` does, so that no task sorts a whole partition.
    """
    log = ["topic", "kafka_partition"]
    order = Window.partitionBy(*log, "slot").orderBy("kafka_offset")
    run = F.col("kafka_offset") - F.row_number().over(order)
    return (
        records.select(*CHAT_POSITION)
        .withColumn("slot", _slot())
        .withColumn("_run", run)
        .groupBy(*log, "slot", "_run")
        .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
        .drop("_run")
    )


def _unseen(records: DataFrame, outputs: StreamOutputs, batch_id: int) -> DataFrame:
    """Records whose position no earlier batch has read."""
    spark = records.sparkSession
    read_before = {int(name.removeprefix("slot=")) for name in subfolders(spark, outputs.positions) if name.startswith("slot=")}
    if not read_before:  # the first batch can hold a whole backlog, which needs no extra pass
        return records
    slots = [r[0] for r in records.select(_slot()).distinct().collect()]
    folders = [f"{outputs.positions}/slot={slot}" for slot in slots if slot in read_before]
    if not folders:
        return records
    seen = spark.read.option("basePath", outputs.positions).parquet(*folders).where(F.col("batch_id") < batch_id)
    ranges = seen.select(
        F.col("slot").alias("_slot"), F.col("topic").alias("_topic"), F.col("kafka_partition").alias("_partition"),
        "first_offset", "last_offset",
    )
    again = (
        (_slot() == F.col("_slot"))
        & F.col("topic").eqNullSafe(F.col("_topic"))
        & F.col("kafka_partition").eqNullSafe(F.col("_partition"))
        & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset"))
    )
    return records.join(ranges, again, "left_anti")


def process_batch(
    batch: DataFrame,
    batch_id: int,
    load_stopwords: Callable[[], DataFrame],
    outputs: StreamOutputs,
) -> None:
    """Handle one micro-batch; every write replaces only this batch's part of the output."""
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    positions = _has_positions(batch)
    timed = "ts" in batch.columns and (outputs.hourly or outputs.board)
    records = chat.distinct_positions(_unseen(batch, outputs, batch_id)) if positions else batch
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    kept = None
    try:
        keep = tuple(CHAT_POSITION) if positions else ()
        write_batch(chat.chat_rejects(records, keep=keep), outputs.rejects, "parquet", batch_id)
        carry = ("ts",) if timed else ()
        turns = chat.customer_turns(chat.parse_chat(records, keep=carry))
        kept = chat.remove_stopwords(chat.explode_tokens(turns, keep=carry), load_stopwords())
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        # After the statement Spark drops its view and uncaches the view's frame, which therefore isn't ``kept`` itself.
        spark.sql(
            f"INSERT OVERWRITE TABLE {outputs.token_table} PARTITION (batch_id = {int(batch_id)}) "
            "SELECT id, text FROM {tokens}",
            tokens=kept.select("id", "text"),
        )
        counts = chat.keyword_counts(kept).select("chatkeywords", "occurance")
        write_batch(counts, outputs.counts, "json", batch_id)
        if timed and outputs.hourly:
            hourly = chat.hourly_keyword_counts(kept).select("window_start", "chatkeywords", "occurance")
            write_batch(hourly, outputs.hourly, "parquet", batch_id)
        if outputs.totals:
            _update_totals(counts, outputs.totals, batch_id)
        if timed and outputs.board:
            _update_board(kept, outputs.board, batch_id)
        if positions:  # last, so that a batch that failed half-way is read in full again
            ranges = _offset_ranges(records).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            writer = ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("slot", "batch_id").parquet(outputs.positions)
    finally:
        if kept is not None:
            kept.unpersist()
        records.unpersist()


def _update_totals(counts: DataFrame, path: str, batch_id: int) -> None:
    """Add this batch's counts to the totals of the batch before, and note which totals changed."""
    spark = counts.sparkSession
    added = counts.withColumn("changed", F.lit(True))
    earlier = newest_batch(spark, f"{path}/all", batch_id)
    if earlier is not None:
        added = added.unionByName(earlier.withColumn("changed", F.lit(False)))
    totals = added.groupBy("chatkeywords").agg(
        F.sum("occurance").cast("bigint").alias("occurance"), F.max("changed").alias("changed")
    )
    write_batch(totals, f"{path}/all", "parquet", batch_id)
    written = spark.read.parquet(f"{path}/all/batch_id={batch_id}")
    write_batch(written.where("changed").drop("changed"), f"{path}/changed", "json", batch_id)


def _update_board(kept: DataFrame, board: str, batch_id: int) -> None:
    """Bring the keyword board up to date: ``rows`` (Parquet), ``totals`` (JSON) and ``users``.

    ``users`` holds each keyword and customer once, in the batch that first saw them together, so
    that a customer who returns in a later batch isn't counted again.
    """
    spark, pair = kept.sparkSession, ["chatkeywords", "id"]
    uses = kept.groupBy(F.col("text").alias("chatkeywords"), "id").agg(
        F.count(F.lit(1)).alias("occurance"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    known = _earlier(spark, f"{board}/users", batch_id)
    if known is None:
        uses = uses.withColumn("customers", F.lit(1))
    else:
        uses = uses.join(known.select(*pair, F.lit(0).alias("known")), pair, "left")
        uses = uses.withColumn("customers", F.coalesce("known", F.lit(1))).drop("known")
    uses = uses.persist(StorageLevel.DISK_ONLY)
    try:
        rows = uses.select("chatkeywords", "occurance", F.col("customers").cast("bigint"), "first_seen", "last_seen")
        earlier = newest_batch(spark, f"{board}/rows", batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier)
        rows = rows.groupBy("chatkeywords").agg(
            F.sum("occurance").alias("occurance"), F.sum("customers").alias("customers"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        )
        write_batch(rows, f"{board}/rows", "parquet", batch_id)
        written = spark.read.parquet(f"{board}/rows/batch_id={batch_id}")
        write_batch(written.select("chatkeywords", "occurance"), f"{board}/totals", "json", batch_id)
        write_batch(uses.where("customers = 1").select(*pair), f"{board}/users", "parquet", batch_id)
    finally:
        uses.unpersist()


def start_keyword_stream(
    spark: SparkSession,
    source: DataFrame,
    load_stopwords: Callable[[], DataFrame],
    outputs: StreamOutputs,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the micro-batch keyword job on a record or line stream.

    ``load_stopwords`` is called once per batch, so an edited list applies from the next batch.
    ``trigger`` defaults to a batch every 50 seconds of processing time; empty batches are skipped.
    """
    ensure_token_table(spark, outputs.token_table)
    growing = [f"{outputs.totals}/all"] if outputs.totals else []
    growing += [f"{outputs.board}/rows", f"{outputs.board}/totals"] if outputs.board else []
    done: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, load_stopwords, outputs)
        done.append(batch_id)
        # A batch that is repeated after a failure needs the totals of the one before it.
        while growing and len(done) > 2:
            old = done.pop(0)
            for path in growing:
                remove_own_folder(spark, f"{path}/batch_id={old}")

    return (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", outputs.checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _kept_tokens(source: DataFrame, stopwords: DataFrame, dedupe: bool, keep=()) -> DataFrame:
    records = source.dropDuplicates(CHAT_POSITION) if dedupe else source
    turns = chat.customer_turns(chat.parse_chat(records, keep=keep))
    return chat.remove_stopwords(chat.explode_tokens(turns, keep=keep), stopwords)


def _start_update_stream(
    counts: DataFrame, path: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, "parquet", batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_hourly_counts(
    source: DataFrame,
    stopwords: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe_positions: bool = False,
) -> StreamingQuery:
    """Keyword counts per UTC hour of record time in checkpointed state. No watermark: a late
    record still counts in the hour of its own time, whatever its delay, so the state keeps one
    entry per hour and keyword. The micro-batch job's ``hourly`` output gives the same counts
    without state."""
    kept = _kept_tokens(source, stopwords, dedupe_positions, keep=("ts",))
    hourly = chat.hourly_keyword_counts(kept)
    return _start_update_stream(hourly, path, checkpoint, trigger)


def batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-batch keyword counts written by :func:`start_keyword_stream`."""
    schema = "chatkeywords string, occurance bigint, batch_id bigint"
    return spark.read.schema(schema).json(path).select("batch_id", "chatkeywords", "occurance")


def keyword_totals_from_batches(spark: SparkSession, path: str) -> DataFrame:
    """Keyword totals over every batch so far: the sum of the per-batch counts."""
    return (
        batch_counts(spark, path)
        .groupBy("chatkeywords")
        .agg(F.sum("occurance").cast("bigint").alias("occurance"))
    )


def hourly_totals_from_batches(spark: SparkSession, path: str) -> DataFrame:
    """Counts per (UTC hour, keyword) over every batch so far: the sum of each batch's own
    hourly counts. No streaming state is kept, so a record of any delay still counts."""
    return (
        spark.read.parquet(path)
        .groupBy("window_start", "chatkeywords")
        .agg(F.sum("occurance").cast("bigint").alias("occurance"))
    )


def running_totals(spark: SparkSession, path: str) -> DataFrame:
    """Keyword totals over all batches so far, as the latest batch wrote them."""
    return newest_batch(spark, f"{path}/all").select("chatkeywords", "occurance")


def issue_board(spark: SparkSession, board: str) -> DataFrame:
    """Each keyword's total, customers and first and last use, as the latest batch wrote them."""
    return newest_batch(spark, f"{board}/rows")


def hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Latest count per (hour, keyword) written by :func:`start_hourly_counts`."""
    return (
        spark.read.parquet(path)
        .groupBy("window_start", "chatkeywords")
        .agg(F.max("occurance").cast("bigint").alias("occurance"))
    )
