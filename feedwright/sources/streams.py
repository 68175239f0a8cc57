"""Streaming sources of chat lines and chat records.

Record streams share one shape: ``topic, kafka_partition, kafka_offset, ts, chat_key, value``.
Line streams have the single column ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import is_file

CHAT_RECORD_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, "
    "chat_key string, value string"
)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP server; the socket source cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of one or more topics, decoded to text, in the record-stream shape.

    ``starting_offsets`` applies only when the checkpoint holds no offsets yet. Needs the
    ``spark-sql-kafka`` connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return decode_kafka(reader.load())


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka's columns as a record stream: key and value decoded as UTF-8 text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("chat_key"),
        F.col("value").cast("string").alias("value"),
    )


def stream_files(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of text files arriving in ``directory``; each file is read once per checkpoint.

    Only a line feed ends a line, so a carriage return inside a message stays in it.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(directory)


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table of stored chat records replayed as a record stream.

    ``path`` may name a folder or a single file. The file source watches folders, so a single
    file is matched through a one-file glob of its name.
    """
    reader = spark.readStream.schema(CHAT_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
