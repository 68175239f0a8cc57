"""Batch readers for landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.roster import read_ragged
from feedwright.schemas import PLAN_TEXT_SCHEMA


def _text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the text files at or anywhere below ``paths``; folder names add no columns."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files, as ``file_name, value``.

    Only a line feed ends a line; a carriage return before it belongs to the line. Text files carry no
    line numbers; :func:`first_lines` finds their headers.
    """
    return _text(spark, paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def first_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The first line of each text file, as ``file_name, value``.

    A large file is read by several tasks, of which only the one at the file's start can see its first
    line. That is the first of the file's rows in this task, and a task numbers its rows in order.
    """
    numbered = _text(spark, paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    return numbered.where("block = 0").groupBy("file_name").agg(F.min_by("value", "place").alias("value"))


def scan_plan_lines(spark: SparkSession, feeds: dict[int, list[str]]) -> DataFrame:
    """Text files of raw plan lines, given per feed, in the layout of the landing table.

    ``line_no`` is NULL; give :func:`feedwright.operators.cleanse.classify_lines` the files'
    :func:`first_lines`. Spark drops a byte-order mark at the start of a file, so it hides no header.
    """
    parts = [
        scan_lines(spark, paths).select(
            "file_name",
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(feed).alias("feed"),
            "value",
        )
        for feed, paths in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def scan_plan_csv(spark: SparkSession, paths: str | list[str], escape: str = '"') -> DataFrame:
    """Plan feeds landed as CSV with a header, every field read as text.

    ``escape`` is the character that escapes a quote inside a quoted field; the default
    doubles quotes as in RFC 4180. Type the result with
    :func:`feedwright.operators.curate.type_plan_rows`.
    """
    return spark.read.csv(
        paths, schema=PLAN_TEXT_SCHEMA, header=True, quote='"', escape=escape, mode="PERMISSIVE"
    ).withColumn("file_name", F.col("_metadata.file_path"))


def scan_csv_ragged(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A headerless file read five string columns wide, whatever its first line holds."""
    return read_ragged(scan_lines(spark, paths), keep=("file_name",))


def scan_stopwords(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A word list, one word per line, as the single column ``stopword``."""
    return _text(spark, paths).toDF("stopword")
