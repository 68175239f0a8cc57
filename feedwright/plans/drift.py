"""Judge landed plan files by stored summaries, so that each file is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.drift import file_drift, summarise_files
from feedwright.operators.joins import join_dimension
from feedwright.schemas import PLAN_FIELDS
from feedwright.session import subfolders

SUMMARY_SCHEMA = "column_name string, value string, at bigint, before bigint, row_count bigint, file_name string"


def judge_files(rows: DataFrame, summaries: str, threshold: float = 0.2) -> DataFrame:
    """Add the summaries of new files to those stored under ``summaries`` and compare all files.

    ``rows`` are plan rows read as text, with their ``file_name``. Files summarised before aren't read
    again. Each file's summary is a partition, so repeating a failed run changes nothing.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(SUMMARY_SCHEMA)
    if subfolders(spark, summaries):
        known = stored.parquet(summaries).select(F.col("file_name").alias("_known")).distinct()
        rows = join_dimension(rows, known, "file_name", "_known", "left_anti")
    columns = [name.lower() for name in PLAN_FIELDS]
    fresh = summarise_files(rows.select("file_name", *columns), columns)
    writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name")
    writer.parquet(summaries)
    return file_drift(stored.parquet(summaries), threshold)
