"""Outputs of micro-batches: a folder for each batch, replaced as a whole when the batch is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.session import path_exists, subfolders


def write_batch(df: DataFrame, path: str, fmt: str, batch_id: int) -> None:
    """Replace the batch's folder as a whole, so that a replay without rows leaves none."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """What the newest batch wrote under ``path``, or the newest one before another."""
    batches = [int(name.removeprefix("batch_id=")) for name in subfolders(spark, path) if name.startswith("batch_id=")]
    for batch_id in sorted(batches, reverse=True):
        folder = f"{path}/batch_id={batch_id}"
        if (before is None or batch_id < before) and path_exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.parquet(folder)
    return None
