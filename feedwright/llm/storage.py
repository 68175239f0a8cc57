"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedwright.session import checkpoint_root


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later reads start from those files instead of from the inputs, on whatever executor they run.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
