"""Access to the input tables of the named queries."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Load stamp used by the named queries, so their results are the same on every run.
QUERY_AS_OF = dt.datetime(2026, 6, 8, 12, 0, 0, tzinfo=dt.timezone.utc)

SQL_DIR = Path(__file__).with_name("sql")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
