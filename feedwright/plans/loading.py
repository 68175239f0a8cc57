"""Load newly landed plan files into the curated catalog table, each file once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedwright.functions.plans import as_timestamp
from feedwright.operators import curate
from feedwright.operators.joins import join_dimension
from feedwright.schemas import CURATED_SCHEMA
from feedwright.sinks.writers import create_partitioned_table


def load_new_files(rows: DataFrame, table: str, as_of: dt.datetime | None = None) -> int:
    """Curate the rows of files that ``table`` does not hold yet, add them, and return their number.

    ``rows`` are plan rows read as text, with their ``file_name``. Each file is a partition of the
    table. A partition is replaced as a whole and becomes visible only when the run has written all
    of them, so repeating a failed run gives the same table as one clean run.
    """
    spark = rows.sparkSession
    create_partitioned_table(spark, table, CURATED_SCHEMA, "file_name")
    loaded = spark.table(table).select(F.col("file_name").alias("_loaded")).distinct()
    fresh = join_dimension(rows, loaded, "file_name", "_loaded", "left_anti")
    prepared = curate.prepare_plans(
        curate.type_plan_rows(fresh, keep=("file_name",)), as_timestamp(as_of), keep=("file_name",)
    )
    curated = curate.scrub_column(curate.complete_plans(prepared))
    seen = Observation()
    curated = curated.observe(seen, F.count(F.lit(1)).alias("rows"))
    curated.select(*CURATED_SCHEMA.names, "file_name").write.insertInto(table, overwrite=True)
    return seen.get["rows"]
