"""Type, prepare, complete and scrub the CSV-read plan feeds, then export them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.plans import as_timestamp
from feedwright.operators import curate
from feedwright.schemas import CURATED_SCHEMA
from feedwright.sinks.writers import (
    append_table,
    overwrite_table,
    read_json_export,
    write_csv,
    write_json,
)


@dataclass(frozen=True)
class CurationOutputs:
    json: str
    csv: str
    prepared_table: str
    curated_table: str
    single_file: bool = False
    compression: str | None = None


@dataclass
class CurationResult:
    curated: DataFrame
    complete_rows: int


def curate_plans(
    spark: SparkSession,
    rows: DataFrame,
    outputs: CurationOutputs,
    as_of: dt.datetime | None = None,
) -> CurationResult:
    """Run the curation job over plan rows read as text.

    Every output of the run carries the same ``as_of`` stamp. The prepared rows replace
    ``prepared_table``; the curated rows overwrite the JSON and ``~``-CSV exports and are
    appended to ``curated_table``. The curated rows are kept on disk across the three writes;
    the returned rows are read back from this run's JSON export.
    """
    return curate_typed_plans(spark, curate.type_plan_rows(rows, keep=()), outputs, as_of)


def curate_typed_plans(
    spark: SparkSession, typed: DataFrame, outputs: CurationOutputs, as_of: dt.datetime | None = None
) -> CurationResult:
    """The curation job over plans that already have the typed schema."""
    prepared = curate.prepare_plans(typed, as_timestamp(as_of))
    overwrite_table(prepared, outputs.prepared_table)
    prepared = spark.table(outputs.prepared_table)
    curated = curate.curate_plans(curate.complete_plans(prepared)).persist(StorageLevel.DISK_ONLY)
    try:
        complete_rows = curated.count()
        files = {"single_file": outputs.single_file, "compression": outputs.compression}
        write_json(curated, outputs.json, **files)
        write_csv(curated, outputs.csv, sep="~", header=True, **files)
        append_table(curated, outputs.curated_table)
    finally:
        curated.unpersist()
    return CurationResult(read_json_export(spark, outputs.json, CURATED_SCHEMA), complete_rows)
