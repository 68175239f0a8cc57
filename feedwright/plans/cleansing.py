"""Cleanse both raw plan feeds, merge, deduplicate, split by date and audit."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import cleanse, reconcile
from feedwright.schemas import PLAN_FIELDS
from feedwright.session import require_absent
from feedwright.sinks.writers import delimited_value, write_partitioned, write_text_lines


@dataclass(frozen=True)
class CleanseOutputs:
    """Destinations of one cleansing run; none may exist beforehand.

    ``by_date`` receives one folder per business date, ``business_date=yyyy-MM-dd``. ``records`` is
    for callers that store the deduplicated records; it is checked with the other paths.
    ``compression`` is that of the text files.
    """

    merged: str
    rejects: str
    by_date: str
    dates: tuple[dt.date, ...] = reconcile.DEFAULT_SPLIT_DATES
    records: str | None = None
    compression: str | None = None

    @classmethod
    def under(
        cls, root: str, dates=reconcile.DEFAULT_SPLIT_DATES, compression: str | None = None
    ) -> CleanseOutputs:
        root = root.rstrip("/")
        return cls(
            f"{root}/merged", f"{root}/rejects", f"{root}/by_date", tuple(dates), f"{root}/records", compression
        )

    def paths(self) -> list[str]:
        return [p for p in (self.merged, self.rejects, self.by_date, self.records) if p]

    def date_path(self, date: dt.date) -> str:
        return f"{self.by_date}/business_date={date.isoformat()}"


@dataclass
class CleanseResult:
    records: DataFrame
    audit: DataFrame
    reconciliation: DataFrame
    duplicates: DataFrame
    cached: DataFrame = field(repr=False)

    def close(self) -> None:
        """Release the copy of the records that Spark keeps on the executors' disks."""
        self.cached.unpersist()


def cleanse_and_merge(
    spark: SparkSession,
    lines: DataFrame,
    outputs: CleanseOutputs,
    header: str | DataFrame | None = None,
) -> CleanseResult:
    """Run the whole cleansing job over raw plan lines of both feeds.

    ``header`` is that of :func:`feedwright.operators.cleanse.classify_lines`.

    Writes the merged ok records as text before deduplication, the rejects by feed and reason,
    and each business date's deduplicated records as text in its own folder. Returns the
    deduplicated records under the typed plan schema, with the audit, the count check and the
    duplicate count. Lines are classified once and kept on disk for every output; the merged
    counts are observed while the merged records are written, so they cost no extra pass.
    The deduplicated records stay cached on disk for the returned frame until ``close()``. The count
    check sets the records that the audit kept in each feed against those written as merged.
    """
    require_absent(spark, *outputs.paths())
    classified = _needed_parts(cleanse.classify_lines(lines, header)).persist(StorageLevel.DISK_ONLY)
    try:
        merged = cleanse.merged_records(classified)
        observed = Observation("merged")
        counted = merged.observe(
            observed,
            F.count(F.lit(1)).alias("merged_rows"),
        )
        write_text_lines(counted, PLAN_FIELDS, outputs.merged, compression=outputs.compression)
        write_partitioned(cleanse.rejects(classified), outputs.rejects, ["feed", "reason"])
        deduped = reconcile.dedup_records(merged).persist(StorageLevel.DISK_ONLY)
        write_days(reconcile.split_by_date(deduped, outputs.dates), outputs.by_date, outputs.compression)
        audit = reconcile.cleanse_audit(classified)
        audit = spark.createDataFrame(audit.collect(), audit.schema)
        kept = {row["feed"]: row["kept"] for row in audit.collect()}
        feed1_rows, feed2_rows = kept.get(1, 0), kept.get(2, 0)
        merged_rows = observed.get["merged_rows"]
        distinct_rows = deduped.count()
        check = spark.createDataFrame(
            [(feed1_rows, feed2_rows, merged_rows, feed1_rows + feed2_rows == merged_rows)],
            "feed1_rows bigint, feed2_rows bigint, merged_rows bigint, matches boolean",
        )
        duplicates = spark.createDataFrame(
            [(merged_rows, distinct_rows, merged_rows - distinct_rows)],
            "merged_rows bigint, distinct_rows bigint, duplicate_rows bigint",
        )
        return CleanseResult(reconcile.type_records(deduped), audit, check, duplicates, deduped)
    finally:
        classified.unpersist()


def _needed_parts(classified: DataFrame) -> DataFrame:
    """Keep the fields of ok lines and the raw value of rejected ones, never a line twice."""
    status = F.col("status")
    return classified.withColumns(
        {
            "value": F.when(status.isin(cleanse.REJECT_REASONS), F.col("value")),
            "fields": F.when(status == "ok", F.col("fields")),
        }
    )


def write_days(days: DataFrame, path: str, compression: str | None = None) -> None:
    """Each business date's records as comma-delimited text in its own folder, in one job."""
    lines = days.select(
        delimited_value(PLAN_FIELDS).alias("value"), F.col("BusinessDate").alias("business_date")
    )
    writer = lines.write.mode("errorifexists").partitionBy("business_date")
    writer.text(path, compression=compression, lineSep="\n")
