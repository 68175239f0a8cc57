"""The whole plan chain in one job: from landed text files to the ranked report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.plans import DEFAULT_PROTOCOL_FALLBACK, as_timestamp
from feedwright.plans.cleansing import CleanseOutputs, cleanse_and_merge
from feedwright.plans.curation import CurationOutputs, curate_typed_plans
from feedwright.plans.reporting import ReportOutputs, report_prepared_plans
from feedwright.session import require_absent
from feedwright.sinks.writers import write_json
from feedwright.sources import files


@dataclass(frozen=True)
class LandedOutputs:
    """Destinations: everything but the two catalog tables goes under ``root``, which must not exist.

    Below it lie ``cleanse`` (merged records, rejects and records by date), ``audit``, ``curated_json``,
    ``curated_csv`` and ``enriched``. The plans are written as text four times over, several times the
    size of the input, so these files are compressed; ``compression="none"`` leaves them plain.
    """

    root: str
    prepared_table: str
    curated_table: str
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict, repr=False)
    compression: str = "gzip"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


@dataclass
class LandedResult:
    audit: DataFrame
    reconciliation: DataFrame
    complete_rows: int
    report: DataFrame


def landed_plan_report(
    spark: SparkSession,
    feeds: dict[int, list[str]],
    roster: str | list[str],
    outputs: LandedOutputs,
    as_of: dt.datetime | None = None,
    fallback: str = DEFAULT_PROTOCOL_FALLBACK,
) -> LandedResult:
    """Cleanse, merge, curate, enrich and rank the plans of landed text files.

    ``feeds`` gives the paths of each feed's plan files, each of which starts with a header of its own.
    ``roster`` names the mixed files of customers and states. A record that repeats within or across
    feeds counts once, so it doesn't matter how a feed's lines are spread over files.
    """
    require_absent(spark, outputs.root)
    as_of = as_timestamp(as_of)
    lines = files.scan_plan_lines(spark, feeds)
    headers = files.first_lines(spark, [path for paths in feeds.values() for path in paths])
    # Finding them takes a pass over all lines; they are measured first and then joined.
    headers = headers.persist(StorageLevel.DISK_ONLY)
    try:
        cleansing = CleanseOutputs.under(outputs.path("cleanse"), compression=outputs.compression)
        cleansed = cleanse_and_merge(spark, lines, cleansing, headers)
    finally:
        headers.unpersist()
    try:
        write_json(cleansed.audit, outputs.path("audit"))
        curation = CurationOutputs(
            outputs.path("curated_json"),
            outputs.path("curated_csv"),
            outputs.prepared_table,
            outputs.curated_table,
            compression=outputs.compression,
        )
        curated = curate_typed_plans(spark, cleansed.records, curation, as_of)
    finally:
        cleansed.close()
    exports = ReportOutputs(outputs.path("enriched"), outputs.jdbc_url, outputs.jdbc_table, outputs.jdbc_properties)
    prepared, people = spark.table(outputs.prepared_table), files.scan_lines(spark, roster)
    result = report_prepared_plans(spark, prepared, people, exports, as_of, fallback)
    return LandedResult(cleansed.audit, cleansed.reconciliation, curated.complete_rows, result.report)
