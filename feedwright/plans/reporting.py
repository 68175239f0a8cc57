"""Enrich plans with states and customers, export them and publish the ranked report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.plans import DEFAULT_PROTOCOL_FALLBACK, as_timestamp
from feedwright.operators import curate, enrich, report, roster
from feedwright.sinks.writers import write_jdbc, write_parquet


@dataclass(frozen=True)
class ReportOutputs:
    """``single_file`` funnels all enriched rows through one task, for consumers that need it."""

    enriched_parquet: str
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict, repr=False)
    single_file: bool = False


@dataclass
class ReportResult:
    enriched: DataFrame
    report: DataFrame


def plan_report(
    spark: SparkSession,
    plan_rows: DataFrame,
    roster_lines: DataFrame,
    outputs: ReportOutputs,
    as_of: dt.datetime | None = None,
    fallback: str = DEFAULT_PROTOCOL_FALLBACK,
    use_sql: bool = True,
) -> ReportResult:
    """Run the reporting job.

    Plans are enriched through SQL over registered views (``use_sql``) or the DataFrame API;
    both give the same rows. The enriched rows are written as Parquet; the report is
    computed from what was written, so the joins run once, and it replaces ``jdbc_table`` when a
    connection is given.
    """
    as_of = as_timestamp(as_of)
    prepared = curate.prepare_plans(curate.type_plan_rows(plan_rows, keep=()), as_of)
    return report_prepared_plans(spark, prepared, roster_lines, outputs, as_of, fallback, use_sql)


def report_prepared_plans(
    spark: SparkSession,
    prepared: DataFrame,
    roster_lines: DataFrame,
    outputs: ReportOutputs,
    as_of: dt.datetime,
    fallback: str = DEFAULT_PROTOCOL_FALLBACK,
    use_sql: bool = True,
) -> ReportResult:
    """The reporting job over plans that are already typed and prepared."""
    states = roster.states_by_arity(roster_lines)
    customers = roster.customers_by_arity(roster_lines)
    small = enrich.small_sides(roster_lines)
    if use_sql:
        enriched = enrich.enrich_plans_sql(spark, prepared, states, customers, as_of, fallback, small)
    else:
        enriched = enrich.enrich_plans(prepared, states, customers, as_of, fallback, small)
    write_parquet(enriched, outputs.enriched_parquet, single_file=outputs.single_file)
    enriched = spark.read.parquet(outputs.enriched_parquet)
    ranked = report.rank_within_protocol(report.age_report(enriched))
    if outputs.jdbc_url and outputs.jdbc_table:
        write_jdbc(ranked, outputs.jdbc_url, outputs.jdbc_table, outputs.jdbc_properties)
    return ReportResult(enriched, ranked)
