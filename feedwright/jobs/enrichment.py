"""Queries that enrich plans with the roster's states and customers, and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.plans import DEFAULT_PROTOCOL_FALLBACK
from feedwright.jobs.tables import QUERY_AS_OF, table
from feedwright.operators import curate, enrich, report, roster


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "roster_lines")


def _prepared(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    typed = curate.type_plan_rows(table(spark, folder, "plan_rows"), keep=keep)
    return curate.prepare_plans(typed, QUERY_AS_OF, keep=keep)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    lines = _roster(spark, folder)
    return enrich.enrich_plans(
        _prepared(spark, folder),
        roster.states_by_arity(lines),
        roster.customers_by_arity(lines),
        QUERY_AS_OF,
        DEFAULT_PROTOCOL_FALLBACK,
        small=enrich.small_sides(lines),
    )


def roster_customers_by_arity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct five-field lines of the mixed file, as customers."""
    return roster.customers_by_arity(_roster(spark, folder))


def roster_states_by_arity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct two-field lines of the mixed file, as states."""
    return roster.states_by_arity(_roster(spark, folder))


def read_roster_ragged(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed file read five CSV columns wide."""
    return roster.read_ragged(_roster(spark, folder))


def roster_customers_by_null(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed-file rows with a third column, as customers."""
    return roster.customers_by_null(roster.read_ragged(_roster(spark, folder)))


def roster_states_by_null(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed-file rows without a third column, as states."""
    return roster.states_by_null(roster.read_ragged(_roster(spark, folder)))


def plans_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared plans joined to named states on the state code."""
    lines = _roster(spark, folder)
    states = roster.states_by_arity(lines)
    return enrich.with_state(_prepared(spark, folder), states, broadcast=enrich.small_sides(lines).states)


def plans_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared plans joined to customers on the customer number as text."""
    lines = _roster(spark, folder)
    customers = roster.customers_by_arity(lines)
    return enrich.with_customer(
        _prepared(spark, folder), customers, broadcast=enrich.small_sides(lines).customers
    )


def enriched_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared plans with derived columns, state name, age and profession."""
    return _enriched(spark, folder)


def enriched_plans_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched plans computed by SQL over registered views."""
    lines = _roster(spark, folder)
    return enrich.enrich_plans_sql(
        spark,
        _prepared(spark, folder),
        roster.states_by_arity(lines),
        roster.customers_by_arity(lines),
        QUERY_AS_OF,
        DEFAULT_PROTOCOL_FALLBACK,
        small=enrich.small_sides(lines),
    )


def unmatched_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared plans that lose their state, their customer or both."""
    lines = _roster(spark, folder)
    return enrich.unmatched_plans(
        _prepared(spark, folder, keep=("file_name", "row_no")),
        roster.states_by_arity(lines),
        roster.customers_by_arity(lines),
        small=enrich.small_sides(lines),
    )


def age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average age and plan count by state, protocol and profession."""
    return report.age_report(_enriched(spark, folder))


def plan_report(spark: SparkSession, folder: str) -> DataFrame:
    """The age report ranked within each protocol."""
    return report.rank_within_protocol(report.age_report(_enriched(spark, folder)))


def top_professions_per_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-ranked report groups of each protocol."""
    return report.top_per_protocol(plan_report(spark, folder), 3)


def protocol_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's plans per protocol and their share."""
    return report.protocol_mix(_enriched(spark, folder))


def approx_distinct_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers holding plans in each state."""
    return report.distinct_values(_enriched(spark, folder), "state", "custnum", "approx_customers")


def approx_age_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile age per state."""
    return report.approx_age_quantiles(_enriched(spark, folder))


def age_report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """The age report with all subtotals and the grand total."""
    return report.age_report_subtotals(_enriched(spark, folder))
