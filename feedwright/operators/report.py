"""Reports over enriched plans: age and plan counts, ranking, protocol mix and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import parse_decimal

REPORT_KEYS = ["state", "protocol", "profession"]


def age_report(enriched: DataFrame) -> DataFrame:
    """Average readable age and plan count per (state, protocol, profession).

    A NULL profession is its own group; ages that do not read as a decimal are ignored.
    """
    return (
        enriched.groupBy(*REPORT_KEYS)
        .agg(
            F.avg(parse_decimal("age")).alias("avg_age"),
            F.count(F.lit(1)).alias("count_state"),
        )
        .select("avg_age", "count_state", *REPORT_KEYS)
    )


def age_report_subtotals(enriched: DataFrame) -> DataFrame:
    """The age report for every subset of state, protocol and profession, down to the grand total.

    ``grouped_by`` names the columns of the subset, which tells a NULL value from a column left out. Rows
    are summed up once, to the finest groups; all subtotals come from these.
    """
    age = parse_decimal("age")
    finest = enriched.groupBy(*REPORT_KEYS).agg(
        F.sum(age).alias("ages"), F.count(age).alias("readable"), F.count(F.lit(1)).alias("plans")
    )
    names = F.array_compact(F.array(*(F.when(F.grouping(k) == 0, k) for k in REPORT_KEYS)))
    totals = finest.cube(*REPORT_KEYS).agg(
        F.array_join(names, ",").alias("grouped_by"),
        F.try_divide(F.sum("ages"), F.sum("readable")).alias("avg_age"),
        F.sum("plans").alias("count_state"),
    )
    return totals.select("grouped_by", *REPORT_KEYS, "avg_age", "count_state")


def rank_within_protocol(report: DataFrame) -> DataFrame:
    """Add ``seqno``: 1, 2, ... per protocol by count descending, then state, then profession
    (NULL last). The order is total, so the numbering is repeatable."""
    order = Window.partitionBy("protocol").orderBy(
        F.desc("count_state"), F.asc_nulls_last("state"), F.asc_nulls_last("profession")
    )
    return report.select(F.row_number().over(order).cast("int").alias("seqno"), *report.columns)


def top_per_protocol(ranked: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked groups of each protocol."""
    return ranked.where(F.col("seqno") <= k)


def protocol_mix(enriched: DataFrame) -> DataFrame:
    """Plans per (state, protocol) and their share of the state's plans.

    One aggregation pass; the state totals are summed over the few aggregated pairs per state.
    """
    per_pair = enriched.groupBy("state", "protocol").agg(F.count(F.lit(1)).alias("plans"))
    state_total = F.sum("plans").over(Window.partitionBy("state"))
    return per_pair.select("state", "protocol", "plans", (F.col("plans") / state_total).alias("share"))


def distinct_values(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Number of distinct ``value`` per ``group``, as a double.

    Exact: values are first grouped by (group, value), which spreads a dominant group over many
    tasks, so only one count per task and group is left to add up.
    """
    return df.groupBy(group).agg(F.count_distinct(F.col(value)).cast("double").alias(name))


def approx_age_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of readable ages per state."""
    ages = enriched.select("state", parse_decimal("age").alias("_age")).where(
        F.col("_age").isNotNull()
    )
    q = F.percentile_approx("_age", [0.5, 0.9], accuracy)
    return ages.groupBy("state").agg(q.alias("_q")).select(
        "state",
        F.col("_q")[0].cast("double").alias("age_p50"),
        F.col("_q")[1].cast("double").alias("age_p90"),
    )
