"""Queries give the same rows when no dimension may be broadcast and hot keys are salted."""

import pytest

from feedwright.jobs.tables import QUERY_AS_OF
from feedwright.jobs import enrichment
from feedwright.operators import joins, roster
from tests.small_tables import write_tables

NAMES = [
    "plan_line_status",
    "plans_with_state",
    "plans_with_customer",
    "enriched_plans",
    "unmatched_plans",
    "plan_report",
    "chat_tokens_without_stopwords",
    "chat_tokens_flagged",
]


def test_hot_customers_are_counted_before_the_states_are_joined(spark, monkeypatch):
    from feedwright.jobs.tables import table
    from feedwright.operators import enrich, joins

    counted = []

    def spy(df, key, share=None):
        counted.append((key, df._jdf.queryExecution().optimizedPlan().toString()))
        return joins.hot_keys(df, key, share)

    monkeypatch.setattr(enrich, "hot_keys", spy)
    folder = write_tables(spark)
    plans = enrichment._prepared(spark, folder)
    people = table(spark, folder, "roster_lines")
    small = enrich.SmallSides(states=True, customers=False)
    result = enrich.enrich_plans(plans, roster.states_by_arity(people), roster.customers_by_arity(people), QUERY_AS_OF, small=small)
    assert [key for key, _ in counted] == ["custnum"] and "Join" not in counted[0][1]
    assert result.count() == enrichment.enriched_plans(spark, folder).count()
