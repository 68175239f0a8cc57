"""Sketch-based estimates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from feedwright.functions.text import parse_decimal
from feedwright.jobs import enrichment


def test_distinct_customers_by_state(spark, sf001):
    approx = {r.state: r.approx_customers for r in enrichment.approx_distinct_customers_by_state(spark, sf001).collect()}
    exact = {r.state: r.n for r in enrichment.enriched_plans(spark, sf001).groupBy("state").agg(
        F.countDistinct("custnum").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        if n < 100:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_age_quantiles_by_state(spark, sf001):
    got = {r.state: (r.age_p50, r.age_p90) for r in enrichment.approx_age_quantiles_by_state(spark, sf001).collect()}
    ages = enrichment.enriched_plans(spark, sf001).select("state", parse_decimal("age").alias("a")).where("a IS NOT NULL")
    lists = {}
    for r in ages.collect():
        lists.setdefault(r.state, []).append(r.a)
    assert got.keys() == lists.keys()
    for state, values in lists.items():
        values.sort()
        n = len(values)
        for estimate, p in zip(got[state], (0.5, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)
