"""SQL and DataFrame enrichment agree, views are dropped, and the report order is total."""

import datetime as dt

from feedwright.jobs import enrichment
from feedwright.operators import reconcile


def test_sql_enrichment_drops_its_views_and_equals_dataframe_form(spark, sf0001):
    sql_rows = enrichment.enriched_plans_sql(spark, sf0001)
    names = {t.name for t in spark.catalog.listTables()}
    assert not names & {"insureview", "statesview", "custview"}
    assert sorted(map(tuple, sql_rows.collect()), key=repr) == sorted(
        map(tuple, enrichment.enriched_plans(spark, sf0001).collect()), key=repr
    )
    assert spark.sql("SELECT remspecialcharudf('a-b')").first()[0] == "a b"


def test_report_ranks_are_a_total_order(spark, sf0001):
    report = enrichment.plan_report(spark, sf0001).collect()
    by_protocol = {}
    for r in report:
        by_protocol.setdefault(r.protocol, []).append(r)
    for rows in by_protocol.values():
        rows.sort(key=lambda r: r.seqno)
        assert [r.seqno for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.count_state, r.state, r.profession is None, r.profession or "") for r in rows]
        assert keys == sorted(keys)


def test_stamps_do_not_depend_on_evaluation(spark, sf0001):
    rows = enrichment.enriched_plans(spark, sf0001).select("sysdt", "systs", "curdt", "curts").distinct()
    assert rows.count() == 1
    row = rows.first()
    assert row.sysdt == row.curdt == dt.date(2026, 6, 8)


def test_count_rows(spark):
    assert reconcile.count_rows(spark.range(17)).first().rows == 17


def test_fallback_label_and_text_keys(spark):
    from feedwright.operators import enrich, roster

    # Plans, states and customers made up for the test.
    prepared = spark.createDataFrame(
        [(1, 2, dt.date(2019, 10, 1), "AA", "S", "N", "ftp://x", "7", "M", "12", dt.date(2026, 6, 8),
          dt.datetime(2026, 6, 8, 12)),
         (1, 2, dt.date(2019, 10, 1), "AA", "S", "N", "https://x", "007", "M", "12", dt.date(2026, 6, 8),
          dt.datetime(2026, 6, 8, 12))],
        "IssuerId int, IssuerId2 int, BusinessDate date, stcd string, srcnm string, NetworkName string, "
        "NetworkURL string, custnum string, MarketCoverage string, issueridcomposite string, sysdt date, "
        "systs timestamp",
    )
    lines = spark.createDataFrame([("AA,Alpha",), ("7,Ann,Lee,30,Cook",)], "value string")
    enriched = enrich.enrich_plans(
        prepared, roster.states_by_arity(lines), roster.customers_by_arity(lines),
        dt.datetime(2026, 6, 8, 12, tzinfo=dt.timezone.utc), fallback="none")
    rows = enriched.collect()
    assert [(r.custnum, r.protocol, r.state) for r in rows] == [("7", "none", "Alpha")]
