"""Named queries against rows written by hand for the small tables."""

import datetime as dt
from itertools import combinations

import pytest

from feedwright.jobs import chat, cleansing, curation, enrichment
from tests.small_tables import LINES_1, LINES_2, write_tables

FIRST, SECOND, OCTOBER = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2019, 10, 1)
FIVE = ("1", "2", "2019-10-01", "AA", "S", "N", "U", 5, "M", "No")
BOUND = [
    (*FIVE, "a.csv", 2, 1), (*FIVE, "a.csv", 3, 1), (*FIVE, "b.csv", 2, 2),
    ("1", "2", "2019-10-01", "AA", "S", "N", "U", 6, "M", "No", "a.csv", 6, 1),
    ("x", "2", "2019-10-1", "", "S", "N", "U", 7, "M", "", "a.csv", 7, 1),
]
BLANK_KEY = ("", "", "", "", "", "", "", 8, "M", "Yes", "a.csv", 8, 1)
TYPED = (1, 2, OCTOBER, "AA", "S", "N", "U", "5", "M", "No")

EXPECTED = {
    cleansing.header_free_lines: [
        *(("a.csv", n, 1, LINES_1[n - 1]) for n in (2, 3, 5, 6, 7, 8, 9, 10)), ("b.csv", 2, 2, LINES_2[1])
    ],
    cleansing.wrong_arity_lines: [("a.csv", 9, 1, "1,2,3", 3)],
    cleansing.bind_plan_records: [*BOUND, BLANK_KEY],
    cleansing.drop_blank_issuer_keys: BOUND,
    cleansing.typed_plan_records: [
        (*TYPED, 1), (*TYPED, 1), (*TYPED, 2), (1, 2, OCTOBER, "AA", "S", "N", "U", "6", "M", "No", 1),
        (None, 2, None, None, "S", "N", "U", "7", "M", None, 1),
    ],
    cleansing.reject_reasons_by_file: [
        ("a.csv", 1, "header", 2), ("a.csv", 1, "blank", 1), ("a.csv", 1, "bad_arity", 1), ("a.csv", 1, "bad_int", 1),
        ("a.csv", 1, "blank_key", 1), ("a.csv", 1, "ok", 4), ("b.csv", 2, "header", 1), ("b.csv", 2, "ok", 1),
    ],
    cleansing.feed_overlap: [(*FIVE, 2, 1)],
    cleansing.issuer_plan_counts: [(1, OCTOBER, 2, 2), (None, None, 1, 1)],
    cleansing.issuer_state_changes: [(1, "AA", 2, 0, "gone")],
    cleansing.reconcile_merge: [(4, 1, 5, True)],
    curation.business_year_month: [
        *(("r.csv", n, OCTOBER, 2019, 10) for n in (1, 2, 3, 4, 6, 7)), ("r.csv", 5, None, None, None)
    ],
    enrichment.protocol_mix_by_state: [
        ("Alpha", "http", 1, 1 / 3), ("Alpha", "https", 2, 2 / 3), ("Beta", "noprotocol", 1, 1.0)
    ],
    enrichment.top_professions_per_protocol: [
        (1, 30.0, 1, "Alpha", "http", "Cook"), (1, 30.0, 1, "Alpha", "https", "Cook"),
        (2, 40.0, 1, "Alpha", "https", None), (1, 30.0, 1, "Beta", "noprotocol", "Cook"),
    ],
    enrichment.unmatched_plans: [
        ("r.csv", 5, None, None, "both"), ("r.csv", 6, "AA", "99", "customer"), ("r.csv", 7, "ZZ", "8", "state")
    ],
    chat.keywords_per_customer: [
        (1, "router", 2), (1, "down", 1), (2, "router", 1), (2, "down", 2), *((2, word, 1) for word in "abcde")
    ],
    chat.customers_per_keyword: [("router", 2, 3), ("down", 2, 3), *((word, 1, 1) for word in "abcde")],
    chat.issue_pairs: [("down", "router", 2, 4 / 3), *((a, b, 1, 4.0) for a, b in combinations("abcde", 2))],
    chat.daily_keyword_counts: [
        (FIRST, "router", 2), (FIRST, "down", 3), (SECOND, "router", 1), *((SECOND, word, 1) for word in "abcde")
    ],
    chat.top_keywords_per_day: [
        (FIRST, 1, "down", 3), (FIRST, 2, "router", 2), *((SECOND, i + 1, word, 1) for i, word in enumerate("abcde"))
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_rows(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=repr) == sorted(EXPECTED[query], key=repr)


def test_reconciliation_fails_for_rows_of_no_feed(spark):
    from feedwright.operators.reconcile import reconcile

    merged = spark.createDataFrame([(1,), (2,), (None,)], "feed int")
    assert tuple(reconcile(merged).first()) == (1, 1, 3, False)
