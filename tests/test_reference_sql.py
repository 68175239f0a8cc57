"""Every query that has a reference statement returns the same bag of rows as DuckDB."""

import pytest

from feedwright.jobs import chat, cleansing, curation, enrichment, exports, streams
from feedwright.jobs.tables import reference_sql, reference_sql_names
from tests.compare import assert_same_bag

MODULES = [cleansing, curation, enrichment, chat, exports, streams]
ALIASES = {
    "url_protocol": curation.url_protocol_labels,
    "curate_plans": exports.curate_plans_job,
    "plan_report": exports.plan_report_job,
    "chat_keywords_batch": exports.chat_keywords_batch,
}


def query_function(name):
    if name in ALIASES:
        return ALIASES[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same_bag(query_function(name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same_bag(query_function(name)(spark, odd), odd, reference_sql(name))
