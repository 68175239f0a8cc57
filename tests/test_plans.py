"""Physical plans: no Python in the hot path, pruned scans, broadcast word list."""

from feedwright.jobs import chat, cleansing, enrichment


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_plans(spark, sf001):
    for df in [
        cleansing.plan_line_status(spark, sf001),
        enrichment.plan_report(spark, sf001),
        enrichment.enriched_plans_sql(spark, sf001),
        chat.chat_tokens_without_stopwords(spark, sf001),
    ]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(enrichment.plan_report(spark, sf001))
    assert "ReadSchema: struct<statecode:string,networkurl:string,custnum:string>" in text


def test_word_list_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(chat.chat_tokens_without_stopwords(spark, sf001))
