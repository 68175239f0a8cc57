"""The intent model meets its accuracy bounds on labelled and withheld turns."""

from pyspark.sql import functions as F

from feedwright.jobs import chat
from feedwright.jobs.tables import table
from feedwright.operators.intent import holdout_flag
from feedwright.schemas import CHAT_INTENTS


def test_intent_accuracy(spark, sf001):
    predicted = chat.chat_intent_model(spark, sf001)
    turns = chat.customer_chat_turns(spark, sf001)
    assert predicted.count() == turns.count()
    assert {r.intent for r in predicted.select("intent").distinct().collect()} <= set(CHAT_INTENTS)
    labels = table(spark, sf001, "chat_intent_labels").dropDuplicates(["kafka_partition", "kafka_offset"])
    joined = predicted.join(labels.withColumnRenamed("intent", "truth"), ["kafka_partition", "kafka_offset"])
    hit = (F.col("intent") == F.col("truth")).cast("double")
    overall = joined.agg(F.avg(hit)).first()[0]
    withheld = joined.where(holdout_flag(0.2)).agg(F.avg(hit)).first()[0]
    assert overall >= 0.75 and withheld >= 0.70
