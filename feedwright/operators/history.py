"""Which plan a customer held on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.chat import utc_day
from feedwright.operators.joins import join_dimension
from feedwright.schemas import CHAT_POSITION

PLAN_COLUMNS = ["BusinessDate", "IssuerId", "NetworkName", "file_name", "row_no"]


def plan_in_force(turns: DataFrame, plans: DataFrame, days_back: int = 0) -> DataFrame:
    """Attach to each customer turn the plan with the latest business date up to that day.

    ``turns`` holds the position, ``ts`` and ``id``; ``plans`` are typed, with ``file_name`` and ``row_no``, of
    which the last counts among plans of one day. A plan belongs to the customer whose id in decimal
    equals ``custnum``. ``chat_date`` is the UTC day of the turn minus ``days_back`` days.

    Turns and plans are first reduced to one row per customer and day, so the search through a
    customer's history never meets more rows than there are days, however many messages they wrote.
    """
    dated = turns.select(*CHAT_POSITION, "id", F.date_sub(utc_day("ts"), days_back).alias("chat_date"))
    days = dated.select(F.col("id").cast("string").alias("customer"), F.col("chat_date").alias("day")).distinct()
    last = F.max(F.struct("file_name", "row_no", "BusinessDate", "IssuerId", "NetworkName")).alias("plan")
    held = plans.where("custnum is not null and BusinessDate is not null").groupBy(
        F.col("custnum").alias("customer"), F.col("BusinessDate").alias("day")
    ).agg(last)
    known = held.join(days.select("customer").distinct(), "customer", "left_semi")
    events = known.unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("customer").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("plan", F.last("plan", ignorenulls=True).over(so_far)).where("asked and plan is not null")
    answers = found.select(F.concat_ws(" ", "customer", "day").alias("_day"), *(f"plan.{c}" for c in PLAN_COLUMNS))
    keyed = dated.withColumn("_turn", F.concat_ws(" ", "id", "chat_date"))
    joined = join_dimension(keyed, answers, "_turn", "_day", "left")
    return joined.select(*CHAT_POSITION, "id", "chat_date", *PLAN_COLUMNS)
