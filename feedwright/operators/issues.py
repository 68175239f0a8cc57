"""Customer issues: keywords used together, troubles by state and conversations with agents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import tokenize
from feedwright.operators import chat
from feedwright.operators.joins import join_dimension
from feedwright.schemas import CHAT_POSITION
from feedwright.session import checkpoint_root


def issue_pairs(tokens: DataFrame) -> DataFrame:
    """Keywords that share messages, with how much more often than by chance (``lift``).

    ``tokens`` holds the kept tokens with the position of their message. A token counts once per
    message, and each pair appears once, the smaller keyword by code point first. The keywords of
    one message are paired one after the other, so that a long message needs no more memory than
    its own words.
    """
    checkpoint_root(tokens.sparkSession)
    messages = tokens.groupBy(*CHAT_POSITION).agg(F.sort_array(F.collect_set("text")).alias("words"))
    messages = messages.select("words").checkpoint()
    total = messages.count()
    counts = messages.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    firsts = messages.select("words", F.posexplode("words").alias("at", "keyword_a"))
    later = F.slice("words", F.col("at") + 2, F.size("words"))
    pairs = firsts.select("keyword_a", F.explode(later).alias("keyword_b"))
    pairs = pairs.groupBy("keyword_a", "keyword_b").agg(F.count("keyword_b").alias("messages"))
    for side in ("a", "b"):
        own = counts.select(F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = join_dimension(pairs, own, f"keyword_{side}", f"word_{side}")
    lift = F.col("messages").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("keyword_a", "keyword_b", "messages", lift.alias("lift"))


def issues_by_state(keywords: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers per state and keyword, and their share of the state's chatting customers.

    ``keywords`` has one row per customer ``id`` and keyword; ``plans`` gives ``custnum`` its
    ``state``. The id's decimal text must equal ``custnum``. A customer with plans in several states
    counts in each; customers without a state are left out.
    """
    homes = plans.where("custnum is not null").select("custnum", "state").distinct()
    # One row of each customer is marked, so that summing the marks counts customers.
    own = Window.partitionBy("id").orderBy("chatkeywords")
    marked = keywords.withColumn("mark", (F.row_number().over(own) == 1).cast("int"))
    located = marked.join(homes, F.col("id").cast("string") == F.col("custnum"))
    issues = located.groupBy("state", "chatkeywords").agg(
        F.count("id").alias("customers"), F.sum("occurance").alias("occurance"), F.sum("mark").alias("marks")
    )
    chatting = issues.groupBy("state").agg(F.sum("marks").alias("chatting"))
    share = (F.col("customers") / F.col("chatting")).alias("share")
    return issues.join(chatting, "state").select("state", "chatkeywords", "customers", "occurance", share)


def conversation_messages(records: DataFrame) -> DataFrame:
    """Customer and agent messages with a chat key: position, ``ts``, ``chat_key`` and ``type``."""
    return messages_with_text(records).drop("chat")


def messages_with_text(records: DataFrame) -> DataFrame:
    """The messages of :func:`conversation_messages` with their text as ``chat``."""
    parsed = chat.parse_chat(records, keep=(*CHAT_POSITION, "ts", "chat_key"))
    return parsed.where(F.col("type").isin("c", "a") & F.col("chat_key").isNotNull()).drop("id")


def conversations(messages: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Messages of one ``chat_key`` grouped into conversations, with the wait for the first answer.

    ``messages`` holds ``chat_key``, ``ts`` and ``type`` (``'c'`` customer, ``'a'`` agent). A message a
    full ``gap`` or more after the one before starts a new conversation. ``wait_seconds`` runs from
    the first customer message to the first agent message not before it, and is NULL without either.

    Messages within one slot of ``gap`` length always belong together. They are summed up first, so a
    key's windows hold at most one row per slot, however many messages it has.
    """
    length = int(gap / dt.timedelta(microseconds=1))
    at, key = F.unix_micros("ts"), F.col("chat_key")
    timed = messages.select(key, "ts", "type", at.alias("at"), (at - F.pmod(at, F.lit(length))).alias("slot"))
    asked, answered = (F.when(F.col("type") == kind, F.col("at")) for kind in ("c", "a"))
    timed = timed.withColumn("asked", F.min(asked).over(Window.partitionBy("chat_key", "slot")))
    slots = timed.groupBy("chat_key", "slot").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_if(F.col("type") == "c").alias("customer_turns"), F.count_if(F.col("type") == "a").alias("agent_turns"),
        F.min("asked").alias("asked"), F.min(answered).alias("answered"),
        F.min(F.when(F.col("at") >= F.col("asked"), answered)).alias("answered_after"),
    )
    order = Window.partitionBy("chat_key").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    slots = slots.withColumn("fresh", F.coalesce(pause >= length, F.lit(True)).cast("int"))
    slots = slots.withColumn("talk", F.sum("fresh").over(order))
    slots = slots.withColumn("question", F.min("asked").over(Window.partitionBy("chat_key", "talk")))
    answer = F.when(F.col("asked") == F.col("question"), F.col("answered_after")).when(
        F.col("answered") >= F.col("question"), F.col("answered")
    )
    return slots.groupBy("chat_key", "talk").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("customer_turns").alias("customer_turns"), F.sum("agent_turns").alias("agent_turns"),
        ((F.min(answer) - F.min("question")) / 1e6).alias("wait_seconds"),
    ).drop("talk")


def rising_issues(tokens: DataFrame, hours: int = 24, least: int = 3, factor: int = 4) -> DataFrame:
    """Hours in which far more customers than usual mention a keyword.

    ``tokens`` holds the kept tokens as ``text`` with ``id`` and ``ts``. ``usual`` is the mean number of the
    keyword's customers in the ``hours`` before. An hour stands out with at least ``least`` customers that
    exceed ``usual`` by more than ``factor`` times its square root, the spread of a steady issue. The first
    ``hours`` of the data have no full past and are not judged.
    """
    hour = 3_600_000_000
    at = F.floor(F.unix_micros("ts") / hour)
    hourly = tokens.groupBy(at.alias("hour"), F.col("text").alias("chatkeywords")).agg(F.count_distinct("id").alias("customers"))
    past = Window.partitionBy("chatkeywords").orderBy("hour").rangeBetween(-hours, -1)
    judged = hourly.withColumn("past", F.coalesce(F.sum("customers").over(past), F.lit(0)))
    first = tokens.agg(F.min(at)).scalar()
    # In whole numbers, so that an exact tie is none by rounding.
    excess = F.col("customers") * hours - F.col("past")
    rises = (excess > 0) & (excess * excess > factor * factor * hours * F.col("past"))
    return judged.where((F.col("customers") >= least) & rises & (F.col("hour") >= first + hours)).select(
        F.timestamp_micros(F.col("hour") * hour).alias("window_start"), "chatkeywords", "customers", (F.col("past") / hours).alias("usual")
    )


def support_load(talks: DataFrame) -> DataFrame:
    """Conversations that run in each UTC hour, and how many at most at one moment of it.

    ``talks`` has ``started_at`` and ``ended_at``, both of which belong to the conversation. Each is cut at
    full hours, so every hour is counted on its own.
    """
    hour = 3_600_000_000
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    hours = F.explode(F.sequence(F.floor(start / hour), F.floor(end / hour)))
    running = talks.select(start.alias("start"), end.alias("end"), hours.alias("hour"))
    # At one and the same moment starts count before ends.
    events = F.array(
        F.struct(F.greatest("start", F.col("hour") * hour).alias("at"), F.lit(-1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(1).alias("change"))
    )
    moments = running.select("hour", F.inline(events)).groupBy("hour", "at", "change").agg(F.count("at").alias("n"))
    order = Window.partitionBy("hour").orderBy("at", "change")
    level = moments.withColumn("level", F.sum(-F.col("change") * F.col("n")).over(order))
    starts = F.when(F.col("change") == -1, F.col("n"))
    return level.groupBy("hour").agg(F.sum(starts).alias("conversations"), F.max("level").alias("peak")).select(
        F.timestamp_micros(F.col("hour") * hour).alias("window_start"), "conversations", "peak"
    )


def _in_conversations(rows: DataFrame, talks: DataFrame) -> DataFrame:
    """Rows with ``chat_key`` and ``ts``, each with the start and end of its conversation."""
    spanned = F.explode(F.sequence(chat.utc_day("started_at"), chat.utc_day("ended_at")))
    dated = talks.select(F.col("chat_key").alias("_key"), "started_at", "ended_at", spanned.alias("_day"))
    within = (F.col("chat_key") == F.col("_key")) & (chat.utc_day("ts") == F.col("_day")) & F.col("ts").between(F.col("started_at"), F.col("ended_at"))
    return rows.join(dated, within).drop("_key", "_day")


def standard_replies(messages: DataFrame, talks: DataFrame, stopwords: DataFrame) -> DataFrame:
    """The replies that agents give to each customer keyword, numbered from the most frequent.

    ``messages`` are those of :func:`messages_with_text`. A customer message is answered by the first agent
    message of its conversation that isn't earlier; of several at that moment, by the first in the topic.
    ``share`` is the reply's part of all answered messages that hold the keyword.
    """
    own = _in_conversations(messages, talks)
    answer = F.when(F.col("type") == "a", F.struct(*CHAT_POSITION, "chat"))
    talk = ["chat_key", "started_at"]
    at_once = own.withColumn("answer", F.min(answer).over(Window.partitionBy(*talk, "ts")))
    # Backwards in time, the last answer seen is the next one given.
    later = Window.partitionBy(*talk).orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = at_once.withColumn("reply", F.last("answer", ignorenulls=True).over(later)["chat"]).where("type = 'c' and reply is not null")
    words = answered.select("reply", F.explode(F.array_distinct(tokenize("chat"))).alias("text"))
    counted = chat.remove_stopwords(words, stopwords).groupBy(F.col("text").alias("chatkeywords"), "reply").agg(F.count("reply").alias("messages"))
    keyword = Window.partitionBy("chatkeywords")
    place = F.row_number().over(keyword.orderBy(F.desc("messages"), "reply"))
    share = F.col("messages") / F.sum("messages").over(keyword)
    return counted.select("chatkeywords", place.alias("seqno"), "reply", "messages", share.alias("share"))


def unresolved_issues(tokens: DataFrame, talks: DataFrame, days: int = 3) -> DataFrame:
    """How often an issue raised in one conversation is raised again in a later one within ``days`` days.

    ``tokens`` holds the kept tokens as ``text`` with ``chat_key`` and ``ts``; ``talks`` are the conversations they
    come from. Tokens find their conversation among those of the same customer and day. A conversation counts once
    for a keyword, however often it holds it: only the last mention is followed by another conversation or by none.
    """
    said = tokens.where("chat_key is not null").select("chat_key", "text", "ts")
    located = _in_conversations(said, talks).select("chat_key", "text", "started_at", "ended_at")
    again = F.lead("started_at").over(Window.partitionBy("chat_key", "text").orderBy("started_at"))
    raised = located.withColumn("again", again).where("again is null or again > started_at")
    back = F.coalesce(F.col("again") <= F.col("ended_at") + F.lit(dt.timedelta(days=days)), F.lit(False))
    counted = raised.withColumn("back", back).groupBy(F.col("text").alias("chatkeywords")).agg(
        F.count("text").alias("conversations"), F.count_if("back").alias("returns")
    )
    return counted.withColumn("share", F.col("returns") / F.col("conversations"))
