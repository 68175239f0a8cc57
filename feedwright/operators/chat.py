"""Parsing and keyword analysis of support-chat records.

A record's value is ``id~chat~type``. Trailing ``~`` are removed before the split, so
``'4~down~c~'`` is accepted while ``'5~a~b~c'`` (four fields) and ``'x~down~c'`` (a non-integer
id) are rejected with a reason instead of failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import parse_int32, tokenize
from feedwright.operators.joins import fits_broadcast, join_dimension
from feedwright.session import checkpoint_root
from feedwright.schemas import CHAT_POSITION


def distinct_positions(records: DataFrame, position=tuple(CHAT_POSITION)) -> DataFrame:
    """One record per topic, partition and offset: a replayed copy counts once."""
    return records.dropDuplicates(list(position))


def with_chat_fields(records: DataFrame) -> DataFrame:
    """Records with ``_parts`` (the ``~`` split after stripping trailing ``~``), ``id`` and
    ``reason``, which is NULL for accepted records and otherwise ``null_value``,
    ``bad_arity`` or ``bad_int``."""
    stripped = F.regexp_replace(F.col("value"), "~+\\z", "")
    parts = F.split(stripped, "~", -1)
    with_parts = records.withColumn("_parts", parts).withColumn(
        "id", parse_int32(F.get(F.col("_parts"), 0))
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.size("_parts") != 3, F.lit("bad_arity"))
        .when(F.col("id").isNull(), F.lit("bad_int"))
    )
    return with_parts.withColumn("reason", reason)


def parse_chat(records: DataFrame, keep=tuple(CHAT_POSITION)) -> DataFrame:
    """Accepted records as ``id, chat, type`` with the position columns in ``keep``."""
    fields = with_chat_fields(records)
    return fields.where(F.col("reason").isNull()).select(
        *keep,
        F.col("id"),
        F.get(F.col("_parts"), 1).alias("chat"),
        F.get(F.col("_parts"), 2).alias("type"),
    )


def chat_rejects(records: DataFrame, keep=tuple(CHAT_POSITION)) -> DataFrame:
    """Records that do not parse, with their stored value and the reason."""
    fields = with_chat_fields(records)
    return fields.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def customer_turns(parsed: DataFrame) -> DataFrame:
    """Parsed records whose type is exactly ``'c'``, without the type column."""
    return parsed.where(F.col("type") == "c").drop("type")


def token_arrays(turns: DataFrame) -> DataFrame:
    """Turns with ``chat_tokens``, the message split at every white-space character."""
    return turns.withColumn("chat_tokens", tokenize("chat")).drop("chat")


def explode_tokens(turns: DataFrame, keep: tuple[str, ...] = (), repeats: bool = True) -> DataFrame:
    """One ``id, text`` row per token occurrence, empty tokens included.

    Without ``repeats`` a message gives each of its tokens once, however often it holds it.
    """
    tokens = tokenize("chat") if repeats else F.array_distinct(tokenize("chat"))
    return turns.select(*keep, "id", F.explode(tokens).alias("text"))


def stopword_list(lines: DataFrame) -> DataFrame:
    """The word list as ``stopword``, each line exactly as stored (not trimmed or folded)."""
    return lines.select(F.col("value").alias("stopword"))


def _stop_texts(stopwords: DataFrame) -> DataFrame:
    return (
        stopwords.select(F.col("stopword").alias("_stop"))
        .where(F.col("_stop").isNotNull())
        .distinct()
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokens whose text is not exactly a listed stop word (case and spaces count).

    An anti join on non-NULL, distinct list entries: a NULL in the list matches nothing
    instead of emptying the result as ``NOT IN`` would. The raw list, which bounds its distinct
    entries, decides whether the entries are broadcast.
    """
    small = fits_broadcast(stopwords.select("stopword"))
    return join_dimension(tokens, _stop_texts(stopwords), "text", "_stop", "left_anti", broadcast=small)


def flag_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every token with ``is_stopword``; the unflagged rows equal :func:`remove_stopwords`."""
    matched = _stop_texts(stopwords).withColumn("_hit", F.lit(True))
    small = fits_broadcast(stopwords.select("stopword"))
    joined = join_dimension(tokens, matched, "text", "_stop", "left", broadcast=small)
    return joined.withColumn("is_stopword", F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_stop", "_hit"
    )


def keyword_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per token text as ``chatkeywords, occurance``.

    Counts are partial-aggregated in each task, which also absorbs very frequent words.
    """
    return tokens.groupBy(F.col("text").alias("chatkeywords")).agg(
        F.count("text").alias("occurance")
    )


def keywords_per_customer(tokens: DataFrame) -> DataFrame:
    """Occurrences per (customer id, keyword)."""
    return tokens.groupBy("id", F.col("text").alias("chatkeywords")).agg(
        F.count(F.lit(1)).alias("occurance")
    )


def customers_per_keyword(tokens: DataFrame) -> DataFrame:
    """Distinct customer ids mentioning each keyword, with its occurrences.

    The distinct count first groups by (keyword, id), so a very frequent keyword is spread
    over its customers before the final, pre-aggregated group by keyword.
    """
    return tokens.groupBy(F.col("text").alias("chatkeywords")).agg(
        F.countDistinct("id").alias("customers"), F.count(F.lit(1)).alias("occurance")
    )


def top_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords, ties broken by keyword, numbered by ``rank``.

    ``orderBy`` + ``limit`` runs as a per-task top-k followed by a merge of ``k`` rows per task.
    """
    top = counts.orderBy(F.desc("occurance"), F.asc("chatkeywords")).limit(k)
    order = Window.orderBy(F.desc("occurance"), F.asc("chatkeywords"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "chatkeywords", "occurance"
    )


def hourly_keyword_counts(tokens: DataFrame, ts: str = "ts") -> DataFrame:
    """Kept tokens per UTC hour of their record's time and keyword."""
    return tokens.groupBy(
        F.window(ts, "1 hour").start.alias("window_start"), F.col("text").alias("chatkeywords")
    ).agg(F.count(F.lit(1)).alias("occurance"))


def daily_keyword_counts(tokens: DataFrame, ts: str = "ts") -> DataFrame:
    """Kept tokens per UTC calendar day of their record's time and keyword."""
    return tokens.groupBy(utc_day(ts).alias("day"), F.col("text").alias("chatkeywords")).agg(
        F.count(F.lit(1)).alias("occurance")
    )


def top_keywords_per_day(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent keywords of each day, ties broken by keyword, numbered by
    ``rank``. The rank filter lets Spark keep only ``k`` rows per day in each task before the
    shuffle."""
    order = Window.partitionBy("day").orderBy(F.desc("occurance"), F.asc("chatkeywords"))
    ranked = daily.select(
        "day", F.row_number().over(order).cast("int").alias("rank"), "chatkeywords", "occurance"
    )
    return ranked.where(F.col("rank") <= k)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def approx_daily_customers(turns: DataFrame, ts: str = "ts", lg_k: int = 14) -> DataFrame:
    """Estimated distinct customer ids per UTC day, from a mergeable HLL sketch."""
    return turns.groupBy(utc_day(ts).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id"), lg_k))
        .cast("double")
        .alias("approx_customers")
    )


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over a token column, bounded to ``capacity`` counters.

    Each task emits its surviving counters and, on one extra row with a NULL token, the number
    of tokens it saw. Every counter undercounts its token by at most ``n / (capacity + 1)``.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            tokens = batch["text"]
            seen += len(tokens)
            summary = summary.add(tokens.value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {
                "text": list(summary.index) + [None],
                "mg_count": list(summary.astype("int64").values) + [0],
                "seen": [0] * len(summary) + [seen],
            }
        )

    return summarize


def approx_heavy_hitters(
    tokens: DataFrame, support: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Keywords making up at least ``support`` of all tokens, with approximate counts.

    One pass: each task keeps a Misra-Gries summary of ``ceil(2 / error)`` counters, and only
    those summaries are shuffled and summed. Estimates undercount by at most ``error / 2`` of
    all tokens, so keeping estimates of at least ``support - error / 2`` returns every heavy
    keyword, no keyword below ``support - error``, each within ``error`` of its true count.
    The merged summaries, not the tokens, are checkpointed.
    """
    capacity = math.ceil(2 / error)
    summaries = tokens.select("text").mapInPandas(
        _misra_gries(capacity), "text string, mg_count long, seen long"
    )
    merged = summaries.groupBy("text").agg(
        F.sum("mg_count").alias("mg_count"), F.sum("seen").alias("seen")
    )
    # At most capacity + 1 rows per task: written once to the shared checkpoint folder, so the
    # Python pass is not repeated for the total and the result.
    checkpoint_root(tokens.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.where(F.col("text").isNull()).select(F.coalesce(F.sum("seen"), F.lit(0))).scalar()
    floor = F.lit(support - 1.0 / (capacity + 1)) * total
    return merged.where(F.col("text").isNotNull() & (F.col("mg_count") >= floor)).select(
        F.col("text").alias("chatkeywords"), F.col("mg_count").cast("double").alias("approx_occurance")
    )
