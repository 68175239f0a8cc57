"""Batch queries over stored support-chat records (``chat_records``, ``stopword_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs import enrichment
from feedwright.jobs.tables import table
from feedwright.operators import chat, curate, history, intent, issues, spelling, themes
from feedwright.schemas import CHAT_POSITION


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "chat_records")


def _once(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Replayed copies of a record are equal, so they are dropped after filtering, when only the
    rows and columns that the query needs are left to shuffle."""
    return chat.distinct_positions(records).drop(*(c for c in CHAT_POSITION if c not in keep))


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return chat.stopword_list(table(spark, folder, "stopword_lines"))


def _turns(spark: SparkSession, folder: str, keep=tuple(CHAT_POSITION)) -> DataFrame:
    carried = tuple(dict.fromkeys((*CHAT_POSITION, *keep)))
    return _once(chat.customer_turns(chat.parse_chat(_records(spark, folder), keep=carried)), keep)


def _kept_tokens(spark: SparkSession, folder: str, keep=(), repeats: bool = True) -> DataFrame:
    tokens = chat.explode_tokens(_turns(spark, folder, keep=keep), keep=keep, repeats=repeats)
    return chat.remove_stopwords(tokens, _stopwords(spark, folder))


def parse_chat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted chat records as id, chat and type, one per topic position."""
    return _once(chat.parse_chat(_records(spark, folder)), tuple(CHAT_POSITION))


def chat_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Chat records that do not parse, with the reason."""
    return _once(chat.chat_rejects(_records(spark, folder)), tuple(CHAT_POSITION))


def customer_chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records of customers (type exactly 'c')."""
    return _turns(spark, folder)


def chat_token_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer turn split into its white-space tokens."""
    return chat.token_arrays(_turns(spark, folder))


def chat_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of the customer turns."""
    return chat.explode_tokens(_turns(spark, folder, keep=()))


def stopword_list(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word list as stored, one row per line."""
    return _stopwords(spark, folder)


def chat_tokens_without_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Customer tokens that are not stop words."""
    return _kept_tokens(spark, folder)


def chat_tokens_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer token with whether it is a stop word."""
    tokens = chat.explode_tokens(_turns(spark, folder, keep=()))
    return chat.flag_stopwords(tokens, _stopwords(spark, folder))


def chat_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences over all customer turns, replays counted once."""
    return chat.keyword_counts(_kept_tokens(spark, folder))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent customer keywords."""
    return chat.top_keywords(chat_keyword_counts(spark, folder), 10)


def keywords_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts per customer, to find each customer's recurring issues."""
    return chat.keywords_per_customer(_kept_tokens(spark, folder))


def customers_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct customers mention each keyword, and how often it occurs."""
    return chat.customers_per_keyword(_kept_tokens(spark, folder))


def kafka_chat_values(spark: SparkSession, folder: str) -> DataFrame:
    """Chat values decoded per topic position, replays counted once."""
    records = _records(spark, folder).where(F.col("value").isNotNull())
    return _once(records.select(*CHAT_POSITION, "ts", "value"), tuple(CHAT_POSITION))


def hourly_keyword_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Kept tokens per UTC hour of record time, computed over the stored records."""
    return chat.hourly_keyword_counts(_kept_tokens(spark, folder, keep=("ts",)))


def daily_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept customer tokens per UTC day of record time, to follow recurring issues over time."""
    return chat.daily_keyword_counts(_kept_tokens(spark, folder, keep=("ts",)))


def top_keywords_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent customer keywords of each day."""
    return chat.top_keywords_per_day(daily_keyword_counts(spark, folder), 5)


def approx_keyword_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords holding at least one percent of kept tokens, estimated."""
    return chat.approx_heavy_hitters(_kept_tokens(spark, folder))


def approx_daily_chat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct chatting customers per UTC day."""
    return chat.approx_daily_customers(_turns(spark, folder, keep=("ts",)))


def chat_intent_model(spark: SparkSession, folder: str) -> DataFrame:
    """One learned intent for every customer turn."""
    turns = chat.customer_turns(chat.parse_chat(_records(spark, folder), keep=tuple(CHAT_POSITION)))
    labels = table(spark, folder, "chat_intent_labels")
    # Only labelled turns are left when replayed copies are dropped.
    labelled = _once(intent.labelled_turns(turns, labels), tuple(CHAT_POSITION))
    model, names = intent.train_intent_model(labelled)
    return intent.assign_intents(model, names, _turns(spark, folder))


def issue_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that customers use together in one message, to name issues by more than one word."""
    return issues.issue_pairs(_kept_tokens(spark, folder, keep=tuple(CHAT_POSITION)))


def issues_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords by the states of the customers' plans, to find regional problems."""
    return issues.issues_by_state(keywords_per_customer(spark, folder), enrichment.plans_with_state(spark, folder))


def support_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations of customers with agents: length, turns and the wait for the first answer."""
    return issues.conversations(_once(issues.conversation_messages(_records(spark, folder)), ()))


def issue_themes(spark: SparkSession, folder: str) -> DataFrame:
    """One of five themes for every customer turn, found from the texts without labels."""
    return themes.find_themes(_turns(spark, folder), _stopwords(spark, folder)).turns


def rising_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that far more customers than usual mention in an hour."""
    return issues.rising_issues(_kept_tokens(spark, folder, keep=("ts",)))


def keyword_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt keywords and the frequent ones they probably stand for."""
    return spelling.keyword_corrections(chat_keyword_counts(spark, folder))


def plan_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """The plan that each customer held when they wrote, to trace issues to issuers and networks.

    The stored chats are younger than the plans, so they are moved back by 2437 days.
    """
    plans = curate.type_plan_rows(table(spark, folder, "plan_rows"), keep=("file_name", "row_no"))
    return history.plan_in_force(_turns(spark, folder, keep=(*CHAT_POSITION, "ts")), plans, days_back=2437)


def support_load(spark: SparkSession, folder: str) -> DataFrame:
    """Support conversations that run in each hour, and the most at one moment, to plan agents."""
    return issues.support_load(support_conversations(spark, folder))


def unresolved_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that customers raise again in another conversation within three days."""
    tokens = _kept_tokens(spark, folder, keep=("chat_key", "ts"), repeats=False)
    return issues.unresolved_issues(tokens, support_conversations(spark, folder))


def standard_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The replies that agents give most often to each customer keyword, to offer as ready answers."""
    messages = _once(issues.messages_with_text(_records(spark, folder)), tuple(CHAT_POSITION))
    return issues.standard_replies(messages, support_conversations(spark, folder), _stopwords(spark, folder))
