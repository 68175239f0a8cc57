"""Expressions that derive plan columns: composite issuer key, URL protocol, load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import WHITESPACE_CLASS

DEFAULT_PROTOCOL_FALLBACK = "noprotocol"


def composite_key(first: Column | str, second: Column | str) -> Column:
    """Decimal text of both issuer ids with no separator; NULL when either is NULL.

    The key is not unique: ``(1, 23)`` and ``(12, 3)`` both give ``'123'``.
    """
    first = F.col(first) if isinstance(first, str) else first
    second = F.col(second) if isinstance(second, str) else second
    return F.concat(first.cast("string"), second.cast("string"))


def url_protocol(url: Column | str, fallback: str = DEFAULT_PROTOCOL_FALLBACK) -> Column:
    """``'http'`` or ``'https'`` for URLs that start with exactly that scheme and ``://`` and hold
    no white space; ``fallback`` for everything else, NULL and empty URLs included.

    The scheme is case-sensitive, so ``HTTPS://`` takes the fallback.
    """
    url = F.col(url) if isinstance(url, str) else url
    clean = ~url.rlike(WHITESPACE_CLASS)
    return (
        F.when(url.startswith("https://") & clean, F.lit("https"))
        .when(url.startswith("http://") & clean, F.lit("http"))
        .otherwise(F.lit(fallback))
    )


def year_month(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month (1-12) of a date, both NULL for a NULL date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date).cast("int"), F.month(date).cast("int")


def as_timestamp(as_of: dt.datetime | None) -> dt.datetime:
    """The run's load time: ``as_of`` itself, or now. Naive values are taken as UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def load_stamp(as_of: dt.datetime) -> tuple[Column, Column]:
    """Load date and load timestamp as literals, so every row and every action of one run
    carries the same values (``current_timestamp`` would be re-evaluated per action)."""
    ts = F.lit(as_timestamp(as_of)).cast("timestamp")
    return F.to_date(ts), ts
