"""Enrichment of prepared plans with derived columns, state names and customer details."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.plans import (
    DEFAULT_PROTOCOL_FALLBACK,
    as_timestamp,
    load_stamp,
    url_protocol,
    year_month,
)
from feedwright.functions.text import scrub_special
from feedwright.operators import roster
from feedwright.operators.joins import fits_broadcast, hot_keys, join_dimension
from feedwright.schemas import CUSTOMER_FIELDS, ENRICHED_COLUMNS, PREPARED_COLUMNS, STATE_FIELDS


def state_names(states: DataFrame) -> DataFrame:
    """States usable for enrichment: those with a name, as ``Code, state``."""
    return states.where(F.col("State").isNotNull()).select("Code", F.col("State").alias("state"))


def customer_details(customers: DataFrame) -> DataFrame:
    """Customers as ``Id, age, profession``, all text."""
    return customers.select("Id", F.col("Age").alias("age"), F.col("Profession").alias("profession"))


class SmallSides(NamedTuple):
    """Which dimensions are known to fit a broadcast; ``None`` has the join measure its own."""

    states: bool | None = None
    customers: bool | None = None


def small_sides(roster_lines: DataFrame) -> SmallSides:
    """Measure the state lines and the customer lines of the mixed file, each on its own.

    Routing only deduplicates these lines, so they bound both tables without computing them. The
    few states stay a broadcast however long the customer list grows.
    """
    return SmallSides(
        fits_broadcast(roster.lines_of_arity(roster_lines, len(STATE_FIELDS))),
        fits_broadcast(roster.lines_of_arity(roster_lines, len(CUSTOMER_FIELDS))),
    )


def with_state(
    plans: DataFrame, states: DataFrame, how: str = "inner", broadcast: bool | None = None
) -> DataFrame:
    """Plans joined to named states on ``stcd = Code``, exact text; adds ``state``."""
    joined = join_dimension(plans, state_names(states), "stcd", "Code", how, broadcast=broadcast)
    return joined.drop("Code")


def with_customer(
    plans: DataFrame, customers: DataFrame, how: str = "inner", broadcast: bool | None = None, hot: list | None = None
) -> DataFrame:
    """Plans joined to customers on ``custnum = Id`` as text; adds ``age`` and ``profession``.

    ``hot`` lists customers with very many plans, if they are known already.
    """
    details = customer_details(customers)
    return join_dimension(plans, details, "custnum", "Id", how, broadcast=broadcast, hot=hot).drop("Id")


def _hot_customers(prepared: DataFrame, small: SmallSides) -> list | None:
    """Customers with very many plans, counted before any join; not needed for a small roster."""
    return hot_keys(prepared.select("custnum"), "custnum") if small.customers is False else None


def derive_columns(
    prepared: DataFrame, as_of: dt.datetime, fallback: str = DEFAULT_PROTOCOL_FALLBACK
) -> DataFrame:
    """Add ``cleannetworkname``, ``curdt``, ``curts``, ``yr``, ``mth`` and ``protocol``."""
    load_date, load_ts = load_stamp(as_of)
    yr, mth = year_month("BusinessDate")
    return prepared.withColumns(
        {
            "cleannetworkname": scrub_special("NetworkName"),
            "curdt": load_date,
            "curts": load_ts,
            "yr": yr,
            "mth": mth,
            "protocol": url_protocol("NetworkURL", fallback),
        }
    )


def enrich_plans(
    prepared: DataFrame,
    states: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime,
    fallback: str = DEFAULT_PROTOCOL_FALLBACK,
    small: SmallSides = SmallSides(),
) -> DataFrame:
    """Every combination of a prepared plan, a matching named state and a matching customer,
    with the derived columns. Plans lacking either match are absent. ``small`` passes on
    sizes that :func:`small_sides` measured."""
    derived = derive_columns(prepared, as_of, fallback)
    joined = with_state(derived, states, broadcast=small.states)
    joined = with_customer(joined, customers, broadcast=small.customers, hot=_hot_customers(prepared, small))
    return joined.select(*ENRICHED_COLUMNS)


def unmatched_plans(
    prepared: DataFrame, states: DataFrame, customers: DataFrame, small: SmallSides = SmallSides()
) -> DataFrame:
    """Prepared rows (carrying ``file_name`` and ``row_no``) that lose a side of the enrichment
    joins, with ``missing`` = ``'state'``, ``'customer'`` or ``'both'``."""
    codes = state_names(states).select(F.col("Code"), F.lit(True).alias("_has_state")).distinct()
    ids = customers.select(F.col("Id"), F.lit(True).alias("_has_customer")).distinct()
    flagged = join_dimension(prepared, codes, "stcd", "Code", "left", broadcast=small.states).drop("Code")
    hot = _hot_customers(prepared, small)
    flagged = join_dimension(flagged, ids, "custnum", "Id", "left", broadcast=small.customers, hot=hot).drop("Id")
    has_state = F.coalesce(F.col("_has_state"), F.lit(False))
    has_customer = F.coalesce(F.col("_has_customer"), F.lit(False))
    missing = (
        F.when(~has_state & ~has_customer, "both")
        .when(~has_state, "state")
        .when(~has_customer, "customer")
    )
    return (
        flagged.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("file_name", "row_no", "stcd", "custnum", "missing")
    )


SCRUB_FUNCTION_NAME = "remspecialcharudf"

# The scrubber as a SQL function: each code point outside ASCII letters and digits -> one space.
SCRUB_FUNCTION_SQL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION {SCRUB_FUNCTION_NAME}(s STRING) RETURNS STRING "
    "RETURN regexp_replace(s, '[^a-zA-Z0-9]', ' ')"
)

# One row for each plan whose state and customer are known. The load stamp and the label for URLs
# without a usable scheme are parameters.
ENRICH_VIEWS_SQL = r"""
SELECT {hint}
  IssuerId, IssuerId2, BusinessDate, stcd, srcnm, NetworkName, NetworkURL, custnum,
  MarketCoverage, issueridcomposite, sysdt, systs,
  remspecialcharudf(NetworkName) AS cleannetworkname,
  to_date(:as_of) AS curdt,
  :as_of AS curts,
  int(extract(YEAR FROM BusinessDate)) AS yr,
  int(extract(MONTH FROM BusinessDate)) AS mth,
  coalesce(nullif(regexp_extract(NetworkURL, '^(https?)://[^ \\t-\\r]*\\z', 1), ''), :fallback) AS protocol,
  statesview.State AS state,
  Age AS age,
  Profession AS profession
FROM insureview, statesview, custview
WHERE Code = stcd AND Id = custnum
"""


def register_scrub_function(spark: SparkSession) -> None:
    """Make the network-name scrubber callable from SQL as ``remspecialcharudf``.

    It is a SQL function over ``regexp_replace``, so no Python runs in the query plan.
    """
    spark.sql(SCRUB_FUNCTION_SQL)


@contextmanager
def registered_views(spark: SparkSession, views: dict[str, DataFrame]) -> Iterator[None]:
    """Register frames as temporary views for SQL and drop them again afterwards."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


def enrich_plans_sql(
    spark: SparkSession,
    prepared: DataFrame,
    states: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime,
    fallback: str = DEFAULT_PROTOCOL_FALLBACK,
    small: SmallSides = SmallSides(),
) -> DataFrame:
    """The enriched rows computed by SQL over the views ``insureview``, ``statesview`` and
    ``custview``; the views are dropped again before returning.

    Views measured small are broadcast through a hint; a large customer view is left to the
    adaptive planner, whose skew join splits a hot customer's partition.
    """
    register_scrub_function(spark)
    views = {
        "insureview": prepared.select(*PREPARED_COLUMNS),
        "statesview": states.where(F.col("State").isNotNull()).select("Code", "State"),
        "custview": customers.select("Id", "Age", "Profession"),
    }
    known = {"statesview": small.states, "custview": small.customers}
    fitting = [v for v, fits in known.items() if (fits_broadcast(views[v]) if fits is None else fits)]
    hint = f"/*+ BROADCAST({', '.join(fitting)}) */" if fitting else ""
    with registered_views(spark, views):
        statement = ENRICH_VIEWS_SQL.replace("{hint}", hint)
        result = spark.sql(statement, args={"as_of": as_timestamp(as_of), "fallback": fallback})
        return result.select(*ENRICHED_COLUMNS)
