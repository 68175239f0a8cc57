"""Queries over the CSV-read plan feeds (``plan_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.plans import DEFAULT_PROTOCOL_FALLBACK, composite_key, url_protocol
from feedwright.functions.plans import load_stamp, year_month
from feedwright.functions.text import scrub_letters, scrub_special
from feedwright.jobs.tables import QUERY_AS_OF, table
from feedwright.operators import curate
from feedwright.operators.enrich import register_scrub_function


def _typed(spark: SparkSession, folder: str, keep=("feed",)) -> DataFrame:
    return curate.type_plan_rows(table(spark, folder, "plan_rows"), keep=keep)


def _prepared(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return curate.prepare_plans(_typed(spark, folder, keep=keep), QUERY_AS_OF, keep=keep)


def read_typed_plan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The plan feeds under the typed plan schema, plus ``feed``."""
    return _typed(spark, folder)


def prepared_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Typed plan rows renamed, keyed and stamped, without the dental flag."""
    return _prepared(spark, folder)


def complete_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with a value in every column."""
    return curate.complete_plans(_prepared(spark, folder))


def curate_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Complete prepared rows with the scrubbed network name."""
    return curate.curate_plans(curate.complete_plans(_prepared(spark, folder)))


def preview_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Five curated rows, for inspection."""
    return curate.preview(curate_plans(spark, folder), 5)


def scrub_network_name(spark: SparkSession, folder: str) -> DataFrame:
    """Network names with every character outside ASCII letters and digits made a space."""
    rows = table(spark, folder, "plan_rows")
    return rows.select(
        "file_name",
        "row_no",
        F.col("networkname").alias("network_name"),
        scrub_special("networkname").alias("NetworkNameTrimmed"),
    )


def scrub_network_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Network names reduced to ASCII letters and single spaces."""
    rows = table(spark, folder, "plan_rows")
    return rows.select(
        "file_name",
        "row_no",
        F.col("networkname").alias("network_name"),
        scrub_letters("networkname").alias("letters_only"),
    )


def sql_clean_network_name(spark: SparkSession, folder: str) -> DataFrame:
    """``cleannetworkname`` computed in SQL through the registered ``remspecialcharudf``."""
    register_scrub_function(spark)
    rows = table(spark, folder, "plan_rows")
    return rows.select(
        "file_name", "row_no", F.expr("remspecialcharudf(networkname)").alias("cleannetworkname")
    )


def issuer_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Both typed issuer ids joined into one text key."""
    typed = _typed(spark, folder, keep=("file_name", "row_no"))
    return typed.select(
        "file_name",
        "row_no",
        "IssuerId",
        "IssuerId2",
        composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"),
    )


def business_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month of the typed business date."""
    typed = _typed(spark, folder, keep=("file_name", "row_no"))
    yr, mth = year_month("BusinessDate")
    return typed.select("file_name", "row_no", "BusinessDate", yr.alias("yr"), mth.alias("mth"))


def url_protocol_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each network URL labelled ``http``, ``https`` or ``noprotocol``."""
    rows = table(spark, folder, "plan_rows")
    return rows.select(
        "file_name",
        "row_no",
        F.col("networkurl").alias("network_url"),
        url_protocol("networkurl", DEFAULT_PROTOCOL_FALLBACK).alias("protocol"),
    )


def load_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan row stamped with the run's single load date and timestamp."""
    load_date, load_ts = load_stamp(None)
    rows = table(spark, folder, "plan_rows")
    return rows.select("file_name", "row_no", load_date.alias("load_date"), load_ts.alias("load_ts"))
