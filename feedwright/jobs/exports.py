"""Queries that run a job or an export and return what it wrote, read back.

Destinations are fresh locations under the session's checkpoint folder, and catalog tables get
fresh names, so every call starts from absent outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.tables import QUERY_AS_OF, table
from feedwright.operators import cleanse, curate, enrich, reconcile, roster
from feedwright.plans import chat_keywords, cleansing, curation, drift, loading, reporting
from feedwright.schemas import CURATED_COLUMNS, CURATED_SCHEMA, ENRICHED_COLUMNS, PLAN_FIELDS
from feedwright.session import fresh_path
from feedwright.sinks import writers

DATABASE = "feedwright"



def _table_name(purpose: str) -> str:
    return f"{DATABASE}.{purpose}_{uuid.uuid4().hex[:10]}"


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    prepared = curate.prepare_plans(curate.type_plan_rows(table(spark, folder, "plan_rows")), QUERY_AS_OF)
    return curate.curate_plans(curate.complete_plans(prepared))


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return curate.prepare_plans(curate.type_plan_rows(table(spark, folder, "plan_rows")), QUERY_AS_OF)


def cleanse_and_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleansing job into fresh outputs; returns the typed deduplicated records."""
    outputs = cleansing.CleanseOutputs.under(fresh_path(spark, "cleanse"))
    result = cleansing.cleanse_and_merge(spark, table(spark, folder, "plan_lines"), outputs)
    return result.records


def merged_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records written as comma-delimited text to a new path, read back line by line."""
    merged = cleanse.merged_records(cleanse.classify_lines(table(spark, folder, "plan_lines")))
    path = fresh_path(spark, "merged-text")
    writers.write_text_lines(merged, PLAN_FIELDS, path)
    return writers.read_text_lines(spark, path)


def reject_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines saved by feed and reason, read back as (feed, reason, value)."""
    rejects = cleanse.rejects(cleanse.classify_lines(table(spark, folder, "plan_lines")))
    path = fresh_path(spark, "rejects")
    writers.write_partitioned(rejects.select("feed", "reason", "value"), path, ["feed", "reason"])
    return spark.read.parquet(path).select(
        F.col("feed").cast("int"), F.col("reason").cast("string"), "value"
    )


def curated_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows exported as JSON lines, read back under the curated schema."""
    path = fresh_path(spark, "curated-json")
    writers.write_json(_curated(spark, folder), path)
    return writers.read_json_export(spark, path, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def curated_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows exported as '~'-delimited CSV with a header, read back."""
    path = fresh_path(spark, "curated-csv")
    writers.write_csv(_curated(spark, folder), path, sep="~", header=True)
    return writers.read_csv_export(spark, path, CURATED_SCHEMA, sep="~")


def curated_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows appended to a new managed table, read back."""
    name = _table_name("curated")
    writers.append_table(_curated(spark, folder), name)
    return spark.table(name)


def curated_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows appended to an external table at a new location, read back."""
    name = _table_name("curated_external")
    writers.append_external_table(_curated(spark, folder), name, fresh_path(spark, "external"))
    return spark.table(name)


def prepared_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows replacing a managed table, read back."""
    name = _table_name("prepared")
    writers.overwrite_table(_prepared(spark, folder), name)
    return spark.table(name)


def curate_plans_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole curation job into fresh outputs; returns the curated rows."""
    outputs = curation.CurationOutputs(
        json=fresh_path(spark, "curated-json"),
        csv=fresh_path(spark, "curated-csv"),
        prepared_table=_table_name("prepared"),
        curated_table=_table_name("curated"),
    )
    curation.curate_plans(spark, table(spark, folder, "plan_rows"), outputs, QUERY_AS_OF)
    return spark.table(outputs.curated_table)


def enriched_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows written as a folder of Parquet files, read back."""
    lines = table(spark, folder, "roster_lines")
    enriched = enrich.enrich_plans(
        _prepared(spark, folder),
        roster.states_by_arity(lines),
        roster.customers_by_arity(lines),
        QUERY_AS_OF,
        small=enrich.small_sides(lines),
    )
    path = fresh_path(spark, "enriched-parquet")
    writers.write_parquet(enriched, path)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def plan_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reporting job (SQL enrichment, Parquet export); returns the report."""
    outputs = reporting.ReportOutputs(enriched_parquet=fresh_path(spark, "enriched-parquet"))
    result = reporting.plan_report(
        spark,
        table(spark, folder, "plan_rows"),
        table(spark, folder, "roster_lines"),
        outputs,
        QUERY_AS_OF,
    )
    return result.report


def chat_keywords_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch chat job into fresh outputs; returns the keyword counts written."""
    outputs = chat_keywords.ChatOutputs(
        token_table=_table_name("chat_tokens"),
        counts_json=fresh_path(spark, "keyword-counts"),
        rejects=fresh_path(spark, "chat-rejects"),
    )
    records = table(spark, folder, "chat_records")
    stopwords = table(spark, folder, "stopword_lines").select(F.col("value").alias("stopword"))
    return chat_keywords.chat_keywords_batch(spark, records, stopwords, outputs).counts


def load_new_plan_files(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table after three deliveries: the first feed's files, then all files twice.

    Files that were loaded before add nothing.
    """
    rows, name = table(spark, folder, "plan_rows"), _table_name("loaded_plans")
    for delivery in (rows.where("feed = 1"), rows, rows):
        loading.load_new_files(delivery, name, QUERY_AS_OF)
    return spark.table(name).select("file_name", *CURATED_COLUMNS)


def plan_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of each landed plan file departs from the other files."""
    rows, summaries = table(spark, folder, "plan_rows"), fresh_path(spark, "file-summaries")
    return drift.judge_files(rows, summaries)


def recovered_plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of rejected lines whose quoted fields hold commas; the other rejects are written."""
    rejected = cleanse.rejects(cleanse.classify_lines(table(spark, folder, "plan_lines")))
    recovered, remaining = cleanse.recover_lines(rejected)
    writers.write_partitioned(remaining, fresh_path(spark, "remaining-rejects"), ["feed", "reason"])
    place = ("file_name", "line_no", "feed")
    return reconcile.type_records(recovered, keep=place).select(*place, *PLAN_FIELDS)
