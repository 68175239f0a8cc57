"""Queries over the raw lines of the two plan feeds (``plan_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs.tables import table
from feedwright.operators import cleanse, reconcile


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "plan_lines")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.classify_lines(_lines(spark, folder))


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.merged_records(_classified(spark, folder))


def plan_line_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw plan line with exactly one cleansing status."""
    return _classified(spark, folder).select("file_name", "line_no", "feed", "status")


def plan_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed for arity, custnum or blank keys, with the raw value and reason."""
    return cleanse.rejects(_classified(spark, folder))


def cleanse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: lines in, kept, removed, and a count for each status."""
    return reconcile.cleanse_audit(_classified(spark, folder))


def reject_reasons_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (file, status), to find the files that bring most of the dirt."""
    return reconcile.reject_reasons_by_file(_classified(spark, folder))


def header_free_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that differ from line 1 of their file."""
    return cleanse.header_free(_lines(spark, folder))


def nonblank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with something left after trimming characters up to U+0020."""
    return cleanse.nonblank(_lines(spark, folder))


def split_plan_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's comma fields, empty ones kept, with their count."""
    return cleanse.with_fields(_lines(spark, folder)).select(
        "file_name", "line_no", "feed", "fields", "n_fields"
    )


def ten_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Header-free, non-blank lines with exactly ten fields."""
    return cleanse.ten_field_lines(_lines(spark, folder))


def wrong_arity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Header-free, non-blank lines with another field count."""
    return cleanse.wrong_arity_lines(_lines(spark, folder))


def bind_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-field lines bound to named fields, custnum read as an integer."""
    return cleanse.bind_records(cleanse.ten_field_lines(_lines(spark, folder)))


def drop_blank_issuer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bound records unless both issuer ids are blank."""
    bound = cleanse.bind_records(cleanse.ten_field_lines(_lines(spark, folder)))
    return cleanse.drop_blank_keys(bound)


def merged_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' ok records as one bag, with their feed."""
    return _merged(spark, folder)


def reconcile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the two feeds' record counts add up to the merged count."""
    return reconcile.reconcile(_merged(spark, folder))


def dedup_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records with copies equal in all ten fields removed."""
    return reconcile.dedup_records(_merged(spark, folder))


def count_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merged, distinct and surplus record counts."""
    return reconcile.count_duplicates(_merged(spark, folder))


def plans_by_business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated records of the two business dates, tagged with the date."""
    return reconcile.split_by_date(reconcile.dedup_records(_merged(spark, folder)))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Records found in both feeds, with their occurrences in each."""
    return reconcile.feed_overlap(_merged(spark, folder))


def typed_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records, duplicates kept, under the typed plan schema."""
    return reconcile.type_records(_merged(spark, folder), keep=("feed",))


def cleansed_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated records of both feeds under the typed plan schema."""
    return reconcile.type_records(reconcile.dedup_records(_merged(spark, folder)))


def issuer_plan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct customers per issuer and business date."""
    return reconcile.issuer_plan_counts(cleansed_plans(spark, folder))


def issuer_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """States that each issuer entered, left or kept between the two business dates."""
    return reconcile.issuer_state_changes(cleansed_plans(spark, folder), *reconcile.DEFAULT_SPLIT_DATES)
