"""Merging, deduplication, counts and audits of cleansed plan records."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import nullif_empty, parse_int32, parse_iso_date
from feedwright.operators.cleanse import STATUSES
from feedwright.schemas import PLAN_FIELDS

DEFAULT_SPLIT_DATES = (dt.date(2019, 10, 1), dt.date(2019, 10, 2))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """The row count of a pipeline stage as a one-row frame, computed by the executors."""
    return df.agg(F.count(F.lit(1)).alias(name))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of cleansed feeds, matched by column name."""
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    return merged


def persist_merged(merged: DataFrame) -> DataFrame:
    """Keep merged records on disk for several outputs; lost blocks are recomputed."""
    return merged.persist(StorageLevel.DISK_ONLY)


def dedup_records(merged: DataFrame) -> DataFrame:
    """One row per distinct combination of the ten record fields; the feed is ignored.

    Copies are collapsed map-side before the shuffle, so repeated records cost little.
    """
    return merged.select(*PLAN_FIELDS).distinct()


def repartition_rows(df: DataFrame, n: int = 8) -> DataFrame:
    """Spread rows evenly over ``n`` partitions."""
    return df.repartition(n)


def count_duplicates(merged: DataFrame) -> DataFrame:
    """Merged rows, distinct rows and surplus copies, from one grouped count.

    Grouping keeps NULL and empty fields equal to each other, unlike a multi-column
    ``count(distinct)`` which skips rows with a NULL.
    """
    groups = merged.groupBy(*PLAN_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("merged_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("merged_rows") - F.col("distinct_rows"))


def split_by_date(records: DataFrame, dates=DEFAULT_SPLIT_DATES) -> DataFrame:
    """Records whose text business date equals one of ``dates``, with ``split_date``.

    Only exact ``yyyy-MM-dd`` text matches, so ``'2019-10-1'`` goes to neither split.
    """
    texts = [d.isoformat() for d in dates]
    return records.where(F.col("BusinessDate").isin(texts)).withColumn(
        "split_date", F.to_date("BusinessDate")
    )


def feed_overlap(merged: DataFrame) -> DataFrame:
    """Distinct records found in both feeds, with their occurrences in each."""
    per_record = merged.groupBy(*PLAN_FIELDS).agg(
        F.count_if(F.col("feed") == 1).alias("in_feed1"),
        F.count_if(F.col("feed") == 2).alias("in_feed2"),
    )
    return per_record.where((F.col("in_feed1") > 0) & (F.col("in_feed2") > 0))


def type_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bound records under the typed plan schema.

    Issuer ids become ints, the business date a strict ``yyyy-MM-dd`` date, custnum its decimal
    text; other fields are kept byte for byte with the empty string as NULL.
    """
    cols = []
    for name in PLAN_FIELDS:
        c = F.col(name)
        if name in ("IssuerId", "IssuerId2"):
            cols.append(parse_int32(c).alias(name))
        elif name == "BusinessDate":
            cols.append(parse_iso_date(c).alias(name))
        elif name == "custnum":
            cols.append(c.cast("string").alias(name))
        else:
            cols.append(nullif_empty(c).alias(name))
    return records.select(*cols, *[F.col(k) for k in keep])


def cleanse_audit(classified: DataFrame) -> DataFrame:
    """Per feed: lines in, kept, removed, and a count per status, in one aggregate."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in STATUSES if s != "ok"]
    audit = classified.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(F.col("status") == "ok").alias("kept"),
        *counts,
    )
    return audit.select(
        "feed",
        "lines_in",
        "kept",
        (F.col("lines_in") - F.col("kept")).alias("removed"),
        *[s for s in STATUSES if s != "ok"],
    )


def reject_reasons_by_file(classified: DataFrame) -> DataFrame:
    """Lines per (file, status), with the file's feed."""
    return classified.groupBy("file_name", "feed", "status").agg(
        F.count(F.lit(1)).alias("lines")
    ).select("file_name", "feed", "status", "lines")


def reconcile(merged: DataFrame) -> DataFrame:
    """One row checking that the two feeds' record counts add up to the merged count.

    Rows of any other feed, or of none, make the check fail.
    """
    counts = merged.agg(
        F.count_if(F.col("feed") == 1).alias("feed1_rows"),
        F.count_if(F.col("feed") == 2).alias("feed2_rows"),
        F.count(F.lit(1)).alias("merged_rows"),
    )
    return counts.withColumn(
        "matches", (F.col("feed1_rows") + F.col("feed2_rows")) == F.col("merged_rows")
    )


def issuer_plan_counts(typed: DataFrame) -> DataFrame:
    """Records and distinct customers per (IssuerId, BusinessDate).

    The distinct count first groups by (issuer, date, customer), so a dominant issuer is spread
    over many tasks by its customers before the final, pre-aggregated group by issuer.
    """
    return typed.groupBy("IssuerId", "BusinessDate").agg(
        F.count(F.lit(1)).alias("plans"), F.countDistinct("custnum").alias("customers")
    )


def issuer_state_changes(records: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Plans per issuer and state on two business dates, and whether the pair is new, gone or kept.

    ``records`` are typed. NULL issuers and states form groups of their own.
    """
    on = {day: F.count_if(F.col("BusinessDate") == F.lit(day)) for day in (before, after)}
    counted = records.where(F.col("BusinessDate").isin(before, after)).groupBy("IssuerId", "StateCode").agg(
        on[before].alias("plans_before"), on[after].alias("plans_after")
    )
    change = F.when(F.col("plans_before") == 0, "new").when(F.col("plans_after") == 0, "gone").otherwise("kept")
    return counted.withColumn("change", change)
