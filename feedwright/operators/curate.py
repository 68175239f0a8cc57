"""Typing, preparation and completion of CSV-read plan feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.plans import composite_key, load_stamp
from feedwright.functions.text import parse_int32, parse_iso_date, scrub_special
from feedwright.schemas import CURATED_COLUMNS, PLAN_FIELDS, PREPARED_COLUMNS


def type_plan_rows(rows: DataFrame, keep: tuple[str, ...] = ("feed",)) -> DataFrame:
    """Lay the typed plan schema over text plan fields, matched case-insensitively by name.

    Issuer ids become 32-bit ints and the business date a ``yyyy-MM-dd`` date; an unreadable
    value nulls only its own field, and no row is dropped. ``keep`` names extra columns to carry.
    """
    by_lower = {c.lower(): c for c in rows.columns}
    src = {name: F.col(by_lower[name.lower()]) for name in PLAN_FIELDS}
    typed = {
        "IssuerId": parse_int32(src["IssuerId"]),
        "IssuerId2": parse_int32(src["IssuerId2"]),
        "BusinessDate": parse_iso_date(src["BusinessDate"]),
    }
    cols = [typed.get(name, src[name]).alias(name) for name in PLAN_FIELDS]
    return rows.select(*cols, *[F.col(k) for k in keep])


PREPARED_RENAMES = {"StateCode": "stcd", "SourceName": "srcnm"}


def stamp_load_time(
    df: DataFrame, as_of: dt.datetime | None, date_col: str = "sysdt", ts_col: str = "systs"
) -> DataFrame:
    """Add the run's load date and timestamp; one ``as_of`` for every row and every action."""
    load_date, load_ts = load_stamp(as_of)
    return df.withColumns({date_col: load_date, ts_col: load_ts})


def prepare_plans(
    typed: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rename ``StateCode``/``SourceName`` to ``stcd``/``srcnm``, add the composite issuer key and
    the run's load stamps ``sysdt``/``systs``, and drop ``DentalOnlyPlan``."""
    prepared = (
        typed.withColumnsRenamed(PREPARED_RENAMES)
        .withColumn("issueridcomposite", composite_key("IssuerId", "IssuerId2"))
        .drop("DentalOnlyPlan")
    )
    return stamp_load_time(prepared, as_of).select(*PREPARED_COLUMNS, *keep)


def complete_plans(prepared: DataFrame) -> DataFrame:
    """Prepared rows with a value in every prepared column; repeats stay."""
    return prepared.dropna(how="any", subset=PREPARED_COLUMNS)


def scrub_column(
    df: DataFrame, source: str = "NetworkName", target: str = "NetworkNameTrimmed"
) -> DataFrame:
    """Add ``target``: ``source`` with every character outside ASCII letters and digits made a
    space. A native regular expression, so the column stays inside generated code."""
    return df.withColumn(target, scrub_special(source))


def curate_plans(complete: DataFrame) -> DataFrame:
    """Complete rows plus ``NetworkNameTrimmed``, the scrubbed network name."""
    return scrub_column(complete).select(*CURATED_COLUMNS)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in no defined order, for inspection."""
    return df.limit(n)
