"""Routing of the mixed customer and state file into two tables.

Two routings exist. By arity, a line with five comma-separated fields is a customer and one with
two is a state. By NULL test, the line is read five columns wide as CSV and goes to states when
its third column is NULL, which also sends customers without a last name there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import nullif_empty, split_keep_empty
from feedwright.schemas import CUSTOMER_FIELDS, ROSTER_RAGGED_SCHEMA, STATE_FIELDS

CSV_RECORD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def lines_of_arity(lines: DataFrame, fields: int) -> DataFrame:
    """The lines with exactly that many comma-separated fields, repeats included."""
    return lines.select("value").where(F.size(split_keep_empty("value", ",")) == fields)


def _by_arity(lines: DataFrame, names: list[str]) -> DataFrame:
    fields = split_keep_empty("value", ",")
    cols = [nullif_empty(F.get(fields, i)).alias(name) for i, name in enumerate(names)]
    return lines_of_arity(lines, len(names)).distinct().select(*cols)


def customers_by_arity(lines: DataFrame) -> DataFrame:
    """One row per distinct five-field line: ``Id, Firstname, Lastname, Age, Profession``.

    Fields are not trimmed and an empty field becomes NULL; ids stay text.
    """
    return _by_arity(lines, CUSTOMER_FIELDS)


def states_by_arity(lines: DataFrame) -> DataFrame:
    """One row per distinct two-field line: ``Code, State``, wherever it sits in the file."""
    return _by_arity(lines, STATE_FIELDS)


def read_ragged(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Each line parsed as one CSV record into ``_c0`` to ``_c4``.

    Short lines are padded with NULL, fields past the fifth are dropped and empty fields are
    NULL; the width never depends on the first line of the file.
    """
    parsed = F.from_csv(F.col("value"), ROSTER_RAGGED_SCHEMA, CSV_RECORD_OPTIONS)
    return lines.select(*[F.col(k) for k in keep], parsed.alias("_r")).select(
        *keep, *[F.col(f"_r._c{i}").alias(f"_c{i}") for i in range(5)]
    )


def customers_by_null(ragged: DataFrame) -> DataFrame:
    """Rows whose third column is present, as customers; repeats stay."""
    return ragged.where(F.col("_c2").isNotNull()).select(
        *[F.col(f"_c{i}").alias(name) for i, name in enumerate(CUSTOMER_FIELDS)]
    )


def states_by_null(ragged: DataFrame) -> DataFrame:
    """Rows whose third column is NULL, as states; repeats stay."""
    return ragged.where(F.col("_c2").isNull()).select(
        F.col("_c0").alias("Code"), F.col("_c1").alias("State")
    )


def demux_by_arity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers (five fields) and states (two fields) of the mixed file, by field count."""
    return customers_by_arity(lines), states_by_arity(lines)


def demux_by_null(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers and states of the mixed file, by the NULL test on the third CSV column."""
    ragged = read_ragged(lines, keep=())
    return customers_by_null(ragged), states_by_null(ragged)
