"""Cleansing of raw plan lines.

Every line gets exactly one status, first match wins:

``header``     equal, byte for byte, to line 1 of its file (line 1 included)
``blank``      nothing left after trimming
``bad_arity``  a comma split (quotes not special, empty fields kept) that is not ten fields
``bad_int``    a custnum field that does not read as a 32-bit integer after trimming
``blank_key``  both issuer ids empty after trimming
``ok``         everything else

Clean records, rejects and the audit are then filters and one aggregate over the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import parse_int32, split_keep_empty, trim_controls
from feedwright.operators.joins import join_dimension
from feedwright.schemas import PLAN_FIELDS

STATUSES = ["header", "blank", "bad_arity", "bad_int", "blank_key", "ok"]
REJECT_REASONS = ["bad_arity", "bad_int", "blank_key"]
PLAN_ARITY = len(PLAN_FIELDS)
CUSTNUM_INDEX = PLAN_FIELDS.index("custnum")

# Most files whose first lines are broadcast to every task.
HEADER_TABLE_MAX_ROWS = 2_000_000


def with_file_header(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Attach ``_file_header``, the value of line 1 of each line's file.

    ``first_lines`` holds ``file_name`` and ``value`` of those lines; by default they are the lines
    numbered 1. The header table has one row per file. It is broadcast when measured small, which keeps
    the lines where they are; otherwise both sides shuffle on the file name, with the lines of
    very large files salted over several tasks.
    """
    heads = lines.where("line_no = 1") if first_lines is None else first_lines
    heads = heads.select(F.col("file_name").alias("_header_file"), F.col("value").alias("_file_header"))
    joined = join_dimension(lines, heads, "file_name", "_header_file", "left", HEADER_TABLE_MAX_ROWS)
    return joined.drop("_header_file")


def is_header(value: Column, header: Column) -> Column:
    return F.coalesce(value == header, F.lit(False))


def is_blank(value: Column) -> Column:
    return trim_controls(value) == ""


def line_status(value: Column, header: Column, fields: Column) -> Column:
    """The cleansing status of one line, given its file's header and its comma fields."""
    custnum = parse_int32(F.get(fields, CUSTNUM_INDEX))
    blank_key = (trim_controls(F.get(fields, 0)) == "") & (trim_controls(F.get(fields, 1)) == "")
    return (
        F.when(is_header(value, header), F.lit("header"))
        .when(is_blank(value), F.lit("blank"))
        .when(F.size(fields) != PLAN_ARITY, F.lit("bad_arity"))
        .when(custnum.isNull(), F.lit("bad_int"))
        .when(blank_key, F.lit("blank_key"))
        .otherwise(F.lit("ok"))
    )


def _headed(lines: DataFrame, header: str | DataFrame | None) -> DataFrame:
    if isinstance(header, str):
        return lines.withColumn("_file_header", F.lit(header))
    return with_file_header(lines, header)


def classify_lines(lines: DataFrame, header: str | DataFrame | None = None) -> DataFrame:
    """Raw lines with ``fields`` (the comma split) and ``status``.

    By default a header is whatever line 1 of the same file holds, which needs ``line_no``. For lines
    read from text files without line numbers, ``header`` gives the files' first lines or one value.
    """
    with_header = _headed(lines, header)
    fields = split_keep_empty("value", ",")
    return (
        with_header.withColumn("fields", fields)
        .withColumn("status", line_status(F.col("value"), F.col("_file_header"), F.col("fields")))
        .drop("_file_header")
    )


def header_free(lines: DataFrame, header: str | DataFrame | None = None) -> DataFrame:
    """Lines that differ from line 1 of their file, which ``header`` can give as in
    :func:`classify_lines`; later copies of the header go too."""
    with_header = _headed(lines, header)
    return with_header.where(~is_header(F.col("value"), F.col("_file_header"))).drop("_file_header")


def nonblank(lines: DataFrame) -> DataFrame:
    """Lines with something left after trimming characters up to U+0020."""
    return lines.where(~is_blank(F.col("value")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``fields``, their comma split, and ``n_fields``."""
    fields = split_keep_empty("value", ",")
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields").cast("int"))


def ten_field_lines(lines: DataFrame) -> DataFrame:
    """Header-free, non-blank lines with exactly ten fields, columns unchanged."""
    kept = nonblank(header_free(lines))
    return kept.where(F.size(split_keep_empty("value", ",")) == PLAN_ARITY)


def wrong_arity_lines(lines: DataFrame) -> DataFrame:
    """Header-free, non-blank lines with another field count, with ``n_fields``."""
    kept = nonblank(header_free(lines))
    n = F.size(split_keep_empty("value", ",")).cast("int")
    return kept.withColumn("n_fields", n).where(F.col("n_fields") != PLAN_ARITY)


def bind_fields(df: DataFrame, fields: str = "fields", keep: tuple[str, ...] = ()) -> DataFrame:
    """Name the ten fields; ``custnum`` becomes the integer it reads as (NULL if it does not)."""
    cols = []
    for i, name in enumerate(PLAN_FIELDS):
        field = F.get(F.col(fields), i)
        cols.append((parse_int32(field) if name == "custnum" else field).alias(name))
    return df.select(*cols, *[F.col(k) for k in keep])


def bind_records(ten_field: DataFrame, keep=("file_name", "line_no", "feed")) -> DataFrame:
    """Ten-field lines bound to records; lines whose custnum is not an integer are left out."""
    bound = bind_fields(with_fields(ten_field), keep=keep)
    return bound.where(F.col("custnum").isNotNull())


def drop_blank_keys(records: DataFrame) -> DataFrame:
    """Records unless both issuer ids are empty after trimming."""
    blank = (trim_controls("IssuerId") == "") & (trim_controls("IssuerId2") == "")
    return records.where(~blank)


def merged_records(classified: DataFrame) -> DataFrame:
    """The bag union of both feeds' ok lines, bound, with ``feed``."""
    return bind_fields(classified.where(F.col("status") == "ok"), keep=("feed",))


def rejects(classified: DataFrame) -> DataFrame:
    """Lines removed for a reason other than being a header or blank, with the raw value."""
    return classified.where(F.col("status").isin(REJECT_REASONS)).select(
        "file_name", "line_no", "feed", "value", F.col("status").alias("reason")
    )


# A quoted field, in which commas and doubled quotes are text, or one that doesn't start with a quote.
CSV_FIELD = r'"(?:[^"]++|"")*+"|(?:[^",][^,]*+)?'


def quoted_fields(value: Column) -> Column:
    """The fields of a line read as one CSV record; NULL unless it is a well-formed one of ten fields."""
    record = F.concat(F.lit(","), value)
    raw = F.regexp_extract_all(record, F.lit(f",({CSV_FIELD})"), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(record.rlike(rf"\A(?:,(?:{CSV_FIELD})){{{PLAN_ARITY}}}\z"), F.transform(raw, plain))


def recover_lines(rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Win back rejected lines that failed only because a quoted field holds a comma.

    Returns the bound records of the recovered lines, with ``file_name``, ``line_no`` and ``feed``, and the
    lines that stay rejected.
    """
    fields = F.when(F.col("reason") == "bad_arity", quoted_fields(F.col("value")))
    read = rejected.withColumn("fields", fields)
    status = line_status(F.col("value"), F.lit(None).cast("string"), F.col("fields"))
    good = F.coalesce(F.col("fields").isNotNull() & (status == "ok"), F.lit(False))
    records = bind_fields(read.where(good), keep=("file_name", "line_no", "feed"))
    return records, read.where(~good).drop("fields")
