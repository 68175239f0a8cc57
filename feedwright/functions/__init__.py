"""Column expressions built only from native Spark functions, so they stay inside codegen."""

from feedwright.functions.text import (
    TRIMMABLE,
    WHITESPACE_CLASS,
    nullif_empty,
    parse_decimal,
    parse_int32,
    parse_iso_date,
    scrub_letters,
    scrub_special,
    split_keep_empty,
    tokenize,
    trim_controls,
)
from feedwright.functions.plans import (
    as_timestamp,
    composite_key,
    load_stamp,
    url_protocol,
    year_month,
)

__all__ = [
    "TRIMMABLE",
    "WHITESPACE_CLASS",
    "as_timestamp",
    "composite_key",
    "load_stamp",
    "nullif_empty",
    "parse_decimal",
    "parse_int32",
    "parse_iso_date",
    "scrub_letters",
    "scrub_special",
    "split_keep_empty",
    "tokenize",
    "trim_controls",
    "url_protocol",
    "year_month",
]
