"""Text parsing and scrubbing expressions.

Every function takes and returns a :class:`pyspark.sql.Column`. None of them throws under ANSI
mode: unreadable input becomes NULL, so a bad value nulls only its own field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what "trimmed" removes at both ends of a field.
TRIMMABLE = "".join(chr(code) for code in range(0x21))

# The six white-space characters that separate chat tokens: space, tab, LF, CR, FF and VT.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

_INT_PATTERN = r"^[+-]?[0-9]+\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, CR, LF, controls)."""
    return F.trim(_col(c), F.lit(TRIMMABLE))


def parse_int32(c: Column | str) -> Column:
    """The 32-bit integer a field spells after trimming, else NULL.

    Accepted: an optional sign followed by ASCII digits whose value fits a signed 32-bit int.
    Decimals, exponents, letters and empty fields give NULL.
    """
    t = trim_controls(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """A date written exactly ``yyyy-MM-dd`` (4, 2 and 2 digits) that exists in the calendar."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal number (no exponent) after removing surrounding spaces, as a double."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def nullif_empty(c: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def split_keep_empty(c: Column | str, delimiter: str = ",") -> Column:
    """Split at every occurrence of ``delimiter``; quotes are not special, empty fields stay."""
    return F.split(_col(c), re.escape(delimiter), -1)


def scrub_special(c: Column | str) -> Column:
    """Replace each code point outside ASCII letters and digits with one space.

    The length in code points is unchanged and NULL stays NULL.
    """
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9]", " ")


def scrub_letters(c: Column | str) -> Column:
    """Keep ASCII letters and single spaces: delete digits and special characters, collapse
    runs of spaces and trim, so ``'North - 2X (basic)'`` becomes ``'North X basic'``."""
    letters = F.regexp_replace(_col(c), "[^A-Za-z ]", "")
    return F.trim(F.regexp_replace(letters, " +", " "))


def tokenize(c: Column | str) -> Column:
    """Split a message at every single white-space character.

    ``n`` separators give ``n + 1`` tokens, so repeated white space yields empty tokens; case,
    punctuation and Unicode are kept.
    """
    return F.split(_col(c), WHITESPACE_CLASS, -1)
