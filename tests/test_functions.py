"""Scalar expressions on edge values; names, URLs and messages are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.functions import (
    composite_key,
    parse_decimal,
    parse_int32,
    parse_iso_date,
    scrub_letters,
    scrub_special,
    tokenize,
    url_protocol,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int32_accepts_padded_signed_digits_only(spark):
    values = [" 42", "\t42\r", "+7", "-2147483648", "2147483647", "2147483648", "0042",
              "42.0", "1e4", "4O", "", "   ", None, "12 3", " 42"]
    got = one_column(spark, values, parse_int32)
    assert got == [42, 42, 7, -2147483648, 2147483647, None, 42,
                   None, None, None, None, None, None, None, None]


def test_parse_iso_date_is_strict(spark):
    values = ["2019-10-01", "2019-10-1", "10/02/2019", " 2019-10-01", "2019-02-30",
              "2019-02-28", "2019-10-01T00", None]
    got = one_column(spark, values, parse_iso_date)
    assert got == [dt.date(2019, 10, 1), None, None, None, None, dt.date(2019, 2, 28), None, None]


def test_parse_decimal_ignores_unreadable_ages(spark):
    got = one_column(spark, [" 52", "n/a", "4O", "-1", "130", "4.5", "1e2", None, ""], parse_decimal)
    assert got == [52.0, None, None, -1.0, 130.0, 4.5, None, None, None]


def test_scrub_special_keeps_length_and_digits(spark):
    got = one_column(spark, ["North - 2X (basic)", "Crestvale - 4Z (incl. vision)", "Lûmenra 📺", None],
                     scrub_special)
    assert got == ["North   2X  basic ", "Crestvale   4Z  incl  vision ", "L menra  ", None]


def test_scrub_letters_collapses_and_trims(spark):
    got = one_column(spark, ["North - 2X (basic)", "Crestvale - 4Z (incl. vision)", "123", None],
                     scrub_letters)
    assert got == ["North X basic", "Crestvale Z incl vision", "", None]


@pytest.mark.parametrize(
    "url, expected",
    [
        ("http://a.example", "http"),
        ("https://a.example", "https"),
        ("www.a.example", "noprotocol"),
        ("ftp://x", "noprotocol"),
        ("HTTP://x.org", "noprotocol"),
        ("HTTPS://x.org", "noprotocol"),
        ("http://a b/c", "noprotocol"),
        (" http://a.example", "noprotocol"),
        ("https://a.example\r", "noprotocol"),
        ("", "noprotocol"),
        (None, "noprotocol"),
    ],
)
def test_url_protocol(spark, url, expected):
    assert one_column(spark, [url], lambda c: url_protocol(c)) == [expected]


def test_composite_key(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (1, None), (-5, 0)], "a int, b int")
    got = [r[0] for r in df.select(composite_key("a", "b")).collect()]
    assert got == ["123", "123", None, "-50"]


def test_tokenize_keeps_empty_tokens(spark):
    got = one_column(spark, ["slow  link", "", "a\tb\nc\x0bd\x0ce\rf", "Router, again"], tokenize)
    assert got == [["slow", "", "link"], [""], ["a", "b", "c", "d", "e", "f"], ["Router,", "again"]]
