"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean,
    clean_name,
    has_bad_chars,
    has_multiple_at,
    is_valid_email,
    month_key,
    normalize_spacing,
    null_tokens,
    parse_amount,
    parse_date,
    sanitize,
)


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


CLEANING = [
    ("O'Neil", "O Neil", "O Neil"),
    (" Ann\tLee; ", " Ann Lee  ", "Ann Lee"),
    ("a_b@x.example", "a b@x.example", "a b@x.example"),
    ("a\r\nb\u0000c", "a  b c", "a  b c"),
    (" Bo ", " Bo ", "Bo"),
    ('%_;\\"', "     ", ""),
    (None, None, None),
    ("　Zoë ", "　Zoë ", "Zoë"),
]


@pytest.mark.parametrize("raw,sanitized,cleaned", CLEANING)
def test_sanitize_and_clean(spark, raw, sanitized, cleaned):
    assert _one(spark, [raw], sanitize) == [sanitized]
    assert _one(spark, [raw], clean) == [cleaned]


def test_sanitize_keeps_length_and_is_idempotent(spark):
    values = [v for v, _, _ in CLEANING if v is not None]
    once = _one(spark, values, sanitize)
    assert [len(v) for v in once] == [len(v) for v in values]
    assert _one(spark, once, sanitize) == once
    cleaned = _one(spark, values, clean)
    assert _one(spark, cleaned, clean) == cleaned


def test_null_tokens_match_exactly(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", " NA", "na", "Nan ", None, "x"]
    got = _one(spark, values, null_tokens)
    assert got == [None] * 10 + [" NA", "na", "Nan ", None, "x"]


def test_clean_name_reads_tokens_before_cleaning(spark):
    assert _one(spark, ["NULL", " NULL ", "  ", None], clean_name) == [None, "NULL", "", None]


EMAILS = [
    ("a@x.example", True, False, False),
    ("a_b@x.example", True, False, False),
    ("noat", True, False, False),
    ("", True, False, False),
    ("a+t@x.example", False, True, False),
    ("a b@x.example", False, True, False),
    ("é@x.example", False, True, False),
    ("a@x@y", False, False, True),
    ("a@x,b@y", False, True, True),
    (None, False, False, False),
]


@pytest.mark.parametrize("email,valid,bad,multi", EMAILS)
def test_email_rules(spark, email, valid, bad, multi):
    assert _one(spark, [email], is_valid_email) == [valid]
    assert _one(spark, [email], has_bad_chars) == [bad]
    assert _one(spark, [email], has_multiple_at) == [multi]


def test_parse_amount(spark):
    values = ["12.50", " 12.50 ", "-1234.5", "0", "1,234.50", "$12.00", "abc", "12.", "12.345", None, "007.10"]
    expected = [Decimal("12.50"), Decimal("12.50"), Decimal("-1234.50"), Decimal("0.00"), None, None, None, None,
                None, None, Decimal("7.10")]
    assert _one(spark, values, parse_amount) == expected


def test_parse_date(spark):
    values = ["9/30/2025", "10/1/2025", "2025-07-01", "13/45/2024", "TBD", "2/29/2023", "2/29/2024", None, " 9/1/2025"]
    expected = [dt.date(2025, 9, 30), dt.date(2025, 10, 1), dt.date(2025, 7, 1), None, None, None,
                dt.date(2024, 2, 29), None, None]
    assert _one(spark, values, parse_date) == expected


def test_month_key_and_normalize(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(month_key("d")).collect()] == ["2025-03", None]
    assert _one(spark, ["  ANN \t  Lee ", "ann lee"], normalize_spacing) == ["ann lee", "ann lee"]
