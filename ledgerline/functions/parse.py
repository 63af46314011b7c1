"""Conversions from export text to typed values, with failure detection.

A value that is present but does not convert is a *reject*: the text is not
NULL (after null tokens) and the converted value is NULL.  Every conversion
uses Spark's ``try_`` functions, so ANSI mode never throws on bad input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import _col, strip_whitespace

MONEY = "decimal(18,2)"

# Plain decimal money text: optional minus, digits, optional point with one or
# two digits.  Thousands separators and currency signs are not accepted.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Export date formats: M/D/YYYY without padding, and ISO YYYY-MM-DD.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def parse_amount(c: Column | str) -> Column:
    """Money text to decimal(18,2); outer blanks ignored; NULL if it does not parse."""
    t = strip_whitespace(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))


def format_pattern(date_format: str) -> str:
    """A regular expression for dates of a format: ``M`` and ``d`` take one or two digits, longer fields exactly theirs."""

    def digits(field: re.Match) -> str:
        return "[0-9]{1,2}" if len(field[0]) == 1 else f"[0-9]{{{len(field[0])}}}"

    return "^" + re.sub(r"y+|M+|d+", digits, re.sub(r"[^\w\s/-]", r"\\\g<0>", date_format)) + "$"


def parse_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Date text to a date by the first format that it has; NULL if it does not parse.

    Formats are numeric ones of Spark's date patterns, by default M/D/YYYY and YYYY-MM-DD.
    """
    c = _col(c)
    return F.coalesce(*(F.when(c.rlike(format_pattern(f)), F.try_to_date(c, f)) for f in formats))


def failed(text: Column, value: Column) -> Column:
    """True where text is present but its conversion gave NULL."""
    return text.isNotNull() & value.isNull()


def month_key(c: Column | str) -> Column:
    """Date to its 'yyyy-MM' month text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label(month_num: Column) -> Column:
    """Month number 1..12 to its English short name Jan..Dec."""
    return F.date_format(F.make_date(F.lit(2000), month_num, F.lit(1)), "MMM")
