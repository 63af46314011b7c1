"""Conform raw extract rows to the stored document schema.

A raw row carries text for every field.  Conforming reads null tokens,
cleans the client name, converts amounts and dates, and counts how many
present values failed to convert.  The estimate tax header changed in 2024
from ``Sales tax`` to ``Tax``; the tax is whichever of the two is present.
All of it is one projection, so it fuses with the scan in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import DATE_FORMATS, failed, parse_amount, parse_date
from ledgerline.functions.text import clean, null_tokens, sanitize
from ledgerline.schemas import DATE_COLUMNS, amount_columns, number_column, raw_extract_schema


def fill_missing_columns(raw: DataFrame, kind: str) -> DataFrame:
    """Add every raw field the input lacks as a NULL text column."""
    present = set(raw.columns)
    missing = [f.name for f in raw_extract_schema(kind).fields if f.name not in present]
    if not missing:
        return raw
    return raw.withColumns({m: F.lit(None).cast(raw_extract_schema(kind)[m].dataType) for m in missing})


def missing_columns(raw: DataFrame, kind: str) -> list[str]:
    present = set(raw.columns)
    return [f.name for f in raw_extract_schema(kind).fields if f.name not in present]


def conversion_failures(kind: str, date_formats: Sequence[str] = DATE_FORMATS) -> list[tuple[str, Column, Column]]:
    """(column name, text after null tokens, converted value) for each typed field."""
    out = []
    for name in amount_columns(kind):
        text = null_tokens(F.col(name))
        out.append((name, text, parse_amount(text)))
    for name in DATE_COLUMNS:
        text = null_tokens(F.col(name))
        out.append((name, text, parse_date(text, date_formats)))
    return out


def parse_error_count(kind: str, date_formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Number of present amount or date texts of the row that do not convert."""
    flags = [failed(t, v).cast("int") for _, t, v in conversion_failures(kind, date_formats)]
    return reduce(lambda a, b: a + b, flags).cast("int")


# Conform projections by SparkContext and arguments.  Building the
# expression tree takes a few thousand calls into the JVM; a stream builds it
# once instead of once per micro-batch.  Unresolved columns are reusable.
_PROJECTIONS: dict = {}


def conform_extract(
    raw: DataFrame, kind: str, sanitize_number: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Typed rows in stored-table shape, keeping row_pos, file_path and parse_errors.

    ``kind`` is 'estimate' or 'invoice'.  Columns: row_pos, file_path, the
    document number (null tokens read, optionally sanitized), full_name =
    clean(client_name), subtotal, tax, total, date_issued, date_created,
    [payment_received_less_refunds,] parse_errors.
    """
    raw = fill_missing_columns(raw, kind)
    key = (id(raw.sparkSession.sparkContext), kind, sanitize_number, tuple(date_formats))
    if key not in _PROJECTIONS:
        _PROJECTIONS[key] = _conform_columns(kind, sanitize_number, date_formats)
    return raw.select(*_PROJECTIONS[key])


def _conform_columns(kind: str, sanitize_number: bool, date_formats: Sequence[str]) -> list[Column]:
    number = null_tokens(F.col(number_column(kind)))
    if sanitize_number:
        number = sanitize(number)
    if kind == "estimate":
        tax = parse_amount(F.coalesce(null_tokens(F.col("tax")), null_tokens(F.col("sales_tax"))))
    else:
        tax = parse_amount(null_tokens(F.col("tax")))
    cols = [
        F.col("row_pos"),
        F.col("file_path"),
        number.alias(number_column(kind)),
        clean(null_tokens(F.col("client_name"))).alias("full_name"),
        parse_amount(null_tokens(F.col("subtotal"))).alias("subtotal"),
        tax.alias("tax"),
        parse_amount(null_tokens(F.col("total"))).alias("total"),
        parse_date(null_tokens(F.col("date_issued")), date_formats).alias("date_issued"),
        parse_date(null_tokens(F.col("date_created")), date_formats).alias("date_created"),
    ]
    if kind == "invoice":
        cols.append(
            parse_amount(null_tokens(F.col("payment_received_less_refunds"))).alias("payment_received_less_refunds")
        )
    cols.append(parse_error_count(kind, date_formats).alias("parse_errors"))
    return cols
