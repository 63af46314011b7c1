"""Schemas of the raw exports and the stored tables.

Raw exports are read as text only: inferring types would turn postal codes
and phone numbers into numbers and lose leading zeros.  Stored tables carry
the typed columns below.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLIENT_TEXT_COLUMNS = (
    "full_name",
    "email_address",
    "phone_mobile",
    "phone_other",
    "address",
    "address_2",
    "city",
    "state_province",
    "zip_postal_code",
    "private_notes",
)

# Columns the monthly load cleans; phones and postal codes are kept as given.
CLIENT_CLEANED_COLUMNS = (
    "full_name",
    "email_address",
    "address",
    "address_2",
    "city",
    "state_province",
    "private_notes",
)

CLIENT_EXPORT = T.StructType(
    [T.StructField("row_pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CLIENT_TEXT_COLUMNS]
    + [T.StructField("source_client_id", T.LongType())]
)

CLIENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLIENT_TEXT_COLUMNS]
    + [
        T.StructField("source_client_id", T.LongType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("ingested_time", T.TimestampNTZType()),
        T.StructField("ingested_date", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)
CLIENT_COLUMNS = tuple(CLIENTS.fieldNames())

# Rows of a repeated client name set aside by the full load.
DUP_NAME_CLIENTS = T.StructType(
    [T.StructField("row_pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CLIENT_TEXT_COLUMNS]
    + [
        T.StructField("source_client_id", T.LongType()),
        T.StructField("ingested_time", T.TimestampNTZType()),
    ]
)

_DOC_TAIL = [
    T.StructField("subtotal", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("total", MONEY),
    T.StructField("date_issued", T.DateType()),
    T.StructField("date_created", T.DateType()),
]
_STAMPS = [
    T.StructField("ingested_time", T.TimestampNTZType()),
    T.StructField("ingested_date", T.DateType()),
]

ESTIMATES = T.StructType(
    [T.StructField("estimate_number", T.StringType()), T.StructField("full_name", T.StringType())]
    + _DOC_TAIL
    + _STAMPS
)
INVOICES = T.StructType(
    [T.StructField("invoice_number", T.StringType()), T.StructField("full_name", T.StringType())]
    + _DOC_TAIL
    + [T.StructField("payment_received_less_refunds", MONEY)]
    + _STAMPS
)

# Raw extract rows as they come out of the monthly files, every field text.
ESTIMATE_RAW_FIELDS = (
    "estimate_number",
    "client_name",
    "subtotal",
    "sales_tax",
    "tax",
    "total",
    "date_issued",
    "date_created",
)
INVOICE_RAW_FIELDS = (
    "invoice_number",
    "client_name",
    "subtotal",
    "tax",
    "total",
    "date_issued",
    "date_created",
    "payment_received_less_refunds",
)


def raw_extract_schema(kind: str) -> T.StructType:
    fields = ESTIMATE_RAW_FIELDS if kind == "estimate" else INVOICE_RAW_FIELDS
    return T.StructType(
        [T.StructField("row_pos", T.LongType()), T.StructField("file_path", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
    )


def stored_schema(kind: str) -> T.StructType:
    return ESTIMATES if kind == "estimate" else INVOICES


def number_column(kind: str) -> str:
    return "estimate_number" if kind == "estimate" else "invoice_number"


def amount_columns(kind: str) -> tuple[str, ...]:
    """Raw amount columns of an extract, in file order."""
    if kind == "estimate":
        return ("subtotal", "sales_tax", "tax", "total")
    return ("subtotal", "tax", "total", "payment_received_less_refunds")


DATE_COLUMNS = ("date_issued", "date_created")
