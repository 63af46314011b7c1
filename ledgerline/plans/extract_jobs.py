"""Jobs over the raw monthly extracts: conforming, rejects, file status and
profiles, repeated documents, late rows, unknown clients and stubs.

Checks that cover both extracts run per extract and are unioned by name, so
each extract is scanned once per job with only the columns the check needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import MONEY
from ledgerline.functions.text import clean_name, is_blank
from ledgerline.operators import quality
from ledgerline.operators.approx import heavy_names
from ledgerline.operators.conform import conform_extract
from ledgerline.operators.dedup import latest_versions
from ledgerline.operators.names import first_created_dates, stored_names
from ledgerline.plans import duckdb_sql as S
from ledgerline.plans.defaults import FULL_LOAD_DATE
from ledgerline.schemas import number_column
from ledgerline.sources.tables import CLIENT_STORE, ESTIMATE_EXTRACT, INVOICE_EXTRACT, read_table
from ledgerline.workspace import cut_lineage

KINDS = (("estimate", ESTIMATE_EXTRACT), ("invoice", INVOICE_EXTRACT))


def _both(spark: SparkSession, tables: str, check) -> DataFrame:
    parts = [check(read_table(spark, tables, name), kind, name) for kind, name in KINDS]
    return parts[0].unionByName(parts[1])


def conform_estimate_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw estimate line in stored shape, with its count of conversion failures."""
    return conform_extract(read_table(spark, tables, ESTIMATE_EXTRACT), "estimate")


def conform_invoice_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw invoice line in stored shape, with its count of conversion failures."""
    return conform_extract(read_table(spark, tables, INVOICE_EXTRACT), "invoice")


def coercion_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every present amount or date text that does not convert."""
    return _both(spark, tables, quality.coercion_rejects)


def blank_name_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Extract rows without a usable client name."""
    return _both(spark, tables, quality.blank_name_rejects)


def file_load_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: rows, unconvertible and nameless rows, loaded or failed."""
    return _both(spark, tables, quality.file_load_status)


def extract_file_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: rows, tax header, issue date range, second download."""
    return _both(spark, tables, quality.extract_file_profile)


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Document numbers on several rows, and whether the copies agree."""
    return _both(spark, tables, quality.duplicate_documents)


def late_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that arrived in a file of a later month than their issue month."""
    return _both(spark, tables, quality.late_documents)


def unknown_client_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rows naming a client that is not stored."""
    # Written, so that a client with very many rows can be split in the join.
    known = cut_lineage(stored_names(read_table(spark, tables, CLIENT_STORE)))
    return _both(spark, tables, lambda raw, kind, name: quality.unknown_client_rows(raw, known, name))


def _latest_versions(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """The newest exported version of each document of one extract."""
    year, month = (F.regexp_extract("file_path", quality.FILE_MONTH_PATTERN, i).try_cast("int") for i in (1, 2))
    number = number_column(kind)
    filed = F.coalesce(year * 12 + month, F.lit(0)).alias("filed")
    paid = F.col("payment_received_less_refunds") if kind == "invoice" else F.lit(None).cast(MONEY)
    return latest_versions(conform_extract(raw, kind), F.col(number), F.struct(filed, "row_pos")).select(
        F.lit(table_name).alias("table_name"),
        "row_pos",
        F.col(number).alias("document_number"),
        "full_name",
        "total",
        "date_issued",
        paid.alias("payment_received_less_refunds"),
        "versions",
    )


def latest_document_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The current state of every document over all monthly files."""
    return _both(spark, tables, _latest_versions)


def stub_clients(spark: SparkSession, tables: str, run_date: dt.date = FULL_LOAD_DATE) -> DataFrame:
    """A minimal client for every document name that is not stored yet."""
    names = [
        read_table(spark, tables, name).select(clean_name(F.col("client_name")).alias("full_name"))
        for _, name in KINDS
    ]
    distinct = names[0].unionByName(names[1]).filter(~is_blank("full_name")).distinct()
    return quality.stub_clients(
        distinct, read_table(spark, tables, CLIENT_STORE), dt.datetime.combine(run_date, dt.time())
    )


def first_estimate_date(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest parsed creation date of each client's estimates."""
    return first_created_dates(read_table(spark, tables, ESTIMATE_EXTRACT))


def approx_heavy_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Clients holding at least 1% of all estimate lines, found in one pass."""
    return heavy_names(read_table(spark, tables, ESTIMATE_EXTRACT))


# Reference SQL (DuckDB) of the jobs above, over the tables as views.

_AMOUNTS = {"estimate": ("subtotal", "sales_tax", "tax", "total"),
            "invoice": ("subtotal", "tax", "total", "payment_received_less_refunds")}
_DATES = ("date_issued", "date_created")
_TABLES = {"estimate": "estimate_extract", "invoice": "invoice_extract"}
_NUMBERS = {"estimate": "estimate_number", "invoice": "invoice_number"}


def _errors(kind: str) -> str:
    return " + ".join(
        [f"CAST({S.failed_amount(a)} AS INT)" for a in _AMOUNTS[kind]]
        + [f"CAST({S.failed_date(d)} AS INT)" for d in _DATES]
    )


def _conform_sql(kind: str) -> str:
    tax = (
        S.amount(f"coalesce({S.nt('tax')}, {S.nt('sales_tax')})") if kind == "estimate" else S.amount(S.nt("tax"))
    )
    payment = f", {S.amount(S.nt('payment_received_less_refunds'))} AS payment_received_less_refunds" if kind == "invoice" else ""
    return f"""
SELECT row_pos, file_path, {S.nt(_NUMBERS[kind])} AS {_NUMBERS[kind]}, {S.clean_name("client_name")} AS full_name,
  {S.amount(S.nt("subtotal"))} AS subtotal, {tax} AS tax, {S.amount(S.nt("total"))} AS total,
  {S.date(S.nt("date_issued"))} AS date_issued, {S.date(S.nt("date_created"))} AS date_created{payment},
  CAST({_errors(kind)} AS INT) AS parse_errors
FROM {_TABLES[kind]}
"""


CONFORM_ESTIMATE_EXTRACT_SQL = _conform_sql("estimate")
CONFORM_INVOICE_EXTRACT_SQL = _conform_sql("invoice")


def _union(per_kind) -> str:
    return " UNION ALL ".join(f"({per_kind(k)})" for k in ("estimate", "invoice"))


def _coercion(kind: str) -> str:
    checks = [(a, S.failed_amount(a)) for a in _AMOUNTS[kind]] + [(d, S.failed_date(d)) for d in _DATES]
    return " UNION ALL ".join(
        f"SELECT '{_TABLES[kind]}' AS table_name, row_pos, file_path, '{c}' AS column_name, {c} AS raw_value "
        f"FROM {_TABLES[kind]} WHERE {cond}"
        for c, cond in checks
    )


COERCION_REJECTS_SQL = _union(_coercion)

BLANK_NAME_REJECTS_SQL = _union(
    lambda k: f"""SELECT '{_TABLES[k]}' AS table_name, row_pos, file_path, client_name,
  CASE WHEN {S.nt("client_name")} IS NULL THEN 'null name' ELSE 'blank name' END AS reason
FROM {_TABLES[k]} WHERE {S.clean_name("client_name")} IS NULL OR {S.clean_name("client_name")} = ''"""
)

FILE_LOAD_STATUS_SQL = _union(
    lambda k: f"""SELECT file_path, '{_TABLES[k]}' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE {_errors(k)} > 0) AS bad_rows,
  count(*) FILTER (WHERE {S.clean_name("client_name")} IS NULL OR {S.clean_name("client_name")} = '') AS blank_name_rows,
  CASE WHEN count(*) FILTER (WHERE {_errors(k)} > 0) > 0 THEN 'failed' ELSE 'loaded' END AS status
FROM {_TABLES[k]} GROUP BY file_path"""
)

EXTRACT_FILE_PROFILE_SQL = _union(
    lambda k: f"""SELECT file_path, '{_TABLES[k]}' AS table_name, count(*) AS rows,
  CASE WHEN count({S.nt("tax")}) > 0 THEN 'tax'
       WHEN {"count(" + S.nt("sales_tax") + ")" if k == "estimate" else "0"} > 0 THEN 'sales_tax' ELSE 'none' END AS tax_header,
  min({S.date(S.nt("date_issued"))}) AS first_issued, max({S.date(S.nt("date_issued"))}) AS last_issued,
  file_path LIKE '% (1).csv' AS second_download
FROM {_TABLES[k]} GROUP BY file_path"""
)


def _dups(kind: str) -> str:
    others = [_NUMBERS[kind], "client_name", *_AMOUNTS[kind], *_DATES]
    distinct_rows = ", ".join(S.nt(c) for c in others)
    return f"""SELECT '{_TABLES[kind]}' AS table_name, n AS document_number, count(*) AS row_count,
  count(DISTINCT file_path) AS file_count, count(DISTINCT fp) = 1 AS all_identical
FROM (SELECT {S.nt(_NUMBERS[kind])} AS n, file_path, row({distinct_rows}) AS fp FROM {_TABLES[kind]})
WHERE n IS NOT NULL GROUP BY n HAVING count(*) >= 2"""


DUPLICATE_DOCUMENTS_SQL = _union(_dups)

LATE_DOCUMENTS_SQL = _union(
    lambda k: f"""SELECT table_name, row_pos, file_path, document_number, date_issued, months_late FROM (
  SELECT '{_TABLES[k]}' AS table_name, row_pos, file_path, {_NUMBERS[k]} AS document_number,
    {S.date(S.nt("date_issued"))} AS date_issued,
    CAST(CAST(regexp_extract(file_path, '(\\d{{4}})-(\\d{{1,2}})( \\(\\d+\\))?\\.csv$', 1) AS INT) * 12
       + CAST(regexp_extract(file_path, '(\\d{{4}})-(\\d{{1,2}})( \\(\\d+\\))?\\.csv$', 2) AS INT)
       - (year({S.date(S.nt("date_issued"))}) * 12 + month({S.date(S.nt("date_issued"))})) AS INT) AS months_late
  FROM {_TABLES[k]}) WHERE months_late > 0"""
)

UNKNOWN_CLIENT_DOCUMENTS_SQL = _union(
    lambda k: f"""SELECT '{_TABLES[k]}' AS table_name, row_pos, file_path, {S.clean_name("client_name")} AS full_name
FROM {_TABLES[k]}
WHERE {S.clean_name("client_name")} <> ''
  AND {S.clean_name("client_name")} NOT IN (SELECT full_name FROM client_store WHERE full_name IS NOT NULL)"""
)

STUB_CLIENTS_SQL = f"""
SELECT DISTINCT n AS full_name, TIMESTAMP '{FULL_LOAD_DATE.isoformat()} 00:00:00' AS ingested_time, 'stub' AS source
FROM (SELECT {S.clean_name("client_name")} AS n FROM estimate_extract
      UNION ALL SELECT {S.clean_name("client_name")} FROM invoice_extract)
WHERE n <> '' AND n NOT IN (SELECT full_name FROM client_store WHERE full_name IS NOT NULL)
"""

FIRST_ESTIMATE_DATE_SQL = f"""
SELECT n AS full_name, min(d) AS first_estimate_date FROM (
  SELECT {S.clean_name("client_name")} AS n, {S.date(S.nt("date_created"))} AS d FROM estimate_extract)
WHERE n <> '' GROUP BY n
"""


def _latest(kind: str) -> str:
    number = S.nt(_NUMBERS[kind])
    filed = r"regexp_extract(file_path, '(\d{4})-(\d{1,2})[^/]*$', {})"
    month = " * 12 + ".join(f"TRY_CAST({filed.replace('{}', i)} AS INT)" for i in "12")
    paid = S.amount(S.nt("payment_received_less_refunds")) if kind == "invoice" else "CAST(NULL AS DECIMAL(18,2))"
    document = f"coalesce('n' || {number}, 'r' || row_pos)"
    return f"""SELECT '{_TABLES[kind]}' AS table_name, row_pos, {number} AS document_number,
  {S.clean_name("client_name")} AS full_name, {S.amount(S.nt("total"))} AS total, {S.date(S.nt("date_issued"))} AS date_issued,
  {paid} AS payment_received_less_refunds, count(*) OVER (PARTITION BY {document}) AS versions
FROM {_TABLES[kind]}
QUALIFY row_number() OVER (PARTITION BY {document} ORDER BY coalesce({month}, 0) DESC, row_pos DESC) = 1"""


LATEST_DOCUMENT_VERSIONS_SQL = _union(_latest)
