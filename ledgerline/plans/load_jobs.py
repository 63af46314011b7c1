"""Load jobs over a folder of tables: the full load, the monthly load and a
restart of the monthly load.

Each job builds a fresh ``TableStore`` in the session's work folder whose
stored tables start from the folder's stored tables, runs the load against it
and returns what the load appended (or its audit).  The folder itself is only
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import duckdb_sql as S
from ledgerline.plans import loads
from ledgerline.plans.defaults import FULL_LOAD_DATE, MONTH_LOAD_DATE, MONTH_LOAD_MONTH, MONTH_LOAD_YEAR
from ledgerline.schemas import CLIENT_CLEANED_COLUMNS, CLIENT_TEXT_COLUMNS, CLIENTS, number_column, stored_schema
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import (
    read_table,
    CLIENT_EXPORT,
    CLIENT_STORE,
    ESTIMATE_EXTRACT,
    ESTIMATES,
    INVOICE_EXTRACT,
    INVOICES,
    table_path,
)
from ledgerline.workspace import new_run_dir


def first_load_store(spark: SparkSession, tables: str) -> TableStore:
    """A store whose clients start from the stored clients; documents start empty."""
    return TableStore(spark, new_run_dir(spark, "full-load"), {"clients": table_path(tables, CLIENT_STORE)})


def month_store(spark: SparkSession, tables: str) -> TableStore:
    """A store whose clients, estimates and invoices start from the stored tables."""
    return TableStore(
        spark,
        new_run_dir(spark, "month-load"),
        {
            "clients": table_path(tables, CLIENT_STORE),
            "estimates": table_path(tables, ESTIMATES),
            "invoices": table_path(tables, INVOICES),
        },
    )


def load_clients_full(spark: SparkSession, tables: str) -> DataFrame:
    """First-time client load: one cleaned client per name; the rows appended."""
    store = TableStore(spark, new_run_dir(spark, "full-load"))
    result = loads.load_clients_full(store, read_table(spark, tables, CLIENT_EXPORT), FULL_LOAD_DATE)
    return spark.read.parquet(result["path"])


def _load_documents_full(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    store = first_load_store(spark, tables)
    extract = ESTIMATE_EXTRACT if kind == "estimate" else INVOICE_EXTRACT
    result = loads.load_documents_full(store, read_table(spark, tables, extract), kind, FULL_LOAD_DATE)
    return spark.read.schema(stored_schema(kind)).parquet(result["path"])


def load_estimates_full(spark: SparkSession, tables: str) -> DataFrame:
    """First-time load of every estimate file; the rows appended."""
    return _load_documents_full(spark, tables, "estimate")


def load_invoices_full(spark: SparkSession, tables: str) -> DataFrame:
    """First-time load of every invoice file; the rows appended."""
    return _load_documents_full(spark, tables, "invoice")


def load_all_full(spark: SparkSession, tables: str) -> DataFrame:
    """Clients, then estimates, then invoices; the audit of the run."""
    store = first_load_store(spark, tables)
    return loads.run_full_load(
        store,
        read_table(spark, tables, CLIENT_EXPORT),
        read_table(spark, tables, ESTIMATE_EXTRACT),
        read_table(spark, tables, INVOICE_EXTRACT),
        FULL_LOAD_DATE,
    )


def run_month(spark: SparkSession, tables: str, store: TableStore, **steps) -> DataFrame:
    """Run the standard month's load, or some of its ``steps``, into ``store``; its audit."""
    return loads.run_month_load(
        store,
        read_table(spark, tables, CLIENT_EXPORT),
        read_table(spark, tables, ESTIMATE_EXTRACT),
        read_table(spark, tables, INVOICE_EXTRACT),
        MONTH_LOAD_YEAR,
        MONTH_LOAD_MONTH,
        MONTH_LOAD_DATE,
        **steps,
    )


def load_new_clients_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly client load; the clients appended."""
    store = month_store(spark, tables)
    run_month(spark, tables, store, stop_after="clients")
    return store.read_appended("clients", CLIENTS)


def load_estimates_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly load up to the estimates; the estimates appended."""
    store = month_store(spark, tables)
    run_month(spark, tables, store, stop_after="estimates")
    return store.read_appended("estimates", stored_schema("estimate"))


def load_invoices_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly load of clients and invoices; the invoices appended."""
    store = month_store(spark, tables)
    run_month(spark, tables, store, kinds=["invoice"])
    return store.read_appended("invoices", stored_schema("invoice"))


def load_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly entry point; the audit counts of the run."""
    return run_month(spark, tables, month_store(spark, tables))


def resume_month_load(spark: SparkSession, tables: str) -> DataFrame:
    """A month load stopped after the clients, then run again in full.

    Returns the rows each stored table gained over both runs, which equal
    those of one uninterrupted run.
    """
    store = month_store(spark, tables)
    run_month(spark, tables, store, stop_after="clients")
    run_month(spark, tables, store)
    rows = [
        ("clients", store.read_appended("clients", CLIENTS).count()),
        ("estimates", store.read_appended("estimates", stored_schema("estimate")).count()),
        ("invoices", store.read_appended("invoices", stored_schema("invoice")).count()),
    ]
    return spark.createDataFrame(rows, "entity string, rows_added bigint").select(
        "entity", F.col("rows_added").cast("long")
    )


# Reference SQL (DuckDB) of what the loads append, over the tables as views.

_FULL_TS = f"TIMESTAMP '{FULL_LOAD_DATE.isoformat()} 00:00:00'"
_MONTH_TS = f"TIMESTAMP '{MONTH_LOAD_DATE.isoformat()} 00:00:00'"

LOAD_CLIENTS_FULL_SQL = f"""
SELECT {", ".join(f"{c}" for c in CLIENT_TEXT_COLUMNS)}, source_client_id, CAST(NULL AS DATE) AS join_date,
  {_FULL_TS} AS ingested_time, DATE '{FULL_LOAD_DATE.isoformat()}' AS ingested_date, CAST(NULL AS VARCHAR) AS source
FROM (
  SELECT {S.clean_name("full_name")} AS full_name,
    {", ".join(f"{S.sanitize(S.nt(c))} AS {c}" for c in CLIENT_TEXT_COLUMNS if c != "full_name")},
    source_client_id,
    row_number() OVER (PARTITION BY {S.clean_name("full_name")} ORDER BY row_pos) AS rn
  FROM client_export) WHERE rn = 1
"""


def conformed_sql(kind: str, number_sql: str, where: str = "true") -> str:
    """SQL of an extract's rows in stored shape, with their count of conversion failures."""
    table = "estimate_extract" if kind == "estimate" else "invoice_extract"
    amounts = ["subtotal", "sales_tax", "tax", "total"] if kind == "estimate" else [
        "subtotal", "tax", "total", "payment_received_less_refunds"]
    errors = " + ".join([f"CAST({S.failed_amount(a)} AS INT)" for a in amounts] + [
        f"CAST({S.failed_date(d)} AS INT)" for d in ("date_issued", "date_created")])
    tax = S.amount(f"coalesce({S.nt('tax')}, {S.nt('sales_tax')})") if kind == "estimate" else S.amount(S.nt("tax"))
    payment = f", {S.amount(S.nt('payment_received_less_refunds'))} AS payment_received_less_refunds" if kind == "invoice" else ""
    return f"""SELECT file_path, {number_sql} AS {number_column(kind)}, {S.clean_name("client_name")} AS full_name,
  {S.amount(S.nt("subtotal"))} AS subtotal, {tax} AS tax, {S.amount(S.nt("total"))} AS total,
  {S.date(S.nt("date_issued"))} AS date_issued, {S.date(S.nt("date_created"))} AS date_created{payment},
  {errors} AS parse_errors
FROM {table} WHERE {where}"""


def _stored_cols(kind: str) -> str:
    cols = [number_column(kind), "full_name", "subtotal", "tax", "total", "date_issued", "date_created"]
    if kind == "invoice":
        cols.append("payment_received_less_refunds")
    return ", ".join(cols)


def _full_sql(kind: str) -> str:
    conformed = conformed_sql(kind, S.sanitize(S.nt(number_column(kind))))
    return f"""
WITH c AS ({conformed}),
bad AS (SELECT file_path FROM c GROUP BY file_path HAVING sum(parse_errors) > 0)
SELECT {_stored_cols(kind)}, {_FULL_TS} AS ingested_time, DATE '{FULL_LOAD_DATE.isoformat()}' AS ingested_date
FROM c WHERE file_path NOT IN (SELECT file_path FROM bad) AND full_name <> ''
"""


LOAD_ESTIMATES_FULL_SQL = _full_sql("estimate")
LOAD_INVOICES_FULL_SQL = _full_sql("invoice")

_MONTH_PATH = {k: f"{k}s/{MONTH_LOAD_YEAR}/{MONTH_LOAD_YEAR}-{MONTH_LOAD_MONTH}.csv" for k in ("estimate", "invoice")}

_INSERTABLE = f"""
batch_names AS (
  SELECT DISTINCT {S.clean_name("client_name")} AS full_name FROM estimate_extract
  WHERE file_path = '{_MONTH_PATH["estimate"]}'),
stored AS (SELECT DISTINCT full_name FROM client_store WHERE full_name IS NOT NULL),
export_names AS (SELECT DISTINCT {S.clean_name("full_name")} AS full_name FROM client_export),
insertable AS (
  SELECT full_name FROM batch_names WHERE full_name <> '' AND full_name NOT IN (SELECT full_name FROM stored)
  INTERSECT SELECT full_name FROM export_names)
"""

LOAD_NEW_CLIENTS_MONTH_SQL = f"""
WITH {_INSERTABLE},
survivors AS (
  SELECT * FROM (
    SELECT {", ".join((S.clean(S.nt(c)) if c in CLIENT_CLEANED_COLUMNS else S.nt(c)) + f" AS {c}" for c in CLIENT_TEXT_COLUMNS)},
      source_client_id,
      row_number() OVER (PARTITION BY {S.clean_name("full_name")} ORDER BY source_client_id DESC NULLS LAST, row_pos) AS rn
    FROM client_export) WHERE rn = 1),
firsts AS (
  SELECT {S.clean_name("client_name")} AS full_name, min({S.date(S.nt("date_created"))}) AS join_date
  FROM estimate_extract WHERE file_path = '{_MONTH_PATH["estimate"]}' GROUP BY 1)
SELECT s.{", s.".join(CLIENT_TEXT_COLUMNS)}, s.source_client_id, f.join_date,
  {_MONTH_TS} AS ingested_time, DATE '{MONTH_LOAD_DATE.isoformat()}' AS ingested_date, CAST(NULL AS VARCHAR) AS source
FROM survivors s JOIN insertable i ON s.full_name = i.full_name LEFT JOIN firsts f ON f.full_name = s.full_name
"""


def _month_sql(kind: str) -> str:
    number = number_column(kind)
    stored = "estimates" if kind == "estimate" else "invoices"
    conformed = conformed_sql(kind, S.nt(number), f"file_path = '{_MONTH_PATH[kind]}'")
    return f"""
WITH {_INSERTABLE},
known AS (SELECT full_name FROM stored UNION SELECT full_name FROM insertable),
c AS ({conformed})
SELECT {_stored_cols(kind)}, {_MONTH_TS} AS ingested_time, DATE '{MONTH_LOAD_DATE.isoformat()}' AS ingested_date
FROM c
WHERE full_name IN (SELECT full_name FROM known)
  AND ({number} IS NULL OR {number} NOT IN (SELECT {number} FROM {stored} WHERE {number} IS NOT NULL))
  AND (SELECT coalesce(sum(parse_errors), 0) FROM c) = 0
"""


LOAD_ESTIMATES_MONTH_SQL = _month_sql("estimate")
LOAD_INVOICES_MONTH_SQL = _month_sql("invoice")
