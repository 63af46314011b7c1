"""Jobs that keep the stored tables right: refresh, repair, merge and undo.

Each works on a store that starts from the folder's stored tables; the folder
itself is only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import duckdb_sql as S
from ledgerline.plans import upkeep
from ledgerline.plans.defaults import MONTH_LOAD_DATE
from ledgerline.plans.document_upkeep import refresh_documents
from ledgerline.plans.load_jobs import conformed_sql, month_store
from ledgerline.schemas import CLIENT_CLEANED_COLUMNS, CLIENT_TEXT_COLUMNS, number_column, stored_schema
from ledgerline.sources.tables import CLIENT_EXPORT, extract_table, read_table


def refresh_stored_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Stored clients with the newest contact data of the client snapshot."""
    return upkeep.refresh_clients(month_store(spark, tables), read_table(spark, tables, CLIENT_EXPORT))


def merge_duplicate_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Client names given up for another spelling, with the documents that moved."""
    return upkeep.merge_duplicate_clients(month_store(spark, tables))


def undo_month_load(spark: SparkSession, tables: str, run_date: dt.date = MONTH_LOAD_DATE) -> DataFrame:
    """Rows removed and left per table after taking a day's monthly load back."""
    return upkeep.undo_load(month_store(spark, tables), run_date)


def recover_client_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Stored clients given a usable email address again from the client snapshot."""
    return upkeep.recover_emails(month_store(spark, tables), read_table(spark, tables, CLIENT_EXPORT))


def refresh_stored_documents(spark: SparkSession, tables: str, run_date: dt.date = MONTH_LOAD_DATE) -> DataFrame:
    """Documents added, updated and unchanged per month after applying every monthly file in order."""
    extracts = {kind: read_table(spark, tables, extract_table(kind)) for kind in upkeep.KINDS}
    return refresh_documents(month_store(spark, tables), extracts, run_date)


# Reference SQL (DuckDB) over the same tables.

_CONTACT = [c for c in (*CLIENT_TEXT_COLUMNS, "source_client_id") if c != "full_name"]
_EXPORTED = ", ".join(
    (S.clean(S.nt(c)) if c in CLIENT_CLEANED_COLUMNS else S.nt(c)) + f" AS {c}" for c in CLIENT_TEXT_COLUMNS
)
_TAKES = (
    "(n.full_name IS NOT NULL AND (c.source_client_id IS NULL OR coalesce(n.source_client_id >= c.source_client_id, false)))"
)

REFRESH_STORED_CLIENTS_SQL = f"""
WITH newest AS (
  SELECT {_EXPORTED}, source_client_id FROM client_export WHERE {S.clean_name("full_name")} IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY {S.clean_name("full_name")} ORDER BY source_client_id DESC NULLS LAST, row_pos) = 1)
SELECT c.full_name, {", ".join(f"CASE WHEN {_TAKES} THEN n.{c} ELSE c.{c} END AS {c}" for c in _CONTACT)},
  c.join_date, c.ingested_time, c.ingested_date, c.source,
  {_TAKES} AND ({" OR ".join(f"n.{c} IS DISTINCT FROM c.{c}" for c in _CONTACT)}) AS changed
FROM client_store c LEFT JOIN newest n ON c.full_name = n.full_name
"""

_NORMAL = f"trim(regexp_replace(lower(full_name), '[' || {S.WS} || ']+', ' ', 'g'), {S.WS})"

MERGE_DUPLICATE_CLIENTS_SQL = f"""
WITH names AS (
  SELECT full_name, {_NORMAL} AS normal, max(source_client_id) AS id
  FROM client_store WHERE full_name IS NOT NULL GROUP BY 1, 2),
kept AS (
  SELECT full_name AS merged_name,
    first_value(full_name) OVER (PARTITION BY normal ORDER BY id DESC NULLS LAST, full_name) AS kept_name
  FROM names WHERE normal <> '')
SELECT merged_name, kept_name,
  (SELECT count(*) FROM estimates e WHERE e.full_name = merged_name) AS estimates_moved,
  (SELECT count(*) FROM invoices i WHERE i.full_name = merged_name) AS invoices_moved
FROM kept WHERE merged_name <> kept_name
"""

_RUN_DAY = f"DATE '{MONTH_LOAD_DATE.isoformat()}'"

UNDO_MONTH_LOAD_SQL = f"""
WITH e AS (SELECT full_name, ingested_date IS NOT DISTINCT FROM {_RUN_DAY} AS gone FROM estimates),
i AS (SELECT full_name, ingested_date IS NOT DISTINCT FROM {_RUN_DAY} AS gone FROM invoices),
needed AS (SELECT full_name FROM e WHERE NOT gone UNION SELECT full_name FROM i WHERE NOT gone),
c AS (
  SELECT ingested_date IS NOT DISTINCT FROM {_RUN_DAY}
    AND NOT EXISTS (SELECT 1 FROM needed n WHERE n.full_name = client_store.full_name) AS gone FROM client_store)
SELECT 'clients' AS entity, count_if(gone) AS rows_removed, count_if(NOT gone) AS rows_left FROM c
UNION ALL SELECT 'estimates', count_if(gone), count_if(NOT gone) FROM e
UNION ALL SELECT 'invoices', count_if(gone), count_if(NOT gone) FROM i
"""

_USABLE = "regexp_full_match({}, '[a-zA-Z0-9._-]+@[a-zA-Z0-9._-]+')"
_OFFER = S.strip(S.nt("email_address"))

RECOVER_CLIENT_EMAILS_SQL = f"""
WITH offers AS (
  SELECT {S.clean_name("full_name")} AS full_name, {_OFFER} AS offer
  FROM client_export WHERE {S.clean_name("full_name")} <> '' AND {_USABLE.format(_OFFER)}
  QUALIFY row_number() OVER (
    PARTITION BY {S.clean_name("full_name")} ORDER BY source_client_id DESC NULLS LAST, row_pos) = 1)
SELECT c.full_name, c.email_address AS stored_email, o.offer AS recovered_email
FROM client_store c JOIN offers o ON c.full_name = o.full_name
WHERE NOT coalesce({_USABLE.format("c.email_address")}, false)
"""


def _refreshed(kind: str) -> str:
    number, table = number_column(kind), f"{kind}s"
    values = [c for c in stored_schema(kind).names if c != number and not c.startswith("ingested_")]
    month = r"regexp_extract(file_path, '(\d{4})-(\d{1,2})( \(\d+\))?\.csv$', {})"
    label = f"CASE WHEN {month.replace('{}', '1')} <> '' THEN {month.replace('{}', '1')} || '-' || lpad({month.replace('{}', '2')}, 2, '0') END"
    given = "struct_pack(" + ", ".join(f"{c} := {c}" for c in values) + ")"
    return f"""
SELECT '{table}' AS entity, * FROM (
WITH c AS (SELECT *, {label} AS month, {given} AS given
  FROM ({conformed_sql(kind, "row_pos, " + S.sanitize(S.nt(number)))})),
good AS (SELECT * FROM c WHERE full_name <> ''
  AND file_path NOT IN (SELECT file_path FROM c WHERE parse_errors > 0)),
monthly AS (SELECT * FROM good
  QUALIFY {number} IS NULL OR row_number() OVER (PARTITION BY {number}, month ORDER BY row_pos DESC) = 1),
ordered AS (SELECT *, row_number() OVER w AS nth, lag(given) OVER w AS previous FROM monthly
  WINDOW w AS (PARTITION BY {number} ORDER BY month NULLS FIRST)),
stored AS (SELECT {number}, {given} AS old FROM {table}),
steps AS (SELECT month, CASE
  WHEN {number} IS NULL THEN 'added'
  WHEN nth > 1 THEN CASE WHEN given IS DISTINCT FROM previous THEN 'updated' ELSE 'unchanged' END
  WHEN {number} NOT IN (SELECT {number} FROM stored WHERE {number} IS NOT NULL) THEN 'added'
  WHEN EXISTS (SELECT 1 FROM stored s WHERE s.{number} = o.{number} AND s.old IS DISTINCT FROM o.given) THEN 'updated'
  ELSE 'unchanged' END AS change FROM ordered o
  UNION ALL SELECT month, 'read' FROM c)
SELECT month, count_if(change = 'read') AS rows_read, count_if(change = 'added') AS documents_added,
  count_if(change = 'updated') AS documents_updated, count_if(change = 'unchanged') AS documents_unchanged
FROM steps GROUP BY month)"""


REFRESH_STORED_DOCUMENTS_SQL = " UNION ALL ".join(_refreshed(kind) for kind in upkeep.KINDS)
