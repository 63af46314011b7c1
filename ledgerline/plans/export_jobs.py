"""Contact-list exports and client segment jobs over the stored tables.

The six lists of the mailing workflow -- customers, leads, all clients,
clients without email, email issues, several addresses in one field -- are
written as CSV files ordered by name (NULL last) into an output folder, and
returned as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_spacing
from ledgerline.operators import segments
from ledgerline.operators.names import stored_names
from ledgerline.operators.scoring import lead_conversion_scores as score_leads
from ledgerline.plans import duckdb_sql as S
from ledgerline.plans.defaults import AS_OF
from ledgerline.sources.sinks import write_csv
from ledgerline.sources.tables import CLIENT_STORE, ESTIMATES, INVOICES, read_table
from ledgerline.workspace import cut_lineage, new_run_dir


def _write(df: DataFrame, out_dir: str, file_name: str) -> DataFrame:
    """Write ``df`` as ``out_dir/file_name`` ordered by full_name, NULL last; the list, computed once."""
    df = cut_lineage(df)
    write_csv(df, f"{out_dir}/{file_name}", [F.col("full_name").asc_nulls_last()])
    return df


def export_customers_to(clients: DataFrame, invoices: DataFrame, out_dir: str) -> DataFrame:
    """customers.csv: name and valid email of invoiced clients, one row per address."""
    return _write(segments.mailing_list(segments.customers(clients, invoices)), out_dir, "customers.csv")


def export_leads_to(clients: DataFrame, estimates: DataFrame, invoices: DataFrame, out_dir: str) -> DataFrame:
    """leads.csv: name and valid email of clients with estimates and no invoice."""
    return _write(segments.mailing_list(segments.leads(clients, estimates, invoices)), out_dir, "leads.csv")


def export_all_clients_to(clients: DataFrame, out_dir: str) -> DataFrame:
    """all_clients.csv: every stored client with a valid email, one row per address."""
    return _write(segments.mailing_list(clients), out_dir, "all_clients.csv")


def export_missing_email_to(clients: DataFrame, out_dir: str) -> DataFrame:
    """clients_without_email.csv: every stored client row without an email, all columns."""
    return _write(segments.missing_email(clients), out_dir, "clients_without_email.csv")


def export_email_issues_to(clients: DataFrame, out_dir: str) -> DataFrame:
    """email_issues.csv: client rows whose email holds a comma, space or other disallowed character."""
    return _write(segments.email_issues(clients), out_dir, "email_issues.csv")


def export_multiple_emails_to(clients: DataFrame, out_dir: str) -> DataFrame:
    """multiple_emails.csv: one client row per address that holds two or more '@'."""
    return _write(segments.multiple_emails(clients), out_dir, "multiple_emails.csv")


def _tables(spark: SparkSession, tables: str):
    return (
        read_table(spark, tables, CLIENT_STORE),
        read_table(spark, tables, ESTIMATES),
        read_table(spark, tables, INVOICES),
    )


def export_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers mailing list over a folder of tables; also writes customers.csv."""
    clients, _, invoices = _tables(spark, tables)
    return export_customers_to(clients, invoices, new_run_dir(spark, "exports"))


def export_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Leads mailing list over a folder of tables; also writes leads.csv."""
    clients, estimates, invoices = _tables(spark, tables)
    return export_leads_to(clients, estimates, invoices, new_run_dir(spark, "exports"))


def export_all_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Mailing list of every stored client; also writes all_clients.csv."""
    return export_all_clients_to(read_table(spark, tables, CLIENT_STORE), new_run_dir(spark, "exports"))


def export_missing_email(spark: SparkSession, tables: str) -> DataFrame:
    """Review list of clients without email; also writes clients_without_email.csv."""
    return export_missing_email_to(read_table(spark, tables, CLIENT_STORE), new_run_dir(spark, "exports"))


def export_email_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Review list of clients with bad characters in the email; also writes email_issues.csv."""
    return export_email_issues_to(read_table(spark, tables, CLIENT_STORE), new_run_dir(spark, "exports"))


def export_multiple_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Review list of addresses holding several '@'; also writes multiple_emails.csv."""
    return export_multiple_emails_to(read_table(spark, tables, CLIENT_STORE), new_run_dir(spark, "exports"))


def email_validity_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored client's email flagged valid, with bad characters, or with several '@'."""
    return segments.email_validity_flags(read_table(spark, tables, CLIENT_STORE))


def one_name_per_email(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored address: the name the lists keep and how many names share it."""
    return segments.one_name_per_email(read_table(spark, tables, CLIENT_STORE))


def emails_shared_by_names(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses used by two or more stored client names."""
    return segments.emails_shared_by_names(read_table(spark, tables, CLIENT_STORE))


def fuzzy_duplicate_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Stored names that differ only in case or spacing, grouped."""
    names = stored_names(read_table(spark, tables, CLIENT_STORE))
    return (
        names.groupBy(normalize_spacing("full_name").alias("normalized_name"))
        .agg(F.sort_array(F.collect_list("full_name")).alias("names"), F.count(F.lit(1)).alias("name_count"))
        .filter(F.col("name_count") >= 2)
    )


def customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored client name as customer, lead or inactive, with its document counts."""
    return segments.customer_segments(*_tables(spark, tables))


def clients_without_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored clients with neither an estimate nor an invoice."""
    return segments.clients_without_documents(*_tables(spark, tables))


def lead_aging(spark: SparkSession, tables: str) -> DataFrame:
    """Open leads with the age of their latest estimate."""
    return segments.lead_aging(*_tables(spark, tables), AS_OF)


def lead_conversion_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Open leads scored by a model trained on which clients' estimates led to invoices."""
    return score_leads(*_tables(spark, tables), AS_OF)


# Reference SQL (DuckDB) of the jobs above, over the tables as views.

_ALL_COLUMNS = ", ".join(
    ["full_name", "email_address", "phone_mobile", "phone_other", "address", "address_2", "city",
     "state_province", "zip_postal_code", "private_notes", "source_client_id", "join_date",
     "ingested_time", "ingested_date", "source"]
)


def _mailing(where: str) -> str:
    return f"""
SELECT min(full_name) AS full_name, email_address FROM (
  SELECT DISTINCT full_name, email_address FROM client_store c
  WHERE {S.valid_email("email_address")} AND {where})
GROUP BY email_address
"""


EXPORT_CUSTOMERS_SQL = _mailing("full_name IN (SELECT full_name FROM invoices WHERE full_name IS NOT NULL)")
EXPORT_LEADS_SQL = _mailing(
    "full_name IN (SELECT full_name FROM estimates WHERE full_name IS NOT NULL) "
    "AND full_name NOT IN (SELECT full_name FROM invoices WHERE full_name IS NOT NULL)"
)
EXPORT_ALL_CLIENTS_SQL = _mailing("true")
EXPORT_MISSING_EMAIL_SQL = f"SELECT {_ALL_COLUMNS} FROM client_store WHERE email_address IS NULL"
EXPORT_EMAIL_ISSUES_SQL = f"SELECT {_ALL_COLUMNS} FROM client_store WHERE {S.bad_chars('email_address')}"
EXPORT_MULTIPLE_EMAILS_SQL = f"""
SELECT {_ALL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY email_address ORDER BY full_name NULLS LAST) AS rn
  FROM client_store WHERE {S.multi_at('email_address')}) WHERE rn = 1
"""

EMAIL_VALIDITY_FLAGS_SQL = f"""
SELECT full_name, email_address, {S.valid_email('email_address')} AS is_valid,
  coalesce({S.bad_chars('email_address')}, false) AS has_bad_chars,
  coalesce({S.multi_at('email_address')}, false) AS has_multiple_at
FROM client_store
"""

ONE_NAME_PER_EMAIL_SQL = """
SELECT email_address, min(full_name) AS full_name, count(DISTINCT full_name) AS names
FROM client_store WHERE email_address IS NOT NULL GROUP BY email_address
"""

EMAILS_SHARED_BY_NAMES_SQL = """
SELECT email_address, count(DISTINCT full_name) AS name_count, list_sort(list(DISTINCT full_name)) AS names
FROM client_store WHERE email_address IS NOT NULL AND email_address <> '' AND full_name IS NOT NULL
GROUP BY email_address HAVING count(DISTINCT full_name) >= 2
"""

CUSTOMER_SEGMENTS_SQL = """
WITH names AS (SELECT DISTINCT full_name FROM client_store WHERE full_name IS NOT NULL),
e AS (SELECT full_name, count(*) AS c FROM estimates GROUP BY full_name),
i AS (SELECT full_name, count(*) AS c FROM invoices GROUP BY full_name)
SELECT n.full_name,
  CASE WHEN coalesce(i.c, 0) > 0 THEN 'customer' WHEN coalesce(e.c, 0) > 0 THEN 'lead' ELSE 'inactive' END AS segment,
  coalesce(e.c, 0) AS estimates_count, coalesce(i.c, 0) AS invoices_count
FROM names n LEFT JOIN e ON n.full_name = e.full_name LEFT JOIN i ON n.full_name = i.full_name
"""

CLIENTS_WITHOUT_DOCUMENTS_SQL = f"""
SELECT {_ALL_COLUMNS} FROM client_store
WHERE full_name IS NULL OR (
  full_name NOT IN (SELECT full_name FROM estimates WHERE full_name IS NOT NULL)
  AND full_name NOT IN (SELECT full_name FROM invoices WHERE full_name IS NOT NULL))
"""

LEAD_AGING_SQL = f"""
SELECT full_name, count(*) AS estimates_count, max(date_issued) AS last_estimate_date,
  CAST(DATE '{AS_OF.isoformat()}' - max(date_issued) AS INT) AS days_since
FROM estimates
WHERE full_name IN (SELECT full_name FROM client_store WHERE full_name IS NOT NULL)
  AND full_name NOT IN (SELECT full_name FROM invoices WHERE full_name IS NOT NULL)
GROUP BY full_name
"""

FUZZY_DUPLICATE_CLIENTS_SQL = f"""
SELECT normalized_name, list_sort(list(full_name)) AS names, count(*) AS name_count FROM (
  SELECT DISTINCT full_name,
    trim(regexp_replace(lower(full_name), '[' || {S.WS} || ']+', ' ', 'g'), {S.WS}) AS normalized_name
  FROM client_store WHERE full_name IS NOT NULL)
GROUP BY normalized_name HAVING count(*) >= 2
"""
