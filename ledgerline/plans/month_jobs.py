"""What a monthly load changes for those who work with its results: mailing lists and earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.segments import list_changes
from ledgerline.plans.export_jobs import EXPORT_CUSTOMERS_SQL, EXPORT_LEADS_SQL, export_customers_to, export_leads_to
from ledgerline.plans.load_jobs import (
    LOAD_ESTIMATES_MONTH_SQL,
    LOAD_INVOICES_MONTH_SQL,
    LOAD_NEW_CLIENTS_MONTH_SQL,
    month_store,
    run_month,
)
from ledgerline.plans.loads import CLIENTS_TABLE
from ledgerline.schemas import CLIENTS, ESTIMATES, INVOICES
from ledgerline.sources.store import TableStore
from ledgerline.workspace import new_run_dir

STORED = {CLIENTS_TABLE: CLIENTS, "estimates": ESTIMATES, "invoices": INVOICES}


def write_mailing_lists(store: TableStore, folder: str) -> dict[str, DataFrame]:
    """Write customers.csv and leads.csv of the stored tables over those in ``folder``; both lists."""
    clients, estimates, invoices = (store.read(name, schema) for name, schema in STORED.items())
    return {
        "customers": export_customers_to(clients, invoices, folder),
        "leads": export_leads_to(clients, estimates, invoices, folder),
    }


def mailing_list_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Load the month, write the customer and lead lists anew, and tell the mailing tool what changed."""
    store, folder = month_store(spark, tables), new_run_dir(spark, "mailing-lists")
    before = write_mailing_lists(store, folder)
    run_month(spark, tables, store)
    after = write_mailing_lists(store, folder)
    changes = [list_changes(before[name], after[name]).select(F.lit(name).alias("list_name"), "*") for name in before]
    return changes[0].unionByName(changes[1])


def version_totals(store: TableStore) -> DataFrame:
    """Rows and summed total of every version of the stored tables, each table's versions counted from 1."""
    totals = None
    for name, schema in STORED.items():
        value = F.sum("total") if "total" in schema.names else F.lit(None)
        for number, version in enumerate(store.table_versions(name), start=1):
            found = store.read(name, schema, version=version).agg(
                F.lit(name).alias("entity"),
                F.lit(number).alias("version"),
                F.count("*").alias("row_count"),
                value.cast("decimal(28,2)").alias("total_value"),
            )
            totals = found if totals is None else totals.unionByName(found)
    return totals


# Reference SQL (DuckDB) over the same tables.


def _changed(name: str, sql: str) -> str:
    after = sql
    for table in ("client_store", "estimates", "invoices"):
        after = after.replace(f"FROM {table}", f"FROM new_{table}")
    return f"""
SELECT '{name}' AS list_name, coalesce(b.email_address, a.email_address) AS email_address,
  CASE WHEN b.email_address IS NULL THEN 'added' WHEN a.email_address IS NULL THEN 'removed' ELSE 'renamed' END AS change,
  b.full_name AS name_before, a.full_name AS name_after
FROM ({sql}) b FULL JOIN ({after}) a ON a.email_address = b.email_address
WHERE a.email_address IS NULL OR b.email_address IS NULL OR a.full_name <> b.full_name"""


MAILING_LIST_CHANGES_SQL = f"""
WITH new_client_store AS (SELECT * FROM client_store UNION ALL BY NAME ({LOAD_NEW_CLIENTS_MONTH_SQL})),
new_estimates AS (SELECT * FROM estimates UNION ALL BY NAME ({LOAD_ESTIMATES_MONTH_SQL})),
new_invoices AS (SELECT * FROM invoices UNION ALL BY NAME ({LOAD_INVOICES_MONTH_SQL}))
{_changed("customers", EXPORT_CUSTOMERS_SQL)} UNION ALL {_changed("leads", EXPORT_LEADS_SQL)}
"""
