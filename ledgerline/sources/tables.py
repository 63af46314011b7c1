"""Reading the exported and stored tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reads are lazy: Catalyst prunes the columns a query uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw exports, every field as text.
CLIENT_EXPORT = "client_export"
ESTIMATE_EXTRACT = "estimate_extract"
INVOICE_EXTRACT = "invoice_extract"
# Typed rows stored by earlier loads.
CLIENT_STORE = "client_store"
ESTIMATES = "estimates"
INVOICES = "invoices"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def extract_table(kind: str) -> str:
    return ESTIMATE_EXTRACT if kind == "estimate" else INVOICE_EXTRACT


def stored_table(kind: str) -> str:
    return ESTIMATES if kind == "estimate" else INVOICES
