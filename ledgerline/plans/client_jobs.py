"""Jobs over the client snapshot: cleaning, survivors per name, repeated names,
identity clusters.

Each job takes a session and the folder holding the tables, reads what it
needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean, clean_name, sanitize
from ledgerline.operators.dedup import keep_first, keep_latest, repeated_key_rows
from ledgerline.operators.identity import identity_clusters
from ledgerline.operators.names import all_known_names as union_names
from ledgerline.operators.names import clean_names, stored_names
from ledgerline.plans import duckdb_sql as S
from ledgerline.schemas import CLIENT_CLEANED_COLUMNS, CLIENT_TEXT_COLUMNS
from ledgerline.sources.tables import CLIENT_EXPORT, CLIENT_STORE, read_table


def _named_export(spark: SparkSession, tables: str) -> DataFrame:
    export = read_table(spark, tables, CLIENT_EXPORT)
    return export.select(clean_name(F.col("full_name")).alias("full_name"), "row_pos", "source_client_id")


def clients_first_per_name(spark: SparkSession, tables: str) -> DataFrame:
    """First export record per cleaned name in file order, as the full load keeps it."""
    return keep_first(_named_export(spark, tables), "full_name")


def clients_latest_per_name(spark: SparkSession, tables: str) -> DataFrame:
    """Newest export record per cleaned name (highest client ID), as the monthly load keeps it."""
    return keep_latest(_named_export(spark, tables), "full_name")


def duplicate_name_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every export record of a cleaned name that occurs twice or more."""
    rows = repeated_key_rows(_named_export(spark, tables), "full_name", "copies")
    return rows.select("row_pos", "full_name", "source_client_id", "copies")


def sanitize_client_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Every text column of the snapshot with breaking characters turned into spaces."""
    export = read_table(spark, tables, CLIENT_EXPORT)
    return export.select("row_pos", *[sanitize(F.col(c)).alias(c) for c in CLIENT_TEXT_COLUMNS], "source_client_id")


def clean_client_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot with name, email, addresses, city, province and notes cleaned."""
    export = read_table(spark, tables, CLIENT_EXPORT)
    cols = [clean(F.col(c)).alias(c) if c in CLIENT_CLEANED_COLUMNS else F.col(c) for c in CLIENT_TEXT_COLUMNS]
    return export.select("row_pos", *cols, "source_client_id")


def client_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of each export record, linking shared names and shared emails."""
    return identity_clusters(read_table(spark, tables, CLIENT_EXPORT))


def all_known_names(spark: SparkSession, tables: str) -> DataFrame:
    """Stored client names together with cleaned export names."""
    stored = stored_names(read_table(spark, tables, CLIENT_STORE))
    exported = clean_names(read_table(spark, tables, CLIENT_EXPORT), "full_name")
    return union_names(stored, exported)


# Reference SQL (DuckDB) of the jobs above, over the tables as views.

_NAME = S.clean_name("full_name")

CLIENTS_FIRST_PER_NAME_SQL = f"""
SELECT full_name, row_pos, source_client_id FROM (
  SELECT {_NAME} AS full_name, row_pos, source_client_id,
         row_number() OVER (PARTITION BY {_NAME} ORDER BY row_pos) AS rn
  FROM client_export) WHERE rn = 1
"""

CLIENTS_LATEST_PER_NAME_SQL = f"""
SELECT full_name, row_pos, source_client_id FROM (
  SELECT {_NAME} AS full_name, row_pos, source_client_id,
         row_number() OVER (PARTITION BY {_NAME} ORDER BY source_client_id DESC NULLS LAST, row_pos) AS rn
  FROM client_export) WHERE rn = 1
"""

DUPLICATE_NAME_ROWS_SQL = f"""
SELECT row_pos, full_name, source_client_id, copies FROM (
  SELECT row_pos, {_NAME} AS full_name, source_client_id,
         count(*) OVER (PARTITION BY {_NAME}) AS copies
  FROM client_export) WHERE copies >= 2
"""

SANITIZE_CLIENT_STRINGS_SQL = (
    "SELECT row_pos, "
    + ", ".join(f"{S.sanitize(c)} AS {c}" for c in CLIENT_TEXT_COLUMNS)
    + ", source_client_id FROM client_export"
)

CLEAN_CLIENT_COLUMNS_SQL = (
    "SELECT row_pos, "
    + ", ".join(f"{S.clean(c)} AS {c}" if c in CLIENT_CLEANED_COLUMNS else c for c in CLIENT_TEXT_COLUMNS)
    + ", source_client_id FROM client_export"
)

ALL_KNOWN_NAMES_SQL = f"""
SELECT full_name FROM client_store WHERE full_name IS NOT NULL
UNION
SELECT n FROM (SELECT {_NAME} AS n FROM client_export) WHERE n IS NOT NULL AND n <> ''
"""
