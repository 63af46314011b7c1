"""Jobs that link records which do not name each other: misspelt clients, estimates of one job, invoices with their estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_name, is_blank
from ledgerline.operators import quotes
from ledgerline.operators.names import stored_names
from ledgerline.operators.similar_names import suggested_names
from ledgerline.sources.tables import CLIENT_STORE, ESTIMATE_EXTRACT, ESTIMATES, INVOICE_EXTRACT, INVOICES, read_table


def suggest_client_names(spark: SparkSession, tables: str, max_edits: int = 2) -> DataFrame:
    """Stored clients that the unknown names on documents probably misspell."""
    extracts = [read_table(spark, tables, name).select("client_name") for name in (ESTIMATE_EXTRACT, INVOICE_EXTRACT)]
    # Counted as written first: cleaning costs more than counting, and names repeat.
    written = extracts[0].unionByName(extracts[1]).groupBy("client_name").agg(F.count("*").alias("rows"))
    names = written.groupBy(clean_name("client_name").alias("full_name"))
    stored = stored_names(read_table(spark, tables, CLIENT_STORE))
    used = names.agg(F.sum("rows").alias("document_rows")).where(~is_blank("full_name"))
    return suggested_names(used.join(stored, "full_name", "left_anti"), stored, max_edits)


def invoice_source_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored invoice with the estimate it most likely followed."""
    invoices = read_table(spark, tables, INVOICES).select("invoice_number", "full_name", "date_issued")
    return quotes.source_estimates(invoices, read_table(spark, tables, ESTIMATES))


def quoted_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's estimates grouped into jobs, with the price's course and whether the job was won."""
    estimates = read_table(spark, tables, ESTIMATES).select("estimate_number", "full_name", "total", "date_issued")
    return quotes.quoted_jobs(estimates, read_table(spark, tables, INVOICES).select("full_name", "date_issued"))


INVOICE_SOURCE_ESTIMATE_SQL = """
SELECT i.invoice_number, i.full_name, i.date_issued, e.estimate_number, e.date_issued AS estimate_date,
  CAST(i.date_issued - e.date_issued AS INT) AS days_between
FROM invoices i ASOF LEFT JOIN (
  SELECT full_name, date_issued, max(estimate_number) AS estimate_number
  FROM estimates WHERE date_issued IS NOT NULL GROUP BY 1, 2) e
ON i.full_name = e.full_name AND i.date_issued >= e.date_issued
"""

QUOTED_JOBS_SQL = """
WITH e AS (
  SELECT *, lag(date_issued) OVER (PARTITION BY full_name ORDER BY date_issued) AS earlier
  FROM estimates WHERE full_name IS NOT NULL AND date_issued IS NOT NULL),
numbered AS (
  SELECT *, count_if(earlier IS NULL OR date_issued - earlier > 30) OVER (
    PARTITION BY full_name ORDER BY date_issued RANGE UNBOUNDED PRECEDING) AS job FROM e),
spans AS (
  SELECT full_name, job, min(date_issued) AS first_date, max(date_issued) AS last_date,
    count(DISTINCT estimate_number) AS estimates_count FROM numbered GROUP BY ALL),
jobs AS (SELECT *, lead(first_date) OVER (PARTITION BY full_name ORDER BY job) AS next_date FROM spans)
SELECT full_name, first_date, last_date, estimates_count,
  (SELECT max(total) FROM e WHERE e.full_name = j.full_name AND date_issued = first_date) AS opening_total,
  (SELECT max(total) FROM e WHERE e.full_name = j.full_name AND date_issued = last_date) AS closing_total,
  EXISTS (SELECT 1 FROM invoices i WHERE i.full_name = j.full_name AND i.date_issued >= first_date
    AND (next_date IS NULL OR i.date_issued < next_date)) AS won
FROM jobs j
"""
