"""Monthly reports, rankings, invoice summaries and snapshot maintenance jobs
over the stored tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx, reports, series
from ledgerline.plans import duckdb_sql as S
from ledgerline.plans.upkeep import count_changes
from ledgerline.plans.defaults import AS_OF, DORMANT_AFTER_DAYS, FULL_LOAD_DATE, REPORT_AS_OF, REPORT_YEARS, TOP_K
from ledgerline.schemas import CLIENTS
from ledgerline.schemas import ESTIMATES as ESTIMATES_SCHEMA
from ledgerline.schemas import INVOICES as INVOICES_SCHEMA
from ledgerline.sources.sinks import write_csv
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import CLIENT_STORE, ESTIMATES, INVOICES, read_table, table_path
from ledgerline.workspace import cut_lineage, new_run_dir


def _clients(spark, tables):
    return read_table(spark, tables, CLIENT_STORE)


def _estimates(spark, tables):
    return read_table(spark, tables, ESTIMATES)


def _invoices(spark, tables):
    return read_table(spark, tables, INVOICES)


def clients_joined_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Stored clients per month of their join date."""
    return reports.clients_joined_per_month(_clients(spark, tables))


def estimates_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Stored estimates per issue month (NULL dates form the NULL month)."""
    return reports.documents_per_month(_estimates(spark, tables), "estimates_count")


def invoices_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Stored invoices per issue month (NULL dates form the NULL month)."""
    return reports.documents_per_month(_invoices(spark, tables), "invoices_count")


def invoice_value_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Invoiced value per issue month."""
    return reports.invoice_value_per_month(_invoices(spark, tables))


def client_value_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Invoiced value per stored client and issue month."""
    return reports.client_value_per_month(_invoices(spark, tables), _clients(spark, tables))


def positive_client_value(spark: SparkSession, tables: str) -> DataFrame:
    """Client-months with a positive invoiced value."""
    return reports.positive_client_value(_invoices(spark, tables), _clients(spark, tables))


def top5_clients_literal(spark: SparkSession, tables: str) -> DataFrame:
    """The first five client-months by month, then value descending, overall."""
    return reports.top_rows_overall(client_value_per_month(spark, tables), TOP_K, descending=True)


def bottom5_clients_literal(spark: SparkSession, tables: str) -> DataFrame:
    """The first five positive client-months by month, then value ascending, overall."""
    return reports.top_rows_overall(positive_client_value(spark, tables), TOP_K, descending=False)


def top_clients_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest-value clients of each month."""
    return reports.top_rows_per_month(client_value_per_month(spark, tables), TOP_K, descending=True)


def bottom_clients_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """The five lowest positive-value clients of each month."""
    return reports.top_rows_per_month(positive_client_value(spark, tables), TOP_K, descending=False)


def top5_value_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, the summed value of its five highest-value clients."""
    return reports.ranked_value_per_month(top_clients_per_month(spark, tables), "top5_value")


def bottom5_value_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, the summed value of its five lowest positive-value clients."""
    return reports.ranked_value_per_month(bottom_clients_per_month(spark, tables), "bottom5_value")


def _monthly_value(spark, tables):
    return reports.monthly_invoice_value(_invoices(spark, tables))


def invoice_value_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Year-by-month invoiced value of the report years, cut off after the report date."""
    invoices = reports.issued_between_years(_invoices(spark, tables), REPORT_YEARS)
    return series.year_month_grid(
        reports.monthly_invoice_value(invoices), "total_invoices", REPORT_YEARS, REPORT_AS_OF
    )


def invoice_value_by_year_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """The invoice value grid as one row per year with columns Jan..Dec."""
    return series.year_over_year(invoice_value_grid(spark, tables))


def invoice_value_yoy_change(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's invoiced value beside the same month a year earlier."""
    return series.year_over_year_change(_monthly_value(spark, tables), "total_invoices")


def cumulative_invoice_value_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Year-to-date invoiced value at each month."""
    return series.year_to_date(_monthly_value(spark, tables), "total_invoices")


def join_month_year_spans(spark: SparkSession, tables: str) -> DataFrame:
    """First, last and middle position of each year on the timeline of join months."""
    return series.year_spans(reports.clients_joined_per_month(_clients(spark, tables)))


def monthly_series(clients: DataFrame, estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """The four monthly series in one long table (report, month, value)."""
    parts = [
        ("clients_joined", reports.clients_joined_per_month(clients), "clients_joined"),
        ("estimates_count", reports.documents_per_month(estimates, "estimates_count"), "estimates_count"),
        ("invoices_count", reports.documents_per_month(invoices, "invoices_count"), "invoices_count"),
        ("total_invoices", reports.invoice_value_per_month(invoices), "total_invoices"),
    ]
    frames = [
        df.select(F.lit(name).alias("report"), "month", F.col(col).cast(reports.VALUE).alias("value"))
        for name, df, col in parts
    ]
    return reduce(DataFrame.unionByName, frames)


def monthly_report_series(spark: SparkSession, tables: str) -> DataFrame:
    """The four monthly series in one long table."""
    return monthly_series(_clients(spark, tables), _estimates(spark, tables), _invoices(spark, tables))


def estimate_conversion_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Estimates and invoices issued per month and their ratio."""
    return reports.conversion_by_month(_estimates(spark, tables), _invoices(spark, tables))


def client_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    """Lifetime invoice count, invoiced and paid totals, first and last invoice per client."""
    return reports.client_lifetime_value(_invoices(spark, tables))


def outstanding_invoice_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Clients who owe money, with their balance and open invoices."""
    return reports.outstanding_balances(_invoices(spark, tables))


def dormant_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose latest invoice is more than a year before the as-of date."""
    return reports.dormant_customers(_invoices(spark, tables), AS_OF, DORMANT_AFTER_DAYS)


def total_mismatch_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents whose total differs from subtotal plus tax."""
    return reports.total_mismatches(_estimates(spark, tables), "estimate_number", "estimates").unionByName(
        reports.total_mismatches(_invoices(spark, tables), "invoice_number", "invoices")
    )


def earliest_issue_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored client's earliest estimate issue date."""
    return reports.earliest_issue_date(_clients(spark, tables), _estimates(spark, tables))


def approx_distinct_clients_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct clients with estimates per issue month."""
    return approx.approx_distinct_per_month(_estimates(spark, tables))


def approx_invoice_total_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per year."""
    return approx.approx_quantiles_per_year(_invoices(spark, tables))


def client_first_invoice_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How long stored clients took from their first estimate to their first invoice."""
    return reports.first_invoice_lag(_clients(spark, tables), _estimates(spark, tables), _invoices(spark, tables))


def invoice_payment_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored invoice with its open amount and status: paid, partial, unpaid or credit."""
    return reports.invoice_payment_status(_invoices(spark, tables))


def repeat_customers_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per invoice year, split into repeat and new ones."""
    return reports.repeat_customers_per_year(_invoices(spark, tables))


def invoice_value_by_place(spark: SparkSession, tables: str) -> DataFrame:
    """Invoiced value and clients per city, per province and in total."""
    return reports.invoice_value_by_place(_invoices(spark, tables), _clients(spark, tables))


def clients_loaded_on_day(spark: SparkSession, tables: str, day: dt.date = FULL_LOAD_DATE) -> DataFrame:
    """Stored clients whose load time falls on the given day."""
    return reports.loaded_on_day(_clients(spark, tables), day)


def backfill_join_date_in(store: TableStore, day: dt.date) -> DataFrame:
    """Write a new client snapshot with join dates backfilled for clients loaded on ``day``."""
    clients = store.read("clients", CLIENTS)
    estimates = store.read("estimates", ESTIMATES_SCHEMA)
    path = store.write_snapshot("clients", reports.backfill_join_date(clients, estimates, day))
    result = store.spark.read.parquet(path)
    updated = reports.loaded_on_day(result, day).count()
    count_changes(store, "backfill join date", [("clients", "updated", updated)])
    return result


def backfill_join_date_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What a join date backfill of each load day would affect, change and clear."""
    return reports.backfill_audit(_clients(spark, tables), _estimates(spark, tables))


def _store_over(spark: SparkSession, tables: str, label: str) -> TableStore:
    return TableStore(
        spark,
        new_run_dir(spark, label),
        {
            "clients": table_path(tables, CLIENT_STORE),
            "estimates": table_path(tables, ESTIMATES),
            "invoices": table_path(tables, INVOICES),
        },
    )


def backfill_join_date(spark: SparkSession, tables: str, day: dt.date = FULL_LOAD_DATE) -> DataFrame:
    """New client snapshot with join dates backfilled for clients loaded on the given day."""
    return backfill_join_date_in(_store_over(spark, tables, "backfill"), day)


def dedupe_invoices_in(store: TableStore) -> tuple[DataFrame, int]:
    """Write a new invoice snapshot without rerun copies; return it and rows removed."""
    invoices = store.read("invoices", INVOICES_SCHEMA)
    deduped = reports_dedupe(invoices)
    path = store.write_snapshot("invoices", deduped)
    result = store.spark.read.parquet(path)
    removed = invoices.count() - result.count()
    count_changes(store, "remove invoice copies", [("invoices", "removed", removed)])
    return result, removed


def reports_dedupe(invoices: DataFrame) -> DataFrame:
    """One row per invoice document, with the stamps of its earliest load.

    Copies are grouped on every document column (NULLs equal); the kept
    stamps come from the row with the smallest load day (NULL last).  The
    choice is an aggregate, so a document copied many times is combined map-side.
    """
    doc_cols = [
        "invoice_number",
        "full_name",
        "subtotal",
        "tax",
        "total",
        "date_issued",
        "date_created",
        "payment_received_less_refunds",
    ]
    load_day = F.coalesce(F.to_date("ingested_time"), F.col("ingested_date"))
    order = F.struct(load_day.isNull(), load_day)
    picked = invoices.groupBy(*doc_cols).agg(
        F.min_by(F.struct("ingested_time", "ingested_date"), order).alias("_stamps")
    )
    return picked.select(*doc_cols, "_stamps.ingested_time", "_stamps.ingested_date")


def dedupe_stored_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """New invoice snapshot without the copies that reruns appended."""
    return dedupe_invoices_in(_store_over(spark, tables, "dedupe"))[0]


def sql_report_to(spark: SparkSession, tables: dict[str, DataFrame], sql: str, path: str, args=None) -> DataFrame:
    """Run ``sql`` (Spark SQL) over ``tables`` registered as views, save it as CSV, return it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = cut_lineage(spark.sql(sql, args=args))
    write_csv(result, path)
    return result


# The saved report of the standard run: invoices and invoiced value per client.
SQL_REPORT_QUERY = """
SELECT full_name, invoices_count, total_invoiced
FROM (SELECT full_name, count(*) AS invoices_count, sum(total) AS total_invoiced FROM invoices GROUP BY full_name)
WHERE full_name IN (SELECT full_name FROM clients)
"""


def sql_report(spark: SparkSession, tables: str) -> DataFrame:
    """The standard saved SQL report (invoiced value per stored client) as CSV and DataFrame."""
    views = {"clients": _clients(spark, tables), "estimates": _estimates(spark, tables), "invoices": _invoices(spark, tables)}
    return sql_report_to(spark, views, SQL_REPORT_QUERY, f"{new_run_dir(spark, 'sql-report')}/report.csv")


def report_pack(
    clients: DataFrame,
    estimates: DataFrame,
    invoices: DataFrame,
    out_dir: str,
    years=REPORT_YEARS,
    as_of: dt.date = REPORT_AS_OF,
    k: int = TOP_K,
) -> DataFrame:
    """The six monthly reports as CSV files plus their year grids, in one long table.

    Files: clients_per_month.csv, estimates_per_month.csv,
    invoices_per_month.csv, sum_invoices_per_month.csv,
    top5_high_invoices_per_month.csv, top5_low_invoices_per_month.csv.
    Returned rows: (report, year, month_num, month_label, value) of each
    report's grid.
    """
    by_month = [F.col("month").asc_nulls_last()]
    # Each series feeds a file and a grid, so it is written once and read twice.
    joined = cut_lineage(reports.clients_joined_per_month(clients))
    est = cut_lineage(reports.documents_per_month(estimates, "estimates_count"))
    totals = cut_lineage(reports.invoice_totals_per_month(invoices))
    months = cut_lineage(reports.client_value_per_month(invoices, clients))
    top = reports.top_rows_overall(months, k, descending=True)
    bottom = reports.top_rows_overall(months.filter(F.col("total_value") > 0), k, descending=False)
    files = [
        ("clients_per_month.csv", joined, "clients_joined"),
        ("estimates_per_month.csv", est, "estimates_count"),
        ("invoices_per_month.csv", totals.select("month", "invoices_count"), "invoices_count"),
        ("sum_invoices_per_month.csv", totals.select("month", "total_invoices"), "total_invoices"),
    ]
    grids = []
    for file_name, df, col in files:
        write_csv(df, f"{out_dir}/{file_name}", by_month, single_file=True)
        grids.append((file_name, df.select("month", F.col(col).cast(reports.VALUE).alias("value"))))
    for file_name, df, name in (
        ("top5_high_invoices_per_month.csv", top, "top5_value"),
        ("top5_low_invoices_per_month.csv", bottom, "bottom5_value"),
    ):
        write_csv(df, f"{out_dir}/{file_name}", [F.col("rank")], single_file=True)
        grids.append((file_name, reports.ranked_value_per_month(df, "value")))
    shaped = [
        series.year_month_grid(df, "value", years, as_of).select(F.lit(name.removesuffix(".csv")).alias("report"), "*")
        for name, df in grids
    ]
    return reduce(DataFrame.unionByName, shaped)


def monthly_report_pack(spark: SparkSession, tables: str) -> DataFrame:
    """The six monthly report files and their year grids."""
    return report_pack(
        _clients(spark, tables), _estimates(spark, tables), _invoices(spark, tables), new_run_dir(spark, "reports")
    )


# Reference SQL (DuckDB) of the jobs above, over the tables as views.

CLIENTS_JOINED_PER_MONTH_SQL = """
SELECT strftime(join_date, '%Y-%m') AS month, count(*) AS clients_joined
FROM client_store WHERE join_date IS NOT NULL GROUP BY 1
"""
ESTIMATES_PER_MONTH_SQL = "SELECT strftime(date_issued, '%Y-%m') AS month, count(*) AS estimates_count FROM estimates GROUP BY 1"
INVOICES_PER_MONTH_SQL = "SELECT strftime(date_issued, '%Y-%m') AS month, count(*) AS invoices_count FROM invoices GROUP BY 1"
INVOICE_VALUE_PER_MONTH_SQL = (
    "SELECT strftime(date_issued, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(28,2)) AS total_invoices "
    "FROM invoices GROUP BY 1"
)

_CLIENT_MONTHS = """
WITH cm AS (
  SELECT strftime(date_issued, '%Y-%m') AS month, full_name, CAST(sum(total) AS DECIMAL(28,2)) AS total_value
  FROM invoices WHERE full_name IN (SELECT full_name FROM client_store WHERE full_name IS NOT NULL)
  GROUP BY 1, 2)
"""
CLIENT_VALUE_PER_MONTH_SQL = _CLIENT_MONTHS + "SELECT month, full_name, total_value FROM cm"
POSITIVE_CLIENT_VALUE_SQL = _CLIENT_MONTHS + "SELECT month, full_name, total_value FROM cm WHERE total_value > 0"
TOP5_CLIENTS_LITERAL_SQL = _CLIENT_MONTHS + """
SELECT CAST(row_number() OVER (ORDER BY month NULLS LAST, total_value DESC NULLS FIRST, full_name) AS INT) AS rank,
  month, full_name, total_value
FROM cm ORDER BY month NULLS LAST, total_value DESC NULLS FIRST, full_name LIMIT 5
"""
BOTTOM5_CLIENTS_LITERAL_SQL = _CLIENT_MONTHS + """
SELECT CAST(row_number() OVER (ORDER BY month NULLS LAST, total_value, full_name) AS INT) AS rank,
  month, full_name, total_value
FROM cm WHERE total_value > 0 ORDER BY month NULLS LAST, total_value, full_name LIMIT 5
"""
TOP_CLIENTS_PER_MONTH_SQL = _CLIENT_MONTHS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY month ORDER BY total_value DESC NULLS LAST, full_name) AS INT) AS rank,
    month, full_name, total_value FROM cm) WHERE rank <= 5
"""
BOTTOM_CLIENTS_PER_MONTH_SQL = _CLIENT_MONTHS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY month ORDER BY total_value, full_name) AS INT) AS rank,
    month, full_name, total_value FROM cm WHERE total_value > 0) WHERE rank <= 5
"""
TOP5_VALUE_PER_MONTH_SQL = _CLIENT_MONTHS + """
SELECT month, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28,2)) AS top5_value FROM (
  SELECT month, total_value,
    row_number() OVER (PARTITION BY month ORDER BY total_value DESC NULLS LAST, full_name) AS r FROM cm)
WHERE r <= 5 AND month IS NOT NULL GROUP BY month
"""
BOTTOM5_VALUE_PER_MONTH_SQL = _CLIENT_MONTHS + """
SELECT month, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28,2)) AS bottom5_value FROM (
  SELECT month, total_value, row_number() OVER (PARTITION BY month ORDER BY total_value, full_name) AS r
  FROM cm WHERE total_value > 0)
WHERE r <= 5 AND month IS NOT NULL GROUP BY month
"""

_MONTHLY = """
WITH mv AS (
  SELECT strftime(date_issued, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(28,2)) AS total_invoices
  FROM invoices WHERE date_issued IS NOT NULL GROUP BY 1)
"""
_GRID = _MONTHLY + f""",
years AS (SELECT DISTINCT CAST(substr(month, 1, 4) AS INT) AS year FROM mv
          WHERE CAST(substr(month, 1, 4) AS INT) IN ({", ".join(str(y) for y in REPORT_YEARS)})),
slots AS (SELECT year, m AS month_num FROM years, range(1, 13) t(m)),
grid AS (
  SELECT s.year, CAST(s.month_num AS INT) AS month_num,
    strftime(make_date(2000, CAST(s.month_num AS INT), 1), '%b') AS month_label,
    CASE WHEN s.year = {REPORT_AS_OF.year} AND s.month_num > {REPORT_AS_OF.month} THEN NULL
         WHEN mv.month IS NULL THEN CAST(0 AS DECIMAL(28,2)) ELSE mv.total_invoices END AS value
  FROM slots s LEFT JOIN mv
    ON CAST(substr(mv.month, 1, 4) AS INT) = s.year AND CAST(substr(mv.month, 6, 2) AS INT) = s.month_num)
"""
INVOICE_VALUE_GRID_SQL = _GRID + "SELECT CAST(year AS INT) AS year, month_num, month_label, value FROM grid"
INVOICE_VALUE_BY_YEAR_PIVOT_SQL = _GRID + "SELECT CAST(year AS INT) AS year, " + ", ".join(
    f"max(value) FILTER (WHERE month_num = {i + 1}) AS {label}" for i, label in enumerate(series.MONTH_LABELS)
) + " FROM grid GROUP BY year"

INVOICE_VALUE_YOY_CHANGE_SQL = _MONTHLY + """
SELECT a.month, a.total_invoices, b.total_invoices AS prev_year_total,
  CASE WHEN a.total_invoices IS NOT NULL AND b.total_invoices IS NOT NULL AND b.total_invoices <> 0
       THEN CAST(a.total_invoices - b.total_invoices AS DOUBLE) / abs(CAST(b.total_invoices AS DOUBLE)) * 100 END
    AS change_pct
FROM mv a LEFT JOIN mv b
  ON CAST(substr(b.month, 1, 4) AS INT) + 1 = CAST(substr(a.month, 1, 4) AS INT) AND substr(b.month, 6, 2) = substr(a.month, 6, 2)
"""
CUMULATIVE_INVOICE_VALUE_BY_YEAR_SQL = _MONTHLY + """
SELECT month, total_invoices,
  CAST(sum(coalesce(total_invoices, 0)) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month) AS DECIMAL(28,2)) AS ytd_total
FROM mv
"""
JOIN_MONTH_YEAR_SPANS_SQL = """
WITH s AS (SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INT) AS pos FROM (
  SELECT DISTINCT strftime(join_date, '%Y-%m') AS month FROM client_store WHERE join_date IS NOT NULL)),
y AS (SELECT CAST(substr(month, 1, 4) AS INT) AS year, min(pos) AS first_pos, max(pos) AS last_pos,
             CAST(count(*) AS INT) AS months FROM s GROUP BY 1)
SELECT year, first_pos, last_pos, CAST(first_pos + months // 2 AS INT) AS middle_pos, months,
  row_number() OVER (ORDER BY year) % 2 = 1 AS shaded
FROM y
"""
MONTHLY_REPORT_SERIES_SQL = """
SELECT 'clients_joined' AS report, strftime(join_date, '%Y-%m') AS month, CAST(count(*) AS DECIMAL(28,2)) AS value
FROM client_store WHERE join_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'estimates_count', strftime(date_issued, '%Y-%m'), CAST(count(*) AS DECIMAL(28,2)) FROM estimates GROUP BY 2
UNION ALL SELECT 'invoices_count', strftime(date_issued, '%Y-%m'), CAST(count(*) AS DECIMAL(28,2)) FROM invoices GROUP BY 2
UNION ALL SELECT 'total_invoices', strftime(date_issued, '%Y-%m'), CAST(sum(total) AS DECIMAL(28,2)) FROM invoices GROUP BY 2
"""
ESTIMATE_CONVERSION_BY_MONTH_SQL = """
WITH e AS (SELECT strftime(date_issued, '%Y-%m') AS month, count(*) AS c FROM estimates WHERE date_issued IS NOT NULL GROUP BY 1),
i AS (SELECT strftime(date_issued, '%Y-%m') AS month, count(*) AS c FROM invoices WHERE date_issued IS NOT NULL GROUP BY 1)
SELECT coalesce(e.month, i.month) AS month, coalesce(e.c, 0) AS estimates_count, coalesce(i.c, 0) AS invoices_count,
  CASE WHEN coalesce(e.c, 0) > 0 THEN CAST(coalesce(i.c, 0) AS DOUBLE) / e.c END AS invoice_ratio
FROM e FULL OUTER JOIN i ON e.month = i.month
"""
CLIENT_LIFETIME_VALUE_SQL = """
SELECT full_name, count(*) AS invoices_count, CAST(sum(total) AS DECIMAL(28,2)) AS total_invoiced,
  CAST(sum(payment_received_less_refunds) AS DECIMAL(28,2)) AS total_paid,
  min(date_issued) AS first_invoice_date, max(date_issued) AS last_invoice_date
FROM invoices WHERE full_name IS NOT NULL GROUP BY full_name
"""
OUTSTANDING_INVOICE_BALANCES_SQL = """
SELECT full_name, CAST(sum(coalesce(total, 0)) - sum(coalesce(payment_received_less_refunds, 0)) AS DECIMAL(28,2)) AS balance,
  count(*) FILTER (WHERE coalesce(total, 0) - coalesce(payment_received_less_refunds, 0) > 0) AS open_invoices
FROM invoices WHERE full_name IS NOT NULL GROUP BY full_name
HAVING sum(coalesce(total, 0)) - sum(coalesce(payment_received_less_refunds, 0)) > 0
"""
DORMANT_CUSTOMERS_SQL = f"""
SELECT full_name, max(date_issued) AS last_invoice_date,
  CAST(DATE '{AS_OF.isoformat()}' - max(date_issued) AS INT) AS days_since
FROM invoices WHERE full_name IS NOT NULL AND date_issued IS NOT NULL GROUP BY full_name
HAVING DATE '{AS_OF.isoformat()}' - max(date_issued) > {DORMANT_AFTER_DAYS}
"""
TOTAL_MISMATCH_DOCUMENTS_SQL = """
SELECT 'estimates' AS table_name, estimate_number AS document_number, full_name, subtotal, tax, total,
  CAST(total - subtotal - tax AS DECIMAL(19,2)) AS difference
FROM estimates WHERE subtotal IS NOT NULL AND tax IS NOT NULL AND total IS NOT NULL AND total <> subtotal + tax
UNION ALL
SELECT 'invoices', invoice_number, full_name, subtotal, tax, total, CAST(total - subtotal - tax AS DECIMAL(19,2))
FROM invoices WHERE subtotal IS NOT NULL AND tax IS NOT NULL AND total IS NOT NULL AND total <> subtotal + tax
"""
EARLIEST_ISSUE_DATE_SQL = """
SELECT c.full_name, min(e.date_issued) AS earliest_issue_date
FROM (SELECT DISTINCT full_name FROM client_store WHERE full_name IS NOT NULL) c
LEFT JOIN estimates e ON e.full_name = c.full_name GROUP BY c.full_name
"""
CLIENTS_LOADED_ON_DAY_SQL = f"""
SELECT * FROM client_store WHERE CAST(ingested_time AS DATE) = DATE '{FULL_LOAD_DATE.isoformat()}'
"""
BACKFILL_JOIN_DATE_SQL = f"""
SELECT c.full_name, email_address, phone_mobile, phone_other, address, address_2, city, state_province,
  zip_postal_code, private_notes, source_client_id,
  CASE WHEN CAST(ingested_time AS DATE) = DATE '{FULL_LOAD_DATE.isoformat()}' THEN f.d ELSE join_date END AS join_date,
  ingested_time, ingested_date, source
FROM client_store c LEFT JOIN (
  SELECT full_name, min(date_issued) AS d FROM estimates WHERE full_name IS NOT NULL GROUP BY full_name) f
ON c.full_name = f.full_name
"""
DEDUPE_STORED_INVOICES_SQL = """
SELECT invoice_number, full_name, subtotal, tax, total, date_issued, date_created, payment_received_less_refunds,
  ingested_time, ingested_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY invoice_number, full_name, subtotal, tax, total, date_issued, date_created, payment_received_less_refunds
    ORDER BY coalesce(CAST(ingested_time AS DATE), ingested_date) NULLS LAST) AS rn
  FROM invoices) WHERE rn = 1
"""

CLIENT_FIRST_INVOICE_LAG_SQL = """
WITH e AS (SELECT full_name, min(date_issued) AS d FROM estimates WHERE full_name IS NOT NULL GROUP BY 1),
i AS (SELECT full_name, min(date_issued) AS d FROM invoices WHERE full_name IS NOT NULL GROUP BY 1)
SELECT c.full_name, e.d AS first_estimate_date, i.d AS first_invoice_date, CAST(i.d - e.d AS INT) AS days_to_invoice
FROM (SELECT DISTINCT full_name FROM client_store WHERE full_name IS NOT NULL) c
JOIN e ON e.full_name = c.full_name JOIN i ON i.full_name = c.full_name
WHERE e.d IS NOT NULL AND i.d IS NOT NULL
"""
REPEAT_CUSTOMERS_PER_YEAR_SQL = """
WITH y AS (SELECT DISTINCT full_name, year(date_issued) AS year FROM invoices
           WHERE full_name IS NOT NULL AND date_issued IS NOT NULL),
f AS (SELECT full_name, min(year) AS first_year FROM y GROUP BY 1)
SELECT CAST(y.year AS INT) AS year, count(*) AS customers,
  count(*) FILTER (WHERE y.year > f.first_year) AS repeat_customers,
  count(*) FILTER (WHERE y.year = f.first_year) AS new_customers
FROM y JOIN f ON y.full_name = f.full_name GROUP BY y.year
"""

INVOICE_PAYMENT_STATUS_SQL = """
SELECT invoice_number, full_name, date_issued, total, payment_received_less_refunds AS paid,
  CASE WHEN total IS NOT NULL THEN CAST(total - coalesce(payment_received_less_refunds, 0) AS DECIMAL(19,2)) END
    AS open_amount,
  CASE WHEN total IS NULL THEN NULL WHEN total <= 0 THEN 'credit'
       WHEN coalesce(payment_received_less_refunds, 0) >= total THEN 'paid'
       WHEN coalesce(payment_received_less_refunds, 0) > 0 THEN 'partial' ELSE 'unpaid' END AS status
FROM invoices
"""

BACKFILL_JOIN_DATE_AUDIT_SQL = """
WITH firsts AS (SELECT full_name, min(date_issued) AS first FROM estimates GROUP BY 1)
SELECT CAST(ingested_time AS DATE) AS load_day, count(*) AS rows_affected,
  count_if(join_date IS DISTINCT FROM first) AS rows_changed,
  count_if(join_date IS NOT NULL AND first IS NULL) AS rows_cleared
FROM client_store c LEFT JOIN firsts f ON c.full_name = f.full_name
WHERE ingested_time IS NOT NULL GROUP BY 1
"""

_PROVINCES = " ".join(f"WHEN s IN ('{code.lower()}', '{name.lower()}') THEN '{code}'" for code, name in reports.PROVINCES.items())

INVOICE_VALUE_BY_PLACE_SQL = f"""
WITH rows_of AS (
  SELECT full_name, trim(lower(replace(state_province, '.', '')), {S.WS}) AS s,
    nullif(trim(regexp_replace(lower(city), '[' || {S.WS} || ']+', ' ', 'g'), {S.WS}), '') AS city
  FROM client_store WHERE full_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY source_client_id DESC NULLS LAST,
    state_province NULLS LAST, client_store.city NULLS LAST) = 1),
places AS (SELECT full_name, CASE {_PROVINCES} END AS province, city FROM rows_of),
i AS (SELECT i.full_name, i.total, province, city FROM invoices i LEFT JOIN places p ON i.full_name = p.full_name)
SELECT 'city' AS level, province, city, count(DISTINCT full_name) AS clients, count(*) AS invoices_count,
  sum(total) AS total_value FROM i GROUP BY province, city
UNION ALL SELECT 'province', province, NULL, count(DISTINCT full_name), count(*), sum(total) FROM i GROUP BY province
UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT full_name), count(*), sum(total) FROM i HAVING count(*) > 0
"""
