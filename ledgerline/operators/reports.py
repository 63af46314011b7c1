"""Monthly report series, client rankings and per-client invoice summaries.

Months are 'yyyy-MM' texts of the issue date; documents without a date form
one NULL month where a report keeps them.  Sums of money stay decimal
(decimal(18,2) sums to decimal(28,2)).  Every aggregate here is a partial +
final aggregate, and rankings use window group limits, so only the top rows
of each task cross the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import month_key
from ledgerline.functions.text import normalize_spacing, strip_whitespace
from ledgerline.operators.names import stored_names

VALUE = "decimal(28,2)"

# Canadian provinces and territories by postal code.
PROVINCES = {
    "AB": "Alberta",
    "BC": "British Columbia",
    "MB": "Manitoba",
    "NB": "New Brunswick",
    "NL": "Newfoundland and Labrador",
    "NS": "Nova Scotia",
    "NT": "Northwest Territories",
    "NU": "Nunavut",
    "ON": "Ontario",
    "PE": "Prince Edward Island",
    "QC": "Quebec",
    "SK": "Saskatchewan",
    "YT": "Yukon",
}


def clients_joined_per_month(clients: DataFrame) -> DataFrame:
    return (
        clients.filter(F.col("join_date").isNotNull())
        .groupBy(month_key("join_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("clients_joined"))
    )


def documents_per_month(docs: DataFrame, count_name: str) -> DataFrame:
    """Rows per issue month; a NULL issue date is the NULL month."""
    return docs.groupBy(month_key("date_issued").alias("month")).agg(F.count(F.lit(1)).alias(count_name))


def invoice_value_per_month(invoices: DataFrame) -> DataFrame:
    """Sum of non-NULL totals per issue month (NULL if none); NULL month kept."""
    return invoices.groupBy(month_key("date_issued").alias("month")).agg(
        F.sum("total").cast(VALUE).alias("total_invoices")
    )


def invoice_totals_per_month(invoices: DataFrame) -> DataFrame:
    """Number of invoices and sum of their totals per issue month, in one pass."""
    return invoices.groupBy(month_key("date_issued").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices_count"), F.sum("total").cast(VALUE).alias("total_invoices")
    )


def issued_between_years(docs: DataFrame, years) -> DataFrame:
    """Documents from the first to the last of ``years``; the date range reaches the scan."""
    return docs.filter(F.col("date_issued").between(dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)))


def monthly_invoice_value(invoices: DataFrame) -> DataFrame:
    """invoice_value_per_month without the NULL month, for series and grids."""
    return invoice_value_per_month(invoices).filter(F.col("month").isNotNull())


def client_value_per_month(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """(month, full_name, total_value) over invoices of stored clients.

    A semi join against the distinct stored names counts each invoice once
    however often its name is stored.  Invoices are summed first, so a client
    with very many of them brings one row per month to the join.
    """
    return (
        invoices.groupBy(month_key("date_issued").alias("month"), "full_name")
        .agg(F.sum("total").cast(VALUE).alias("total_value"))
        .join(stored_names(clients), "full_name", "left_semi")
        .select("month", "full_name", "total_value")
    )


def positive_client_value(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    return client_value_per_month(invoices, clients).filter(F.col("total_value") > 0)


def top_rows_overall(client_months: DataFrame, k: int, descending: bool) -> DataFrame:
    """The first ``k`` client-months ordered by month (NULL last), then value, then name.

    ``orderBy().limit()`` plans a take-ordered: each task keeps its own top
    ``k`` and only those meet in one place.
    """
    value = F.col("total_value").desc_nulls_first() if descending else F.col("total_value").asc_nulls_first()
    order = [F.col("month").asc_nulls_last(), value, F.col("full_name").asc_nulls_last()]
    top = client_months.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "month", "full_name", "total_value")


def top_rows_per_month(client_months: DataFrame, k: int, descending: bool) -> DataFrame:
    """Positions 1..k within each month (the NULL month included), ties by name."""
    value = F.col("total_value").desc_nulls_last() if descending else F.col("total_value").asc_nulls_last()
    w = Window.partitionBy("month").orderBy(value, F.col("full_name").asc_nulls_last())
    return (
        client_months.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "month", "full_name", "total_value")
    )


def ranked_value_per_month(ranked: DataFrame, value_name: str) -> DataFrame:
    """Per non-NULL month, the sum of the ranked rows' values (0 when all are NULL)."""
    return (
        ranked.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.coalesce(F.sum("total_value"), F.lit(0)).cast(VALUE).alias(value_name))
    )


def client_lifetime_value(invoices: DataFrame) -> DataFrame:
    return (
        invoices.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(
            F.count(F.lit(1)).alias("invoices_count"),
            F.sum("total").cast(VALUE).alias("total_invoiced"),
            F.sum("payment_received_less_refunds").cast(VALUE).alias("total_paid"),
            F.min("date_issued").alias("first_invoice_date"),
            F.max("date_issued").alias("last_invoice_date"),
        )
    )


def outstanding_balances(invoices: DataFrame) -> DataFrame:
    """Clients whose invoiced total exceeds what they paid (NULL amounts as 0)."""
    total = F.coalesce(F.col("total"), F.lit(0))
    paid = F.coalesce(F.col("payment_received_less_refunds"), F.lit(0))
    return (
        invoices.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(
            (F.sum(total) - F.sum(paid)).cast(VALUE).alias("balance"),
            F.count_if(total - paid > 0).alias("open_invoices"),
        )
        .filter(F.col("balance") > 0)
    )


def dormant_customers(invoices: DataFrame, as_of, min_days: int = 365) -> DataFrame:
    """Customers whose latest invoice is more than ``min_days`` before ``as_of``."""
    last = (
        invoices.filter(F.col("full_name").isNotNull() & F.col("date_issued").isNotNull())
        .groupBy("full_name")
        .agg(F.max("date_issued").alias("last_invoice_date"))
    )
    return last.withColumn(
        "days_since", F.datediff(F.lit(as_of).cast("date"), F.col("last_invoice_date")).cast("int")
    ).filter(F.col("days_since") > min_days)


def total_mismatches(docs: DataFrame, number: str, table_name: str) -> DataFrame:
    """Rows whose subtotal, tax and total are present and total != subtotal + tax."""
    difference = (F.col("total") - F.col("subtotal") - F.col("tax")).cast("decimal(19,2)")
    return docs.filter(
        F.col("subtotal").isNotNull()
        & F.col("tax").isNotNull()
        & F.col("total").isNotNull()
        & (F.col("total") != F.col("subtotal") + F.col("tax"))
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col(number).alias("document_number"),
        "full_name",
        "subtotal",
        "tax",
        "total",
        difference.alias("difference"),
    )


def earliest_issue_dates(estimates: DataFrame) -> DataFrame:
    """Minimum non-NULL date_issued per non-NULL name."""
    return (
        estimates.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.min("date_issued").alias("earliest_issue_date"))
    )


def earliest_issue_date(clients: DataFrame, estimates: DataFrame) -> DataFrame:
    return stored_names(clients).join(earliest_issue_dates(estimates), "full_name", "left")


def loaded_on_day(clients: DataFrame, day) -> DataFrame:
    """Rows whose ingested_time falls on ``day``; written as a range so it reaches the scan."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return clients.filter((F.col("ingested_time") >= start) & (F.col("ingested_time") < end))


def backfill_join_date(clients: DataFrame, estimates: DataFrame, day) -> DataFrame:
    """Clients loaded on ``day`` get their earliest estimate issue date as join_date.

    That date replaces the old one even when it is NULL; every other row keeps
    its join_date.  The per-name minimum is aggregated before it is joined.
    """
    firsts = earliest_issue_dates(estimates).withColumnRenamed("full_name", "_name")
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    on_day = F.coalesce((F.col("ingested_time") >= start) & (F.col("ingested_time") < end), F.lit(False))
    joined = clients.join(firsts, clients["full_name"] == firsts["_name"], "left")
    cols = [
        F.when(on_day, F.col("earliest_issue_date")).otherwise(F.col("join_date")).alias("join_date")
        if c == "join_date"
        else F.col(c)
        for c in clients.columns
    ]
    return joined.select(*cols)


def backfill_audit(clients: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per load day, the rows whose join date a backfill of that day would set, change and clear."""
    firsts = earliest_issue_dates(estimates)
    loaded = clients.where("ingested_time IS NOT NULL").select(
        "full_name", "join_date", F.to_date("ingested_time").alias("load_day")
    )
    new = F.col("earliest_issue_date")
    return (
        loaded.join(firsts, "full_name", "left")
        .groupBy("load_day")
        .agg(
            F.count("*").alias("rows_affected"),
            F.count_if(~new.eqNullSafe(F.col("join_date"))).alias("rows_changed"),
            F.count_if(new.isNull() & F.col("join_date").isNotNull()).alias("rows_cleared"),
        )
    )


def conversion_by_month(estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Estimates and invoices issued per month and their ratio."""
    e = documents_per_month(estimates.filter(F.col("date_issued").isNotNull()), "estimates_count")
    i = documents_per_month(invoices.filter(F.col("date_issued").isNotNull()), "invoices_count")
    joined = e.join(i, "month", "full_outer").fillna(0, ["estimates_count", "invoices_count"])
    ratio = F.when(
        F.col("estimates_count") > 0, F.col("invoices_count").cast("double") / F.col("estimates_count").cast("double")
    )
    return joined.select("month", "estimates_count", "invoices_count", ratio.alias("invoice_ratio"))


def first_invoice_lag(clients: DataFrame, estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per stored client with both: first estimate date, first invoice date and the days between."""
    first_est = (
        estimates.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.min("date_issued").alias("first_estimate_date"))
    )
    first_inv = (
        invoices.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.min("date_issued").alias("first_invoice_date"))
    )
    both = (
        stored_names(clients)
        .join(first_est, "full_name")
        .join(first_inv, "full_name")
        .filter(F.col("first_estimate_date").isNotNull() & F.col("first_invoice_date").isNotNull())
    )
    return both.withColumn(
        "days_to_invoice", F.datediff("first_invoice_date", "first_estimate_date").cast("int")
    )


def repeat_customers_per_year(invoices: DataFrame) -> DataFrame:
    """Per invoice year: customers invoiced, those also invoiced in an earlier year, and new ones.

    Names are reduced to distinct (name, year) pairs first, so a client with a
    large share of invoices adds one row per year.
    """
    years = (
        invoices.filter(F.col("full_name").isNotNull() & F.col("date_issued").isNotNull())
        .select("full_name", F.year("date_issued").alias("year"))
        .distinct()
    )
    firsts = years.groupBy("full_name").agg(F.min("year").alias("first_year"))
    return (
        years.join(firsts, "full_name")
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("year") > F.col("first_year")).alias("repeat_customers"),
            F.count_if(F.col("year") == F.col("first_year")).alias("new_customers"),
        )
    )


def invoice_payment_status(invoices: DataFrame) -> DataFrame:
    """Each stored invoice row with what was paid and a payment status.

    'credit' for a total of zero or less, else 'paid' when the payment covers
    the total, 'partial' when something but not all was paid, 'unpaid' when
    nothing (or no payment) was recorded.  A NULL total gives NULL status.
    """
    total = F.col("total")
    paid = F.coalesce(F.col("payment_received_less_refunds"), F.lit(0))
    status = (
        F.when(total.isNull(), F.lit(None).cast("string"))
        .when(total <= 0, "credit")
        .when(paid >= total, "paid")
        .when(paid > 0, "partial")
        .otherwise("unpaid")
    )
    return invoices.select(
        "invoice_number",
        "full_name",
        "date_issued",
        "total",
        F.col("payment_received_less_refunds").alias("paid"),
        F.when(total.isNotNull(), (total - paid).cast("decimal(19,2)")).alias("open_amount"),
        status.alias("status"),
    )


def province_code(c: Column | str) -> Column:
    """Postal code of the province given as code or name, whatever its case and dots; else NULL."""
    codes = {code.lower(): code for code in PROVINCES} | {name.lower(): code for code, name in PROVINCES.items()}
    table = F.create_map(*(F.lit(text) for pair in codes.items() for text in pair))
    # Dots go first: white space before a final dot is then outer white space.
    return F.try_element_at(table, F.lower(strip_whitespace(F.translate(c, ".", ""))))


def client_places(clients: DataFrame) -> DataFrame:
    """(full_name, province, city): one place per stored name, from its row with the highest client ID."""
    # The complement falls as the ID rises, for every possible ID.
    version = F.struct(F.col("source_client_id").isNull(), F.bitwise_not("source_client_id"))
    place = F.struct(F.col("state_province").isNull(), "state_province", F.col("city").isNull(), "city")
    newest = clients.where("full_name IS NOT NULL").groupBy("full_name").agg(
        F.min(F.struct(version.alias("version"), place.alias("place"))).alias("row")
    )
    city = F.nullif(normalize_spacing("row.place.city"), F.lit(""))
    return newest.select("full_name", province_code("row.place.state_province").alias("province"), city.alias("city"))


def invoice_value_by_place(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Clients, invoices and invoiced value per city, per province and in total.

    Invoices of unknown clients count under no province and no city.  They are
    summed per client before they meet its place, so a client with very many invoices is one row.
    """
    per_client = invoices.groupBy("full_name").agg(F.count("*").alias("n"), F.sum("total").alias("value"))
    placed = per_client.join(client_places(clients), "full_name", "left")
    level = F.element_at(F.array(*map(F.lit, ("city", "province", "", "total"))), (F.grouping_id() + 1).cast("int"))
    return (
        placed.rollup("province", "city")
        .agg(
            level.alias("level"),
            F.count("full_name").alias("clients"),
            F.sum("n").alias("invoices_count"),
            F.sum("value").cast(VALUE).alias("total_value"),
        )
        .select("level", "province", "city", "clients", "invoices_count", "total_value")
    )
