"""Customers, leads and the contact lists built from them.

A *customer* is a stored client whose name appears on at least one invoice; a
*lead* has an estimate and no invoice.  Names are matched exactly (case and
spacing count).  Document names are reduced to distinct sets before the semi
and anti joins, so a client holding a large share of documents adds one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.email import has_bad_chars, has_multiple_at, is_valid_email
from ledgerline.operators.dedup import keep_first_name_per_email, keep_row_with_first_name
from ledgerline.operators.names import stored_names


def document_names(docs: DataFrame) -> DataFrame:
    """Distinct non-NULL names of a document table."""
    return stored_names(docs)


def customers(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Client rows with at least one invoice."""
    return clients.join(document_names(invoices), "full_name", "left_semi")


def leads(clients: DataFrame, estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Client rows with an estimate and no invoice."""
    return clients.join(document_names(estimates), "full_name", "left_semi").join(
        document_names(invoices), "full_name", "left_anti"
    )


def mailing_list(clients: DataFrame) -> DataFrame:
    """(full_name, email_address): one row per valid address, the first name in binary order."""
    pairs = clients.filter(is_valid_email("email_address")).select("full_name", "email_address").distinct()
    return keep_first_name_per_email(pairs)


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns one mailing list into another: addresses added, removed or given another name."""
    sides = [
        df.select("email_address", F.struct(F.col("full_name").alias("name")).alias(side))
        for df, side in ((before, "_before"), (after, "_after"))
    ]
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("renamed")
    return (
        sides[0]
        .join(sides[1], "email_address", "full")
        .where(~F.col("_before").eqNullSafe(F.col("_after")))
        .select(
            "email_address",
            change.alias("change"),
            F.col("_before.name").alias("name_before"),
            F.col("_after.name").alias("name_after"),
        )
    )


def missing_email(clients: DataFrame) -> DataFrame:
    return clients.filter(F.col("email_address").isNull())


def email_issues(clients: DataFrame) -> DataFrame:
    return clients.filter(has_bad_chars("email_address"))


def multiple_emails(clients: DataFrame) -> DataFrame:
    """One whole row per address holding two or more '@'."""
    return keep_row_with_first_name(clients.filter(has_multiple_at("email_address")))


def email_validity_flags(clients: DataFrame) -> DataFrame:
    return clients.select(
        "full_name",
        "email_address",
        is_valid_email("email_address").alias("is_valid"),
        has_bad_chars("email_address").alias("has_bad_chars"),
        has_multiple_at("email_address").alias("has_multiple_at"),
    )


def one_name_per_email(clients: DataFrame) -> DataFrame:
    """Per address: the name the lists keep and how many distinct names share it."""
    pairs = clients.filter(F.col("email_address").isNotNull()).select("email_address", "full_name").distinct()
    return pairs.groupBy("email_address").agg(
        F.min("full_name").alias("full_name"), F.count("full_name").alias("names")
    )


def emails_shared_by_names(clients: DataFrame) -> DataFrame:
    """Addresses used by two or more distinct names, with the sorted names."""
    pairs = (
        clients.filter(F.col("email_address").isNotNull() & (F.col("email_address") != "") & F.col("full_name").isNotNull())
        .select("email_address", "full_name")
        .distinct()
    )
    return (
        pairs.groupBy("email_address")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("full_name")).alias("names"))
        .filter(F.col("name_count") >= 2)
    )


def document_counts(docs: DataFrame, name: str) -> DataFrame:
    """Rows per non-NULL name, repeats counted."""
    return docs.filter(F.col("full_name").isNotNull()).groupBy("full_name").agg(F.count(F.lit(1)).alias(name))


def customer_segments(clients: DataFrame, estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each distinct stored name as customer, lead or inactive, with its document counts."""
    names = stored_names(clients)
    counted = (
        names.join(document_counts(estimates, "estimates_count"), "full_name", "left")
        .join(document_counts(invoices, "invoices_count"), "full_name", "left")
        .fillna(0, ["estimates_count", "invoices_count"])
    )
    segment = (
        F.when(F.col("invoices_count") > 0, "customer").when(F.col("estimates_count") > 0, "lead").otherwise("inactive")
    )
    return counted.select("full_name", segment.alias("segment"), "estimates_count", "invoices_count")


def clients_without_documents(clients: DataFrame, estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Client rows whose name is NULL or on no estimate and no invoice."""
    used = document_names(estimates).unionByName(document_names(invoices)).distinct()
    return clients.join(used, "full_name", "left_anti")


def lead_aging(clients: DataFrame, estimates: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Leads with their estimate count, latest estimate date and its age in days."""
    lead_names = stored_names(clients).join(document_names(estimates), "full_name", "left_semi").join(
        document_names(invoices), "full_name", "left_anti"
    )
    stats = (
        estimates.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("estimates_count"), F.max("date_issued").alias("last_estimate_date"))
    )
    return lead_names.join(stats, "full_name", "inner").select(
        "full_name",
        "estimates_count",
        "last_estimate_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_estimate_date")).alias("days_since"),
    )
