"""Reconciling client names between a month's documents, the client export and
the stored clients.

Client names are the only key that links documents to clients, and they are
typed by hand.  These operators compute the name sets a monthly load works
with -- names new in the batch, new names that can be created from the
export, orphans that cannot, and case variants -- as one-column DataFrames.
Every set is de-duplicated before it is joined, so a client that holds a large
share of the documents contributes one row to each join, and NULL or empty
names are removed first, because a NULL key never matches in an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import DATE_FORMATS, parse_date
from ledgerline.functions.text import clean_name, fold_case, is_blank, null_tokens


def file_rows(extract: DataFrame, file_path: str) -> DataFrame:
    """The rows of one monthly file; the filter reaches the Parquet scan."""
    return extract.filter(F.col("file_path") == F.lit(file_path))


def month_file(kind: str, year: int, month: int) -> str:
    """Path of a month's extract file: ``<kind>s/<year>/<year>-<month>.csv``, month unpadded."""
    return f"{kind}s/{year}/{year}-{month}.csv"


def month_rows(extract: DataFrame, kind: str, year: int, month: int) -> DataFrame:
    """The rows of a month's file, whether or not paths begin with the document type's folder."""
    path = month_file(kind, year, month)
    return extract.filter(F.col("file_path").isin(path, path.split("/", 1)[1]))


def clean_names(df: DataFrame, column: str) -> DataFrame:
    """Distinct cleaned names of ``column``, NULL and empty left out."""
    name = clean_name(F.col(column))
    return df.select(name.alias("full_name")).filter(~is_blank("full_name")).distinct()


def stored_names(clients: DataFrame) -> DataFrame:
    """Distinct non-NULL stored names, compared exactly as stored."""
    return clients.select("full_name").filter(F.col("full_name").isNotNull()).distinct()


def new_names(batch_names: DataFrame, known: DataFrame) -> DataFrame:
    """Batch names that are not known names."""
    return batch_names.join(known, "full_name", "left_anti")


def orphan_names(new: DataFrame, export_names: DataFrame) -> DataFrame:
    """New names that the client export does not contain."""
    return new.join(export_names, "full_name", "left_anti")


def insertable_names(new: DataFrame, export_names: DataFrame) -> DataFrame:
    """New names that the client export contains."""
    return new.join(export_names, "full_name", "left_semi")


def all_known_names(stored: DataFrame, export_names: DataFrame) -> DataFrame:
    """Stored names together with export names, once each."""
    return stored.unionByName(export_names).distinct()


def case_mismatches(new: DataFrame, candidates: DataFrame, strict: bool = True) -> DataFrame:
    """Pairs (full_name, matched_name) equal after lower-casing.

    With ``strict`` the matched name must be spelled differently; without it a
    name also matches itself.  The join is an equi-join on the folded name.
    """
    left = new.select("full_name", fold_case("full_name").alias("_folded"))
    right = candidates.select(F.col("full_name").alias("matched_name"), fold_case("full_name").alias("_folded")).distinct()
    pairs = left.join(right, "_folded", "inner")
    if strict:
        pairs = pairs.filter(F.col("full_name") != F.col("matched_name"))
    return pairs.select("full_name", "matched_name")


def first_created_dates(
    rows: DataFrame, name_column: str = "client_name", date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Earliest parsed ``date_created`` per cleaned name, compared as dates.

    '9/30/2025' is earlier than '10/1/2025'; unparseable dates are ignored.
    """
    return (
        rows.select(
            clean_name(F.col(name_column)).alias("full_name"),
            parse_date(null_tokens(F.col("date_created")), date_formats).alias("_created"),
        )
        .filter(~is_blank("full_name"))
        .groupBy("full_name")
        .agg(F.min("_created").alias("first_estimate_date"))
    )
