"""Data-quality checks on raw extract rows.

These are the checks a load makes before it writes -- unconvertible values,
nameless rows, unknown clients, repeated document numbers, late rows --
exposed as tables instead of log lines, so a person can review them and a load
can act on them without collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import failed, parse_date
from ledgerline.functions.text import clean_name, is_blank, null_tokens
from ledgerline.operators.conform import conversion_failures, fill_missing_columns, parse_error_count
from ledgerline.operators.names import stored_names
from ledgerline.schemas import number_column

# Year and month of a monthly file: '.../<year>-<month>.csv' or '... (1).csv'.
FILE_MONTH_PATTERN = r"(\d{4})-(\d{1,2})(?: \(\d+\))?\.csv$"
SECOND_DOWNLOAD_SUFFIX = " (1).csv"


def blank_name_rejects(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """Rows without a usable client name, with 'null name' or 'blank name'."""
    name = clean_name(F.col("client_name"))
    reason = F.when(null_tokens(F.col("client_name")).isNull(), "null name").otherwise("blank name")
    return raw.filter(is_blank(name)).select(
        F.lit(table_name).alias("table_name"), "row_pos", "file_path", "client_name", reason.alias("reason")
    )


def coercion_rejects(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """One row per (row, column) whose present value does not convert."""
    raw = fill_missing_columns(raw, kind)
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"), failed(t, v).alias("bad"))
            for name, t, v in conversion_failures(kind)
        ]
    )
    return (
        raw.select("row_pos", "file_path", F.explode(checks).alias("_c"))
        .filter(F.col("_c.bad"))
        .select(
            F.lit(table_name).alias("table_name"),
            "row_pos",
            "file_path",
            F.col("_c.column_name").alias("column_name"),
            F.col("_c.raw_value").alias("raw_value"),
        )
    )


def file_load_status(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """Per file: rows, unconvertible rows, nameless rows and 'loaded' or 'failed'."""
    raw = fill_missing_columns(raw, kind)
    per_file = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_error_count(kind) > 0).alias("bad_rows"),
        F.count_if(is_blank(clean_name(F.col("client_name")))).alias("blank_name_rows"),
    )
    status = F.when(F.col("bad_rows") > 0, "failed").otherwise("loaded")
    return per_file.select(
        "file_path", F.lit(table_name).alias("table_name"), "rows", "bad_rows", "blank_name_rows", status.alias("status")
    )


def extract_file_profile(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """Per file: rows, tax header carried, issue date range, second download flag."""
    raw = fill_missing_columns(raw, kind)
    issued = parse_date(null_tokens(F.col("date_issued")))
    per_file = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_tokens(F.col("tax")).isNotNull()).alias("_tax"),
        F.count_if(null_tokens(F.col("sales_tax")).isNotNull()).alias("_sales_tax")
        if "sales_tax" in raw.columns
        else F.lit(0).alias("_sales_tax"),
        F.min(issued).alias("first_issued"),
        F.max(issued).alias("last_issued"),
    )
    header = F.when(F.col("_tax") > 0, "tax").when(F.col("_sales_tax") > 0, "sales_tax").otherwise("none")
    return per_file.select(
        "file_path",
        F.lit(table_name).alias("table_name"),
        "rows",
        header.alias("tax_header"),
        "first_issued",
        "last_issued",
        F.col("file_path").endswith(SECOND_DOWNLOAD_SUFFIX).alias("second_download"),
    )


def duplicate_documents(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """Document numbers on two or more rows, with file count and whether copies agree.

    Copies agree when every column but row_pos and file_path is equal after
    null tokens, NULLs equal.  Each row is reduced to one JSON text; the group
    agrees when its smallest and largest texts are equal, which aggregates
    map-side instead of collecting the copies.
    """
    raw = fill_missing_columns(raw, kind)
    number = number_column(kind)
    others = [c for c in raw.columns if c not in ("row_pos", "file_path", "table_name")]
    fingerprint = F.to_json(F.struct(*[null_tokens(F.col(c)).alias(c) for c in others]))
    return (
        raw.select(null_tokens(F.col(number)).alias("document_number"), "file_path", fingerprint.alias("_fp"))
        .filter(F.col("document_number").isNotNull())
        .groupBy("document_number")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("file_path").alias("file_count"),
            (F.min("_fp") == F.max("_fp")).alias("all_identical"),
        )
        .filter(F.col("row_count") >= 2)
        .select(F.lit(table_name).alias("table_name"), "document_number", "row_count", "file_count", "all_identical")
    )


def late_documents(raw: DataFrame, kind: str, table_name: str) -> DataFrame:
    """Rows issued in a month earlier than the month of the file they arrived in."""
    issued = parse_date(null_tokens(F.col("date_issued")))
    file_year = F.regexp_extract(F.col("file_path"), FILE_MONTH_PATTERN, 1).try_cast("int")
    file_month = F.regexp_extract(F.col("file_path"), FILE_MONTH_PATTERN, 2).try_cast("int")
    late = (file_year * 12 + file_month) - (F.year("_issued") * 12 + F.month("_issued"))
    return (
        raw.select("row_pos", "file_path", F.col(number_column(kind)).alias("document_number"), issued.alias("_issued"))
        .withColumn("months_late", late.cast("int"))
        .filter(F.col("months_late") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "row_pos",
            "file_path",
            "document_number",
            F.col("_issued").alias("date_issued"),
            "months_late",
        )
    )


def unknown_client_rows(raw: DataFrame, known: DataFrame, table_name: str) -> DataFrame:
    """Rows with a usable name that is not among the ``known`` distinct names (exact, case-sensitive)."""
    named = raw.select("row_pos", "file_path", clean_name(F.col("client_name")).alias("full_name")).filter(
        ~is_blank("full_name")
    )
    return named.join(known, "full_name", "left_anti").select(
        F.lit(table_name).alias("table_name"), "row_pos", "file_path", "full_name"
    )


def wall_clock(moment) -> Column:
    """A local date-time as a timestamp without time zone, whatever the session's zone.

    Built from its text, so neither the Python process's nor the session's
    time zone shifts it.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def stub_clients(names: DataFrame, clients: DataFrame, run_time) -> DataFrame:
    """One minimal client (name, run time, source 'stub') per name not stored yet."""
    return names.join(stored_names(clients), "full_name", "left_anti").select(
        "full_name", wall_clock(run_time).alias("ingested_time"), F.lit("stub").alias("source")
    )
