"""Bringing stored estimates and invoices up to date with re-exported files.

The loads skip or repeat a document that is already stored.  A refresh applies
all monthly files in calendar order instead, so later payments and corrected
totals replace the stored values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank
from ledgerline.operators.conform import conform_extract
from ledgerline.operators.names import stored_names
from ledgerline.operators.quality import FILE_MONTH_PATTERN, stub_clients
from ledgerline.plans.loads import CLIENTS_TABLE, FAILED_FILES_TABLE, as_clients, run_stamps, table_for
from ledgerline.plans.upkeep import count_changes
from ledgerline.schemas import CLIENTS, number_column, stored_schema
from ledgerline.sources.store import TableStore
from ledgerline.workspace import cut_lineage

CHANGES = ("added", "updated", "unchanged")


def file_month(path: str = "file_path") -> Column:
    """'yyyy-MM' of a monthly file's path; NULL where the path has no month."""
    year, month = (F.regexp_extract(path, FILE_MONTH_PATTERN, i) for i in (1, 2))
    return F.when(year != "", F.concat_ws("-", year, F.lpad(month, 2, "0")))


def document_history(rows: DataFrame, number: str, values: list[str]) -> DataFrame:
    """One row per document number and month: its ``values`` then, the ``previous`` and the ``latest`` ones.

    Of a month's rows the last in file order counts.  Each number has at most one row per month in the ordered pass.
    """
    monthly = rows.where(F.col(number).isNotNull()).groupBy(number, "month").agg(
        F.max_by(F.struct(*values), "row_pos").alias("given")
    )
    by_month = Window.partitionBy(number).orderBy(F.col("month").asc_nulls_first())
    whole = by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return monthly.select("*", F.lag("given").over(by_month).alias("previous"), F.last("given").over(whole).alias("latest"))


@dataclass
class RefreshedDocuments:
    stored: str  # folder of the stored rows with their newest values
    added: str  # folder of the rows to append
    names: DataFrame  # distinct client names of the files' rows
    failed_files: DataFrame  # file_path, rows, bad_rows, table_name
    audit: DataFrame  # entity, month, rows_read and the count of each change


def prepare_refresh(store: TableStore, raw: DataFrame, kind: str, run_date: dt.date) -> RefreshedDocuments:
    """Write the refreshed rows of one document table, without publishing them."""
    spark, table, number = store.spark, table_for(kind), number_column(kind)
    columns = stored_schema(kind).names
    values = [c for c in columns if c != number and not c.startswith("ingested_")]
    rows = cut_lineage(conform_extract(raw, kind, sanitize_number=True).withColumn("month", file_month()))
    files = rows.groupBy("file_path").agg(F.count("*").alias("rows"), F.count_if(F.col("parse_errors") > 0).alias("bad_rows"))
    failed = cut_lineage(files.where("bad_rows > 0").withColumn("table_name", F.lit(table)))
    good = rows.join(failed.select("file_path"), "file_path", "left_anti").where(~is_blank("full_name"))

    # Written, so that a number with very many stored copies can be split in the join.
    history = cut_lineage(document_history(good, number, values))
    first = history.where("previous IS NULL").drop("previous")
    newest = first.select(number, "given", "latest")
    differs = F.when(F.col("given").isNotNull(), ~F.struct(*values).eqNullSafe(F.col("given")))
    refreshed = {c: F.when(F.col("given").isNotNull(), F.col(f"latest.{c}")).otherwise(F.col(c)) for c in values}
    stored = store.stage(
        store.read(table, stored_schema(kind))
        .join(newest, number, "left")
        .select(*(refreshed.get(c, F.col(c)).alias(c) for c in columns), differs.alias("differs"))
    )
    known = spark.read.parquet(stored).where("differs IS NOT NULL").groupBy(number).agg(F.max("differs").alias("differs"))
    first = cut_lineage(first.join(known, number, "left"))

    unnumbered = good.where(F.col(number).isNull())
    new = first.where("differs IS NULL").select(number, "latest.*").unionByName(unnumbered.select(number, *values))
    added = store.stage(new.withColumns(run_stamps(run_date)).select(*columns))

    def change(differs: Column) -> Column:
        return F.when(differs, "updated").when(~differs, "unchanged").otherwise("added").alias("change")

    changes = (
        first.select("month", change(F.col("differs")))
        .unionByName(
            history.where("previous IS NOT NULL").select("month", change(~F.col("given").eqNullSafe(F.col("previous"))))
        )
        .unionByName(unnumbered.select("month", F.lit("added").alias("change")))
        .unionByName(rows.select("month", F.lit("read").alias("change")))
    )
    audit = changes.groupBy(F.lit(table).alias("entity"), "month").agg(
        F.count_if(F.col("change") == "read").alias("rows_read"),
        *(F.count_if(F.col("change") == c).alias(f"documents_{c}") for c in CHANGES),
    )
    return RefreshedDocuments(stored, added, good.select("full_name").distinct(), failed, cut_lineage(audit))


def refresh_documents(store: TableStore, extracts: Mapping[str, DataFrame], run_date: dt.date) -> DataFrame:
    """Apply the monthly files of each kind to its stored documents; counts per table and month.

    Every stored row of a number takes the number's newest values and keeps its load stamps; documents not
    stored yet are added, with a stub for each unknown client.  A file with an unconvertible value is left out
    and listed with the failed files.  All tables change together.
    """
    done = {kind: prepare_refresh(store, raw, kind, run_date) for kind, raw in extracts.items()}
    names = failed = audit = None
    for refreshed in done.values():
        names = refreshed.names if names is None else names.unionByName(refreshed.names).distinct()
        failed = refreshed.failed_files if failed is None else failed.unionByName(refreshed.failed_files)
        audit = refreshed.audit if audit is None else audit.unionByName(refreshed.audit)
    # Written, as Spark would otherwise look for unknown clients on every row, with a hot client in one task.
    names = cut_lineage(names)
    stubs = as_clients(stub_clients(names, stored_names(store.read(CLIENTS_TABLE, CLIENTS)), dt.datetime.combine(run_date, dt.time())))
    part = f"refresh-{uuid.uuid4().hex[:16]}"
    appended = {table_for(kind): (part, refreshed.added) for kind, refreshed in done.items()}
    appended |= {CLIENTS_TABLE: (part, store.stage(stubs)), FAILED_FILES_TABLE: (part, store.stage(failed))}
    store.publish({table_for(kind): refreshed.stored for kind, refreshed in done.items()}, appended)
    totals = audit.groupBy("entity").agg(*(F.sum(f"documents_{c}").alias(c) for c in CHANGES)).collect()
    count_changes(store, "refresh documents", [(r.entity, c, r[c]) for r in totals for c in CHANGES])
    return audit
