"""Loading exports into the stored tables: the first full load and the monthly load.

Both loads are split into a *prepare* step -- pure DataFrame transformations
that return the rows to append and the rows set aside -- and a *run* step that
writes to a ``TableStore`` and returns audit counts.  Rows to append are
materialized (checkpointed) before the first write, so a lazy plan never reads
a table that the same run has already appended to, and a lost executor never
recomputes against a changed table.

Decisions kept from the business rules:

* the full load keeps the first record per cleaned client name (file order);
  the monthly load keeps the newest (highest client ID, NULL lowest);
* a file with any unconvertible amount or date contributes nothing to the full
  load (the other files load); the monthly load is all-or-nothing;
* documents of unknown clients get stub clients in the full load and are
  quarantined in the monthly load;
* reruns are safe: the monthly load appends only clients and document
  numbers that are not stored yet.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import DATE_FORMATS
from ledgerline.functions.text import clean, clean_name, is_blank, null_tokens, sanitize
from ledgerline.operators.conform import conform_extract, missing_columns
from ledgerline.operators.dedup import keep_first, keep_latest, repeated_key_rows
from ledgerline.operators.names import (
    case_mismatches,
    clean_names,
    first_created_dates,
    insertable_names,
    month_file,
    month_rows,
    new_names,
    orphan_names,
    stored_names,
)
from ledgerline.operators.quality import stub_clients, wall_clock
from ledgerline.schemas import (
    CLIENT_CLEANED_COLUMNS,
    CLIENT_EXPORT,
    CLIENT_TEXT_COLUMNS,
    CLIENTS,
    number_column,
    stored_schema,
)
from ledgerline.sources.extract_files import read_client_snapshot, read_month_file
from ledgerline.sources.store import TableStore
from ledgerline.workspace import cut_lineage, drop_cut, write_cut

log = logging.getLogger(__name__)

CLIENTS_TABLE = "clients"
DUP_NAME_CLIENTS_TABLE = "dup_name_clients"
QUARANTINE_TABLE = "quarantined_rows"
FAILED_FILES_TABLE = "failed_files"
ORPHAN_NAMES_TABLE = "orphan_names"
ORPHAN_ROWS_TABLE = "orphan_rows"
CASE_MISMATCHES_TABLE = "case_mismatches"


def table_for(kind: str) -> str:
    return "estimates" if kind == "estimate" else "invoices"


def run_stamps(run_date: dt.date) -> dict:
    """ingested_time (midnight of the run date) and ingested_date."""
    return {
        "ingested_time": wall_clock(dt.datetime.combine(run_date, dt.time())),
        "ingested_date": F.lit(run_date).cast("date"),
    }


def as_clients(df: DataFrame) -> DataFrame:
    """Select and type the stored client columns, NULL where ``df`` lacks one."""
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CLIENTS.fields
    ]
    return df.select(*cols)


# --- first full load --------------------------------------------------------


def prepare_clients_full(export: DataFrame, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """(clients to store, rows of repeated names) from the client snapshot.

    Every text column is null-token read and sanitized; the name is also
    stripped.  The first row per name in file order is kept; every row of a
    name that occurs twice or more (the first included) is set aside.
    """
    text = {c: sanitize(null_tokens(F.col(c))) for c in CLIENT_TEXT_COLUMNS}
    text["full_name"] = clean_name(F.col("full_name"))
    rows = export.select("row_pos", *[text[c].alias(c) for c in CLIENT_TEXT_COLUMNS], "source_client_id")
    stamps = run_stamps(run_date)
    kept = as_clients(keep_first(rows, "full_name").withColumns(stamps))
    dups = repeated_key_rows(rows, "full_name").drop("copies").withColumn("ingested_time", stamps["ingested_time"])
    return kept, dups


@dataclass
class PreparedDocuments:
    accepted: DataFrame  # rows to append, stored schema
    dropped: DataFrame  # nameless rows of good files: table_name, row_pos, file_path, reason
    failed_files: DataFrame  # file_path, rows, bad_rows
    names: DataFrame  # distinct names of accepted rows


def prepare_documents_full(
    raw: DataFrame, kind: str, run_date: dt.date, failed_files: DataFrame | None = None
) -> PreparedDocuments:
    """Conform every file, skip files that fail to convert, drop nameless rows.

    ``failed_files`` may carry an already computed (and written) list of
    failed files; otherwise it is derived from the conformed rows.
    """
    return _checked_documents(conform_extract(raw, kind, sanitize_number=True), kind, run_date, failed_files)


def _checked_documents(
    conformed: DataFrame, kind: str, run_date: dt.date, failed_files: DataFrame | None
) -> PreparedDocuments:
    """Conformed rows sorted into accepted and dropped ones (see prepare_documents_full)."""
    if failed_files is None:
        per_file = conformed.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("parse_errors") > 0).alias("bad_rows")
        )
        failed_files = per_file.filter(F.col("bad_rows") > 0)
    # Broadcast, one row per file: a shuffle by path would bring a whole file to one task.
    good = conformed.join(F.broadcast(failed_files.select("file_path")), "file_path", "left_anti")
    dropped = good.filter(is_blank("full_name")).select(
        F.lit(table_for(kind)).alias("table_name"),
        "row_pos",
        "file_path",
        "full_name",
        F.lit("blank name").alias("reason"),
    )
    accepted = (
        good.filter(~is_blank("full_name"))
        .withColumns(run_stamps(run_date))
        .select(*[f.name for f in stored_schema(kind).fields])
    )
    names = accepted.select("full_name").distinct()
    return PreparedDocuments(accepted, dropped, failed_files, names)


def _count(df: DataFrame) -> int:
    return int(df.count())


def load_clients_full(store: TableStore, export: DataFrame | None, run_date: dt.date) -> dict:
    """Append the first record per name to clients and repeated names aside."""
    if export is None:
        log.warning("no client snapshot found; nothing written")
        return {"entity": "clients", "rows_read": 0, "rows_written": 0, "dup_rows": 0}
    kept, dups = prepare_clients_full(export, run_date)
    kept_path = store.append(CLIENTS_TABLE, kept)
    dup_path = store.append(DUP_NAME_CLIENTS_TABLE, dups)
    spark = store.spark
    return {
        "entity": "clients",
        "rows_read": _count(export),
        "rows_written": _count(spark.read.parquet(kept_path)),
        "dup_rows": _count(spark.read.parquet(dup_path)),
        "path": kept_path,
    }


def load_documents_full(
    store: TableStore, raw: DataFrame, kind: str, run_date: dt.date, part: str | None = None, audit: bool = True
) -> dict:
    """Append accepted rows of good files, stubbing clients that are not stored yet.

    With ``part`` every write of the step uses part names derived from it, so
    running the step again with the same ``part`` (a retried micro-batch)
    replaces its own earlier output instead of adding to it.  Without
    ``audit`` no counts are taken (each count is one more pass).
    """
    names = (f"{part}-failed", f"{part}-dropped", f"{part}-stubs", f"{part}-rows") if part else (None,) * 4
    spark = store.spark
    # Rows are converted once, by all tasks: a file of one block, however many
    # rows it packs, comes in as a single partition.
    spread = raw.repartition(2 * spark.sparkContext.defaultParallelism, "row_pos")
    conformed, conformed_path = write_cut(conform_extract(spread, kind, sanitize_number=True))
    # One small aggregate per file decides which files fail and whether any
    # nameless rows exist; it has one row per file, so it is collected.
    per_file = (
        conformed.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("parse_errors") > 0).alias("bad_rows"),
            F.count_if(is_blank("full_name")).alias("blank_rows"),
        )
        .collect()
    )
    failed_rows = [(r.file_path, r.rows, r.bad_rows) for r in per_file if r.bad_rows > 0]
    blank_rows = sum(r.blank_rows for r in per_file if r.bad_rows == 0)
    for file_path, _, bad_rows in failed_rows:
        log.warning("file %s has %d unconvertible rows; skipped", file_path, bad_rows)
    failed = spark.createDataFrame(failed_rows, "file_path string, rows bigint, bad_rows bigint")
    if failed_rows:
        store.append(FAILED_FILES_TABLE, failed.withColumn("table_name", F.lit(table_for(kind))), names[0])
    prepared = _checked_documents(conformed, kind, run_date, failed)
    if blank_rows:
        store.append(QUARANTINE_TABLE, prepared.dropped, names[1])
    # Accepted rows are written once, outside the table; the stub names are
    # read back from that write (one column) instead of recomputing the
    # conversion, and the rows join the table only after their clients exist.
    staged = store.stage(prepared.accepted)
    drop_cut(spark, conformed_path)
    accepted_names = spark.read.parquet(staged).select("full_name").distinct()
    # The clients read here are fixed to the parts listed now; the stubs
    # appended below go to a new part and do not change this plan.
    known = store.read(CLIENTS_TABLE, CLIENTS, exclude_prefix=part)
    stubs = as_clients(stub_clients(accepted_names, known, dt.datetime.combine(run_date, dt.time())))
    stubs_path = store.append(CLIENTS_TABLE, stubs, names[2])
    path = store.commit(table_for(kind), staged, names[3])
    result = {"entity": table_for(kind), "path": path}
    if audit:
        result.update(
            rows_read=sum(r.rows for r in per_file),
            rows_written=_count(spark.read.parquet(path)),
            rows_dropped=blank_rows,
            files_failed=len(failed_rows),
            stubs_added=_count(spark.read.parquet(stubs_path)),
        )
    return result


def run_full_load(
    store: TableStore,
    export: DataFrame | None,
    estimate_raw: DataFrame,
    invoice_raw: DataFrame,
    run_date: dt.date,
) -> DataFrame:
    """Clients, then all estimate files, then all invoice files; returns the audit.

    Everything is prepared first and each stored table is written once: the
    clients (snapshot rows plus the stubs of both document steps), then the
    estimates and the invoices.  The invoice step counts the names stubbed by
    the estimate step as known.  Only counts reach the driver.
    """
    spark = store.spark
    run_time = dt.datetime.combine(run_date, dt.time())
    if export is None:
        log.warning("no client snapshot found; no clients loaded")
        kept = spark.createDataFrame([], CLIENTS)
        dups = None
    else:
        kept, dups = prepare_clients_full(export, run_date)
        kept = cut_lineage(kept)
    known = stored_names(store.read(CLIENTS_TABLE, CLIENTS)).unionByName(kept.select("full_name")).distinct()
    steps = []
    for kind, raw in (("estimate", estimate_raw), ("invoice", invoice_raw)):
        failed = cut_lineage(prepare_documents_full(raw, kind, run_date).failed_files)
        prepared = prepare_documents_full(raw, kind, run_date, failed)
        staged = store.stage(prepared.accepted)
        names = spark.read.parquet(staged).select("full_name").distinct()
        stubs = cut_lineage(as_clients(stub_clients(names, known, run_time)))
        known = known.unionByName(stubs.select("full_name")).distinct()
        dropped = cut_lineage(prepared.dropped)
        steps.append((kind, raw, failed, staged, stubs, dropped))
    all_clients = kept
    for _, _, _, _, stubs, _ in steps:
        all_clients = all_clients.unionByName(stubs)
    clients_path = store.append(CLIENTS_TABLE, all_clients)
    dup_rows = 0
    if dups is not None:
        dup_rows = _count(spark.read.parquet(store.append(DUP_NAME_CLIENTS_TABLE, dups)))
    audit = [
        (
            "clients",
            _count(export) if export is not None else 0,
            _count(spark.read.parquet(clients_path)) - sum(_count(st[4]) for st in steps),
            dup_rows,
            0,
            0,
            0,
        )
    ]
    dropped_all, failed_all = None, None
    for kind, raw, failed, staged, stubs, dropped in steps:
        path = store.commit(table_for(kind), staged)
        tagged = failed.withColumn("table_name", F.lit(table_for(kind)))
        dropped_all = dropped if dropped_all is None else dropped_all.unionByName(dropped)
        failed_all = tagged if failed_all is None else failed_all.unionByName(tagged)
        audit.append(
            (
                table_for(kind),
                _count(raw),
                _count(spark.read.parquet(path)),
                0,
                _count(dropped),
                _count(failed),
                _count(stubs),
            )
        )
    store.append(QUARANTINE_TABLE, dropped_all)
    store.append(FAILED_FILES_TABLE, failed_all)
    schema = (
        "entity string, rows_read bigint, rows_written bigint, dup_rows bigint, rows_dropped bigint, "
        "files_failed bigint, stubs_added bigint"
    )
    return spark.createDataFrame(audit, schema)


# --- monthly load -----------------------------------------------------------


@dataclass
class PreparedClients:
    rows: DataFrame  # clients to insert, stored schema
    orphans: DataFrame  # new batch names that the export lacks
    mismatches: DataFrame  # (full_name, matched_name) case variants


def export_survivors(export: DataFrame) -> DataFrame:
    """Export rows cleaned as the monthly load stores them, newest record per name."""
    cols = {c: null_tokens(F.col(c)) for c in CLIENT_TEXT_COLUMNS}
    for c in CLIENT_CLEANED_COLUMNS:
        cols[c] = clean(cols[c])
    rows = export.select("row_pos", *[cols[c].alias(c) for c in CLIENT_TEXT_COLUMNS], "source_client_id")
    return keep_latest(rows, "full_name")


def prepare_new_clients(
    export: DataFrame,
    batch: DataFrame,
    clients: DataFrame,
    run_date: dt.date,
    strict_case: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> PreparedClients:
    """Exported clients named in the batch's estimates and not stored yet."""
    batch_names = clean_names(batch, "client_name")
    export_names = clean_names(export, "full_name")
    stored = stored_names(clients)
    new = new_names(batch_names, stored)
    insertable = insertable_names(new, export_names)
    rows = (
        export_survivors(export)
        .join(insertable, "full_name", "left_semi")
        .join(first_created_dates(batch, date_formats=date_formats), "full_name", "left")
        .withColumnRenamed("first_estimate_date", "join_date")
        .withColumns(run_stamps(run_date))
    )
    candidates = stored.unionByName(export_names).distinct()
    return PreparedClients(
        as_clients(rows), orphan_names(new, export_names), case_mismatches(new, candidates, strict_case)
    )


@dataclass
class PreparedMonthDocuments:
    accepted: DataFrame  # rows to append (empty when any value failed to convert)
    quarantined: DataFrame  # table_name, row_pos, file_path, full_name, reason
    failed_rows: int  # rows with a value that does not convert
    missing_columns: list


def prepare_documents_month(
    batch: DataFrame,
    kind: str,
    known_names: DataFrame,
    stored_numbers: DataFrame,
    run_date: dt.date,
    loaded: DataFrame | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> PreparedMonthDocuments:
    """Conform one month's file; quarantine blank or unknown names; skip stored numbers.

    A value that does not convert fails the whole file, which then neither appends nor quarantines.
    ``loaded`` holds what earlier runs stored for the same month; rows without
    a number are told from those by all their values.
    """
    absent = missing_columns(batch, kind)
    if absent:
        log.warning("%s batch lacks columns %s; filled with NULL", kind, ", ".join(absent))
    # Several steps below use the converted rows; they are converted once.
    conformed = cut_lineage(conform_extract(batch, kind, date_formats=date_formats))
    errors = conformed.where("parse_errors > 0").count()
    blank = conformed.filter(is_blank("full_name")).withColumn("reason", F.lit("blank name"))
    named = conformed.filter(~is_blank("full_name"))
    unknown = named.join(known_names, "full_name", "left_anti").withColumn("reason", F.lit("unknown client"))
    quarantined = blank.unionByName(unknown).select(
        F.lit(table_for(kind)).alias("table_name"), "row_pos", "file_path", "full_name", "reason"
    )
    number = number_column(kind)
    columns = [f.name for f in stored_schema(kind).fields if not f.name.startswith("ingested_")]
    usable = named.join(known_names, "full_name", "left_semi").select(*columns)
    unnumbered = usable.filter(F.col(number).isNull())
    if loaded is not None:
        unnumbered = unnumbered.exceptAll(loaded.filter(F.col(number).isNull()).select(*columns))
    # The history shrinks to the month's numbers while it is scanned; it is never shuffled.
    repeated = stored_numbers.join(usable.select(number), number, "left_semi")
    accepted = (
        usable.filter(F.col(number).isNotNull())
        .join(repeated, number, "left_anti")
        .unionByName(unnumbered)
        .withColumns(run_stamps(run_date))
        .select(*[f.name for f in stored_schema(kind).fields])
    )
    if errors:
        log.warning("%s batch has %d unconvertible rows; nothing appended", kind, errors)
        accepted, quarantined = accepted.limit(0), quarantined.limit(0)
    return PreparedMonthDocuments(accepted, quarantined, errors, absent)


def stored_numbers(docs: DataFrame, kind: str) -> DataFrame:
    number = number_column(kind)
    return docs.select(number).filter(F.col(number).isNotNull()).distinct()


AUDIT_MONTH_SCHEMA = "entity string, rows_read bigint, rows_appended bigint, rows_rejected bigint"


def run_month_load(
    store: TableStore,
    export: DataFrame,
    estimate_extract: DataFrame,
    invoice_extract: DataFrame,
    year: int,
    month: int,
    run_date: dt.date,
    stop_after: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    kinds: Sequence[str] = ("estimate", "invoice"),
) -> DataFrame:
    """New clients, then the month's documents of the given ``kinds``; returns the audit.

    Every stored table is read before it is appended to; documents see the
    stored clients plus the clients this run inserts.  ``stop_after`` names the
    table after whose append the run ends, as a crash there would.
    """
    spark = store.spark
    # The month's rows are used by several steps; materialize them once.
    est_batch = cut_lineage(month_rows(estimate_extract, "estimate", year, month))
    inv_batch = cut_lineage(month_rows(invoice_extract, "invoice", year, month))
    # Reads list their files now; parts appended later are not part of them,
    # so no plan below sees a table grow while the run appends to it.
    clients = store.read(CLIENTS_TABLE, CLIENTS)
    prepared = prepare_new_clients(export, est_batch, clients, run_date, date_formats=date_formats)
    new_rows = cut_lineage(prepared.rows)
    # Review tables for a person: orphan names, the batch rows that carry them,
    # and case variants; never collected here.
    orphans_path = store.append(ORPHAN_NAMES_TABLE, prepared.orphans)
    orphan_rows = (
        est_batch.withColumn("full_name", clean_name(F.col("client_name")))
        .join(spark.read.parquet(orphans_path), "full_name", "left_semi")
        .select("row_pos", "file_path", "estimate_number", "full_name")
    )
    store.append(ORPHAN_ROWS_TABLE, orphan_rows)
    mismatch_path = store.append(CASE_MISMATCHES_TABLE, prepared.mismatches)
    mismatches = _count(spark.read.parquet(mismatch_path))
    if mismatches:
        log.warning("%d new names match a known name only when case is ignored; see %s", mismatches, mismatch_path)
    known = cut_lineage(stored_names(clients).unionByName(new_rows.select("full_name")).distinct())
    inserted = _count(new_rows)
    audit = [("clients", _count(export), inserted, _count(spark.read.parquet(orphans_path)))]
    if inserted:
        store.append(CLIENTS_TABLE, new_rows)
    if stop_after == "clients":
        return spark.createDataFrame(audit, AUDIT_MONTH_SCHEMA)
    batches = {"estimate": est_batch, "invoice": inv_batch}
    for kind, batch in ((kind, batches[kind]) for kind in kinds):
        if batch.isEmpty():
            log.warning("no rows in %s", month_file(kind, year, month))
        table = table_for(kind)
        numbers = stored_numbers(store.read(table, stored_schema(kind)), kind)
        month_part = f"month-{year}-{month:02d}-"
        loaded = store.read_appended(table, stored_schema(kind), month_part)
        docs = prepare_documents_month(batch, kind, known, numbers, run_date, loaded, date_formats)
        if docs.failed_rows:
            failed = [(month_file(kind, year, month), _count(batch), docs.failed_rows, table)]
            schema = "file_path string, rows bigint, bad_rows bigint, table_name string"
            store.append(FAILED_FILES_TABLE, spark.createDataFrame(failed, schema))
        quarantined = docs.quarantined.withColumn("month", F.lit(f"{year}-{month:02d}"))
        quarantine_path = store.append(QUARANTINE_TABLE, quarantined)
        staged = store.stage(docs.accepted)
        appended = _count(spark.read.parquet(staged))
        if appended:
            store.commit(table, staged, f"{month_part}{uuid.uuid4().hex[:16]}")
        audit.append((table, _count(batch), appended, _count(spark.read.parquet(quarantine_path))))
        if stop_after == table:
            break
    return spark.createDataFrame(audit, AUDIT_MONTH_SCHEMA)


def run_months(
    store: TableStore,
    files: str,
    runs: Mapping[tuple[int, int], dt.date],
    snapshot: str = "clients.csv",
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load several months from the downloaded files under ``files``, in calendar order.

    ``runs`` has the run date of each (year, month).  Only those months' files and the
    client snapshot are opened.  A month counts what earlier ones stored; a file that fails leaves the other
    steps and months alone.  Returns the audit with its month; running again appends nothing.
    """
    spark = store.spark
    export = read_client_snapshot(spark, f"{files}/{snapshot}")
    export = spark.createDataFrame([], CLIENT_EXPORT) if export is None else cut_lineage(export)
    audits = []
    for (year, month), run_date in sorted(runs.items()):
        batches = [read_month_file(spark, files, kind, month_file(kind, year, month)) for kind in ("estimate", "invoice")]
        audit = run_month_load(store, export, *batches, year, month, run_date, date_formats=date_formats)
        audits.append(audit.select(F.lit(f"{year}-{month:02d}").alias("month"), "*"))
    return reduce(DataFrame.unionByName, audits)
