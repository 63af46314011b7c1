"""Keeping the stored tables right after they were loaded.

Each job writes whole new tables next to the old ones and publishes them
together, so readers see all of a job's changes or none, and the version
before it stays readable.  What a job changed is counted in the stored table
``changes``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.email import is_usable_email
from ledgerline.functions.text import clean_name, is_blank, normalize_spacing, null_tokens, strip_whitespace
from ledgerline.operators.dedup import LONG_MIN, keep_latest
from ledgerline.plans.loads import CLIENTS_TABLE, DUP_NAME_CLIENTS_TABLE, export_survivors, table_for
from ledgerline.schemas import CLIENT_TEXT_COLUMNS, CLIENTS, stored_schema
from ledgerline.sources.store import TableStore
from ledgerline.workspace import cut_lineage

log = logging.getLogger(__name__)

CHANGES_TABLE = "changes"
CHANGES = (
    T.StructType().add("job", "string").add("table_name", "string").add("change", "string").add("row_count", "long")
)
KINDS = ("estimate", "invoice")


def count_changes(store: TableStore, job: str, counts: list[tuple[str, str, int]]) -> None:
    """Keep a job's counts (table, change, rows) in the stored table ``changes``."""
    for table, change, rows in counts:
        log.info("%s: %d %s rows %s", job, rows, table, change)
    rows = store.spark.createDataFrame([(job, *count) for count in counts], CHANGES)
    store.append(CHANGES_TABLE, rows.coalesce(1))


def refreshed_clients(clients: DataFrame, export: DataFrame) -> DataFrame:
    """Every stored client with the contact data of its newest snapshot record, and whether that ``changed`` it.

    A record older than the stored one (by client ID, NULL lowest) changes
    nothing.  Load stamps, join date and source stay.
    """
    contact = [c for c in (*CLIENT_TEXT_COLUMNS, "source_client_id") if c != "full_name"]
    newest = export_survivors(export).select("full_name", F.struct(*contact).alias("_new"))

    def version(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(LONG_MIN))

    takes = F.col("_new").isNotNull() & (version("_new.source_client_id") >= version("source_client_id"))
    values = {c: F.when(takes, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in contact}
    changed = F.lit(False)
    for c in contact:
        changed = changed | ~values[c].eqNullSafe(F.col(c))
    return clients.join(newest, "full_name", "left").select(
        *(values.get(f.name, F.col(f.name)).alias(f.name) for f in CLIENTS.fields), changed.alias("changed")
    )


def refresh_clients(store: TableStore, export: DataFrame) -> DataFrame:
    """Bring the stored clients up to date with the client snapshot; all rows with ``changed``."""
    path = store.write_snapshot(CLIENTS_TABLE, refreshed_clients(store.read(CLIENTS_TABLE, CLIENTS), export))
    result = store.spark.read.parquet(path)
    count_changes(store, "refresh clients", [(CLIENTS_TABLE, "changed", result.where("changed").count())])
    return result


def recover_emails(store: TableStore, export: DataFrame) -> DataFrame:
    """Give stored clients without a usable address the newest usable one of the client snapshot.

    The snapshot's records are matched by cleaned name.  Their address is stored as given: cleaning it is what
    turned many addresses with an underscore unusable.  Returns the changed rows with both addresses.
    """
    offered = export.select(
        "row_pos",
        clean_name("full_name").alias("full_name"),
        strip_whitespace(null_tokens("email_address")).alias("offer"),
        "source_client_id",
    ).where(~is_blank("full_name") & is_usable_email("offer"))
    # Written, so that a name with very many stored rows can be split in the join.
    newest = cut_lineage(keep_latest(offered, "full_name").select("full_name", "offer"))
    recovered = F.when(~is_usable_email("email_address"), F.col("offer"))
    rows = store.read(CLIENTS_TABLE, CLIENTS).join(newest, "full_name", "left").select(
        *CLIENTS.names, F.col("email_address").alias("stored_email"), recovered.alias("recovered_email")
    )
    path = store.write_snapshot(
        CLIENTS_TABLE, rows.withColumn("email_address", F.coalesce("recovered_email", "stored_email"))
    )
    result = store.spark.read.parquet(path)
    counts = result.agg(F.count("recovered_email"), F.count_if(~is_usable_email("email_address"))).head()
    kinds = ("given an address", "without usable address")
    count_changes(store, "recover emails", [(CLIENTS_TABLE, kind, n) for kind, n in zip(kinds, counts)])
    return result.where("recovered_email IS NOT NULL").select("full_name", "stored_email", "recovered_email")


def duplicate_names(clients: DataFrame) -> DataFrame:
    """(merged_name, kept_name) of clients whose names differ only in case or spacing.

    The name with the highest client ID stays (NULL lowest, then the name first in binary order).
    """
    names = clients.where("full_name IS NOT NULL").groupBy("full_name").agg(F.max("source_client_id").alias("id"))
    names = names.withColumn("normal", normalize_spacing("full_name")).where("normal <> ''")
    # The complement falls as the ID rises, for every possible ID.
    rank = F.struct(F.col("id").isNull(), F.bitwise_not("id"), "full_name")
    kept = names.groupBy("normal").agg(F.min_by("full_name", rank).alias("kept_name"), F.count("*").alias("n"))
    return (
        names.join(kept.where("n > 1"), "normal")
        .where("full_name <> kept_name")
        .select(F.col("full_name").alias("merged_name"), "kept_name")
    )


def merge_duplicate_clients(store: TableStore) -> DataFrame:
    """Give the documents of twice-entered clients to one name; a row per name given up.

    The client rows given up move to the table of repeated names.
    """
    clients = store.read(CLIENTS_TABLE, CLIENTS)
    # Written, so that a client with very many documents can be split in the joins.
    merged = cut_lineage(duplicate_names(clients))
    given_up = merged.select(F.col("merged_name").alias("full_name"))
    replaced = {CLIENTS_TABLE: store.stage(clients.join(given_up, "full_name", "left_anti"))}
    result = merged
    for kind in KINDS:
        docs, table = store.read(table_for(kind), stored_schema(kind)), table_for(kind)
        owner = F.coalesce("kept_name", "full_name").alias("full_name")
        moved = docs.join(merged, F.col("full_name") == F.col("merged_name"), "left")
        path = store.stage(moved.select("merged_name", *(owner if c == "full_name" else c for c in docs.columns)))
        counts = store.spark.read.parquet(path).groupBy("merged_name").agg(F.count("*").alias(f"{table}_moved"))
        result = result.join(counts, "merged_name", "left").fillna(0, [f"{table}_moved"])
        replaced[table] = path
    repeated = clients.join(given_up, "full_name", "left_semi").select(
        *CLIENT_TEXT_COLUMNS, "source_client_id", "ingested_time"
    )
    store.publish(replaced, {DUP_NAME_CLIENTS_TABLE: ("merged-" + replaced[CLIENTS_TABLE][-16:], store.stage(repeated))})
    result = cut_lineage(result)
    totals = result.agg(F.count("*"), F.sum("estimates_moved"), F.sum("invoices_moved")).head()
    tables = ((CLIENTS_TABLE, "merged"), ("estimates", "moved"), ("invoices", "moved"))
    count_changes(store, "merge clients", [(t, change, n or 0) for (t, change), n in zip(tables, totals)])
    return result


def undo_load(store: TableStore, run_date: dt.date) -> DataFrame:
    """Take back what the monthly load of a day stored; rows removed and left per table.

    Clients of that day stay where a remaining document names them.
    """
    loaded = F.col("ingested_date").eqNullSafe(F.lit(run_date))
    replaced, before, needed = {}, {}, None
    for kind in KINDS:
        docs = store.read(table_for(kind), stored_schema(kind))
        before[table_for(kind)] = docs
        replaced[table_for(kind)] = store.stage(docs.where(~loaded))
        names = store.spark.read.parquet(replaced[table_for(kind)]).select("full_name").distinct()
        needed = names if needed is None else needed.union(names).distinct()
    before[CLIENTS_TABLE] = clients = store.read(CLIENTS_TABLE, CLIENTS)
    staying = clients.where(~loaded).unionByName(clients.where(loaded).join(needed, "full_name", "left_semi").select(*clients.columns))
    replaced[CLIENTS_TABLE] = store.stage(staying)
    audit = []
    for table in (CLIENTS_TABLE, "estimates", "invoices"):
        left = store.spark.read.parquet(replaced[table]).count()
        audit.append((table, before[table].count() - left, left))
    store.publish(replaced)
    count_changes(store, "undo load", [(table, "removed", removed) for table, removed, _ in audit])
    return store.spark.createDataFrame(audit, "entity string, rows_removed bigint, rows_left bigint")
