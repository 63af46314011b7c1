"""Continuous ingest of extract files as they land in a folder.

Structured Streaming's file source keeps, in its checkpoint, the list of
files it has already handed out, so after a stop the stream resumes with the
next unseen file and never re-reads one.  Each micro-batch is loaded with the
rules of the first full load (files that fail to convert are skipped and
reported once, nameless rows dropped, unknown clients stubbed).  Every write of
a micro-batch goes to part names derived from its batch id, so a micro-batch
that is retried after a failure replaces its own output instead of doubling it.

The monthly invoice value is a streaming aggregation by issue month in
complete mode: a late row updates its own month, and the aggregation state
lives in the checkpoint, so a restart counts no file twice.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.parse import month_key, parse_amount, parse_date
from ledgerline.functions.text import null_tokens
from ledgerline.plans import loads
from ledgerline.schemas import raw_extract_schema
from ledgerline.sources.extract_files import SEPARATORS, read_extract_paths
from ledgerline.sources.store import TableStore
from ledgerline.workspace import list_children

log = logging.getLogger(__name__)


def document_stream(
    spark: SparkSession, landing: str, kind: str, source_format: str = "parquet", files_per_trigger: int = 1
) -> DataFrame:
    """A stream over the files landing in ``landing``.

    ``parquet`` landing files hold raw extract rows (with file_path and
    row_pos); ``csv`` landing files are the exports themselves, and the stream
    only discovers them -- each micro-batch reads its files by header.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", True)
    if source_format == "parquet":
        return reader.schema(raw_extract_schema(kind)).parquet(landing)
    return reader.format("text").load(landing)


def ingest_documents(
    spark: SparkSession,
    landing: str,
    kind: str,
    store: TableStore,
    checkpoint: str,
    run_date: dt.date,
    source_format: str = "parquet",
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading files from ``landing`` into ``store`` as they arrive."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if source_format == "parquet":
            raw = batch
        else:
            files = [unquote(r[0]) for r in batch.select(F.input_file_name()).distinct().collect()]
            if not files:
                return
            raw = read_extract_paths(spark, files, kind, landing, SEPARATORS[kind])
        loads.load_documents_full(store, raw, kind, run_date, part=f"batch-{batch_id:08d}", audit=False)
        log.info("batch %d loaded", batch_id)

    writer = (
        document_stream(spark, landing, kind, source_format, files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_invoice_value_stream(stream: DataFrame) -> DataFrame:
    """Invoice count and value per issue month of a raw invoice stream."""
    rows = stream.select(
        month_key(parse_date(null_tokens(F.col("date_issued")))).alias("month"),
        parse_amount(null_tokens(F.col("total"))).alias("total"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices_count"), F.sum("total").cast("decimal(28,2)").alias("total_value")
    )


def maintain_monthly_invoice_value(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-month invoice value up to date under ``out_dir``.

    Each micro-batch writes the complete, current table to its own folder
    ``epoch-<id>``; readers take the latest folder.
    """

    def write_epoch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch-{batch_id:08d}")

    agg = monthly_invoice_value_stream(document_stream(spark, landing, "invoice", "parquet", files_per_trigger))
    writer = (
        agg.writeStream.outputMode("complete").foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_epoch(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The most recent complete table written by ``maintain_monthly_invoice_value``."""
    epochs = [e for e in list_children(spark, out_dir) if e.startswith("epoch-")]
    if not epochs:
        return None
    return spark.read.parquet(f"{out_dir}/{max(epochs)}")
