"""Streaming ingest: files landing in two rounds load exactly once, bad files
are reported once and skipped, and the monthly value keeps late rows in their
own month.  Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.schemas import CLIENTS, ESTIMATES, INVOICES, raw_extract_schema
from ledgerline.sources.store import TableStore
from ledgerline.streaming.file_ingest import ingest_documents, latest_epoch, maintain_monthly_invoice_value

RUN = dt.date(2025, 7, 11)


def _file(spark, path, landing, rows):
    data = [(i, path, *r) for i, r in enumerate(rows)]
    spark.createDataFrame(data, raw_extract_schema("invoice")).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/{path.replace('/', '_')}"
    )


def _files(spark, landing, first_round: bool):
    if first_round:
        _file(spark, "invoices/2025/2025-1.csv", landing,
              [("INV-1", "Ann", "1.00", "0.10", "1.10", "1/2/2025", "1/1/2025", "1.10"),
               ("INV-2", "Bo", "2.00", "0.20", "2.20", "1/3/2025", "1/2/2025", "0")])
        _file(spark, "invoices/2025/2025-2.csv", landing,
              [("INV-3", "Ann", "1.00", "0.10", "abc", "2/2/2025", "2/1/2025", "1.10")])
    else:
        _file(spark, "invoices/2025/2025-3.csv", landing,
              [("INV-4", "Cy", "1.00", "0.10", "1.10", "1/20/2025", "1/19/2025", "1.10"),
               ("INV-5", " ", "1.00", "0.10", "1.10", "3/2/2025", "3/1/2025", "1.10")])


def test_stream_resumes_without_repeating_files(spark, scratch_dir):
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    clients = f"{scratch_dir}/clients"
    spark.createDataFrame([("Ann",) + (None,) * 14], CLIENTS).write.parquet(clients)
    store = TableStore(spark, f"{scratch_dir}/store", {"clients": clients})
    _files(spark, landing, first_round=True)
    ingest_documents(spark, landing + "/*", "invoice", store, checkpoint, RUN).awaitTermination()
    _files(spark, landing, first_round=False)
    ingest_documents(spark, landing + "/*", "invoice", store, checkpoint, RUN).awaitTermination()
    ingest_documents(spark, landing + "/*", "invoice", store, checkpoint, RUN).awaitTermination()

    streamed = sorted(r.invoice_number for r in store.read_appended("invoices", INVOICES).collect())
    assert streamed == ["INV-1", "INV-2", "INV-4"]
    stubs = sorted(r.full_name for r in store.read_appended("clients", CLIENTS).collect())
    assert stubs == ["Bo", "Cy"]
    failed = store.read(loads.FAILED_FILES_TABLE, "file_path string").collect()
    assert [r.file_path for r in failed] == ["invoices/2025/2025-2.csv"]

    batch_store = TableStore(spark, f"{scratch_dir}/batch", {"clients": clients})
    raw = spark.read.schema(raw_extract_schema("invoice")).parquet(f"{landing}/*")
    loads.load_documents_full(batch_store, raw, "invoice", RUN)
    assert sorted(map(tuple, store.read_appended("invoices", INVOICES).collect()), key=repr) == sorted(
        map(tuple, batch_store.read_appended("invoices", INVOICES).collect()), key=repr
    )


def test_monthly_value_stream_updates_late_months(spark, scratch_dir):
    landing, checkpoint, out = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint", f"{scratch_dir}/out"
    _files(spark, landing, first_round=True)
    maintain_monthly_invoice_value(spark, landing + "/*", out, checkpoint).awaitTermination()
    first = {r.month: (r.invoices_count, r.total_value) for r in latest_epoch(spark, out).collect()}
    assert first["2025-01"][0] == 2 and first["2025-02"] == (1, None)
    _files(spark, landing, first_round=False)
    maintain_monthly_invoice_value(spark, landing + "/*", out, checkpoint).awaitTermination()
    final = latest_epoch(spark, out).orderBy("month").collect()
    got = {r.month: (r.invoices_count, str(r.total_value)) for r in final}
    assert got == {"2025-01": (3, "4.40"), "2025-02": (1, "None"), "2025-03": (1, "1.10")}


def test_stream_of_export_csv_files(spark, scratch_dir):
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    os.makedirs(f"{landing}/2023", exist_ok=True)
    os.makedirs(f"{landing}/2024", exist_ok=True)
    with open(f"{landing}/2023/2023-5.csv", "w", encoding="utf-8") as f:
        f.write("Estimate #,Client Name,Subtotal,Sales tax,Total,Date Issued,Date Created\n1,Ann,1.00,0.10,1.10,5/2/2023,5/1/2023\n")
    with open(f"{landing}/2024/2024-1.csv", "w", encoding="utf-8") as f:
        f.write("Total,Tax,Client Name,Estimate #,Subtotal,Date Created,Date Issued\n2.20,0.20,Bo,2,2.00,1/4/2024,1/5/2024\n")
    store = TableStore(spark, f"{scratch_dir}/store")
    ingest_documents(spark, landing, "estimate", store, checkpoint, RUN, source_format="csv").awaitTermination()
    rows = {r.estimate_number: r for r in store.read_appended("estimates", ESTIMATES).collect()}
    assert sorted(rows) == ["1", "2"]
    assert str(rows["2"].tax) == "0.20" and str(rows["1"].tax) == "0.10"


def test_stored_clients_are_read_by_many_tasks_beside_small_parts(spark, scratch_dir):
    clients = f"{scratch_dir}/clients"
    spark.range(8000).selectExpr("concat('stored ', id) AS full_name").repartition(8).write.parquet(clients)
    store = TableStore(spark, f"{scratch_dir}/store", {"clients": clients})
    stubs = spark.range(0, 160, 1, 160).selectExpr("concat('stub ', id) AS full_name")
    store.append("clients", stubs)
    rows = store.read("clients", CLIENTS).select("full_name", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == len({r.full_name for r in rows}) == 8160
    assert len({r.task for r in rows if r.full_name.startswith("stored")}) > 2
