"""Loading several months straight from their files, with the caller's dates and formats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_date
from ledgerline.plans import loads
from ledgerline.schemas import CLIENTS, ESTIMATES, INVOICES
from ledgerline.sources.store import TableStore

ESTIMATE_HEADER = "Estimate #,Client Name,Subtotal,Tax,Total,Date Issued,Date Created\n"
INVOICE_HEADER = "Invoice #\tClient Name\tSubtotal\tTax\tTotal\tDate Issued\tDate Created\tPayment Received Less Refunds\n"
RUNS = {(2025, 9): dt.date(2025, 10, 2), (2025, 8): dt.date(2025, 9, 1), (2025, 10): dt.date(2025, 11, 1)}


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_months_build_on_each_other_and_run_once(spark, scratch_dir):
    files = f"{scratch_dir}/downloads"
    write(f"{files}/clients.csv", "Name,City,Vendor Client ID\nAnn,Town,1\nBo,Town,2\n")
    write(f"{files}/estimates/2025/2025-8.csv", f"{ESTIMATE_HEADER}E1,Ann,1,0,1,03.08.2025,02.08.2025\n,Ann,2,0,2,,\n")
    # September repeats a known number, has one without and names nobody once; its invoices do not convert.
    write(f"{files}/estimates/2025/2025-9.csv", f"{ESTIMATE_HEADER}E1,Ann,9,0,9,,\n,Ann,2,0,2,,\nE2,Bo,1,0,1,,\nE3,Cy,1,0,1,,\n")
    write(f"{files}/invoices/2025/2025-9.csv", f"{INVOICE_HEADER}I1\tAnn\t1\t0\t1\t9/1/2025\t\t0\nI2\tCy\t1\t0\t1\t\t\t0\n")
    write(f"{files}/invoices/2025/2025-10.csv", f"{INVOICE_HEADER}I3\tBo\t1\t0\t1\t01.10.2025\t\t0\n")
    write(f"{files}/invoices/2025/2025-11.csv", "not to be opened")
    store = TableStore(spark, f"{scratch_dir}/store")

    def audit():
        rows = loads.run_months(store, files, RUNS, date_formats=["dd.MM.yyyy"]).collect()
        return [tuple(r) for r in rows]

    assert audit() == [
        ("2025-08", "clients", 2, 1, 0),
        ("2025-08", "estimates", 2, 2, 0),
        ("2025-08", "invoices", 0, 0, 0),
        ("2025-09", "clients", 2, 1, 1),
        ("2025-09", "estimates", 4, 2, 1),
        ("2025-09", "invoices", 2, 0, 0),
        ("2025-10", "clients", 2, 0, 0),
        ("2025-10", "estimates", 0, 0, 0),
        ("2025-10", "invoices", 1, 1, 0),
    ]
    clients = {r.full_name: (r.join_date, r.ingested_date) for r in store.read("clients", CLIENTS).collect()}
    assert clients == {"Ann": (dt.date(2025, 8, 2), dt.date(2025, 9, 1)), "Bo": (None, dt.date(2025, 10, 2))}
    failed = store.read("failed_files", "file_path string, rows long, bad_rows long").collect()
    assert [tuple(r) for r in failed] == [("invoices/2025/2025-9.csv", 2, 1)]
    aside = store.read("quarantined_rows", "month string, full_name string, reason string").collect()
    assert [tuple(r) for r in aside] == [("2025-09", "Cy", "unknown client")]
    assert all(appended == 0 for *_, appended, _ in audit())
    assert (store.read("estimates", ESTIMATES).count(), store.read("invoices", INVOICES).count()) == (4, 1)


def test_date_formats_are_exact(spark):
    texts = ["03.08.2025", "3.8.2025", "03x08x2025", "2025_07_11", "31.02.2025", "8/3/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_date("t", ["dd.MM.yyyy", "yyyy_MM_dd"]).alias("d"), parse_date(F.col("t")).alias("e")).collect()
    day = dt.date(2025, 8, 3)
    assert [r.d for r in got] == [day, None, None, dt.date(2025, 7, 11), None, None]
    assert [r.e for r in got] == [None] * 5 + [day]
