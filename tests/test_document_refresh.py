"""Refreshing stored documents from re-exported files, and what a month changes for lists and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.email import is_usable_email
from ledgerline.operators.quotes import quoted_jobs
from ledgerline.operators.reports import invoice_value_by_place
from ledgerline.operators.segments import list_changes
from ledgerline.plans import upkeep
from ledgerline.plans.document_upkeep import refresh_documents
from ledgerline.plans.month_jobs import version_totals
from ledgerline.schemas import CLIENT_EXPORT, CLIENTS, ESTIMATES, INVOICES, raw_extract_schema
from ledgerline.sources.store import TableStore

DAY, LATER = dt.date(2025, 7, 1), dt.date(2025, 8, 26)


def rows(spark, schema, *values: dict):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def invoice_lines(spark, *lines):
    """Lines as (file, number, client, total, paid), in file order."""
    fields = ("file_path", "invoice_number", "client_name", "total", "payment_received_less_refunds")
    return rows(
        spark, raw_extract_schema("invoice"), *({"row_pos": n} | dict(zip(fields, line)) for n, line in enumerate(lines))
    )


@pytest.fixture()
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append("clients", rows(spark, CLIENTS, {"full_name": "Ann"}))
    stored = {"full_name": "Ann", "total": Decimal(10), "ingested_date": DAY}
    copies = [stored | {"invoice_number": n} for n in ("I1", "I1", "I2", None)]
    copies[1] |= {"payment_received_less_refunds": Decimal(10)}
    store.append("invoices", rows(spark, INVOICES, *copies))
    return store


def test_files_apply_in_calendar_order(spark, store):
    lines = invoice_lines(
        spark,
        ("invoices/2025/2025-10.csv", "I1", "Ann", "30", "30"),
        ("invoices/2025/2025-9.csv", "I1", "Ann", "20", None),
        ("invoices/2025/2025-9.csv", "I1", "Ann", "10", "10"),
        ("invoices/2025/2025-9.csv", "I2", "Ann", "10", None),
        ("invoices/2025/2025-9.csv", "I3", "Bo", "5", None),
        ("invoices/2025/2025-10.csv", "I3", "Bo", "5.00", None),
        ("invoices/2025/2025-10.csv", None, "Ann", "1", None),
        ("invoices/2025/2025-10.csv", None, "Ann", "1", None),
        ("invoices/2025/2025-10.csv", "I4", " ", "1", None),
        ("invoices/2025/2025-11.csv", "I1", "Ann", "ten", None),
        ("invoices/2025/2025-11.csv", "I5", "Cy", "1", None),
        ("notes.csv", "I6", "Ann", "7", None),
    )
    before = store.latest_version()
    audit = {(r.entity, r.month): tuple(r)[2:] for r in refresh_documents(store, {"invoice": lines}, LATER).collect()}
    assert audit == {
        ("invoices", None): (1, 1, 0, 0),
        ("invoices", "2025-09"): (4, 1, 1, 1),
        ("invoices", "2025-10"): (5, 2, 1, 1),
        ("invoices", "2025-11"): (2, 0, 0, 0),
    }
    got = sorted(
        (r.invoice_number or "", int(r.total), r.payment_received_less_refunds, r.ingested_date)
        for r in store.read("invoices", INVOICES).collect()
    )
    assert got == [
        ("", 1, None, LATER),
        ("", 1, None, LATER),
        ("", 10, None, DAY),
        ("I1", 30, 30, DAY),
        ("I1", 30, 30, DAY),
        ("I2", 10, None, DAY),
        ("I3", 5, None, LATER),
        ("I6", 7, None, LATER),
    ]
    assert {(r.full_name, r.source) for r in store.read("clients", CLIENTS).collect()} == {("Ann", None), ("Bo", "stub")}
    failed = store.read_appended("failed_files", spark.createDataFrame([], "file_path string, bad_rows bigint").schema)
    assert [tuple(r) for r in failed.collect()] == [("invoices/2025/2025-11.csv", 1)]
    assert store.latest_version() == before + 2, "the tables change together, then the counts are kept"
    assert store.read("invoices", INVOICES, version=before).count() == 4


def test_refresh_of_no_files_changes_nothing(spark, store):
    assert refresh_documents(store, {"invoice": invoice_lines(spark)}, LATER).count() == 0
    assert store.read("invoices", INVOICES).count() == 4


def test_recovered_addresses(spark, store):
    emails = {"Ann": "a b@x.example", "Bo": "bo@x.example", "Cy": None, "": "", "Di": "di@", "Ed": "e@d@x.example"}
    store.write_snapshot("clients", rows(spark, CLIENTS, *({"full_name": n, "email_address": e} for n, e in emails.items())))
    offers = [
        ("Ann", "old@x.example", 1),
        ("Ann;", " a_b@x.example ", 3),
        ("Ann", "a b@x.example", 9),
        ("Ann", "later@x.example", 3),
        ("Bo", "new@x.example", 9),
        ("cy", "cy@x.example", 1),
        ("NA", "na@x.example", 1),
        ("Di", "d_i@x.example", None),
    ]
    fields = ("full_name", "email_address", "source_client_id")
    export = rows(spark, CLIENT_EXPORT, *({"row_pos": n} | dict(zip(fields, o)) for n, o in enumerate(offers)))
    got = sorted(tuple(r) for r in upkeep.recover_emails(store, export).collect())
    assert got == [("Ann", "a b@x.example", "a_b@x.example"), ("Di", "di@", "d_i@x.example")]
    assert upkeep.recover_emails(store, export).count() == 0
    changes = {(r.change, r.row_count) for r in store.read(upkeep.CHANGES_TABLE, upkeep.CHANGES).collect()}
    assert changes == {("given an address", 2), ("given an address", 0), ("without usable address", 3)}


def test_usable_addresses(spark):
    texts = ["a@b", "A_b.c-d@x.example", "a@b\n", "@b", "a@", "a@b@c", "a", "", "a+b@c", "ä@b", None]
    df = spark.createDataFrame([(t,) for t in texts], "email string").select(is_usable_email("email"))
    assert [r[0] for r in df.collect()] == [True, True] + [False] * 9


def test_quoted_jobs(spark):
    def day(n):
        return DAY + dt.timedelta(days=n)

    quotes = [
        ("E1", "Ann", 0, 100), ("E2", "Ann", 30, 90), ("E2", "Ann", 30, 95), ("E3", "Ann", 60, None),
        ("E4", "Ann", 91, 50), ("E5", "Bo", 0, 10), (None, "Cy", 0, 10), ("E6", None, 0, 1), ("E7", "Ann", None, 1),
    ]
    estimates = [
        {"estimate_number": n, "full_name": c, "date_issued": None if d is None else day(d), "total": t and Decimal(t)}
        for n, c, d, t in quotes
    ]
    billed = [("Ann", 90), ("Ann", 90), ("Bo", -1), ("Cy", 0), (None, 5)]
    invoices = [{"full_name": c, "date_issued": day(d)} for c, d in billed]
    got = quoted_jobs(rows(spark, ESTIMATES, *estimates), rows(spark, INVOICES, *invoices)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("Ann", day(0), day(60), 3, 100, None, True),
        ("Ann", day(91), day(91), 1, 50, 50, False),
        ("Bo", day(0), day(0), 1, 10, 10, False),
        ("Cy", day(0), day(0), 0, 10, 10, True),
    ]


def test_value_by_place(spark):
    places = [
        ("Ann", 1, "BC", "Old"), ("Ann", 2, " on. ", " North   BAY "), ("Ann", None, "AB", "Other"),
        ("Bo", None, "Prince Edward Island", ""), ("Bo", None, None, "Last"), ("Cy", 1, "Texas", "Austin"), (None, 9, "ON", "X"),
    ]
    fields = ("full_name", "source_client_id", "state_province", "city")
    clients = rows(spark, CLIENTS, *(dict(zip(fields, p)) for p in places))
    billed = [("Ann", 5), ("Ann", 5), ("Bo", None), ("Cy", 1), ("Di", 2), (None, 4)]
    invoices = rows(spark, INVOICES, *({"full_name": c, "total": t and Decimal(t)} for c, t in billed))
    assert {tuple(r) for r in invoice_value_by_place(invoices, clients).collect()} == {
        ("city", "ON", "north bay", 1, 2, 10),
        ("city", "PE", None, 1, 1, None),
        ("city", None, "austin", 1, 1, 1),
        ("city", None, None, 1, 2, 6),
        ("province", "ON", None, 1, 2, 10),
        ("province", "PE", None, 1, 1, None),
        ("province", None, None, 2, 3, 7),
        ("total", None, None, 4, 6, 17),
    }
    assert invoice_value_by_place(invoices.limit(0), clients).count() == 0


def test_list_changes(spark):
    schema = "full_name string, email_address string"
    before = spark.createDataFrame([("Ann", "a@x"), ("Bo", "b@x"), ("Cy", "c@x"), ("Di", "")], schema)
    after = spark.createDataFrame([("Ann", "a@x"), ("Al", "b@x"), ("Cy", "C@x"), ("Di", "")], schema)
    assert {tuple(r) for r in list_changes(before, after).collect()} == {
        ("b@x", "renamed", "Bo", "Al"),
        ("c@x", "removed", "Cy", None),
        ("C@x", "added", None, "Cy"),
    }


def test_versions_of_each_table(spark, store):
    store.stage(store.read("invoices", INVOICES))  # an append that stopped before it was published
    assert {tuple(r) for r in version_totals(store).collect()} == {("clients", 1, 1, None), ("invoices", 1, 4, 40)}
    store.append("invoices", rows(spark, INVOICES, {"total": Decimal("0.50")}))
    got = {tuple(r) for r in version_totals(TableStore(spark, store.root)).collect()}
    assert got == {("clients", 1, 1, None), ("invoices", 1, 4, 40), ("invoices", 2, 5, Decimal("40.5"))}
