"""Files written by the list, report and SQL jobs."""

from __future__ import annotations

import csv
import glob
import os

from ledgerline.plans import export_jobs, report_jobs
from ledgerline.sources.tables import read_table


def _csv_rows(folder: str) -> list[dict]:
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as f:
            rows.extend(csv.DictReader(f))
    return rows


def test_lists_are_written_ordered_by_name(spark, sf0001, scratch_dir):
    clients = read_table(spark, sf0001, "client_store")
    invoices = read_table(spark, sf0001, "invoices")
    df = export_jobs.export_customers_to(clients, invoices, scratch_dir)
    written = _csv_rows(f"{scratch_dir}/customers.csv")
    assert len(written) == df.count() > 0
    names = [r["full_name"] for r in written]
    present = [n for n in names if n]
    assert present == sorted(present)
    assert set(written[0]) == {"full_name", "email_address"}
    export_jobs.export_customers_to(clients, invoices, scratch_dir)
    assert len(_csv_rows(f"{scratch_dir}/customers.csv")) == len(written)


def test_report_pack_writes_six_files(spark, sf0001, scratch_dir):
    grids = report_jobs.report_pack(
        read_table(spark, sf0001, "client_store"),
        read_table(spark, sf0001, "estimates"),
        read_table(spark, sf0001, "invoices"),
        scratch_dir,
    )
    files = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/*.csv"))
    assert files == [
        "clients_per_month.csv",
        "estimates_per_month.csv",
        "invoices_per_month.csv",
        "sum_invoices_per_month.csv",
        "top5_high_invoices_per_month.csv",
        "top5_low_invoices_per_month.csv",
    ]
    assert len(_csv_rows(f"{scratch_dir}/top5_high_invoices_per_month.csv")) == 5
    rows = grids.collect()
    assert {r.report for r in rows} == {f[:-4] for f in files}
    assert all(1 <= r.month_num <= 12 for r in rows)


def test_sql_report_runs_caller_sql(spark, sf0001, scratch_dir):
    views = {"invoices": read_table(spark, sf0001, "invoices")}
    result = report_jobs.sql_report_to(
        spark,
        views,
        "SELECT full_name, count(*) AS n FROM invoices WHERE total > :floor GROUP BY full_name",
        f"{scratch_dir}/report.csv",
        {"floor": 0},
    )
    written = _csv_rows(f"{scratch_dir}/report.csv")
    assert len(written) == result.count() > 0


def test_multiple_emails_brute_force(spark, sf001, scratch_dir):
    clients = read_table(spark, sf001, "client_store")
    got = export_jobs.export_multiple_emails_to(clients, scratch_dir).collect()
    rows = [r for r in clients.collect() if r.email_address is not None and r.email_address.count("@") >= 2]
    by_address: dict = {}
    for r in rows:
        by_address.setdefault(r.email_address, []).append(r)
    assert sorted(r.email_address for r in got) == sorted(by_address)
    for r in got:
        names = [x.full_name for x in by_address[r.email_address] if x.full_name is not None]
        assert r.full_name == (min(names) if names else None)
        assert tuple(r) in {tuple(x) for x in by_address[r.email_address]}
