"""Export files, full and monthly loads, reruns and restarts, on files built here.

Client names, numbers and amounts in these files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.schemas import CLIENTS, ESTIMATES, INVOICES, raw_extract_schema
from ledgerline.sources.extract_files import malformed_records, read_client_snapshot, read_extract_files
from ledgerline.sources.store import TableStore

RUN = dt.date(2025, 7, 11)


def _write(path: str, text: str, bom: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)


def _drifting_estimates(root: str) -> None:
    _write(
        f"{root}/2023/2023-5.csv",
        "Estimate #,Client Name,Subtotal,Sales tax,Total,Date Issued,Date Created\n"
        '1,Ann,10.00,1.30,11.30,5/2/2023,5/1/2023\n2,"Bo, Inc.",5.00,0.00,5.00,5/3/2023,2023-05-02\n',
    )
    _write(
        f"{root}/2024/2024-1.csv",
        "Total,Tax,Client Name,Estimate #,Subtotal,Date Created,Date Issued\n"
        "22.60,2.60,Cy,3,20.00,1/4/2024,1/5/2024\n",
    )
    _write(
        f"{root}/2022/2022-11.csv",
        "Estimate #,Client Name,Subtotal,Total,Date Issued,Date Created\n4,Dee,7.00,7.00,11/9/2022,11/8/2022\n",
    )


def test_header_drift_reads_by_name(spark, scratch_dir):
    _drifting_estimates(scratch_dir)
    raw = read_extract_files(spark, scratch_dir, "estimate")
    rows = {r.estimate_number: r for r in raw.collect()}
    assert raw.columns == raw_extract_schema("estimate").fieldNames()
    assert rows["1"].sales_tax == "1.30" and rows["1"].tax is None
    assert rows["2"].client_name == "Bo, Inc." and rows["2"].date_created == "2023-05-02"
    assert rows["3"].tax == "2.60" and rows["3"].total == "22.60" and rows["3"].date_issued == "1/5/2024"
    assert rows["4"].tax is None and rows["4"].sales_tax is None
    assert rows["3"].file_path == "2024/2024-1.csv"


def test_full_load_skips_a_bad_file_and_stubs_unknown_clients(spark, scratch_dir):
    files = f"{scratch_dir}/files"
    _drifting_estimates(files)
    _write(
        f"{files}/2023/2023-6.csv",
        "Estimate #,Client Name,Subtotal,Sales tax,Total,Date Issued,Date Created\n"
        "5,Ann,1.00,0.00,abc,6/1/2023,6/1/2023\n6,Eve,1.00,0.00,1.00,6/1/2023,6/1/2023\n",
    )
    _write(
        f"{files}/2023/2023-7.csv",
        "Estimate #,Client Name,Subtotal,Sales tax,Total,Date Issued,Date Created\n"
        "7, ,1.00,0.00,1.00,7/1/2023,7/1/2023\n8,NA,1.00,0.00,1.00,7/1/2023,7/1/2023\n",
    )
    clients = spark.createDataFrame([("Ann",) + (None,) * 14], CLIENTS)
    clients.write.parquet(f"{scratch_dir}/clients")
    store = TableStore(spark, f"{scratch_dir}/store", {"clients": f"{scratch_dir}/clients"})
    raw = read_extract_files(spark, files, "estimate")
    result = loads.load_documents_full(store, raw, "estimate", RUN)
    assert result["files_failed"] == 1 and result["rows_dropped"] == 2
    loaded = store.read("estimates", ESTIMATES).collect()
    assert sorted(r.estimate_number for r in loaded) == ["1", "2", "3", "4"]
    assert {r.ingested_date for r in loaded} == {RUN}
    stubs = store.read_appended("clients", CLIENTS).collect()
    assert sorted(r.full_name for r in stubs) == ["Bo, Inc.", "Cy", "Dee"]
    assert {r.source for r in stubs} == {"stub"}


def test_client_snapshot_dialect(spark, scratch_dir):
    path = f"{scratch_dir}/clients.csv"
    _write(
        path,
        "Name,Email Address,Phone (mobile),Phone (other),Address,Address 2,City,State / Province,"
        "Zip / Postal Code,Private Notes,Vendor Client ID\n"
        'Ann,a@x.example,,,1 Main St,,Town,ON,01234,"two\nlines",7\n'
        'Bo,b@x.example,,,2 Main St,,Town,ON,K1A 0B1,"says \\"hi\\"",8\n'
        'Cy,NA,,,3 Main St,,Town,ON,,"x,y",9\n',
        bom=True,
    )
    rows = {r.full_name: r for r in read_client_snapshot(spark, path).collect()}
    assert set(rows) == {"Ann", "Bo", "Cy"}
    assert rows["Ann"].zip_postal_code == "01234" and rows["Ann"].private_notes == "two\nlines"
    assert rows["Bo"].private_notes == 'says "hi"' and rows["Bo"].source_client_id == 8
    assert rows["Cy"].private_notes == "x,y" and rows["Cy"].email_address == "NA"
    assert read_client_snapshot(spark, f"{scratch_dir}/missing.csv") is None
    assert read_extract_files(spark, f"{scratch_dir}/empty", "invoice") is None


def test_header_only_file_loads_nothing(spark, scratch_dir):
    _write(f"{scratch_dir}/files/2025/2025-7.csv", "Invoice #\tClient Name\tSubtotal\tTax\tTotal\tDate Issued\tDate Created\n")
    raw = read_extract_files(spark, f"{scratch_dir}/files", "invoice")
    assert raw.count() == 0
    store = TableStore(spark, f"{scratch_dir}/store")
    result = loads.load_documents_full(store, raw, "invoice", RUN)
    assert result["rows_written"] == 0 and result["stubs_added"] == 0


def test_malformed_records_are_returned(spark, scratch_dir):
    path = f"{scratch_dir}/naive.csv"
    _write(path, "a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    bad = malformed_records(spark, [path], 3, header=True).collect()
    assert sorted(r.record for r in bad) == ["4,5", "6,7,8,9"]


def _month_tables(spark, root):
    export = spark.createDataFrame(
        [(0, "Ann", "a@x.example", None, None, None, None, None, None, None, None, 1),
         (1, "Bo", "b_1@x.example", None, None, None, None, None, None, None, None, 2),
         (2, "Bo", "b_2@x.example", None, None, None, None, None, None, None, None, 3),
         (3, "Cy", None, None, None, None, None, None, None, None, None, 4)],
        "row_pos long, full_name string, email_address string, phone_mobile string, phone_other string, "
        "address string, address_2 string, city string, state_province string, zip_postal_code string, "
        "private_notes string, source_client_id long",
    )
    est = spark.createDataFrame(
        [(0, "estimates/2025/2025-7.csv", "10", "Ann", "1.00", None, "0.10", "1.10", "7/2/2025", "7/1/2025"),
         (1, "estimates/2025/2025-7.csv", "11", "Bo", "2.00", None, "0.20", "2.20", "7/3/2025", "7/2/2025"),
         (2, "estimates/2025/2025-7.csv", "12", "Zed", "2.00", None, "0.20", "2.20", "7/3/2025", "7/2/2025"),
         (3, "estimates/2025/2025-7.csv", "13", "", "2.00", None, "0.20", "2.20", "7/3/2025", "7/2/2025"),
         (4, "estimates/2025/2025-6.csv", "14", "Cy", "2.00", None, "0.20", "2.20", "6/3/2025", "6/2/2025")],
        raw_extract_schema("estimate"),
    )
    inv = spark.createDataFrame(
        [(0, "invoices/2025/2025-7.csv", "INV-1", "Bo", "2.00", "0.20", "2.20", "7/9/2025", "7/9/2025", "2.20"),
         (1, "invoices/2025/2025-7.csv", "INV-2", "Cy", "2.00", "0.20", "2.20", "7/9/2025", "7/9/2025", "0")],
        raw_extract_schema("invoice"),
    )
    clients = spark.createDataFrame([("Ann",) + (None,) * 14], CLIENTS)
    clients.write.parquet(f"{root}/clients")
    spark.createDataFrame([], ESTIMATES).write.parquet(f"{root}/estimates")
    spark.createDataFrame([], INVOICES).write.parquet(f"{root}/invoices")
    bases = {t: f"{root}/{t}" for t in ("clients", "estimates", "invoices")}
    return export, est, inv, bases


def test_month_load_rerun_and_restart(spark, scratch_dir):
    export, est, inv, bases = _month_tables(spark, scratch_dir)
    run = dt.date(2025, 8, 26)
    store = TableStore(spark, f"{scratch_dir}/store", bases)
    audit = {r.entity: tuple(r)[1:] for r in loads.run_month_load(store, export, est, inv, 2025, 7, run).collect()}
    assert audit == {"clients": (4, 1, 1), "estimates": (4, 2, 2), "invoices": (2, 1, 1)}
    new_client = store.read_appended("clients", CLIENTS).collect()[0]
    assert (new_client.full_name, new_client.email_address, new_client.join_date) == ("Bo", "b 2@x.example", dt.date(2025, 7, 2))
    again = {r.entity: r.rows_appended for r in loads.run_month_load(store, export, est, inv, 2025, 7, run).collect()}
    assert again == {"clients": 0, "estimates": 0, "invoices": 0}

    restarted = TableStore(spark, f"{scratch_dir}/restarted", bases)
    loads.run_month_load(restarted, export, est, inv, 2025, 7, run, stop_after="clients")
    loads.run_month_load(restarted, export, est, inv, 2025, 7, run)
    for table, schema in (("clients", CLIENTS), ("estimates", ESTIMATES), ("invoices", INVOICES)):
        once = sorted(map(tuple, store.read_appended(table, schema).collect()), key=repr)
        twice = sorted(map(tuple, restarted.read_appended(table, schema).collect()), key=repr)
        assert once == twice


def test_month_load_rerun_with_rows_without_a_number(spark, scratch_dir):
    export, est, inv, bases = _month_tables(spark, scratch_dir)
    # Two equal estimates without a number are two rows, however often the month is loaded.
    blank = est.filter("row_pos = 0").withColumn("estimate_number", F.lit(None).cast("string"))
    est = est.unionByName(blank).unionByName(blank)
    run = dt.date(2025, 8, 26)
    store = TableStore(spark, f"{scratch_dir}/store", bases)
    loads.run_month_load(store, export, est, inv, 2025, 7, run, stop_after="estimates")
    assert store.read_appended("estimates", ESTIMATES).count() == 4
    assert store.read_appended("invoices", INVOICES).count() == 0
    again = {r.entity: r.rows_appended for r in loads.run_month_load(store, export, est, inv, 2025, 7, run).collect()}
    assert again == {"clients": 0, "estimates": 0, "invoices": 1}


def test_month_load_from_files_with_ordinary_names(spark, scratch_dir):
    root = f"{scratch_dir}/my exports+more/estimates"
    header = "Estimate #,Client Name,Subtotal,Tax,Total,Date Issued,Date Created\n"
    _write(f"{root}/2025/2025-7.csv", header + "10,Ann,1.00,0.10,1.10,7/2/2025,7/1/2025\n")
    _write(f"{root}/2025/2025-7 (1).csv", header + "10,Ann,1.00,0.10,1.10,7/2/2025,7/1/2025\n")
    read = read_extract_files(spark, root, "estimate")
    assert {r.file_path for r in read.collect()} == {"2025/2025-7.csv", "2025/2025-7 (1).csv"}
    export, _, inv, bases = _month_tables(spark, scratch_dir)
    store = TableStore(spark, f"{scratch_dir}/store", bases)
    audit = loads.run_month_load(store, export, read, inv, 2025, 7, dt.date(2025, 8, 26)).collect()
    assert {r.entity: r.rows_appended for r in audit}["estimates"] == 1


def test_month_load_is_all_or_nothing(spark, scratch_dir):
    export, est, inv, bases = _month_tables(spark, scratch_dir)
    bad = est.withColumn("total", F.when(F.col("row_pos") == 1, F.lit("1,234.50")).otherwise(F.col("total")))
    store = TableStore(spark, f"{scratch_dir}/store", bases)
    audit = {r.entity: r.rows_appended for r in loads.run_month_load(store, export, bad, inv, 2025, 7, dt.date(2025, 8, 26)).collect()}
    assert audit["estimates"] == 0 and audit["invoices"] == 1


def test_full_load_writes_each_table_once(spark, scratch_dir):
    files = f"{scratch_dir}/estimates"
    _drifting_estimates(files)
    _write(
        f"{scratch_dir}/invoices/2024/2024-2.csv",
        "Invoice #\tClient Name\tSubtotal\tTax\tTotal\tDate Issued\tDate Created\tPayment Received Less Refunds\n"
        "INV-1\tCy\t1.00\t0.10\t1.10\t2/2/2024\t2/1/2024\t1.10\nINV-2\tGus\t1.00\t0.10\t1.10\t2/2/2024\t2/1/2024\t0\n",
    )
    export = spark.createDataFrame(
        [(0, "Ann", None, None, None, None, None, None, None, None, None, 1),
         (1, "Ann", None, None, None, None, None, None, None, None, None, 2),
         (2, "Hal", None, None, None, None, None, None, None, None, None, 3)],
        "row_pos long, full_name string, email_address string, phone_mobile string, phone_other string, "
        "address string, address_2 string, city string, state_province string, zip_postal_code string, "
        "private_notes string, source_client_id long",
    )
    store = TableStore(spark, f"{scratch_dir}/store")
    audit = {
        r.entity: tuple(r)[1:]
        for r in loads.run_full_load(
            store,
            export,
            read_extract_files(spark, files, "estimate"),
            read_extract_files(spark, f"{scratch_dir}/invoices", "invoice"),
            RUN,
        ).collect()
    }
    assert audit["clients"] == (3, 2, 2, 0, 0, 0)
    assert audit["estimates"] == (4, 4, 0, 0, 0, 3)
    assert audit["invoices"] == (2, 2, 0, 0, 0, 1)
    for table in ("clients", "estimates", "invoices", "dup_name_clients"):
        assert len(store.parts(table)) == 1, table
    names = sorted(r.full_name for r in store.read("clients", CLIENTS).collect())
    assert names == ["Ann", "Bo, Inc.", "Cy", "Dee", "Gus", "Hal"]


def test_full_load_audit_matches_sql(spark, sf001):
    from compare import duckdb_rows

    from ledgerline.plans import client_jobs, extract_jobs, load_jobs

    def count(sql):
        return duckdb_rows(sf001, f"SELECT count(*) FROM ({sql})")[1][0][0]

    audit = {r.entity: r for r in load_jobs.load_all_full(spark, sf001).collect()}
    assert audit["clients"].rows_written == count(load_jobs.LOAD_CLIENTS_FULL_SQL)
    assert audit["clients"].dup_rows == count(client_jobs.DUPLICATE_NAME_ROWS_SQL)
    status = extract_jobs.FILE_LOAD_STATUS_SQL
    loaded_names = f"SELECT full_name FROM ({load_jobs.LOAD_CLIENTS_FULL_SQL}) WHERE full_name IS NOT NULL"
    stored = "SELECT full_name FROM client_store WHERE full_name IS NOT NULL"
    est = f"SELECT DISTINCT full_name FROM ({load_jobs.LOAD_ESTIMATES_FULL_SQL})"
    inv = f"SELECT DISTINCT full_name FROM ({load_jobs.LOAD_INVOICES_FULL_SQL})"
    est_stubs = f"{est} EXCEPT ({stored} UNION {loaded_names})"
    inv_stubs = f"{inv} EXCEPT ({stored} UNION {loaded_names} UNION {est})"
    for entity, table, sql, stubs in (
        ("estimates", "estimate_extract", load_jobs.LOAD_ESTIMATES_FULL_SQL, est_stubs),
        ("invoices", "invoice_extract", load_jobs.LOAD_INVOICES_FULL_SQL, inv_stubs),
    ):
        row = audit[entity]
        assert row.rows_written == count(sql)
        assert row.files_failed == count(f"SELECT * FROM ({status}) WHERE table_name = '{table}' AND status = 'failed'")
        assert row.rows_dropped == duckdb_rows(
            sf001,
            f"SELECT coalesce(sum(blank_name_rows), 0) FROM ({status}) WHERE table_name = '{table}' AND status = 'loaded'",
        )[1][0][0]
        assert row.stubs_added == count(stubs)


def test_a_file_of_one_partition_is_converted_by_several_tasks(spark, scratch_dir):
    row = ("Ann", "1.00", "0.10", "1.10", "1/2/2025", "1/1/2025", "0")
    rows = [(i, "invoices/2025/2025-1.csv", f"I{i}", *row) for i in range(500)]
    raw = spark.createDataFrame(rows, raw_extract_schema("invoice")).coalesce(1)
    result = loads.load_documents_full(TableStore(spark, f"{scratch_dir}/store"), raw, "invoice", RUN)
    assert result["rows_written"] == 500 and result["stubs_added"] == 1
    assert len(spark.read.parquet(result["path"]).inputFiles()) > 1
