"""Business rules on small rows built here, odd rows included.

Names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import reports, segments, series
from ledgerline.operators.dedup import keep_first, keep_latest, repeated_key_rows
from ledgerline.operators.names import (
    case_mismatches,
    clean_names,
    first_created_dates,
    insertable_names,
    new_names,
    orphan_names,
    stored_names,
)
from ledgerline.schemas import CLIENTS, INVOICES, ESTIMATES


def _names(df, col="full_name"):
    return sorted(r[col] for r in df.collect())


def test_survivors_per_name(spark):
    rows = spark.createDataFrame(
        [(0, "Ann", 9), (1, "Ann", 10), (2, "Bo", 5), (3, "Ann", 2), (4, None, None), (5, None, 7)],
        "row_pos long, full_name string, source_client_id long",
    )
    first = {r.full_name: r.source_client_id for r in keep_first(rows, "full_name").collect()}
    latest = {r.full_name: r.source_client_id for r in keep_latest(rows, "full_name").collect()}
    assert first == {"Ann": 9, "Bo": 5, None: None}
    assert latest == {"Ann": 10, "Bo": 5, None: 7}
    repeated = repeated_key_rows(rows, "full_name").collect()
    assert sorted(r.row_pos for r in repeated) == [0, 1, 3, 4, 5]
    assert {r.copies for r in repeated} == {2, 3}


def test_latest_breaks_ties_by_position(spark):
    rows = spark.createDataFrame(
        [(0, "Ann", None), (1, "Ann", None), (2, "Cy", 4), (3, "Cy", 4)],
        "row_pos long, full_name string, source_client_id long",
    )
    got = {r.full_name: r.row_pos for r in keep_latest(rows, "full_name").collect()}
    assert got == {"Ann": 0, "Cy": 2}


def test_reconciliation_sets(spark):
    stored = spark.createDataFrame([("Ann",), (None,)], "full_name string")
    export = spark.createDataFrame([("Ann",), ("Bo",), (" Cy ",), ("NA",)], "full_name string")
    batch = spark.createDataFrame([("Ann",), ("Bo",), ("ANN",), ("Zed",), ("  ",), (None,)], "client_name string")
    export_names = clean_names(export, "full_name")
    new = new_names(clean_names(batch, "client_name"), stored_names(stored))
    assert _names(new) == ["ANN", "Bo", "Zed"]
    assert _names(insertable_names(new, export_names)) == ["Bo"]
    assert _names(orphan_names(new, export_names)) == ["ANN", "Zed"]
    candidates = stored_names(stored).unionByName(export_names).distinct()
    strict = [(r.full_name, r.matched_name) for r in case_mismatches(new, candidates).collect()]
    literal = sorted((r.full_name, r.matched_name) for r in case_mismatches(new, candidates, strict=False).collect())
    assert strict == [("ANN", "Ann")]
    assert literal == [("ANN", "Ann"), ("Bo", "Bo")]


def test_first_created_date_compares_dates(spark):
    batch = spark.createDataFrame(
        [("Ann", "10/1/2025"), ("Ann", "9/30/2025"), ("Ann", "TBD"), ("Bo", None)], "client_name string, date_created string"
    )
    got = {r.full_name: r.first_estimate_date for r in first_created_dates(batch).collect()}
    assert got == {"Ann": dt.date(2025, 9, 30), "Bo": None}


def _clients(spark, rows):
    data = [
        (name, email, None, None, None, None, None, None, None, None, None, join, loaded, None, None)
        for name, email, join, loaded in rows
    ]
    return spark.createDataFrame(data, CLIENTS)


def test_backfill_only_touches_the_day(spark):
    day = dt.date(2025, 7, 11)
    clients = _clients(
        spark,
        [
            ("Ann", None, dt.date(2020, 1, 1), dt.datetime(2025, 7, 11, 0, 0)),
            ("Bo", None, dt.date(2020, 1, 1), dt.datetime(2025, 7, 12, 0, 0)),
            ("Cy", None, None, dt.datetime(2025, 7, 11, 13, 5)),
            ("Dee", None, dt.date(2021, 5, 5), None),
        ],
    )
    estimates = spark.createDataFrame(
        [("1", "Cy", None, None, None, dt.date(2023, 3, 3), None, None, None),
         ("2", "Cy", None, None, None, None, None, None, None),
         ("3", "Dee", None, None, None, dt.date(2019, 1, 1), None, None, None)],
        ESTIMATES,
    )
    got = {r.full_name: r.join_date for r in reports.backfill_join_date(clients, estimates, day).collect()}
    assert got == {"Ann": None, "Bo": dt.date(2020, 1, 1), "Cy": dt.date(2023, 3, 3), "Dee": dt.date(2021, 5, 5)}


def _invoices(spark, rows):
    return spark.createDataFrame(
        [("n", name, None, None, None if total is None else Decimal(total), issued, None, None, None, None)
         for name, total, issued in rows],
        INVOICES,
    )


def test_shared_address_lists(spark):
    clients = _clients(
        spark, [("Bo", "s@x.example", None, None), ("Ann", "s@x.example", None, None), ("Cy", "s@x.example", None, None)]
    )
    invoices = _invoices(spark, [("Bo", "1", None), ("Ann", "1", None)])
    estimates = spark.createDataFrame([("e", "Cy", None, None, None, None, None, None, None)], ESTIMATES)
    assert [tuple(r) for r in segments.mailing_list(segments.customers(clients, invoices)).collect()] == [("Ann", "s@x.example")]
    assert [tuple(r) for r in segments.mailing_list(segments.leads(clients, estimates, invoices)).collect()] == [("Cy", "s@x.example")]
    assert [tuple(r) for r in segments.mailing_list(clients).collect()] == [("Ann", "s@x.example")]


def test_top_k_literal_and_per_month(spark):
    jan = [(f"J{i}", str(10 * i), dt.date(2024, 1, 5)) for i in range(3)]
    feb = [(f"F{i}", str(10 * i), dt.date(2024, 2, 5)) for i in range(7)]
    invoices = _invoices(spark, jan + feb)
    clients = _clients(spark, [(n, None, None, None) for n, _, _ in jan + feb])
    months = reports.client_value_per_month(invoices, clients)
    overall = reports.top_rows_overall(months, 5, descending=True).collect()
    assert [r.month for r in overall] == ["2024-01"] * 3 + ["2024-02"] * 2
    assert [r.rank for r in overall] == [1, 2, 3, 4, 5]
    per_month = reports.top_rows_per_month(months, 5, descending=True).collect()
    assert sorted(r.month for r in per_month) == ["2024-01"] * 3 + ["2024-02"] * 5


def test_bottom_k_keeps_only_positive_values(spark):
    day = dt.date(2024, 3, 1)
    invoices = _invoices(spark, [("A", "-5", day), ("B", "0", day), ("C", None, day), ("D", "10", day)])
    clients = _clients(spark, [(n, None, None, None) for n in "ABCD"])
    bottom = reports.top_rows_overall(reports.positive_client_value(invoices, clients), 5, descending=False).collect()
    assert [(r.full_name, r.total_value) for r in bottom] == [("D", Decimal("10.00"))]
    top = reports.top_rows_overall(reports.client_value_per_month(invoices, clients), 5, descending=True).collect()
    assert top[0].full_name == "C" and top[0].total_value is None


def test_year_month_grid_masks_after_cutoff(spark):
    monthly = spark.createDataFrame(
        [("2024-03", Decimal(4)), ("2025-02", Decimal(1)), ("2025-08", Decimal(9)), (None, Decimal(3))],
        "month string, total_invoices decimal(28,2)",
    )
    grid = series.year_month_grid(monthly, "total_invoices", (2023, 2024, 2025), dt.date(2025, 6, 30))
    values = {(r.year, r.month_num): r.value for r in grid.collect()}
    assert {y for y, _ in values} == {2024, 2025}
    assert [values[(2024, m)] for m in range(1, 13)] == [0, 0, 4] + [0] * 9
    assert [values[(2025, m)] for m in range(1, 13)] == [0, 1, 0, 0, 0, 0] + [None] * 6
    labels = {r.month_num: r.month_label for r in grid.collect()}
    assert labels[1] == "Jan" and labels[12] == "Dec"
    pivot = series.year_over_year(grid).filter(F.col("year") == 2024).collect()[0]
    assert pivot.Mar == 4 and pivot.Dec == 0


def test_year_spans_use_each_years_own_months(spark):
    monthly = spark.createDataFrame(
        [("2023-05", 1), ("2023-09", 1), ("2024-01", 2), ("2024-02", 1), ("2024-07", 1), ("2025-03", 1)],
        "month string, clients_joined long",
    )
    got = {r.year: (r.first_pos, r.last_pos, r.middle_pos, r.months, r.shaded) for r in series.year_spans(monthly).collect()}
    assert got == {2023: (0, 1, 1, 2, True), 2024: (2, 4, 3, 3, False), 2025: (5, 5, 5, 1, True)}


def test_run_stamps_ignore_the_session_time_zone(spark):
    from ledgerline.operators.quality import wall_clock

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        got = spark.range(1).select(wall_clock(dt.datetime(2025, 7, 11)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2025, 7, 11, 0, 0)
