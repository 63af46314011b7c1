"""Client summaries, series and readers against rows written out by hand.

Names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import reports, segments, series
from ledgerline.operators.scoring import lead_conversion_scores, past_leads
from ledgerline.sources.extract_files import read_client_snapshot

DAY = dt.date(2025, 12, 31)
DOCUMENTS = "full_name string, date_issued date, total decimal(18,2), payment_received_less_refunds decimal(18,2)"


def _documents(spark, *rows):
    return spark.createDataFrame(
        [(n, d and dt.date.fromisoformat(d), t and Decimal(t), p and Decimal(p)) for n, d, t, p in rows], DOCUMENTS
    )


def _names(df):
    return sorted((r.full_name for r in df.collect()), key=lambda n: (n is None, n))


@pytest.fixture()
def invoices(spark):
    return _documents(
        spark,
        ("Ann", "2024-12-31", "10.00", "4.00"),
        ("Ann", "2024-12-31", "10.00", "4.00"),
        ("Ann", None, None, None),
        ("Bo", "2024-12-30", "5.00", "5.00"),
        ("Cy", None, "7.00", None),
        (None, "2020-01-01", "9.00", None),
    )


def test_lifetime_value(invoices):
    got = {tuple(r) for r in reports.client_lifetime_value(invoices).collect()}
    assert got == {
        ("Ann", 3, Decimal("20.00"), Decimal("8.00"), dt.date(2024, 12, 31), dt.date(2024, 12, 31)),
        ("Bo", 1, Decimal("5.00"), Decimal("5.00"), dt.date(2024, 12, 30), dt.date(2024, 12, 30)),
        ("Cy", 1, Decimal("7.00"), None, None, None),
    }


def test_open_balances_and_dormant_customers(invoices):
    assert _names(reports.outstanding_balances(invoices)) == ["Ann", "Cy"]
    # An invoice exactly 365 days old is not yet dormant.
    assert _names(reports.dormant_customers(invoices, DAY, 365)) == ["Bo"]


def test_clients_by_their_documents(spark, invoices):
    clients = spark.createDataFrame([("Ann",), ("Dee",), ("Dee",), ("Eve",), (None,)], "full_name string")
    estimates = _documents(spark, ("Dee", "2025-12-30", "1.00", None), ("Dee", None, "1.00", None), ("Ann", None, None, None))
    assert _names(segments.clients_without_documents(clients, estimates, invoices)) == ["Eve", None]
    aging = segments.lead_aging(clients, estimates, invoices, DAY).collect()
    assert [r.full_name for r in aging] == ["Dee"]
    assert {2, dt.date(2025, 12, 30), 1} <= set(aging[0])
    kinds = {r.full_name: set(r) for r in segments.customer_segments(clients, estimates, invoices).collect()}
    assert "customer" in kinds["Ann"] and "lead" in kinds["Dee"] and "inactive" in kinds["Eve"] and len(kinds) == 3


def test_changes_and_running_sums(spark):
    months = spark.createDataFrame(
        [("2023-01", Decimal("-4.00")), ("2023-02", Decimal("0.00")), ("2024-01", Decimal("2.00")),
         ("2024-02", Decimal("3.00")), ("2024-03", None), (None, Decimal("9.00"))],
        "month string, value decimal(28,2)",
    )
    change = {r.month: r.change_pct for r in series.year_over_year_change(months, "value").collect()}
    assert change == {"2023-01": None, "2023-02": None, "2024-01": 150.0, "2024-02": None, "2024-03": None}
    total = {r.month: r.ytd_total for r in series.year_to_date(months, "value").collect()}
    assert total == {
        "2023-01": Decimal("-4.00"), "2023-02": Decimal("-4.00"),
        "2024-01": Decimal("2.00"), "2024-02": Decimal("5.00"), "2024-03": Decimal("5.00"),
    }


def test_year_range_keeps_its_first_and_last_day(spark):
    docs = _documents(spark, *((d, d, None, None) for d in ("2018-12-31", "2019-01-01", "2021-12-31", "2022-01-01")))
    assert _names(reports.issued_between_years(docs, (2021, 2019))) == ["2019-01-01", "2021-12-31"]


def test_past_leads_know_nothing_of_later_days(spark):
    clients = spark.createDataFrame([("Ann",), ("Bo",), ("Cy",), ("Dee",)], "full_name string")
    estimates = _documents(
        spark,
        ("Ann", "2024-12-31", "1.00", None), ("Ann", "2025-01-01", "1.00", None),
        ("Bo", "2024-06-01", "1.00", None), ("Cy", "2024-06-01", "1.00", None), ("Dee", "2025-06-01", "1.00", None),
    )
    invoices = _documents(spark, ("Ann", "2025-01-01", "1.00", None), ("Cy", "2024-12-31", "1.00", None))
    got = {(r.full_name, r.estimates_count, r.label) for r in past_leads(clients, estimates, invoices, DAY).collect()}
    assert got == {("Ann", 1.0, 1.0), ("Bo", 1.0, 0.0)}
    scores = {r.full_name: r.conversion_score for r in lead_conversion_scores(clients, estimates, invoices, DAY).collect()}
    assert set(scores) == {"Bo", "Dee"} and all(0 <= s <= 1 for s in scores.values())
    unknown = lead_conversion_scores(clients, estimates.where("full_name = 'Dee'"), invoices, DAY).collect()
    assert [(r.full_name, r.conversion_score) for r in unknown] == [("Dee", None)]


def test_client_snapshot_with_both_ways_to_write_quotes(spark, scratch_dir):
    path = f"{scratch_dir}/clients.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(
            "Name,City,Private Notes,Vendor Client ID\n"
            '"Ann ""Lee"" X",Town,"says ""hi"", then\nleaves",7\n'
            'Bo,,"a \\"b\\", c",8\n'
            'Cy 5" pipe,Town,,9\n'
        )
    got = {(r.full_name, r.city, r.private_notes, r.source_client_id) for r in read_client_snapshot(spark, path).collect()}
    assert got == {
        ('Ann "Lee" X', "Town", 'says "hi", then\nleaves', 7), ("Bo", None, 'a "b", c', 8), ('Cy 5" pipe', "Town", None, 9)
    }
    with open(path, "w", encoding="utf-8") as f:
        f.write('Name,Vendor Client ID\n"Ann ""Lee""",7\n"open,8\nBo,x\n')
    rows = read_client_snapshot(spark, path, multiline=False).collect()
    assert [(r.full_name, r.source_client_id) for r in rows][::2] == [('Ann "Lee"', 7), ("Bo", None)]
