"""Checks of monthly files against rows written out by hand.

Names, numbers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import quality
from ledgerline.schemas import raw_extract_schema

JULY, COPY, AUGUST = "estimates/2025/2025-7.csv", "estimates/2025/2025-7 (1).csv", "estimates/2025/2025-8.csv"
TABLE = "estimate_extract"


@pytest.fixture(scope="module")
def estimates(spark):
    lines = [
        # file, number, client, subtotal, sales_tax, tax, total, issued, created
        (JULY, "E1", "Ann", "1.00", None, "0.10", "1.10", "7/1/2025", "7/1/2025"),
        (COPY, "E1", "Ann", "1.00", None, "0.10", "1.10", "7/1/2025", "7/1/2025"),
        (JULY, "E2", " ", "1,00", None, None, "N/A", "2025-06-30", "7/1/2025"),
        (AUGUST, "E2", "Bo", "2", "0.2", None, "2.2", "13/1/2025", None),
        (AUGUST, "NA", "Bo", "2", "0.2", None, "2.2", "12/31/2024", None),
        (AUGUST, "NA", None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame([(n, *line) for n, line in enumerate(lines)], raw_extract_schema("estimate"))


def found(check, estimates):
    rows = check(estimates, "estimate", TABLE).drop("table_name").collect()
    return {tuple(r) for r in rows}


def test_values_that_do_not_convert(estimates):
    assert found(quality.coercion_rejects, estimates) == {
        (2, JULY, "subtotal", "1,00"),
        (3, AUGUST, "date_issued", "13/1/2025"),
    }


def test_status_of_each_file(estimates):
    assert found(quality.file_load_status, estimates) == {
        (JULY, 2, 1, 1, "failed"),
        (COPY, 1, 0, 0, "loaded"),
        (AUGUST, 3, 1, 1, "failed"),
    }


def test_profile_of_each_file(estimates):
    assert found(quality.extract_file_profile, estimates) == {
        (JULY, 2, "tax", dt.date(2025, 6, 30), dt.date(2025, 7, 1), False),
        (COPY, 1, "tax", dt.date(2025, 7, 1), dt.date(2025, 7, 1), True),
        (AUGUST, 3, "sales_tax", dt.date(2024, 12, 31), dt.date(2024, 12, 31), False),
    }


def test_numbers_on_several_rows(estimates):
    assert found(quality.duplicate_documents, estimates) == {("E1", 2, 2, True), ("E2", 2, 2, False)}


def test_rows_that_arrived_late(estimates):
    assert found(quality.late_documents, estimates) == {
        (2, JULY, "E2", dt.date(2025, 6, 30), 1),
        (4, AUGUST, "NA", dt.date(2024, 12, 31), 8),
    }
