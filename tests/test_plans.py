"""Physical plans: filters and column pruning reach the scan, no Python UDF or
cartesian product appears in the relational jobs, and rankings are limited per
group before the shuffle."""

from __future__ import annotations

import pytest

from ledgerline.plans import batch_jobs, export_jobs, extract_jobs, report_jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JVM_ONLY = [
    export_jobs.export_leads,
    export_jobs.customer_segments,
    report_jobs.top_clients_per_month,
    report_jobs.top5_clients_literal,
    report_jobs.invoice_value_grid,
    report_jobs.dedupe_stored_invoices,
    extract_jobs.conform_estimate_extract,
    extract_jobs.duplicate_documents,
    extract_jobs.coercion_rejects,
    batch_jobs.validate_month_batch,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_month_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(batch_jobs.new_estimate_names(spark, sf0001))
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path,estimates/2025/2025-7.csv)]" in plan


def test_columns_are_pruned(spark, sf0001):
    plan = _plan(report_jobs.estimates_per_month(spark, sf0001))
    assert "ReadSchema: struct<date_issued:date>" in plan


def test_day_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(report_jobs.clients_loaded_on_day(spark, sf0001))
    assert "GreaterThanOrEqual(ingested_time" in plan and "LessThan(ingested_time" in plan


def test_survivors_aggregate_map_side(spark, sf0001):
    from ledgerline.plans import client_jobs

    plan = _plan(client_jobs.clients_latest_per_name(spark, sf0001))
    assert "partial_max_by" in plan and "Window" not in plan


def test_client_values_are_summed_before_the_join(spark, sf0001):
    plan = _plan(report_jobs.client_value_per_month(spark, sf0001))
    # Printed from the result down to the scans.
    assert plan.index("Join") < plan.index("partial_sum")
